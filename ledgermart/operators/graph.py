"""Payment graphs: connected groups of clients and short payment cycles.

Both run as joins and aggregations over edge tables. Components iterate a
min-label exchange with shortcutting until no label changes, checkpointing
each round to the shared checkpoint folder so lineage stays short and a lost
executor only redoes one round. Triangles are listed over a degree-ordered
orientation, which bounds the pairs any one vertex forms by about sqrt(2m),
so a hub account never expands into all pairs of its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex on an edge; component is the
    smallest vertex id reachable through edges in either direction."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where(F.col("a") != F.col("b")).distinct().checkpoint(eager=True)
    vertices = pairs.select(F.col("a").alias("v")).union(pairs.select(F.col("b").alias("v")))
    labels = vertices.distinct().select("v", F.col("v").alias("label")).checkpoint(eager=True)
    while True:
        # an edge offers its smaller label to the other end and to that end's current
        # root, so that whole groups merge at once
        ends = (both.join(labels.toDF("a", "small"), "a").join(labels.toDF("b", "large"), "b")
                .where(F.col("small") < F.col("large")))
        offered = ends.select(F.explode(F.array("b", "large")).alias("v"), F.col("small").alias("label"))
        merged = labels.union(offered).groupBy("v").agg(F.min("label").alias("label"))
        # shortcut: take the label of your label, halving chain lengths
        hop = merged.select(F.col("v").alias("label"), F.col("label").alias("hop"))
        jumped = (merged.join(hop, "label", "left")
                  .select("v", F.least("label", F.coalesce("hop", "label")).alias("label")))
        jumped = jumped.checkpoint(eager=True)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "v")
                   .where(F.col("label") < F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))


def open_pairs(oriented: DataFrame) -> DataFrame:
    """Pairs of edges from one vertex u to v < w through which money could go round as
    u, v, w (by_v) or as u, w, v (by_w), were it paid between v and w.

    `oriented` has an edge's ends lo and hi, and whether lo pays hi (out) and hi pays lo (back)."""
    first = oriented.select(F.col("lo").alias("u"), F.col("hi").alias("v"), F.col("out").alias("uv"),
                            F.col("back").alias("vu"))
    second = oriented.select(F.col("lo").alias("u"), F.col("hi").alias("w"), F.col("out").alias("uw"),
                             F.col("back").alias("wu"))
    by_v, by_w = F.col("uv") & F.col("wu"), F.col("uw") & F.col("vu")
    return (first.join(second, "u").where((F.col("v") < F.col("w")) & (by_v | by_w))
            .select("u", "v", "w", by_v.alias("by_v"), by_w.alias("by_w")))


def short_cycles(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Directed cycles of length 2 and 3 as (a1, a2, a3, length): a1 is the
    cycle's smallest vertex, a2 and a3 follow the edges from a1; a3 is NULL
    for length 2. Self-loops and repeated edges are ignored."""
    e = (edges.select(F.col(src).alias("s"), F.col(dst).alias("t"))
         .where(F.col("s").isNotNull() & F.col("t").isNotNull() & (F.col("s") != F.col("t")))
         .distinct())
    # A vertex on a cycle both pays and receives: drop edges out of vertices
    # with no incoming edge and into vertices with no outgoing edge. This is
    # exact and removes pure sinks and sources such as the tax and clearing
    # accounts, the largest hubs, before any pairing.
    receivers = e.select(F.col("t").alias("s")).distinct()
    payers = e.select(F.col("s").alias("t")).distinct()
    e = e.join(receivers, "s", "left_semi").join(payers, "t", "left_semi").select("s", "t")
    ensure_checkpoint_dir(e.sparkSession)
    e = e.checkpoint(eager=True)  # reused by every branch below
    # undirected pairs x < y with the directions present
    und = (e.select(F.least("s", "t").alias("x"), F.greatest("s", "t").alias("y"),
                    (F.col("s") < F.col("t")).alias("fwd"))
           .groupBy("x", "y")
           .agg(F.max(F.col("fwd").cast("int")).cast("boolean").alias("xy"),
                F.max((~F.col("fwd")).cast("int")).cast("boolean").alias("yx")))
    two = und.where(F.col("xy") & F.col("yx")).select(
        F.col("x").alias("a1"), F.col("y").alias("a2"), F.lit(None).cast("long").alias("a3"),
        F.lit(2).alias("length"))

    deg = (und.select(F.col("x").alias("v")).union(und.select(F.col("y").alias("v")))
           .groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    ranked = (und.join(deg.select(F.col("v").alias("x"), F.col("d").alias("dx")), "x")
              .join(deg.select(F.col("v").alias("y"), F.col("d").alias("dy")), "y"))
    # orient each pair from lower (degree, id) to higher: a triangle's lowest-ranked corner
    # has both its edges going out
    x_first = (F.col("dx") < F.col("dy")) | ((F.col("dx") == F.col("dy")) & (F.col("x") < F.col("y")))
    oriented = ranked.select(
        F.when(x_first, F.col("x")).otherwise(F.col("y")).alias("lo"),
        F.when(x_first, F.col("y")).otherwise(F.col("x")).alias("hi"),
        F.when(x_first, F.col("xy")).otherwise(F.col("yx")).alias("out"),
        F.when(x_first, F.col("yx")).otherwise(F.col("xy")).alias("back"),
        "x", "y", "xy", "yx").checkpoint(eager=True)  # feeds three join inputs
    open_ones = open_pairs(oriented)
    closing = oriented.select(F.col("x").alias("v"), F.col("y").alias("w"), F.col("xy").alias("vw"), F.col("yx").alias("wv"))
    u, v, w = F.col("u"), F.col("v"), F.col("w")

    def cycle(a1: Column, a2: Column, a3: Column) -> Column:
        return F.struct(a1.alias("a1"), a2.alias("a2"), a3.alias("a3"))

    found = F.filter(F.array(
        F.when(F.col("by_v") & F.col("vw"), F.when(u < v, cycle(u, v, w)).otherwise(cycle(v, w, u))),
        F.when(F.col("by_w") & F.col("wv"), F.when(u < v, cycle(u, w, v)).otherwise(cycle(v, u, w)))),
        lambda c: c.isNotNull())
    three = (open_ones.join(closing, ["v", "w"]).select(F.explode(found).alias("_c"))
             .select("_c.a1", "_c.a2", "_c.a3", F.lit(3).alias("length")))
    return two.unionByName(three)
