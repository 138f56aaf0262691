"""Payment-graph operators against brute force on small hand-built graphs."""

import itertools

from ledgermart.operators.graph import connected_components, open_pairs, short_cycles

EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 3), (5, 6), (7, 7), (8, 9), (9, 10), (10, 8),
         (8, 10), (2, 1), (11, 12), (12, 13), (13, 11), (11, 13), (13, 12), (12, 11),
         (20, 21), (21, 22), (22, 23), (23, 24)]


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def _cycles(edges):
    e = {(a, b) for a, b in edges if a != b}
    out = set()
    for a, b in e:
        if (b, a) in e and a < b:
            out.add((a, b, None, 2))
    nodes = {x for pair in e for x in pair}
    for a, b, c in itertools.permutations(nodes, 3):
        if (a, b) in e and (b, c) in e and (c, a) in e and a < b and a < c:
            out.add((a, b, c, 3))
    return out


def test_components_match_union_find(spark):
    df = spark.createDataFrame(EDGES, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == _components(EDGES)


def test_short_cycles_match_brute_force(spark):
    df = spark.createDataFrame(EDGES + [(None, 1), (1, None)], "src long, dst long")
    got = {tuple(r) for r in short_cycles(df).collect()}
    assert got == _cycles(EDGES)


def test_long_chain_is_one_component(spark):
    order = [1, *range(300, 1, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = connected_components(edges).collect()
    assert len(found) == 300 and {r.component for r in found} == {1}


def test_pairs_that_cannot_close_are_dropped_before_the_third_side_is_sought(spark):
    # vertex 1 only pays; vertex 5 pays 6 and is paid by 7
    edges = [(1, 2, True, False), (1, 3, True, False), (1, 4, True, False), (5, 6, True, False), (5, 7, False, True)]
    oriented = spark.createDataFrame(edges, "lo long, hi long, out boolean, back boolean")
    assert [tuple(r) for r in open_pairs(oriented).collect()] == [(5, 6, 7, True, False)]
