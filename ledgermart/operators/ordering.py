"""Distributed row numbers for a total order, without a single-task window.

The sorted rows are range-partitioned and checkpointed to the shared
checkpoint folder, so partition contents are fixed; each row's number is its
partition's offset (a running sum over per-partition counts, one row per
partition) plus its position within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """All rows of df with a 1-based `name` following `order` (must be total)."""
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).checkpoint(eager=True)
    with_pos = sorted_rows.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"))
    counts = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0))
                            .alias("_offset"))
    # one row per partition: bounded by the partition count, safe to broadcast
    numbered = with_pos.join(F.broadcast(offsets), "_part")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (numbered.withColumn(name, F.col("_offset") + local + 1)
            .drop("_part", "_mono", "_offset"))
