"""Size-checked broadcast.

A side is broadcast only after counting it against a row bound; beyond the
bound the plain join stays, and Spark shuffles both sides (with adaptive
skew handling) instead of shipping an unbounded table to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Input files of this size, compressed, make up what one task should get at a time.
BYTES_PER_TASK = 16 << 20
# A task that groups its rows takes far more memory, and so gets this part of it.
GROUPING_PART = 4
# Inputs for fewer tasks than this are left to adaptive execution.
LEAST_TASKS = 16

# Rows that may be broadcast without a second thought: small key sets.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """`broadcast(df)` when df has at most max_rows rows, else df unchanged.

    The rows are counted where they are; no task gets more than its own."""
    rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df


def input_bytes(df: DataFrame) -> int:
    """Size of the files that df is read from; 0 if it comes from none."""
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in df.inputFiles()]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def deal_out(df: DataFrame, *keys: str, by_range: bool = False) -> DataFrame:
    """df with rows of equal keys in one partition, or with by_range in partitions that
    follow each other in key order. The number of partitions follows the size of the input,
    so that a task gets no more of a larger one; a small input is left to the session."""
    size = input_bytes(df)
    if by_range:
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        wanted = size // BYTES_PER_TASK
        return df.repartitionByRange(wanted, *keys) if wanted > usual else df.repartitionByRange(*keys)
    wanted = size * GROUPING_PART // BYTES_PER_TASK
    return df.repartition(wanted, *keys) if wanted >= LEAST_TASKS else df.repartition(*keys)
