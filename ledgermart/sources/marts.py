"""Marts stored as Parquet, one directory per CutoffDt.

A write replaces everything at the target (static overwrite) or, for an
incremental load, only the days present in the new rows (dynamic overwrite).
Spark's file committer stages task output and publishes it at job commit,
followed by a _SUCCESS marker; readers that require the marker never take a
half-written mart for a complete one, and a rerun after a stop needs no
cleanup because the next overwrite replaces whatever was left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermart import schemas

PARTITION_COLUMN = "CutoffDt"
SUCCESS_MARKER = "_SUCCESS"


def _layout(df: DataFrame, sort_key: str) -> DataFrame:
    """Cluster rows by day with a rebalance hint: adaptive execution splits a
    heavy day into several files and packs light days, from measured sizes,
    without a sampling pass over the data. Rows are then sorted by day and id
    within each task so each file is written in id order."""
    return (df.hint("rebalance", PARTITION_COLUMN)
            .sortWithinPartitions(PARTITION_COLUMN, sort_key))


def write_mart(df: DataFrame, path: str, sort_key: str = "AccountId",
               only_present_days: bool = False, by_day: bool = False) -> None:
    """Write a mart partitioned by CutoffDt.

    by_day says that df comes from another mart's files, which have a day each, so that
    its rows need not be clustered by day again.

    only_present_days=False replaces all earlier content, days not rewritten
    included; True replaces only the days that occur in df."""
    mode = "dynamic" if only_present_days else "static"
    laid_out = df.sortWithinPartitions(PARTITION_COLUMN, sort_key) if by_day else _layout(df, sort_key)
    (laid_out.write.mode("overwrite")
     .option("partitionOverwriteMode", mode)
     .option("mapreduce.fileoutputcommitter.algorithm.version", "1")
     .partitionBy(PARTITION_COLUMN).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the last write to `path` committed (its _SUCCESS marker exists)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{SUCCESS_MARKER}")
    return marker.getFileSystem(conf).exists(marker)


def read_mart(spark: SparkSession, path: str, schema: T.StructType,
              require_complete: bool = True) -> DataFrame:
    """Read a mart with its declared schema; CutoffDt comes from directory
    names and is placed last. A mart without days reads as zero rows. One whose last
    full write was stopped before its commit is refused, unless require_complete is false.
    Writes of single days neither set nor clear the marker this relies on."""
    if require_complete and not is_complete(spark, path):
        raise RuntimeError(f"mart at {path} has no committed write")
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def mart_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows stored per CutoffDt directory."""
    return (read_mart(spark, path, schema).groupBy(PARTITION_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows")))


def manifest_rows(name: str, mart: DataFrame) -> DataFrame:
    """(mart, CutoffDt, rows, total) for one mart: total is TotalAmt, or for
    the payments mart PaymentAmt plus EnrollementAmt with NULL as 0."""
    money = T.DecimalType(38, 2)
    if "TotalAmt" in mart.columns:
        amount = F.col("TotalAmt").cast(money)
    else:
        amount = (F.coalesce(F.col("PaymentAmt").cast(money), F.lit(0).cast(money))
                  + F.coalesce(F.col("EnrollementAmt").cast(money), F.lit(0).cast(money)))
    return (mart.groupBy(PARTITION_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).cast("double").alias("total"))
            .select(F.lit(name).alias("mart"), PARTITION_COLUMN, "rows", "total"))


def read_manifest(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Manifest of stored marts; `folders` maps mart name to its folder."""
    parts = [manifest_rows(name, read_mart(spark, path, schemas.MARTS[name]))
             for name, path in folders.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
