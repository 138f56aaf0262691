"""Streaming checks on arriving postings: running quality counts, on-time
and late postings per day, and removal of re-delivered postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgermart.functions.parsing import parse_amount
from ledgermart.operators.quality import LEDGER_COLUMNS, any_null, ledger_null_columns
from ledgermart.operators.sizing import broadcast_if_bounded
from ledgermart.schemas import OPERATIONS_LOADED
from ledgermart.session import ensure_checkpoint_dir
from ledgermart.sources.marts import path_exists

# --- running quality counts -------------------------------------------------------


def start_quality_counts(postings: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running incomplete-posting and zero-amount counts. A global streaming
    aggregation keeps two numbers of state; each batch rewrites the two-row
    result table."""
    counts = postings.agg(
        F.count_if(any_null(ledger_null_columns(postings))).cast("long")
        .alias("incomplete_operations"),
        F.count_if(parse_amount("Amount") == 0).cast("long").alias("zero_amounts"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.selectExpr("stack(2, 'incomplete_operations', incomplete_operations, "
                                "'zero_amounts', zero_amounts) AS (check_name, violations)")
        rows.write.mode("overwrite").parquet(output)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- on-time and late postings ------------------------------------------------------

LATE_AFTER_DAYS = 8

_OPEN_DAYS = "DateOp date, on_time long, seen timestamp, batch_id long"
_CLOSED_DAYS = "DateOp date, on_time long"
_LATE_ROWS = T.StructType([*OPERATIONS_LOADED.fields, T.StructField("delay_days", T.IntegerType())])


def late_postings_writer(target: str, late_after_days: int = LATE_AFTER_DAYS):
    """foreachBatch function: count a batch's on-time postings per day, set late ones
    aside with their delay.

    `open` holds the running counts of days whose limit has not passed, written by
    turns into two folders, so that a replayed batch finds what it started from. Once
    the newest arrival passes a day's limit, its count moves to `closed`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        dated = batch.where(F.col("DateOp").isNotNull())
        age = F.unix_seconds("LoadedAt") - F.unix_date("DateOp").cast("long") * 86400
        is_late = age >= late_after_days * 86400
        (dated.where(is_late).withColumn("delay_days", F.floor(age / 86400).cast("int"))
         .write.mode("overwrite").parquet(f"{target}/late/batch={batch_id}"))
        counts = (dated.where(~is_late).groupBy("DateOp").agg(F.count(F.lit(1)).alias("on_time"))
                  .withColumn("seen", F.lit(None).cast("timestamp")))
        # a row without a day carries the newest arrival so far
        newest = dated.agg(F.lit(None).cast("date").alias("DateOp"), F.lit(0).cast("long").alias("on_time"),
                           F.max("LoadedAt").alias("seen"))
        before = _open_days(spark, target, batch_id).drop("batch_id")
        days = before.unionByName(counts).unionByName(newest).groupBy("DateOp").agg(
            F.sum("on_time").alias("on_time"), F.max("seen").alias("seen")).checkpoint(eager=True)
        days = days.withColumn("newest", days.agg(F.max("seen")).scalar())
        passed = F.coalesce(F.unix_seconds("newest") >= (
            F.unix_date("DateOp").cast("long") + late_after_days) * 86400, F.lit(False))
        (days.where(passed).select("DateOp", "on_time")
         .write.mode("overwrite").parquet(f"{target}/closed/batch={batch_id}"))
        (days.where(~passed).select("DateOp", "on_time", "seen", F.lit(batch_id).cast("long").alias("batch_id"))
         .coalesce(1).write.mode("overwrite").parquet(f"{target}/open/turn={batch_id % 2}"))

    return write


def _open_days(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The newest running counts, of batches before the given one if there is one."""
    if not path_exists(spark, f"{target}/open"):
        return spark.createDataFrame([], _OPEN_DAYS)
    rows = spark.read.schema(_OPEN_DAYS).parquet(f"{target}/open")
    if before is not None:  # the other turn's folder is about to be replaced
        rows = rows.where(F.col("turn") == (before - 1) % 2).where(F.col("batch_id") < before)
    newest = rows.agg(F.max("batch_id")).collect()[0][0]
    return rows.where(F.col("batch_id") == F.lit(newest)).drop("turn")


def start_late_postings(postings: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True, late_after_days: int = LATE_AFTER_DAYS
                        ) -> list[StreamingQuery]:
    """Count on-time postings per day and set aside late ones. A row is late when it
    arrives at or after 00:00 UTC of DateOp plus the limit."""
    writer = (postings.writeStream.foreachBatch(late_postings_writer(target, late_after_days))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return [writer.start()]


def read_late_postings(spark: SparkSession, target: str) -> DataFrame:
    """(DateOp, on_time, late) from the tables the late-postings stream keeps."""
    closed = spark.read.schema(_CLOSED_DAYS).parquet(f"{target}/closed").select("DateOp", "on_time")
    on_time = closed.union(_open_days(spark, target).where("DateOp is not null").select("DateOp", "on_time"))
    late = spark.read.schema(_LATE_ROWS).parquet(f"{target}/late").select("DateOp")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    rows = on_time.select("DateOp", "on_time", zero.alias("late")).union(late.select("DateOp", zero, one))
    return rows.groupBy("DateOp").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))


# --- re-delivered postings ------------------------------------------------------------

_FIRST_LOADED = T.StructType([*OPERATIONS_LOADED.fields[:-1], T.StructField("first_loaded", T.TimestampType()),
                              T.StructField("batch_id", T.LongType())])
_REDELIVERED = T.StructType([*OPERATIONS_LOADED.fields, T.StructField("first_loaded", T.TimestampType())])


def redelivered(postings: DataFrame) -> DataFrame:
    """Rows whose alike group (six ledger columns, NULL equal to NULL) was
    first delivered in an earlier file, with that group's first LoadedAt.

    The group minimum is an aggregation (combined map-side, so a hot group
    of copies never lands whole in one task), joined back on the six
    columns with NULL-safe equality."""
    first = postings.groupBy(*LEDGER_COLUMNS).agg(F.min("LoadedAt").alias("first_loaded"))
    cond = [postings[c].eqNullSafe(first[c]) for c in LEDGER_COLUMNS]
    joined = postings.join(first, cond, "inner").select(
        *[postings[c] for c in LEDGER_COLUMNS], postings["LoadedAt"], first["first_loaded"])
    return joined.where(F.col("LoadedAt") > F.col("first_loaded"))


def _keyed(df: DataFrame, prefix: str) -> DataFrame:
    """Rename the six ledger columns so a frame derived from another can be
    joined back to it without ambiguity."""
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in LEDGER_COLUMNS],
                     *[c for c in df.columns if c not in LEDGER_COLUMNS])


def _same_posting(left: DataFrame, right: DataFrame, prefix: str):
    return [left[c].eqNullSafe(right[f"{prefix}{c}"]) for c in LEDGER_COLUMNS]


def days_of(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of stored, a table partitioned by DateOp, on days that batch has. The
    calendar days go into the filter, so that other days' folders are not read."""
    days = [row["DateOp"] for row in batch.select("DateOp").distinct().collect()]
    known = F.col("DateOp").isin([d for d in days if d is not None])
    return stored.where(known | F.col("DateOp").isNull() if None in days else known)


def _digest() -> Column:
    return F.xxhash64(*LEDGER_COLUMNS, *[F.col(c).isNull() for c in LEDGER_COLUMNS])


def _first_loaded(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The batch's rows with the first LoadedAt of their alike group, stored ones included,
    and whether the group is new (_new)."""
    first = _keyed(batch.groupBy(*LEDGER_COLUMNS).agg(F.min("LoadedAt").alias("first_loaded")), "_b_")
    if stored is None:
        first = first.withColumn("_new", F.lit(True))
    else:
        stored = _keyed(stored.groupBy(*LEDGER_COLUMNS).agg(F.min("first_loaded").alias("stored_first")), "_s_")
        cond = [first[f"_b_{c}"].eqNullSafe(stored[f"_s_{c}"]) for c in LEDGER_COLUMNS]
        first = first.join(stored, cond, "left").select(
            *[f"_b_{c}" for c in LEDGER_COLUMNS], F.least("stored_first", "first_loaded").alias("first_loaded"),
            F.col("stored_first").isNull().alias("_new"))
    return batch.join(first, _same_posting(batch, first, "_b_"), "inner").select(
        *LEDGER_COLUMNS, "LoadedAt", "first_loaded", "_new")


def doubtful_digests(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Digests (_digest) that batch has with more than one LoadedAt, or that are stored
    too. Only rows with one of these can be re-deliveries."""
    spans = batch.groupBy("_digest").agg((F.min("LoadedAt") < F.max("LoadedAt")).alias("_doubtful"))
    found = spans.where("_doubtful").select("_digest")
    if stored is not None:
        found = found.union(spans.select("_digest").join(stored.select("_digest"), "_digest", "left_semi"))
    return found.distinct()


def redelivery_batch_writer(target: str):
    """foreachBatch function: split a batch into kept rows and re-deliveries.

    The first LoadedAt of every alike group seen so far is kept in a key
    table partitioned by DateOp (alike rows share DateOp), so a batch reads
    only the days it touches. Outputs are written per batch id, so a replay
    rewrites the same files.

    Few rows can be re-deliveries: those whose digest has an earlier LoadedAt too, or is
    stored. Digests alone are shuffled to find them, and only these rows are then compared
    by their columns; all others are kept as they come."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        if batch.isEmpty():
            return
        keys_path = f"{target}/first_loaded"
        batch = batch.withColumn("_digest", _digest())
        stored = None
        if path_exists(spark, keys_path):
            stored = days_of(spark.read.schema(_FIRST_LOADED).parquet(keys_path), batch).where(
                F.col("batch_id") < batch_id).withColumn("_digest", _digest())
        doubtful = broadcast_if_bounded(doubtful_digests(batch, stored).checkpoint(eager=True))
        if stored is not None:
            stored = stored.join(doubtful, "_digest", "left_semi")
        tagged = _first_loaded(batch.join(doubtful, "_digest", "left_semi"), stored).checkpoint(eager=True)
        plain = batch.join(doubtful, "_digest", "left_anti").select(*LEDGER_COLUMNS, "LoadedAt")

        def put(df: DataFrame, name: str) -> None:
            (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{target}/{name}"))

        put(tagged.where(F.col("LoadedAt") > F.col("first_loaded")).drop("_new"), "redelivered")
        put(plain.unionByName(tagged.where(F.col("LoadedAt") == F.col("first_loaded"))
                              .drop("first_loaded", "_new")), "clean")
        new_keys = (plain.withColumnRenamed("LoadedAt", "first_loaded")
                    .unionByName(tagged.where("_new").select(*LEDGER_COLUMNS, "first_loaded").distinct())
                    .withColumn("batch_id", F.lit(batch_id).cast("long")))
        # Append-only: a replayed batch adds the same keys again under its own
        # batch id, which the `batch_id <` filter and min() above ignore.
        (new_keys.hint("rebalance", "DateOp").write.mode("append")
         .partitionBy("DateOp").parquet(keys_path))

    return write


def start_redelivery_filter(postings: DataFrame, target: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Stream postings into a clean ledger and a re-delivery table."""
    writer = (postings.writeStream.foreachBatch(redelivery_batch_writer(target))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_redelivered(spark: SparkSession, target: str) -> DataFrame:
    cols = (*LEDGER_COLUMNS, "LoadedAt", "first_loaded")
    return spark.read.schema(_REDELIVERED).parquet(f"{target}/redelivered").select(*cols)


def read_clean_ledger(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(OPERATIONS_LOADED).parquet(f"{target}/clean").select(*LEDGER_COLUMNS, "LoadedAt")
