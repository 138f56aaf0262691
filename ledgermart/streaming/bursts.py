"""Bursts of payments from one account, found while postings stream in.

A burst is a longest series of an account's postings in which each one arrives less than
`gap` after the one before. Time is cut into slots as long as the gap: postings of one
account in one slot always belong together. So a batch is first combined, within its
tasks, to a row per account, slot and payee, and a busy account costs its slots and payees
rather than its postings.

What later postings may still join is kept between batches in one of two folders in turn,
so that a batch that is repeated after a stop finds what the one before it left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

_STATE = ("AccountDb long, slot long, AccountCR long, first timestamp, last timestamp, postings long, "
          "started timestamp, open boolean, batch_id long")
_BURSTS = "AccountDb long, started timestamp, ended timestamp, postings long, payees long, batch_id long"


@dataclass(frozen=True)
class BurstRule:
    gap_seconds: int = 600
    least_postings: int = 5


def slots(postings: DataFrame, rule: BurstRule) -> DataFrame:
    """AccountDb, slot, AccountCR, first, last and postings. Rows without a payer, or
    without a time of arrival, belong to no burst."""
    slot = F.floor(F.unix_micros("LoadedAt") / F.lit(rule.gap_seconds * 1_000_000))
    return (postings.where("AccountDb is not null and LoadedAt is not null")
            .groupBy("AccountDb", slot.alias("slot"), "AccountCR")
            .agg(F.min("LoadedAt").alias("first"), F.max("LoadedAt").alias("last"),
                 F.count(F.lit(1)).alias("postings")))


def place_in_series(found: DataFrame, rule: BurstRule) -> DataFrame:
    """Adds `started` and `ended` of the series that each row of `slots` belongs to."""
    gap = rule.gap_seconds * 1_000_000
    spans = found.groupBy("AccountDb", "slot").agg(F.min("first").alias("from"), F.max("last").alias("to"))
    by_time = Window.partitionBy("AccountDb").orderBy("slot")
    quiet = F.unix_micros("from") - F.unix_micros(F.lag("to").over(by_time))
    begins = F.when(F.coalesce(quiet >= gap, F.lit(True)), F.col("from"))
    series = (spans.withColumn("begins", begins)
              .withColumn("started", F.last("begins", ignorenulls=True).over(by_time))
              .withColumn("ended", F.max("to").over(Window.partitionBy("AccountDb", "started"))))
    return found.join(series.select("AccountDb", "slot", "started", "ended"), ["AccountDb", "slot"])


def bursts(placed: DataFrame, rule: BurstRule) -> DataFrame:
    """AccountDb, started, ended, postings and payees of series that are long enough."""
    per_payee = placed.groupBy("AccountDb", "started", "AccountCR").agg(
        F.max("last").alias("last"), F.sum("postings").alias("postings"))
    return (per_payee.groupBy("AccountDb", "started")
            .agg(F.max("last").alias("ended"), F.sum("postings").alias("postings"),
                 F.count("AccountCR").alias("payees"))
            .where(F.col("postings") >= rule.least_postings))


def _state(target: str, batch_id: int) -> str:
    return f"{target}/state/{batch_id % 2}"


def burst_batch_writer(target: str, rule: BurstRule):
    """foreachBatch function: report series that no later posting can join, keep the rest."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = slots(batch, rule)
        if batch_id:
            before = spark.read.schema(_STATE).parquet(_state(target, batch_id - 1)).where("open")
            found = (found.unionByName(before.select(*found.columns)).groupBy("AccountDb", "slot", "AccountCR")
                     .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                          F.sum("postings").alias("postings")))
        newest = batch.agg(F.unix_micros(F.max("LoadedAt"))).first()[0]
        still = F.lit(newest) - F.unix_micros("ended") < rule.gap_seconds * 1_000_000
        (place_in_series(found, rule)
         .withColumns({"open": F.coalesce(still, F.lit(True)), "batch_id": F.lit(batch_id).cast("long")})
         .drop("ended").write.mode("overwrite").parquet(_state(target, batch_id)))
        over = spark.read.schema(_STATE).parquet(_state(target, batch_id)).where("not open")
        bursts(over, rule).write.mode("overwrite").parquet(f"{target}/bursts/batch_id={batch_id}")

    return write


def start_burst_watch(postings: DataFrame, target: str, checkpoint: str, rule: BurstRule = BurstRule(),
                      available_now: bool = True) -> StreamingQuery:
    """Watch a stream of postings that arrive in LoadedAt order. Each burst is written below
    target once it is over; a stopped watch goes on from its checkpoint."""
    writer = (postings.writeStream.foreachBatch(burst_batch_writer(target, rule))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_bursts(spark: SparkSession, target: str, rule: BurstRule = BurstRule(),
                with_open: bool = True) -> DataFrame:
    """Bursts reported so far and, unless with_open is false, those that may still grow.
    Read open ones between batches, not while one is being written."""
    done = spark.read.schema(_BURSTS).parquet(f"{target}/bursts").drop("batch_id")
    if not with_open:
        return done
    state = spark.read.schema(_STATE).option("recursiveFileLookup", True).parquet(f"{target}/state")
    newest = state.agg(F.max("batch_id")).first()[0]
    return done.unionByName(bursts(state.where(F.col("open") & (F.col("batch_id") == F.lit(newest))), rule))
