"""Keep the payments mart and an account-day turnover table current while
postings arrive, late arrivals included.

Each micro-batch is priced and flagged like the batch job, and its exact,
unrounded sums per (account, day, currency, rate) are added to the stored totals
of the days it touches. A day has two slots for its totals: a batch reads the
newest slot of an earlier batch and writes the other one. So storage does not
grow with the number of batches, and a batch replayed after a failure starts
from the same totals as the first time and counts once. The touched days are
then replaced in the mart and the turnover table by dynamic partition
overwrite; untouched days keep their files. Rounding happens only when a day's
mart rows are made, so the stream gives the batch job's exact figures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgermart import schemas
from ledgermart.functions.masks import matches_any_at_once
from ledgermart.functions.parsing import round_money
from ledgermart.operators import dimensions as dim
from ledgermart.operators.measures import (
    MEASURES, MartParams, add_flags, contribution, flags_for, individual_lookup, legs)
from ledgermart.operators.rates import MAX_CURRENT_RATE_ROWS, join_effective_rate, latest_rate
from ledgermart.session import ensure_checkpoint_dir
from ledgermart.operators.sizing import broadcast_if_bounded
from ledgermart.plans.marts import publish
from ledgermart.sources.marts import path_exists, read_mart, write_mart

MAX_DAYS_PER_BATCH = 100_000
GROUP = ("AccountId", "CutoffDt", "Currency", "Rate")


@dataclass(frozen=True)
class StreamTargets:
    """Folders the streaming mart maintains."""

    root: str

    @property
    def totals(self) -> str:
        return f"{self.root}/day_totals"

    @property
    def payments(self) -> str:
        return f"{self.root}/corporate_payments"

    @property
    def turnover(self) -> str:
        return f"{self.root}/account_turnover"


TURNOVER_SCHEMA = T.StructType([
    T.StructField("AccountId", T.LongType()), T.StructField("ClientId", T.LongType()),
    T.StructField("TotalAmt", T.DoubleType()), T.StructField("CutoffDt", T.DateType())])
TURNOVER_SCHEMA_FIELDS = ("AccountId", "ClientId", "CutoffDt", "TotalAmt")


def batch_contributions(postings: DataFrame, current: DataFrame, individuals: DataFrame,
                        params: MartParams) -> DataFrame:
    """What each leg of a batch's postings adds to every measure, exact and unrounded."""
    priced = join_effective_rate(postings, None, current=current)
    flagged = add_flags(priced, None, None, params, flags_for(MEASURES), individuals,
                        matches=matches_any_at_once)
    rows = legs(flagged, list(flags_for(MEASURES)))
    return rows.select(*GROUP, *[contribution(m, False).alias(m.name) for m in MEASURES])


def summed(contributions: DataFrame) -> DataFrame:
    """Measure sums per (account, day, currency, rate)."""
    return contributions.groupBy(*GROUP).agg(*[F.sum(m.name).alias(m.name) for m in MEASURES])


def stored_totals(spark: SparkSession, targets: StreamTargets, schema: T.StructType,
                  days: DataFrame, before: int) -> tuple[DataFrame, DataFrame]:
    """Totals of the given days as batches before number `before` left them, and the slot
    (CutoffDt, slot) that holds each day's."""
    kept = T.StructType([*schema, T.StructField("batch_id", T.LongType()), T.StructField("slot", T.IntegerType())])
    if path_exists(spark, targets.totals):
        rows = spark.read.schema(kept).parquet(targets.totals)
    else:
        rows = spark.createDataFrame([], kept)
    rows = rows.join(days, "CutoffDt", "left_semi").where(F.col("batch_id") < before)
    newest = (rows.groupBy("CutoffDt").agg(F.max(F.struct("batch_id", "slot")).alias("_newest"))
              .select("CutoffDt", "_newest.slot"))
    newest = broadcast_if_bounded(newest, MAX_DAYS_PER_BATCH)
    return rows.join(newest, ["CutoffDt", "slot"]).select(*schema.fieldNames()), newest


def add_to_totals(spark: SparkSession, targets: StreamTargets, contributions: DataFrame,
                  days: DataFrame, batch_id: int) -> None:
    """Write the days' totals with this batch's contributions into their other slots."""
    earlier, slots = stored_totals(spark, targets, summed(contributions).schema, days, batch_id)
    totals = (summed(earlier.unionByName(contributions))
              .join(slots, "CutoffDt", "left")
              .withColumn("slot", F.coalesce(1 - F.col("slot"), F.lit(0)))
              .withColumn("batch_id", F.lit(batch_id).cast("long")))
    # a few files per touched day, not one per day and task
    (totals.hint("rebalance", "CutoffDt").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("CutoffDt", "slot").parquet(targets.totals))


def payments_from_totals(totals: DataFrame, owners: DataFrame) -> DataFrame:
    """The payments mart of the days in totals. Totals are dealt out by account once, which
    serves both the rounding and the owners."""
    stage1 = totals.repartition("AccountId").select(*GROUP, *[round_money(m.name).alias(m.name) for m in MEASURES])
    stage2 = stage1.groupBy("AccountId", "CutoffDt").agg(
        *[round_money(F.sum(m.name)).alias(m.name) for m in MEASURES])
    return publish(stage2.join(owners, "AccountId", "inner"), schemas.CORPORATE_PAYMENTS)


def turnover_rows(payments: DataFrame) -> DataFrame:
    return payments.select("AccountId", "ClientId", "CutoffDt",
                           dim.null_safe_total("PaymentAmt", "EnrollementAmt").cast("double")
                           .alias("TotalAmt"))


def payments_batch_writer(clients: DataFrame, accounts: DataFrame, rates: DataFrame,
                          targets: StreamTargets, params: MartParams = MartParams()):
    """foreachBatch function that folds one micro-batch into the targets.

    The static sides (current rates, individuals' accounts, owners) are
    prepared and size-checked once, stored in the shared checkpoint folder,
    and reused by every batch."""
    spark = accounts.sparkSession
    ensure_checkpoint_dir(spark)
    current = broadcast_if_bounded(latest_rate(rates).checkpoint(eager=True),
                                   MAX_CURRENT_RATE_ROWS)
    individuals = individual_lookup(accounts, clients, params)
    individuals = individuals.checkpoint(eager=True)
    individuals = broadcast_if_bounded(individuals, params.max_broadcast_accounts)
    owners = dim.account_owners(accounts).checkpoint(eager=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        days = batch.where("DateOp is not null").select(F.col("DateOp").alias("CutoffDt")).distinct()
        days = broadcast_if_bounded(days, MAX_DAYS_PER_BATCH)
        contributions = batch_contributions(batch, current, individuals, params)
        add_to_totals(spark, targets, contributions, days, batch_id)
        totals, _ = stored_totals(spark, targets, summed(contributions).schema, days, batch_id + 1)
        payments = payments_from_totals(totals, owners)
        write_mart(payments, targets.payments, only_present_days=True)
        write_mart(turnover_rows(_payments_mart(spark, targets)
                                 .join(days, "CutoffDt", "left_semi")),
                   targets.turnover, only_present_days=True, by_day=True)

    return write


def start_payments_stream(postings: DataFrame, clients: DataFrame, accounts: DataFrame,
                          rates: DataFrame, targets: StreamTargets, checkpoint: str,
                          params: MartParams = MartParams(), available_now: bool = True,
                          query_name: str | None = None) -> StreamingQuery:
    """Start the streaming payments mart; progress is kept in `checkpoint`."""
    writer = (postings.writeStream.foreachBatch(
        payments_batch_writer(clients, accounts, rates, targets, params))
        .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _payments_mart(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    """A stream replaces single days, which leaves no marker for the mart as a whole."""
    return read_mart(spark, targets.payments, schemas.CORPORATE_PAYMENTS, require_complete=False)


def read_stream_payments(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    return _payments_mart(spark, targets)


def read_stream_turnover(spark: SparkSession, targets: StreamTargets) -> DataFrame:
    return (spark.read.schema(TURNOVER_SCHEMA).parquet(targets.turnover)
            .select(*TURNOVER_SCHEMA_FIELDS))
