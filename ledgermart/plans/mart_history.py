"""The payments mart over time and against itself: what it showed before late postings
arrived, and where two builds of it differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart import schemas
from ledgermart.operators import dimensions as dim
from ledgermart.operators.measures import CREDIT, DEBIT, legs, round_money
from ledgermart.operators.sizing import deal_out

KEYS = ("AccountId", "ClientId", "CutoffDt")


def turnover_as_known(priced: DataFrame, accounts: DataFrame) -> DataFrame:
    """AccountId, CutoffDt, known_from, known_to, PaymentAmt and EnrollementAmt: an account's
    day as the postings that had arrived by known_from show it, for each date on which any
    arrived. known_to is the day before the next such date, NULL for the last.

    `priced` has LoadedAt. Each measure is rounded per currency and rate, then added up, so
    an arrival changes it by what it changes its own currency's rounded sum. Running sums
    are taken over arrival dates, of which an account's day has few, not over postings."""
    known = accounts.where("AccountId is not null").select("AccountId").distinct()
    arrivals = (legs(priced, ("LoadedAt",)).groupBy(
        "AccountId", "CutoffDt", "Currency", "Rate", F.to_date("LoadedAt").alias("known_from"))
        .agg(*[F.sum(F.when(F.col("side") == side, F.col("value"))).alias(side) for side in (DEBIT, CREDIT)]))
    # one deal serves the join and all windows
    arrivals = deal_out(arrivals, "AccountId").join(known, "AccountId", "left_semi")
    so_far = Window.partitionBy("AccountId", "CutoffDt", "Currency", "Rate").orderBy("known_from")

    def changed(side: str) -> Column:
        """How far an arrival moves its currency's rounded sum; NULL while there is none."""
        total = round_money(F.sum(side).over(so_far))
        before = round_money(F.sum(side).over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
        return total - F.coalesce(before, F.lit(0))

    moved = arrivals.select("AccountId", "CutoffDt", "known_from", *[changed(s).alias(s) for s in (DEBIT, CREDIT)])
    days = moved.groupBy("AccountId", "CutoffDt", "known_from").agg(*[F.sum(s).alias(s) for s in (DEBIT, CREDIT)])
    history = Window.partitionBy("AccountId", "CutoffDt").orderBy("known_from")
    return days.select(
        "AccountId", "CutoffDt", "known_from", F.date_sub(F.lead("known_from").over(history), 1).alias("known_to"),
        F.sum(DEBIT).over(history).alias("PaymentAmt"), F.sum(CREDIT).over(history).alias("EnrollementAmt"))


def _differing_days(left: DataFrame, right: DataFrame) -> DataFrame:
    """Days on which the marts don't hold the same rows, by a digest of each day's."""
    def digests(mart: DataFrame, side: int) -> DataFrame:
        row = F.xxhash64(*schemas.CORPORATE_PAYMENTS.fieldNames(), *[F.col(c).isNull() for c in schemas.MEASURE_COLUMNS])
        return (mart.groupBy("CutoffDt").agg(F.sum(row.cast("decimal(38,0)")).alias("digest"), F.count(F.lit(1)).alias("rows"))
                .withColumn("side", F.lit(side)))

    both = digests(left, 0).unionByName(digests(right, 1)).groupBy("CutoffDt").agg(
        F.count(F.lit(1)).alias("sides"), F.count_distinct("digest", "rows").alias("kinds"))
    return both.where("sides < 2 or kinds > 1").select("CutoffDt")


def compare_marts(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Account-days on which two builds of the payments mart differ: the keys, problem
    ('missing_in_stream', 'missing_in_batch' or 'changed'), stream_total and batch_total.

    A digest of each day comes first; only days whose digests differ are compared row by
    row. NULL equals NULL, in keys and measures, but not 0."""
    days = F.broadcast(_differing_days(streamed, batch))  # a row per calendar day at most
    measures = F.struct(*schemas.MEASURE_COLUMNS)

    def rows(mart: DataFrame, name: str) -> DataFrame:
        return (mart.join(days, mart["CutoffDt"].eqNullSafe(days["CutoffDt"]), "left_semi")
                .select(*KEYS, F.lit(name).alias("side"), measures.alias("measures")))

    def of(name: str) -> Column:
        return F.max(F.when(F.col("side") == name, F.col("measures"))).alias(name)

    def total(name: str) -> Column:
        value = dim.null_safe_total(F.col(f"{name}.PaymentAmt"), F.col(f"{name}.EnrollementAmt"))
        return F.when(F.col(name).isNotNull(), value.cast("double")).alias(f"{name}_total")

    # grouping takes NULL keys as equal, which an outer join would not do on its keys
    found = rows(streamed, "stream").unionByName(rows(batch, "batch")).groupBy(*KEYS).agg(of("stream"), of("batch"))
    problem = (F.when(F.col("stream").isNull(), "missing_in_stream").when(F.col("batch").isNull(), "missing_in_batch")
               .when(~F.col("stream").eqNullSafe(F.col("batch")), "changed"))
    return found.select(*KEYS, problem.alias("problem"), total("stream"), total("batch")).where("problem is not null")


def differences_by_day(differences: DataFrame) -> DataFrame:
    """How many account-days differ on each day, per problem."""
    return differences.groupBy("CutoffDt", "problem").agg(F.count(F.lit(1)).alias("account_days"))
