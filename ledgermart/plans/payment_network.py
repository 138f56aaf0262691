"""Where money goes: accounts it can have reached, clients that matter in the network of
payments, and payments that recur."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.parsing import parse_amount
from ledgermart.operators.sizing import broadcast_if_bounded
from ledgermart.plans.dimension_merge import split_conflicts
from ledgermart.session import ensure_checkpoint_dir, scratch_path

# Accounts whose first arrival changed in a round; beyond that the join shuffles.
MAX_FRONT = 500_000


def payment_days(operations: DataFrame) -> DataFrame:
    """Distinct (AccountDb, AccountCR, DateOp) with a payment of more than 0."""
    return (operations.where("AccountDb is not null and AccountCR is not null and DateOp is not null")
            .where(parse_amount("Amount") > 0).select("AccountDb", "AccountCR", "DateOp").distinct())


def trace_money(operations: DataFrame, source: int = 40802) -> DataFrame:
    """AccountId, first_reached and hops of every account at which a chain of payments from
    `source` ends, each paid on the day of the one before or later: the earliest such day,
    and the fewest payments that lead there by that day.

    Round k finds the earliest arrivals by chains of k payments. Only accounts that were
    reached earlier than before pay on, and only with payments of the days gained, so each
    payment is followed once for each time its payer's date improves. There are as many
    rounds as the longest of the shortest chains has payments."""
    spark = operations.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "payment-days")
    payment_days(operations).write.parquet(path)
    payments = spark.read.parquet(path)
    never = F.lit(None).cast("date")
    front = spark.range(1).select(F.lit(source).cast("long").alias("AccountId"), never.alias("since"),
                                  never.alias("until"))
    reached = spark.createDataFrame([], "AccountId long, first_reached date, hops int")
    hops = 0
    while True:
        hops += 1
        paying = broadcast_if_bounded(front.withColumnRenamed("AccountId", "AccountDb"), MAX_FRONT)
        offers = (payments.join(paying, "AccountDb")
                  .where(F.coalesce(F.col("DateOp") >= F.col("since"), F.lit(True))
                         & F.coalesce(F.col("DateOp") < F.col("until"), F.lit(True)) & (F.col("AccountCR") != source))
                  .groupBy(F.col("AccountCR").alias("AccountId")).agg(F.min("DateOp").alias("since")))
        front = (offers.join(reached, "AccountId", "left")
                 .where("first_reached is null or since < first_reached")
                 .select("AccountId", "since", F.col("first_reached").alias("until")).checkpoint(eager=True))
        if front.isEmpty():
            return reached
        news = front.select("AccountId", F.col("since").alias("first_reached"), F.lit(hops).alias("hops"))
        reached = reached.join(front, "AccountId", "left_anti").unionByName(news).checkpoint(eager=True)


def recurring_payments(operations: DataFrame, weekly_days: int = 5, monthly_days: int = 3,
                       share: float = 0.8) -> DataFrame:
    """Pairs of payer and payee whose payments recur weekly or monthly: AccountDb, AccountCR,
    period, payment_days, first_day, last_day.

    Weekly means at least weekly_days days with payments, of whose gaps a `share` has 6 to 8
    days; monthly, at least monthly_days, and 26 to 33 days, as payments move off weekends.
    Payments combine map-side to distinct days, so a busy pair costs its days only."""
    days = F.array_sort(F.collect_set("DateOp"))
    pairs = (operations.where("AccountDb is not null and AccountCR is not null and DateOp is not null")
             .where(parse_amount("Amount") > 0).groupBy("AccountDb", "AccountCR").agg(days.alias("days")))
    many = F.size("days")
    gaps = F.zip_with(F.slice("days", 2, many - 1), F.slice("days", 1, many - 1), F.date_diff)

    def mostly(least: int, most: int) -> Column:
        fitting = F.size(F.filter("gaps", lambda g: g.between(least, most)))
        return fitting >= F.lit(share) * F.size("gaps") - 1e-9

    period = (F.when((many >= weekly_days) & mostly(6, 8), "weekly")
              .when((many >= monthly_days) & mostly(26, 33), "monthly"))
    return (pairs.where(many >= min(weekly_days, monthly_days)).withColumn("gaps", gaps)
            .select("AccountDb", "AccountCR", period.alias("period"), many.cast("long").alias("payment_days"),
                    F.element_at("days", 1).alias("first_day"), F.element_at("days", -1).alias("last_day"))
            .where("period is not null"))


def client_payments(priced: DataFrame, accounts: DataFrame) -> DataFrame:
    """payer, payee and value paid between clients. Payments within one client are left
    out, as are accounts without an owner and those whose rows conflict."""
    owners, _ = split_conflicts(accounts, "AccountId")
    owners = owners.where("ClientId is not null").select("AccountId", "ClientId")
    pairs = (priced.where("value > 0").groupBy("AccountDb", "AccountCR").agg(F.sum("value").alias("value")))
    return (pairs.join(owners.toDF("AccountDb", "payer"), "AccountDb").join(owners.toDF("AccountCR", "payee"), "AccountCR")
            .where("payer <> payee").groupBy("payer", "payee").agg(F.sum("value").cast("double").alias("value")))


def payment_rank(payments: DataFrame, follow: float = 0.85, tolerance: float = 5e-4, steps: int = 4) -> DataFrame:
    """ClientId and rank of every client on either side of payments (payer, payee, value).

    A client's rank is passed on to those it pays, in proportion, times `follow`; the rest,
    and the rank of clients that pay nobody, is dealt out evenly. Ranks sum to 1. What is
    dealt out evenly is the same for all, so it is 1 for everybody until the ranks are scaled
    at the end. They are stored every few steps, until the last one adds to none more than a
    share of `tolerance`."""
    ensure_checkpoint_dir(payments.sparkSession)
    payments = payments.checkpoint(eager=True)
    paid = payments.groupBy("payer").agg(F.sum("value").alias("all"))
    shares = payments.join(paid, "payer").select(
        "payer", "payee", (follow * F.col("value") / F.col("all")).alias("share")).checkpoint(eager=True)
    clients = (payments.select(F.explode(F.array("payer", "payee")).alias("ClientId")).distinct()
               .checkpoint(eager=True))
    ranks = clients.withColumn("rank", F.lit(1.0)).withColumn("before", F.lit(0.0))
    while True:
        for _ in range(steps):
            passed = (shares.join(ranks.select(F.col("ClientId").alias("payer"), "rank"), "payer")
                      .groupBy(F.col("payee").alias("ClientId"))
                      .agg(F.sum(F.col("share") * F.col("rank")).alias("passed")))
            ranks = ranks.join(passed, "ClientId", "left").select(
                "ClientId", (1 + F.coalesce("passed", F.lit(0.0))).alias("rank"), F.col("rank").alias("before"))
        ranks = ranks.checkpoint(eager=True)
        if ranks.where(F.col("rank") - F.col("before") > tolerance * F.col("rank")).isEmpty():
            total = ranks.agg(F.sum("rank")).first()[0]
            return ranks.select("ClientId", (F.col("rank") / F.lit(total)).alias("rank"))
