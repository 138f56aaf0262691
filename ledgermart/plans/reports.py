"""Ledger reports built on the priced ledger and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.parsing import round_money
from ledgermart.operators import dimensions as dim
from ledgermart.operators.measures import CREDIT, DEBIT, Measure, two_stage_sum, legs
from ledgermart.operators.sizing import broadcast_if_bounded

MAX_BROADCAST_ACCOUNTS = 2_000_000


def account_pair_flows(priced: DataFrame) -> DataFrame:
    """Flow per (payer, payee) pair over the whole period: postings, amount
    rounded once, first and last day. Partial aggregation absorbs hot pairs."""
    return (priced.where(F.col("AccountDb").isNotNull() & F.col("AccountCR").isNotNull())
            .groupBy("AccountDb", "AccountCR")
            .agg(F.count(F.lit(1)).alias("postings"),
                 round_money(F.sum("value")).alias("amount"),
                 F.min("DateOp").alias("first_day"), F.max("DateOp").alias("last_day")))


def amount_quantiles(priced: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: postings with a value, and approximate p50 and p99 of value.

    percentile_approx keeps a mergeable sketch per day, so a day's values are
    never gathered in one place; rank error is at most 1/accuracy."""
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.99], accuracy)
    return (priced.where(F.col("value").isNotNull())
            .groupBy("DateOp")
            .agg(F.count(F.lit(1)).alias("postings"), q.alias("_q"))
            .select("DateOp", "postings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p99")))


def distinct_counterparties(operations: DataFrame) -> DataFrame:
    """Distinct non-NULL payees per payer, counted exactly in two aggregations
    (pairs first, then payers); both stages combine map-side, so a hot payer
    costs no more than its distinct payees."""
    pairs = (operations.where(F.col("AccountDb").isNotNull())
             .groupBy("AccountDb", "AccountCR").agg(F.lit(1).alias("_one")))
    return (pairs.groupBy("AccountDb")
            .agg(F.count("AccountCR").cast("double").alias("counterparties")))


def sample_by_day(operations: DataFrame, fraction: float = 0.01, seed: int = 20200101) -> DataFrame:
    """A sample of the nearest whole number of rows to `fraction` of each DateOp's.

    Every row gets a number from a seeded hash of its columns and of which copy it
    is among equal rows; each day's smallest numbers are taken. So the sample does
    not depend on how the table is stored. A count per day and 65,536 ranges of the
    number finds the range in which a day's quota ends, and only that range's rows
    are ranked."""
    columns = operations.columns
    copies = operations.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    # equal rows are numbered in two steps, so that no array gets long
    copies = (copies.withColumn("_thousand", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / 1000))))
              .withColumn("_copy", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.least(F.lit(999), F.col("_n") - 1 - 1000 * F.col("_thousand"))))))
    numbered = copies.withColumn("_number", F.xxhash64(F.lit(seed), "_thousand", "_copy", *columns)).withColumn(
        "_range", F.shiftright("_number", 48))
    sizes = numbered.groupBy(F.col("DateOp").alias("_day"), "_range").agg(F.count(F.lit(1)).alias("_size"))
    day = Window.partitionBy("_day")
    sizes = (sizes.withColumn("_quota", F.round(F.sum("_size").over(day) * fraction).cast("long"))
             .withColumn("_before", F.sum("_size").over(
                 day.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"))
             .where(F.col("_before") < F.col("_quota")).withColumnRenamed("_range", "_in"))
    near = numbered.join(sizes, F.col("DateOp").eqNullSafe(F.col("_day")) & (F.col("_range") == F.col("_in")))
    whole = near.where(F.col("_before") + F.col("_size") <= F.col("_quota"))
    last = near.where(F.col("_before") + F.col("_size") > F.col("_quota"))
    rank = F.row_number().over(Window.partitionBy("_day").orderBy("_number", *columns))
    last = last.withColumn("_rank", rank).where(F.col("_before") + F.col("_rank") <= F.col("_quota"))
    return whole.select(*columns).union(last.select(*columns))


def monthly_account_turnover(payments: DataFrame) -> DataFrame:
    """Monthly outflow, inflow and active days per (account, owner)."""
    month = F.trunc("CutoffDt", "month").alias("month")
    return (payments.groupBy("AccountId", "ClientId", month)
            .agg(F.sum(dim.money("PaymentAmt")).alias("PaymentAmt"),
                 F.sum(dim.money("EnrollementAmt")).alias("EnrollementAmt"),
                 F.count(F.lit(1)).alias("active_days")))


def top_clients_by_day(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k clients with the largest turnover per day (ties by ClientId).

    A rank filter over a window lets Spark cut each day to its top k inside
    every task before the shuffle, so a busy day never moves whole."""
    w = Window.partitionBy("CutoffDt").orderBy(F.col("TotalAmt").desc(), F.col("ClientId").asc())
    return (totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("CutoffDt", "rank", "ClientId", "TotalAmt"))


def reconcile_account_and_client(account_mart: DataFrame, info_mart: DataFrame) -> DataFrame:
    """Client-day totals of the account mart against the client mart.

    The account mart is dealt out by client and day once, which serves the removal of
    variants, the sums and the comparison."""
    acc = (account_mart.select("ClientId", "AccountId", "CutoffDt", "TotalAmt")
           .repartition("ClientId", "CutoffDt")
           .withColumn("TotalAmt", dim.money("TotalAmt")).distinct()
           .groupBy("ClientId", "CutoffDt").agg(F.sum("TotalAmt").alias("account_total")))
    cli = (info_mart.groupBy("ClientId", "CutoffDt")
           .agg(F.max(dim.money("TotalAmt")).alias("client_total")))
    both = acc.join(cli, ["ClientId", "CutoffDt"], "full")
    return both.withColumn("difference", F.col("client_total") - F.col("account_total"))


def reconcile_ledger_to_marts(priced: DataFrame, accounts: DataFrame,
                              payments: DataFrame) -> DataFrame:
    """Per day: priced postings and value, the mart's PaymentAmt total, and the
    value of postings whose payer is NULL or unknown (not booked in the mart)."""
    known = accounts.where(F.col("AccountId").isNotNull()).select(
        F.col("AccountId").alias("_known")).distinct().withColumn("_is_known", F.lit(True))
    known = broadcast_if_bounded(known, MAX_BROADCAST_ACCOUNTS)
    # one row per (day, payer) before the join with the known accounts
    per_payer = priced.groupBy("DateOp", "AccountDb").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_value"))
    tagged = per_payer.join(known, per_payer["AccountDb"] == known["_known"], "left")
    ledger = tagged.groupBy(F.col("DateOp").alias("CutoffDt")).agg(
        F.sum("_n").alias("priced_postings"),
        F.sum("_value").alias("priced_value"),
        F.coalesce(F.sum(F.when(F.col("_is_known").isNull(), F.col("_value"))),
                   F.lit(0)).alias("unbooked_value"))
    mart = (payments.select("AccountId", "CutoffDt", dim.money("PaymentAmt").alias("PaymentAmt"))
            .distinct().groupBy("CutoffDt").agg(F.sum("PaymentAmt").alias("mart_payment")))
    return (ledger.join(mart, "CutoffDt", "left")
            .select("CutoffDt", "priced_postings", "priced_value",
                    F.coalesce("mart_payment", F.lit(0)).alias("mart_payment"),
                    "unbooked_value"))


def accounts_with_prefix(accounts: DataFrame, prefix: str) -> DataFrame:
    """Distinct ids of accounts having a number that, blanks removed, starts
    with `prefix`."""
    number = F.regexp_replace(F.col("AccountNum"), r"\s", "")
    return (accounts.where(F.col("AccountId").isNotNull() & number.startswith(prefix))
            .select("AccountId").distinct())


def tax_clear_by_prefix(priced: DataFrame, accounts: DataFrame, tax_prefix: str = "40702",
                        clearing_prefix: str = "40802") -> DataFrame:
    """Tax and clearing measures keyed on the counterparty's account-number
    prefix rather than its internal id, rounded as the mart measures are."""
    def tagged(df: DataFrame, column: str, prefix: str, flag: str) -> DataFrame:
        ids = accounts_with_prefix(accounts, prefix).select(
            F.col("AccountId").alias(f"_{flag}_id"), F.lit(True).alias(f"_{flag}"))
        ids = broadcast_if_bounded(ids, MAX_BROADCAST_ACCOUNTS)
        out = df.join(ids, df[column] == ids[f"_{flag}_id"], "left")
        return out.withColumn(flag, F.coalesce(F.col(f"_{flag}"), F.lit(False))).drop(
            f"_{flag}_id", f"_{flag}")

    flagged = tagged(tagged(priced, "AccountCR", tax_prefix, "tax_prefix"),
                     "AccountDb", clearing_prefix, "clear_prefix")
    measures = [Measure("TaxAmt", DEBIT, "tax_prefix"), Measure("ClearAmt", CREDIT, "clear_prefix")]
    rows = legs(flagged, ["tax_prefix", "clear_prefix"]).where(
        ((F.col("side") == DEBIT) & F.col("tax_prefix"))
        | ((F.col("side") == CREDIT) & F.col("clear_prefix")))
    return two_stage_sum(rows, measures, ["AccountId", "CutoffDt"])


def dropped_postings(operations: DataFrame, rates: DataFrame) -> DataFrame:
    """Postings the newest-rate rule leaves out, by first reason, currency and day."""
    from ledgermart.operators.rates import latest_rate
    newest = latest_rate(rates).select(F.col("Currency").alias("_cur"),
                                       F.col("RateDate").alias("_newest")).distinct()
    newest = broadcast_if_bounded(newest, 100_000)
    ops = operations.select("DateOp", "Currency")
    tagged = ops.join(newest, ops["Currency"] == newest["_cur"], "left")
    reason = (F.when(F.col("DateOp").isNull(), F.lit("null_date"))
              .when(F.col("Currency").isNull(), F.lit("null_currency"))
              .when(F.col("_newest").isNull(), F.lit("unrated_currency"))
              .when(F.col("DateOp") < F.col("_newest"), F.lit("before_latest_rate")))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("reason", "Currency", "DateOp").agg(F.count(F.lit(1)).alias("postings")))
