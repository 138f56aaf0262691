"""Input-quality checks. Findings are reported as tables and never stop a build.

Each check is an aggregation that runs on the executors; a report combines
checks per table so that every input is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermart.functions.parsing import parse_amount, parse_rate
from ledgermart.operators.sizing import broadcast_if_bounded

LEDGER_COLUMNS = ("AccountDb", "AccountCR", "DateOp", "Amount", "Currency", "Comment")
CLIENT_COLUMNS = ("ClientId", "ClientName", "Type", "Form", "RegisterDate")
ACCOUNT_COLUMNS = ("AccountId", "AccountNum", "ClientId", "DateOpen")
MAX_BROADCAST_KEYS = 2_000_000

REPORT_ORDER = ("duplicate_clients", "duplicate_accounts", "incomplete_operations",
                "zero_amounts", "incomplete_clients")


def any_null(columns: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, [c.isNull() for c in columns])


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """One row, `violations`: distinct key values (NULL is one) on 2+ rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(F.count_if(F.col("_rows") > 1).cast("long").alias("violations"))


def incomplete_row_count(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """One row, `violations`: rows with a NULL in any of the columns."""
    return df.agg(F.count_if(any_null(columns)).cast("long").alias("violations"))


def ledger_null_columns(operations: DataFrame) -> list[Column]:
    """Ledger columns checked for NULL, with Amount parsed first."""
    return [F.col("AccountDb"), F.col("AccountCR"), F.col("DateOp"), parse_amount("Amount"),
            F.col("Currency"), F.col("Comment")]


def incomplete_operations(operations: DataFrame) -> DataFrame:
    return incomplete_row_count(operations, ledger_null_columns(operations))


def zero_amounts(operations: DataFrame) -> DataFrame:
    return operations.agg(F.count_if(parse_amount("Amount") == 0).cast("long").alias("violations"))


def incomplete_clients(clients: DataFrame) -> DataFrame:
    return incomplete_row_count(clients, [F.col(c) for c in CLIENT_COLUMNS])


def incomplete_accounts(accounts: DataFrame) -> DataFrame:
    return incomplete_row_count(accounts, [F.col(c) for c in ACCOUNT_COLUMNS])


def _stack(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One-row frame with a column per check -> (check_name, violations) rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) AS (check_name, violations)")


def quality_report(clients: DataFrame, accounts: DataFrame, operations: DataFrame) -> DataFrame:
    """The five input checks, one row each: each table is aggregated once."""
    client_keys = clients.groupBy("ClientId").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(any_null([F.col(c) for c in CLIENT_COLUMNS])).alias("_incomplete"))
    client_side = client_keys.agg(
        F.count_if(F.col("_rows") > 1).cast("long").alias("duplicate_clients"),
        F.coalesce(F.sum("_incomplete"), F.lit(0)).cast("long").alias("incomplete_clients"))
    account_side = duplicate_key_count(accounts, "AccountId").withColumnRenamed(
        "violations", "duplicate_accounts")
    ledger_side = operations.agg(
        F.count_if(any_null(ledger_null_columns(operations))).cast("long")
        .alias("incomplete_operations"),
        F.count_if(parse_amount("Amount") == 0).cast("long").alias("zero_amounts"))
    # three one-row aggregates side by side, as scalar subqueries
    one_row = ledger_side.select(
        *[client_side.select(c).scalar().alias(c) for c in client_side.columns],
        *[account_side.select(c).scalar().alias(c) for c in account_side.columns],
        "incomplete_operations", "zero_amounts")
    return _stack(one_row, REPORT_ORDER)


def unknown_accounts(operations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per side, postings whose account is NULL or absent from accounts.

    Four rows: (debit|credit) x (null_account|unknown_account). Legs are
    counted per (side, account) map-side first, so the join with the known
    accounts sees one row per distinct account, not one per posting."""
    known = accounts.where(F.col("AccountId").isNotNull()).select(
        F.col("AccountId").alias("_known")).distinct()
    known = broadcast_if_bounded(known.withColumn("_is_known", F.lit(True)), MAX_BROADCAST_KEYS)
    pair = F.array(F.struct(F.lit("debit").alias("side"), F.col("AccountDb").alias("account")),
                   F.struct(F.lit("credit").alias("side"), F.col("AccountCR").alias("account")))
    per_account = (operations.select(F.explode(pair).alias("_leg"))
                   .groupBy("_leg.side", "_leg.account").agg(F.count(F.lit(1)).alias("_n")))
    flagged = per_account.join(known, per_account["account"] == known["_known"], "left")
    counts = flagged.groupBy("side").agg(
        F.sum(F.when(F.col("account").isNull(), F.col("_n")).otherwise(0)).cast("long")
        .alias("null_account"),
        F.sum(F.when(F.col("account").isNotNull() & F.col("_is_known").isNull(), F.col("_n"))
              .otherwise(0)).cast("long").alias("unknown_account"))
    long = counts.selectExpr(
        "side", "stack(2, 'null_account', null_account, 'unknown_account', unknown_account) "
        "AS (problem, postings)")
    skeleton = _skeleton(operations.sparkSession, [("debit", "null_account"),
                                                   ("debit", "unknown_account"),
                                                   ("credit", "null_account"),
                                                   ("credit", "unknown_account")],
                         ["side", "problem"])
    return (skeleton.join(long, ["side", "problem"], "left")
            .select("side", "problem", F.coalesce("postings", F.lit(0)).cast("long")
                    .alias("postings")))


def unknown_account_usage(operations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per side and account id absent from `accounts`: postings that use it
    and their first and last posting day. Legs are counted per account and
    day map-side before the anti-join, so a hot unknown account (the
    clearing account) costs one row per task and day."""
    known = accounts.where(F.col("AccountId").isNotNull()).select("AccountId").distinct()
    known = broadcast_if_bounded(known, MAX_BROADCAST_KEYS)
    pair = F.array(F.struct(F.lit("debit").alias("side"), F.col("AccountDb").alias("AccountId")),
                   F.struct(F.lit("credit").alias("side"), F.col("AccountCR").alias("AccountId")))
    legs = (operations.select(F.explode(pair).alias("_leg"), "DateOp")
            .select("_leg.side", "_leg.AccountId", "DateOp")
            .where(F.col("AccountId").isNotNull()))
    daily = legs.groupBy("side", "AccountId", "DateOp").agg(F.count(F.lit(1)).alias("_n"))
    unknown = daily.join(known, "AccountId", "left_anti")
    return unknown.groupBy("side", "AccountId").agg(
        F.sum("_n").cast("long").alias("postings"), F.min("DateOp").alias("first_day"),
        F.max("DateOp").alias("last_day"))


def _skeleton(spark: SparkSession, rows, names) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType(), False) for n in names])
    return spark.createDataFrame(rows, schema)


def orphan_accounts(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Two rows: accounts rows with a NULL owner, and with an owner absent from
    the client registry."""
    known = clients.where(F.col("ClientId").isNotNull()).select(
        F.col("ClientId").alias("_known")).distinct().withColumn("_is_known", F.lit(True))
    known = broadcast_if_bounded(known, MAX_BROADCAST_KEYS)
    flagged = accounts.select("ClientId").join(known, F.col("ClientId") == known["_known"], "left")
    one = flagged.agg(
        F.count_if(F.col("ClientId").isNull()).cast("long").alias("null_owner"),
        F.count_if(F.col("ClientId").isNotNull() & F.col("_is_known").isNull()).cast("long")
        .alias("unknown_owner"))
    return one.selectExpr("stack(2, 'null_owner', null_owner, 'unknown_owner', unknown_owner) "
                          "AS (problem, rows)")


def rate_table_checks(rates: DataFrame) -> DataFrame:
    """Five checks on the rate history (a small reference table)."""
    per_key = rates.groupBy("Currency", "RateDate").agg(F.count(F.lit(1)).alias("_rows"))
    newest = per_key.where(F.col("RateDate").isNotNull()).withColumn(
        "_newest", F.max("RateDate").over(Window.partitionBy("Currency")))
    keyed = per_key.agg(
        F.count_if(F.col("Currency").isNotNull() & F.col("RateDate").isNotNull()
                   & (F.col("_rows") > 1)).cast("long").alias("duplicate_keys"))
    tied = newest.where(F.col("Currency").isNotNull() & (F.col("RateDate") == F.col("_newest"))).agg(
        F.count_if(F.col("_rows") > 1).cast("long").alias("tied_latest"))
    rows = rates.agg(
        F.count_if(F.col("Currency").isNull()).cast("long").alias("null_currency"),
        F.count_if(F.col("RateDate").isNull()).cast("long").alias("null_rate_date"),
        F.count_if(parse_rate("Rate").isNull()).cast("long").alias("bad_rate"))
    names = ("null_currency", "null_rate_date", "bad_rate", "duplicate_keys", "tied_latest")
    one_row = rows.select("null_currency", "null_rate_date", "bad_rate",
                          keyed.select("duplicate_keys").scalar().alias("duplicate_keys"),
                          tied.select("tied_latest").scalar().alias("tied_latest"))
    return _stack(one_row, names)


def repeated_postings(operations: DataFrame) -> DataFrame:
    """Groups of postings alike in all six ledger columns (NULL equals NULL;
    LoadedAt ignored) and the surplus rows they hold. Partial aggregation
    keeps a hot group of copies from landing whole in one task."""
    groups = operations.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    return groups.agg(
        F.count_if(F.col("_rows") > 1).cast("long").alias("repeated_groups"),
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows") - 1)), F.lit(0))
        .cast("long").alias("surplus_rows"))


QUARANTINE_REASONS = ("null_debit_account", "null_credit_account", "null_date",
                      "bad_amount", "null_currency")


def quarantine_reason(operations: DataFrame) -> Column:
    """First reason a posting cannot be booked, NULL for a good posting."""
    return (F.when(F.col("AccountDb").isNull(), F.lit("null_debit_account"))
            .when(F.col("AccountCR").isNull(), F.lit("null_credit_account"))
            .when(F.col("DateOp").isNull(), F.lit("null_date"))
            .when(parse_amount("Amount").isNull(), F.lit("bad_amount"))
            .when(F.col("Currency").isNull(), F.lit("null_currency")))


def split_bad_postings(operations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with `reason`), columns otherwise unchanged."""
    tagged = operations.withColumn("reason", quarantine_reason(operations))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad
