"""Accounting views of the ledger: trial balance, currency positions and invoices paid."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.parsing import parse_amount, parse_rate
from ledgermart.operators.rates import MAX_CURRENT_RATE_ROWS, join_asof_rate
from ledgermart.operators.sizing import broadcast_if_bounded
from ledgermart.plans.dimension_merge import split_conflicts
from ledgermart.session import scratch_path

BLANKS = r"[\s\x0B\x85\p{Z}]"

# 'счету № N от DD.MM.YYYY' in any case, 'ё' and look-alike Latin letters included. A letter
# before it makes another word, also one written with a combining mark.
INVOICE = (r"(?iu)(?<!\p{L}\p{M}{0,4})[сc]ч(?:[еe]\x{308}?|[ёë])[тt][уy]B*№B*([0-9]+)B*[оo][тt]B*"
           r"([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4})").replace("B*", f"{BLANKS}*")


def monthly_trial_balance(operations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opening balance, debits, credits and closing balance per month, currency and balance
    account, the first five characters of an account's number (NULL for accounts that are
    unknown, registered with conflicting rows or without a number).

    Postings are summed per account and month before they meet the registry, so a busy
    account sends a few rows. Each posting stands on both sides; the result is stored, and a
    ValueError names a month and currency in which the sides differ."""
    spark = operations.sparkSession
    amount = F.col("amount")
    zero = F.lit(0).cast("decimal(18,2)")
    sides = F.explode(F.array(
        F.struct(F.col("AccountDb").alias("AccountId"), amount.alias("debit"), zero.alias("credit")),
        F.struct(F.col("AccountCR").alias("AccountId"), zero.alias("debit"), amount.alias("credit"))))
    turnover = (operations.where("DateOp is not null")
                .select("AccountDb", "AccountCR", "Currency", F.trunc("DateOp", "month").alias("month"),
                        parse_amount("Amount").alias("amount"))
                .where("amount is not null").select("month", "Currency", sides.alias("side"))
                .groupBy("month", "Currency", "side.AccountId")
                .agg(F.sum("side.debit").alias("debit"), F.sum("side.credit").alias("credit")))
    number = F.substring(F.regexp_replace("AccountNum", BLANKS, ""), 1, 5)
    known = split_conflicts(accounts, "AccountId")[0].select(
        "AccountId", F.when(number != "", number).alias("balance_account"))
    months = (turnover.join(known, "AccountId", "left").groupBy("month", "Currency", "balance_account")
              .agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit")))
    earlier = (Window.partitionBy("Currency", "balance_account").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, -1))
    opening = F.coalesce(F.sum(F.col("credit") - F.col("debit")).over(earlier), zero)
    path = scratch_path(spark, "trial-balance")
    (months.withColumn("opening", opening)
     .select("month", "Currency", "balance_account", "opening", "debit", "credit",
             (F.col("opening") + F.col("credit") - F.col("debit")).alias("closing")).write.parquet(path))
    balance = spark.read.parquet(path)
    wrong = unequal_sides(balance).first()
    if wrong:
        raise ValueError(f"debits and credits differ in {wrong.month:%Y-%m}, currency {wrong.Currency}")
    return balance


def unequal_sides(balance: DataFrame) -> DataFrame:
    """Months and currencies of a trial balance whose debits and credits have unequal totals."""
    return (balance.groupBy("month", "Currency").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
            .where("debit <> credit"))


def currency_positions(operations: DataFrame, rates: DataFrame, closing: date = date(2020, 3, 31),
                       home: str = "RUB") -> DataFrame:
    """Each account's position in each foreign currency on the closing date, what it was booked
    at, what it is worth at the closing rate, and the gain: revalued minus booked.

    Credits add to a position and debits take from it, each booked at the rate of its own day:
    the newest readable one up to then, the highest if a day has several. Postings without such
    a rate are left out. Sums keep every digit."""
    daily = (rates.where("Currency is not null and RateDate is not null")
             .select("Currency", "RateDate", parse_rate("Rate").alias("Rate")).where("Rate is not null")
             .groupBy("Currency", "RateDate").agg(F.max("Rate").alias("Rate")))
    last = (daily.where(F.col("RateDate") <= F.lit(closing)).groupBy("Currency")
            .agg(F.max_by("Rate", "RateDate").alias("closing_rate")))
    due = operations.where((F.col("DateOp") <= F.lit(closing)) & (F.col("Currency") != home))
    booked = join_asof_rate(due, daily.withColumn("Rate", F.col("Rate").cast("string"))).where("Amount is not null")
    moves = F.explode(F.array(
        F.struct(F.col("AccountCR").alias("AccountId"), F.col("Amount").alias("amount"), F.col("value")),
        F.struct(F.col("AccountDb").alias("AccountId"), (-F.col("Amount")).alias("amount"), (-F.col("value")).alias("value"))))
    positions = (booked.select("Currency", moves.alias("move")).where("move.AccountId is not null")
                 .groupBy("move.AccountId", "Currency")
                 .agg(F.sum("move.amount").cast("decimal(19,2)").alias("position"),
                      F.sum("move.value").cast("decimal(37,8)").alias("booked")))
    revalued = (F.col("position") * F.col("closing_rate")).cast("decimal(37,8)")
    return (positions.join(broadcast_if_bounded(last, MAX_CURRENT_RATE_ROWS), "Currency")
            .select("AccountId", "Currency", "position", "booked", revalued.alias("revalued"),
                    (revalued - F.col("booked")).alias("gain")))


def named_invoice(comment: Column) -> Column:
    """The first invoice with a valid date that a comment names: struct of invoice and
    invoice_date, NULL if there is none."""
    def read(place: Column) -> Column:
        day, month, year = (F.regexp_extract(place, INVOICE, k) for k in (2, 3, 4))
        return F.struct(F.regexp_extract(place, INVOICE, 1).alias("invoice"),
                        F.concat_ws("-", year, month, day).try_cast("date").alias("invoice_date"))
    places = F.transform(F.regexp_extract_all(comment, F.lit(INVOICE), 0), read)
    return F.get(F.filter(places, lambda p: p["invoice_date"].isNotNull()), 0)


def payments_by_invoice(operations: DataFrame) -> DataFrame:
    """Payments per payer, payee, invoice and currency: how many, first and last day, and the
    sum paid. An invoice paid in parts has several payments, and so has one paid twice.

    Postings that a later file delivered again don't count: of alike rows, those loaded first
    stay. They are counted per file before they are compared, so copies combine map-side."""
    alike = ("AccountDb", "AccountCR", "DateOp", "Amount", "Currency", "Comment")
    first = (operations.where("AccountDb is not null and AccountCR is not null")
             .where(F.col("Comment").rlike(INVOICE)).groupBy(*alike, "LoadedAt").agg(F.count(F.lit(1)).alias("copies"))
             .groupBy(*alike).agg(F.min(F.struct("LoadedAt", "copies")).alias("first")))
    named = (first.withColumn("named", named_invoice(F.col("Comment"))).where("named is not null")
             .select("AccountDb", "AccountCR", "named.*", "Currency", "DateOp", F.col("first.copies").alias("copies"),
                     parse_amount("Amount").alias("amount")))
    return named.groupBy("AccountDb", "AccountCR", "invoice", "invoice_date", "Currency").agg(
        F.sum("copies").alias("payments"), F.min("DateOp").alias("first_paid"), F.max("DateOp").alias("last_paid"),
        F.sum(F.col("amount") * F.col("copies")).alias("paid"))
