"""Currency rates: the newest rate per currency and the priced ledger.

The mart rule prices a posting with its currency's newest rate, and only when
that rate's date is on or before the posting date; older postings and
unrated currencies drop out. An as-of variant prices every posting with the
rate in effect on its own date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.parsing import parse_amount, parse_rate
from ledgermart.operators.sizing import broadcast_if_bounded

# The rate history is a small reference table; its current rows are at most
# a handful per currency, so they are broadcast behind this bound.
MAX_CURRENT_RATE_ROWS = 100_000
# An as-of join broadcasts the whole history behind this bound.
MAX_RATE_HISTORY_ROWS = 1_000_000

LEDGER_COLUMNS = ("AccountDb", "AccountCR", "DateOp", "Amount", "Currency", "Comment")


def latest_rate_date(rates: DataFrame) -> DataFrame:
    """Newest non-NULL RateDate of each Currency text (NULL currency is a group)."""
    return rates.groupBy("Currency").agg(F.max("RateDate").alias("RateDate"))


def latest_rate(rates: DataFrame, money: str = "decimal") -> DataFrame:
    """Rows on their currency's newest rate date, with Rate parsed (decimal).

    Ties and exact copies are all kept, so a currency with two current rows
    prices each posting twice, as the marts require."""
    newest = F.max("RateDate").over(Window.partitionBy("Currency"))
    return (rates.where(F.col("Currency").isNotNull())
            .select("Currency", "RateDate", "Rate", newest.alias("_newest"))
            .where(F.col("RateDate") == F.col("_newest"))
            .select("Currency", "RateDate", parse_rate("Rate", money).alias("Rate")))


def parse_operations(operations: DataFrame, keep: tuple[str, ...] = (),
                     money: str = "decimal") -> DataFrame:
    """The ledger columns with Amount parsed to an exact 2-place decimal
    (or a 32-bit float with money="float")."""
    cols = [F.col(c) for c in LEDGER_COLUMNS if c != "Amount"]
    ops = operations.select(*[F.col(c) for c in LEDGER_COLUMNS], *[F.col(c) for c in keep])
    return ops.select(*cols, parse_amount("Amount", money).alias("Amount"),
                      *[F.col(c) for c in keep])


def _priced(ops: DataFrame, rate_rows: DataFrame, condition) -> DataFrame:
    r = rate_rows.select(F.col("Currency").alias("_rate_currency"),
                         F.col("RateDate"), F.col("Rate"))
    joined = ops.join(r, condition(ops, r), "inner").drop("_rate_currency")
    return joined.withColumn("value", F.col("Amount") * F.col("Rate"))


def current_rates(rates: DataFrame, money: str = "decimal") -> DataFrame:
    """The current rate rows, broadcast when within their row bound."""
    return broadcast_if_bounded(latest_rate(rates, money), MAX_CURRENT_RATE_ROWS)


def join_effective_rate(operations: DataFrame, rates: DataFrame,
                        keep: tuple[str, ...] = (), current: DataFrame | None = None,
                        money: str = "decimal") -> DataFrame:
    """Priced postings: each posting with every current rate row of its
    currency dated on or before the posting. `value` = Amount x Rate, exact.

    The current rates are broadcast after a row-count check, so the ledger is
    never shuffled for this join. `current` may carry rows already prepared
    by `current_rates`, as a stream does once for all its batches."""
    ops = parse_operations(operations, keep, money)
    if current is None:
        current = current_rates(rates, money)

    def condition(o: DataFrame, r: DataFrame) -> Column:
        return (o["Currency"] == r["_rate_currency"]) & (r["RateDate"] <= o["DateOp"])

    return _priced(ops, current, condition)


def asof_rates(rates: DataFrame, money: str = "decimal") -> DataFrame:
    """Rate rows with the interval each applies to: from RateDate up to, not
    including, the currency's next distinct RateDate (open for the newest).

    Rows with NULL currency or date never apply. The history is a small
    reference table, so the window here never touches the ledger."""
    valid = rates.where(F.col("Currency").isNotNull() & F.col("RateDate").isNotNull())
    dates = valid.select("Currency", "RateDate").distinct()
    following = F.lead("RateDate").over(Window.partitionBy("Currency").orderBy("RateDate"))
    bounds = dates.select("Currency", "RateDate", following.alias("ValidUntil"))
    return (valid.select("Currency", "RateDate", parse_rate("Rate", money).alias("Rate"))
            .join(bounds, ["Currency", "RateDate"], "inner"))


def join_asof_rate(operations: DataFrame, rates: DataFrame,
                   keep: tuple[str, ...] = (), money: str = "decimal") -> DataFrame:
    """Each posting with the rate rows of its currency on the greatest RateDate
    on or before DateOp, ties and exact copies all kept; `value` as above.

    The history is expanded to one row per currency and day up to its last date, on
    which later postings are looked up too, or up to the ledger's last day if rates go
    beyond it. So each posting finds its rates by
    equality in the broadcast history, and the ledger is neither expanded nor
    shuffled."""
    ops = parse_operations(operations, keep, money)
    ends = [df.agg(F.max(day)).first()[0] for df, day in ((rates, "RateDate"), (operations, "DateOp"))]
    last_day = F.lit(min((d for d in ends if d), default=None)).cast("date")
    until = F.least(F.date_sub("ValidUntil", 1), last_day)
    history = asof_rates(rates, money).where(F.col("RateDate") <= last_day).select(
        F.col("Currency").alias("_rate_currency"), "RateDate", "Rate",
        F.explode(F.sequence("RateDate", until)).alias("_rate_day"))
    r = broadcast_if_bounded(history, MAX_RATE_HISTORY_ROWS)
    day = F.when(ops["DateOp"].isNotNull(), F.least(ops["DateOp"], last_day))
    matched = ops.join(r, (ops["Currency"] == r["_rate_currency"]) & (day == r["_rate_day"]), "inner")
    return matched.drop("_rate_currency", "_rate_day").withColumn("value", F.col("Amount") * F.col("Rate"))
