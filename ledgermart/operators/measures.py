"""The seven daily money measures of the payments mart.

A measure is (name, side, flag): it sums the priced value of the postings
whose flag holds, on the payer ('debit', AccountDb) or payee ('credit',
AccountCR) side. Money is rounded twice, as the mart has always been: the
exact value is summed and rounded half-up to 2 places per account, day,
currency and rate, and those subtotals are summed and rounded again per
account and day. NULL values are skipped; a group whose values are all NULL
gives NULL but still exists.

All measures come from one pass over the priced ledger: each posting is
split into its two legs and every measure is a conditional sum, so the ledger
is scanned once and no full outer join is needed to put measures together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.masks import FOOD_MASKS, VEHICLE_MASKS, matches_any
from ledgermart.functions.parsing import round_money
from ledgermart.operators.sizing import broadcast_if_bounded, deal_out

DEBIT = "debit"
CREDIT = "credit"
SIDE_COLUMN = {DEBIT: "AccountDb", CREDIT: "AccountCR"}

# Flag columns added to priced postings by `add_flags`.
IS_TAX = "is_tax"
IS_CLEARING = "is_clearing"
IS_NOT_VEHICLE = "is_not_vehicle"
IS_FOOD = "is_food"
TO_INDIVIDUAL = "to_individual"
FLAGS = (IS_TAX, IS_CLEARING, IS_NOT_VEHICLE, IS_FOOD, TO_INDIVIDUAL)


@dataclass(frozen=True)
class MartParams:
    """Business constants of the marts. Special accounts are internal account
    ids, not account-number prefixes."""

    tax_account: int = 40702
    clearing_account: int = 40802
    individual_type: str = "Ф"  # Cyrillic capital Ef: a private individual
    vehicle_masks: tuple[str, ...] = VEHICLE_MASKS
    food_masks: tuple[str, ...] = FOOD_MASKS
    max_broadcast_accounts: int = 2_000_000
    # "decimal": exact money (default); "float": 32-bit float amounts and
    # rates, sums in double precision.
    money: str = "decimal"


@dataclass(frozen=True)
class Measure:
    name: str
    side: str
    flag: str | None  # None: every priced posting qualifies


PAYMENT = Measure("PaymentAmt", DEBIT, None)
ENROLLEMENT = Measure("EnrollementAmt", CREDIT, None)
TAX = Measure("TaxAmt", DEBIT, IS_TAX)
CLEAR = Measure("ClearAmt", CREDIT, IS_CLEARING)
CARS = Measure("CarsAmt", DEBIT, IS_NOT_VEHICLE)
FOOD = Measure("FoodAmt", CREDIT, IS_FOOD)
FL = Measure("FLAmt", DEBIT, TO_INDIVIDUAL)

# Mart column order.
MEASURES = (PAYMENT, ENROLLEMENT, TAX, CLEAR, CARS, FOOD, FL)
DEBIT_MEASURES = (PAYMENT, TAX, CARS, FL)
CREDIT_MEASURES = (ENROLLEMENT, CLEAR, FOOD)
BY_NAME = {m.name: m for m in MEASURES}


def individual_accounts(accounts: DataFrame, clients: DataFrame,
                        individual_type: str = "Ф") -> DataFrame:
    """Distinct AccountId values owned by a client that some registry row marks
    with the individual type code, compared exactly."""
    individuals = clients.where(F.col("Type") == F.lit(individual_type)).select("ClientId")
    return (accounts.select("AccountId", "ClientId")
            .where(F.col("AccountId").isNotNull() & F.col("ClientId").isNotNull())
            .join(individuals, "ClientId", "left_semi")
            .select("AccountId").distinct())


def individual_lookup(accounts: DataFrame, clients: DataFrame,
                      params: MartParams = MartParams()) -> DataFrame:
    """Individuals' account ids tagged for the payee join, broadcast when the
    set is within bound."""
    ind = individual_accounts(accounts, clients, params.individual_type).select(
        F.col("AccountId").alias("_individual_account"), F.lit(True).alias("_individual"))
    return broadcast_if_bounded(ind, params.max_broadcast_accounts)


def add_flags(priced: DataFrame, accounts: DataFrame | None = None,
              clients: DataFrame | None = None, params: MartParams = MartParams(),
              flags: Sequence[str] = FLAGS, individuals: DataFrame | None = None,
              matches: Callable[[Column, Sequence[str]], Column] = matches_any) -> DataFrame:
    """Add the requested non-NULL boolean flags to priced postings. `matches` tells whether a
    comment matches any of some masks.

    The individual-payee flag needs a join on AccountCR; the set of
    individuals' account ids is broadcast only when its row count is within
    bound, otherwise Spark shuffles (adaptive execution splits the skewed tax
    account)."""
    out = priced
    comment = F.col("Comment")
    exprs: dict[str, Column] = {
        IS_TAX: F.col("AccountCR") == F.lit(params.tax_account),
        IS_CLEARING: F.col("AccountDb") == F.lit(params.clearing_account),
        IS_NOT_VEHICLE: ~matches(comment, params.vehicle_masks),
        IS_FOOD: matches(comment, params.food_masks),
    }
    for flag in flags:
        if flag in exprs:
            out = out.withColumn(flag, F.coalesce(exprs[flag], F.lit(False)))
    if TO_INDIVIDUAL in flags:
        if individuals is None:
            if accounts is None or clients is None:
                raise ValueError("the individual-payee flag needs accounts and clients")
            individuals = individual_lookup(accounts, clients, params)
        ind = individuals
        out = (out.join(ind, out["AccountCR"] == ind["_individual_account"], "left")
               .withColumn(TO_INDIVIDUAL, F.coalesce(F.col("_individual"), F.lit(False)))
               .drop("_individual_account", "_individual"))
    return out


def flags_for(measures: Sequence[Measure]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(m.flag for m in measures if m.flag))


def legs(priced: DataFrame, extra: Sequence[str] = (), keep_null_accounts: bool = False) -> DataFrame:
    """Split each priced posting into a debit leg (AccountId = AccountDb) and a
    credit leg (AccountId = AccountCR); CutoffDt = DateOp.

    Columns: side, AccountId, CutoffDt, Currency, Rate, value, *extra."""
    pair = F.array(
        F.struct(F.lit(DEBIT).alias("side"), F.col("AccountDb").alias("AccountId")),
        F.struct(F.lit(CREDIT).alias("side"), F.col("AccountCR").alias("AccountId")))
    out = priced.select(F.explode(pair).alias("_leg"), F.col("DateOp").alias("CutoffDt"),
                        "Currency", "Rate", "value", *extra)
    out = out.select("_leg.side", "_leg.AccountId", "CutoffDt", "Currency", "Rate",
                     "value", *extra)
    if not keep_null_accounts:
        out = out.where(F.col("AccountId").isNotNull())
    return out


def contribution(m: Measure, side_known: bool) -> Column:
    cond = None if side_known else (F.col("side") == F.lit(m.side))
    if m.flag:
        cond = F.col(m.flag) if cond is None else cond & F.col(m.flag)
    return F.col("value") if cond is None else F.when(cond, F.col("value"))


def two_stage_sum(rows: DataFrame, measures: Sequence[Measure], keys: Sequence[str],
                  side_known: bool = False) -> DataFrame:
    """Round per (keys, Currency, Rate), then per keys; one column per measure.

    `rows` are legs (with `side`) or single-side rows when side_known.
    Every group of `rows` yields a row, even if all its measures are NULL. Rows are dealt
    out by `keys` once, which serves both steps."""
    stage1 = deal_out(rows, *keys).groupBy(*keys, "Currency", "Rate").agg(
        *[round_money(F.sum(contribution(m, side_known))).alias(m.name) for m in measures])
    return stage1.groupBy(*keys).agg(
        *[round_money(F.sum(m.name)).alias(m.name) for m in measures])


def side_rows(priced: DataFrame, side: str) -> DataFrame:
    """Single-side rows: AccountId from the side's column, non-NULL."""
    account = F.col(SIDE_COLUMN[side])
    return (priced.where(account.isNotNull())
            .withColumn("AccountId", account)
            .withColumn("CutoffDt", F.col("DateOp")))


def measure(priced_flags: DataFrame, m: Measure) -> DataFrame:
    """One measure: a row per (AccountId, CutoffDt) with a qualifying posting."""
    rows = side_rows(priced_flags, m.side)
    if m.flag:
        rows = rows.where(F.col(m.flag))
    return two_stage_sum(rows, [m], ["AccountId", "CutoffDt"], side_known=True)


def side_measures(priced_flags: DataFrame, side: str) -> DataFrame:
    """All measures of one side, a row per (AccountId, CutoffDt) with any leg."""
    ms = DEBIT_MEASURES if side == DEBIT else CREDIT_MEASURES
    return two_stage_sum(side_rows(priced_flags, side), ms, ["AccountId", "CutoffDt"],
                         side_known=True)


def account_day_measures(priced_flags: DataFrame,
                         measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """All measures per (AccountId, CutoffDt) that has at least one leg of a
    priced posting, known account or not. One pass, two aggregations."""
    flag_cols = list(flags_for(measures))
    return two_stage_sum(legs(priced_flags, flag_cols), measures, ["AccountId", "CutoffDt"])


def sum_by_currency(priced: DataFrame) -> DataFrame:
    """First rounding stage per (side, AccountId, CutoffDt, Currency, Rate);
    NULL accounts form their own group."""
    return (legs(priced, keep_null_accounts=True)
            .groupBy("side", "AccountId", "CutoffDt", "Currency", "Rate")
            .agg(round_money(F.sum("value")).alias("subtotal")))


def sum_across_currencies(subtotals: DataFrame) -> DataFrame:
    """Second rounding stage per (side, AccountId, CutoffDt)."""
    return (subtotals.groupBy("side", "AccountId", "CutoffDt")
            .agg(round_money(F.sum("subtotal")).alias("total")))
