"""Runnable jobs: each reads the ledger tables from a folder of Parquet files
(bank_clients, accounts, operations, currency_rates) and returns its result
as a DataFrame with published column names and types.

Jobs that must store marts write them under the session's checkpoint folder,
which a cluster shares between executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart import schemas
from ledgermart.functions.masks import FOOD_MASKS, VEHICLE_MASKS
from ledgermart.operators import dimensions as dim
from ledgermart.operators import measures as ms
from ledgermart.operators import quality as dq
from ledgermart.operators import rates as rt
from ledgermart.operators import text
from ledgermart.operators.graph import connected_components, short_cycles
from ledgermart.operators.ordering import number_rows
from ledgermart.plans import (
    account_activity, bookkeeping, client_review, mart_history, marts, payment_network, reports)
from ledgermart.plans.build import build_mart, build_marts
from ledgermart.session import scratch_path
from ledgermart.sources.marts import read_mart
from ledgermart.sources.tables import LedgerTables

PARAMS = ms.MartParams()


def _tables(spark: SparkSession, tables_dir: str) -> LedgerTables:
    return LedgerTables.from_parquet(spark, tables_dir)


def _double(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in names else F.col(c)
                       for c in df.columns])


# --- parsing and rates ---------------------------------------------------------

def parse_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct Amount text with its parsed value (2 places, half-up)."""
    from ledgermart.functions.parsing import parse_amount
    texts = _tables(spark, tables_dir).operations.select("Amount").distinct()
    return texts.select("Amount", parse_amount("Amount").cast("double").alias("value"))


def latest_rate_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest rate date per currency text (NULL currency is a group of its own)."""
    return rt.latest_rate_date(_tables(spark, tables_dir).rates)


def latest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rate rows: each currency's rows on its newest date, ties and copies kept."""
    return _double(rt.latest_rate(_tables(spark, tables_dir).rates), "Rate")


PRICED_COLUMNS = ("AccountDb", "AccountCR", "DateOp", "Amount", "Currency", "Comment", "Rate",
                  "value")


def join_effective_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced postings under the newest-rate rule, with the exact rouble value."""
    t = _tables(spark, tables_dir)
    priced = marts.priced_postings(t).select(*PRICED_COLUMNS)
    return _double(priced, "Amount", "Rate", "value")


def convert_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced postings and their exact rouble value per currency and posting day."""
    priced = marts.priced_postings(_tables(spark, tables_dir))
    out = priced.groupBy("Currency", "DateOp").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("value").alias("value_sum"))
    return _double(out, "value_sum")


def asof_rate_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting priced with the rate rows in effect on its own date."""
    priced = marts.priced_postings(_tables(spark, tables_dir), asof=True)
    cols = ("AccountDb", "AccountCR", "DateOp", "Currency", "Amount", "RateDate", "Rate", "value")
    return _double(priced.select(*cols), "Amount", "Rate", "value")


def dropped_postings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings the newest-rate rule leaves out, by first reason, currency and day."""
    t = _tables(spark, tables_dir)
    return reports.dropped_postings(t.operations, t.rates)


# --- measures ------------------------------------------------------------------

def _measure(spark: SparkSession, tables_dir: str, m: ms.Measure) -> DataFrame:
    t = _tables(spark, tables_dir)
    flagged = marts.flagged_postings(t, PARAMS, [m])
    return _double(ms.measure(flagged, m), m.name)


def payment_amt(spark, tables_dir):
    """PaymentAmt: each payer account's daily outflow."""
    return _measure(spark, tables_dir, ms.PAYMENT)


def enrollement_amt(spark, tables_dir):
    """EnrollementAmt: each payee account's daily inflow."""
    return _measure(spark, tables_dir, ms.ENROLLEMENT)


def tax_amt(spark, tables_dir):
    """TaxAmt: each payer account's daily payments to the tax account id."""
    return _measure(spark, tables_dir, ms.TAX)


def clear_amt(spark, tables_dir):
    """ClearAmt: each payee account's daily receipts from the clearing account id."""
    return _measure(spark, tables_dir, ms.CLEAR)


def cars_amt(spark, tables_dir):
    """CarsAmt: each payer account's daily outflow whose comment matches no vehicle mask."""
    return _measure(spark, tables_dir, ms.CARS)


def food_amt(spark, tables_dir):
    """FoodAmt: each payee account's daily inflow whose comment matches a food mask."""
    return _measure(spark, tables_dir, ms.FOOD)


def fl_amt(spark, tables_dir):
    """FLAmt: each payer account's daily payments to accounts of private individuals."""
    return _measure(spark, tables_dir, ms.FL)


def sum_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First rounding stage per side, account, day, currency and rate."""
    priced = marts.priced_postings(_tables(spark, tables_dir))
    out = ms.sum_by_currency(priced).select("side", "AccountId", "CutoffDt", "Currency", "Rate",
                                            "subtotal")
    return _double(out, "Rate", "subtotal")


def sum_across_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second rounding stage per side, account and day."""
    priced = marts.priced_postings(_tables(spark, tables_dir))
    return _double(ms.sum_across_currencies(ms.sum_by_currency(priced)), "total")


def project_mart_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priced posting as its payer and payee legs: account, side, day, value."""
    priced = marts.priced_postings(_tables(spark, tables_dir))
    return _double(ms.legs(priced).select("AccountId", "side", "CutoffDt", "value"), "value")


def merge_debit_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All payer-side measures of an account-day in one row."""
    out = marts.debit_measures(_tables(spark, tables_dir), PARAMS)
    return _double(out.select("AccountId", "CutoffDt", "PaymentAmt", "TaxAmt", "CarsAmt", "FLAmt"),
                   "PaymentAmt", "TaxAmt", "CarsAmt", "FLAmt")


def merge_credit_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All payee-side measures of an account-day in one row."""
    out = marts.credit_measures(_tables(spark, tables_dir), PARAMS)
    return _double(out.select("AccountId", "CutoffDt", "EnrollementAmt", "ClearAmt", "FoodAmt"),
                   "EnrollementAmt", "ClearAmt", "FoodAmt")


def attach_account_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer-side measure rows of known accounts, one per distinct owner."""
    t = _tables(spark, tables_dir)
    out = dim.attach_account_owner(marts.debit_measures(t, PARAMS), t.accounts)
    return _double(out.select("AccountId", "ClientId", "CutoffDt", "PaymentAmt", "TaxAmt",
                              "CarsAmt", "FLAmt"), "PaymentAmt", "TaxAmt", "CarsAmt", "FLAmt")


def merge_debit_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments mart's rows with payer-side measures first."""
    t = _tables(spark, tables_dir)
    cols = ("AccountId", "ClientId", "CutoffDt", "PaymentAmt", "TaxAmt", "CarsAmt", "FLAmt",
            "EnrollementAmt", "ClearAmt", "FoodAmt")
    return _double(marts.corporate_payments(t, PARAMS).select(*cols), *schemas.MEASURE_COLUMNS)


# --- marts -------------------------------------------------------------------------

def _payments(t: LedgerTables) -> DataFrame:
    return marts.publish(marts.corporate_payments(t, PARAMS), schemas.CORPORATE_PAYMENTS)


def _stored_marts(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    return build_marts(spark, _tables(spark, tables_dir), scratch_path(spark, "marts"), PARAMS)


def _stored_mart(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    folder = build_mart(spark, _tables(spark, tables_dir), name, scratch_path(spark, "mart"), PARAMS)
    return read_mart(spark, folder, schemas.MARTS[name])


def mart_corporate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and stores the payments mart, then reads it back."""
    return _stored_mart(spark, tables_dir, "corporate_payments")


def mart_corporate_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and stores the account mart, then reads it back."""
    return _stored_mart(spark, tables_dir, "corporate_account")


def mart_corporate_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and stores the client mart, then reads it back."""
    return _stored_mart(spark, tables_dir, "corporate_info")


def corporate_payments_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments mart as a lazy DataFrame, without storing it."""
    return _payments(_tables(spark, tables_dir))


def corporate_payments_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments mart priced with the rate in effect on each posting's date."""
    t = _tables(spark, tables_dir)
    return marts.publish(marts.corporate_payments(t, PARAMS, asof=True),
                         schemas.CORPORATE_PAYMENTS)


def null_safe_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross turnover of each payments-mart row: outflow plus inflow, NULL as 0."""
    p = _payments(_tables(spark, tables_dir))
    return p.select("AccountId", "ClientId", "CutoffDt",
                    dim.null_safe_total("PaymentAmt", "EnrollementAmt").cast("double")
                    .alias("TotalAmt"))


def enrich_account_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments-mart rows of known clients with account number, opening date and name."""
    t = _tables(spark, tables_dir)
    out = dim.enrich_account_client(_payments(t), t.accounts, t.clients)
    return out.select("AccountId", "AccountNum", "DateOpen", "ClientId", "ClientName",
                      "PaymentAmt", "EnrollementAmt", "CutoffDt")


def client_day_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily gross turnover per known client over its account-days."""
    t = _tables(spark, tables_dir)
    return _double(dim.client_day_totals(_payments(t), t.clients), "TotalAmt")


def enrich_client_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client-day turnover with each registered attribute variant (the client mart)."""
    t = _tables(spark, tables_dir)
    out = dim.enrich_client_attributes(dim.client_day_totals(_payments(t), t.clients), t.clients)
    return marts.publish(out, schemas.CORPORATE_INFO)


def sort_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client mart in published order, numbered without a single-task sort."""
    info = _stored_mart(spark, tables_dir, "corporate_info")
    order = [F.col(c).asc_nulls_first() for c in
             ("ClientId", "CutoffDt", "ClientName", "Type", "Form", "RegisterDate")]
    numbered = number_rows(info, order)
    return numbered.select("row_no", *schemas.CORPORATE_INFO.fieldNames())


# --- filters and joins ----------------------------------------------------------

def filter_counter_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings paid to the tax account id, columns unchanged."""
    ops = _tables(spark, tables_dir).operations
    return ops.where(F.col("AccountCR") == F.lit(PARAMS.tax_account))


def filter_masks_none(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct comments matching no vehicle mask, with their posting counts."""
    return text.vehicle_free_comments(_tables(spark, tables_dir).operations, VEHICLE_MASKS)


def filter_masks_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct comments matching a food mask, with their posting counts."""
    return text.food_comments(_tables(spark, tables_dir).operations, FOOD_MASKS)


def filter_client_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows of private individuals (type code compared exactly)."""
    clients = _tables(spark, tables_dir).clients
    return clients.where(F.col("Type") == F.lit(PARAMS.individual_type))


def join_counterparty_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced postings with each distinct client and type behind the payee account."""
    t = _tables(spark, tables_dir)
    priced = marts.priced_postings(t).select("AccountDb", "AccountCR", "DateOp", "value")
    owners = (dim.account_owners(t.accounts).where(F.col("ClientId").isNotNull())
              .withColumnRenamed("AccountId", "AccountCR"))
    types = t.clients.where(F.col("ClientId").isNotNull()).select("ClientId", "Type").distinct()
    # accounts meet clients first, so the ledger is joined once
    out = priced.join(owners.join(types, "ClientId"), "AccountCR")
    return _double(out.select("AccountDb", "AccountCR", "DateOp", "value", "ClientId", "Type"),
                   "value")


# --- quality ----------------------------------------------------------------------

def dq_duplicate_clients(spark, tables_dir):
    """Number of client ids on two or more registry rows."""
    return dq.duplicate_key_count(_tables(spark, tables_dir).clients, "ClientId")


def dq_duplicate_accounts(spark, tables_dir):
    """Number of account ids on two or more accounts rows."""
    return dq.duplicate_key_count(_tables(spark, tables_dir).accounts, "AccountId")


def dq_incomplete_operations(spark, tables_dir):
    """Number of postings with a NULL in a ledger column, Amount parsed."""
    return dq.incomplete_operations(_tables(spark, tables_dir).operations)


def dq_zero_amounts(spark, tables_dir):
    """Number of postings whose parsed amount is zero."""
    return dq.zero_amounts(_tables(spark, tables_dir).operations)


def dq_incomplete_clients(spark, tables_dir):
    """Number of registry rows with a NULL in any column."""
    return dq.incomplete_clients(_tables(spark, tables_dir).clients)


def dq_incomplete_accounts(spark, tables_dir):
    """Number of accounts rows with a NULL in any column."""
    return dq.incomplete_accounts(_tables(spark, tables_dir).accounts)


def dq_report(spark, tables_dir):
    """The five input checks as one table, each reported once."""
    t = _tables(spark, tables_dir)
    return dq.quality_report(t.clients, t.accounts, t.operations)


def dq_unknown_accounts(spark, tables_dir):
    """Postings with a NULL or unknown account, per side."""
    t = _tables(spark, tables_dir)
    return dq.unknown_accounts(t.operations, t.accounts)


def dq_orphan_accounts(spark, tables_dir):
    """Accounts rows whose owner is NULL or not in the registry."""
    t = _tables(spark, tables_dir)
    return dq.orphan_accounts(t.accounts, t.clients)


def unknown_account_postings(spark, tables_dir):
    """Each account id that postings use but the accounts list lacks, per side."""
    t = _tables(spark, tables_dir)
    return dq.unknown_account_usage(t.operations, t.accounts)


def dq_rate_table(spark, tables_dir):
    """Five quality counts for the rate history."""
    return dq.rate_table_checks(_tables(spark, tables_dir).rates)


def dq_repeated_postings(spark, tables_dir):
    """Groups of postings alike in all six ledger columns and their surplus rows."""
    return dq.repeated_postings(_tables(spark, tables_dir).operations)


def quarantine_bad_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean ledger and the quarantine table, returns the latter."""
    ops = _tables(spark, tables_dir).operations
    good, bad = dq.split_bad_postings(ops)
    base = scratch_path(spark, "ledger")
    good.write.mode("overwrite").parquet(f"{base}/clean")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


# --- reports ----------------------------------------------------------------------

def account_pair_flows(spark, tables_dir):
    """Postings, amount and first and last day per payer-payee pair."""
    priced = marts.priced_postings(_tables(spark, tables_dir))
    return _double(reports.account_pair_flows(priced), "amount")


def approx_amount_quantiles(spark, tables_dir):
    """Per day: priced postings and approximate median and 99th percentile value."""
    priced = marts.priced_postings(_tables(spark, tables_dir))
    return reports.amount_quantiles(priced)


def approx_distinct_counterparties(spark, tables_dir):
    """Distinct payees per payer account."""
    return reports.distinct_counterparties(_tables(spark, tables_dir).operations)


def heavy_comment_words(spark, tables_dir):
    """Words found in more than 1% of comments, with their posting counts."""
    return text.heavy_words(_tables(spark, tables_dir).operations)


def sample_postings_by_day(spark, tables_dir):
    """A seeded sample of 1% of each day's postings for audit."""
    return reports.sample_by_day(_tables(spark, tables_dir).operations)


def monthly_account_turnover(spark, tables_dir):
    """Monthly outflow, inflow and active days per account and owner."""
    out = reports.monthly_account_turnover(_payments(_tables(spark, tables_dir)))
    return _double(out, "PaymentAmt", "EnrollementAmt")


def top_clients_by_day(spark, tables_dir):
    """The ten clients with the largest gross turnover each day."""
    t = _tables(spark, tables_dir)
    totals = dim.client_day_totals(_payments(t), t.clients)
    return _double(reports.top_clients_by_day(totals), "TotalAmt")


def reconcile_account_and_client_totals(spark, tables_dir):
    """Client-day totals of the account mart against the client mart."""
    folders = _stored_marts(spark, tables_dir)
    acc = read_mart(spark, folders["corporate_account"], schemas.CORPORATE_ACCOUNT)
    info = read_mart(spark, folders["corporate_info"], schemas.CORPORATE_INFO)
    return _double(reports.reconcile_account_and_client(acc, info),
                   "account_total", "client_total", "difference")


def reconcile_ledger_to_marts(spark, tables_dir):
    """Per day: priced value, mart outflow and value of postings by unknown payers."""
    t = _tables(spark, tables_dir)
    out = reports.reconcile_ledger_to_marts(marts.priced_postings(t), t.accounts, _payments(t))
    return _double(out, "priced_value", "mart_payment", "unbooked_value")


def tax_clear_by_account_prefix(spark, tables_dir):
    """Tax and clearing measures keyed on counterparty account-number prefixes."""
    t = _tables(spark, tables_dir)
    out = reports.tax_clear_by_prefix(marts.priced_postings(t), t.accounts)
    return _double(out, "TaxAmt", "ClearAmt")


def client_payment_components(spark, tables_dir):
    """Clients linked by payments, through chains of other clients."""
    t = _tables(spark, tables_dir)
    pairs = marts.priced_postings(t).select("AccountDb", "AccountCR").distinct()
    owners = dim.account_owners(t.accounts).where(F.col("ClientId").isNotNull())
    links = (pairs.join(owners.select(F.col("AccountId").alias("AccountDb"),
                                       F.col("ClientId").alias("src")), "AccountDb")
             .join(owners.select(F.col("AccountId").alias("AccountCR"),
                                 F.col("ClientId").alias("dst")), "AccountCR")
             .select("src", "dst").distinct())
    comps = connected_components(links)
    return comps.select(F.col("vertex").alias("ClientId"), "component")


def payment_cycles_short(spark, tables_dir):
    """Pairs and triangles of accounts paying each other in a closed loop."""
    priced = marts.priced_postings(_tables(spark, tables_dir))
    edges = priced.select(F.col("AccountDb").alias("src"), F.col("AccountCR").alias("dst"))
    return short_cycles(edges)


def classify_comments_normalized(spark, tables_dir):
    """Vehicle and food flags per comment, raw and after normalisation."""
    return text.classify_comments_normalized(_tables(spark, tables_dir).operations)


# --- account activity and repairs ---------------------------------------------------

def account_statements(spark, tables_dir):
    """Every posting of every known account, with its counterparty and running net."""
    t = _tables(spark, tables_dir)
    return _double(account_activity.account_statements(t.operations, t.accounts, t.clients), "Amount", "net")


def account_dormancy(spark, tables_dir):
    """Quiet spells of 30 days or more, per account and owner."""
    t = _tables(spark, tables_dir)
    return account_activity.account_dormancy(t.operations, t.accounts)


def transit_accounts(spark, tables_dir):
    """How much of the money each account receives leaves it within two days."""
    return account_activity.transit_accounts(marts.priced_postings(_tables(spark, tables_dir), asof=True))


def rate_gaps(spark, tables_dir):
    """Business days without a rate, per currency, and the older date used instead."""
    t = _tables(spark, tables_dir)
    return account_activity.rate_gaps(t.rates, t.operations)


def repair_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the whole ledger with repaired amounts and currencies, returns what changed."""
    ops = _tables(spark, tables_dir).operations
    account_activity.repaired_ledger(ops).write.parquet(scratch_path(spark, "repaired-ledger"))
    return _double(account_activity.repaired_postings(ops), "new_amount")


# --- bookkeeping ----------------------------------------------------------------------

def monthly_trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening balance, debits, credits and closing balance per month, currency and balance account."""
    t = _tables(spark, tables_dir)
    return _double(bookkeeping.monthly_trial_balance(t.operations, t.accounts), "opening", "debit", "credit", "closing")


def revalue_currency_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's foreign-currency positions at the closing rate, with gain or loss."""
    t = _tables(spark, tables_dir)
    return _double(bookkeeping.currency_positions(t.operations, t.rates), "position", "booked", "revalued", "gain")


def payments_by_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per invoice named in the comment."""
    return _double(bookkeeping.payments_by_invoice(_tables(spark, tables_dir).operations), "paid")


# --- payment network, history and client review -------------------------------------

def trace_money_onward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that money paid out by the clearing account can have reached, and when."""
    return payment_network.trace_money(_tables(spark, tables_dir).operations)


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payers and payees between whom payments recur weekly or monthly."""
    return payment_network.recurring_payments(_tables(spark, tables_dir).operations)


def client_payment_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients ranked by the money that flows to them from clients that matter."""
    t = _tables(spark, tables_dir)
    return payment_network.payment_rank(payment_network.client_payments(marts.priced_postings(t), t.accounts))


def turnover_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's daily outflow and inflow as known on every date postings arrived."""
    t = _tables(spark, tables_dir)
    priced = marts.priced_postings(t, keep=("LoadedAt",))
    return _double(mart_history.turnover_as_known(priced, t.accounts), "PaymentAmt", "EnrollementAmt")


def turnover_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of weeks in which each client's turnover kept its level."""
    t = _tables(spark, tables_dir)
    return client_review.turnover_change_points(dim.client_day_totals(_payments(t), t.clients))


# --- analytics ------------------------------------------------------------------------

def turnover_anomaly_scores(spark, tables_dir):
    """Each account-day's turnover scored against the account's own history."""
    from ledgermart.plans import analytics
    return analytics.turnover_anomaly_scores(_payments(_tables(spark, tables_dir)))


def daily_turnover_forecast(spark, tables_dir):
    """Each client's daily gross turnover forecast for the week after the ledger."""
    from ledgermart.plans import analytics
    t = _tables(spark, tables_dir)
    return analytics.daily_turnover_forecast(dim.client_day_totals(_payments(t), t.clients))


def client_segments(spark, tables_dir):
    """Clients clustered by their monthly measure profile."""
    from ledgermart.plans import analytics
    return analytics.client_segments(_payments(_tables(spark, tables_dir)))


def comment_category_model(spark, tables_dir):
    """Payment purpose of every comment, by the mask rules and by a classifier learned
    from comment words; `held_out` marks comments it did not learn from."""
    from ledgermart.plans import analytics
    _, predictions = analytics.comment_category_model(_tables(spark, tables_dir).operations)
    return predictions


# Caller-supplied SQL run by `sql_over_views`: daily turnover of individuals'
# and companies' accounts from the named marts and inputs.
TURNOVER_BY_CLIENT_TYPE_SQL = """
SELECT CutoffDt, Type, count(*) AS clients, CAST(sum(TotalAmt) AS DOUBLE) AS TotalAmt
FROM (  -- a client with several registry rows repeats its total on each
    SELECT DISTINCT ClientId, CutoffDt, Type, TotalAmt FROM corporate_info
)
GROUP BY CutoffDt, Type
"""


def sql_over_views(spark, tables_dir, sql: str = TURNOVER_BY_CLIENT_TYPE_SQL):
    """Register the inputs and marts as views, then run caller-supplied SQL."""
    from ledgermart.plans import analytics
    t = _tables(spark, tables_dir)
    payments = marts.corporate_payments(t, PARAMS)
    analytics.register_views(
        spark, t, payments=marts.publish(payments, schemas.CORPORATE_PAYMENTS),
        account_mart=marts.publish(marts.corporate_account(payments, t.accounts, t.clients),
                                   schemas.CORPORATE_ACCOUNT),
        info_mart=marts.publish(marts.corporate_info(payments, t.clients), schemas.CORPORATE_INFO),
        priced=marts.priced_postings(t))
    return spark.sql(sql)
