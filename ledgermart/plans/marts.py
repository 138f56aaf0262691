"""The three daily marts.

corporate_payments: seven measures per account, owner and day.
corporate_account: gross turnover per account-day with number, opening date
  and owner name.
corporate_info: gross turnover per client-day with registry attributes.

The payments mart is built from a single scan of the ledger; the other two
marts are derived from it (ideally from its stored copy), never from the
ledger again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart import schemas
from ledgermart.operators import dimensions as dim
from ledgermart.operators.measures import (
    CREDIT, CREDIT_MEASURES, DEBIT, DEBIT_MEASURES, MEASURES, MartParams,
    account_day_measures, add_flags, flags_for, side_measures)
from ledgermart.operators.rates import join_asof_rate, join_effective_rate
from ledgermart.sources.tables import LedgerTables


def publish(df: DataFrame, schema) -> DataFrame:
    """Columns in the declared order and types (exact decimals become doubles)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def priced_postings(tables: LedgerTables, asof: bool = False,
                    keep: tuple[str, ...] = (), money: str = "decimal") -> DataFrame:
    if asof:
        return join_asof_rate(tables.operations, tables.rates, keep, money)
    return join_effective_rate(tables.operations, tables.rates, keep, money=money)


def flagged_postings(tables: LedgerTables, params: MartParams = MartParams(),
                     measures=MEASURES, asof: bool = False) -> DataFrame:
    return add_flags(priced_postings(tables, asof, money=params.money), tables.accounts,
                     tables.clients, params, flags_for(measures))


def corporate_payments(tables: LedgerTables, params: MartParams = MartParams(),
                       asof: bool = False) -> DataFrame:
    """Payments mart with exact decimal measures (publish() for doubles).

    Plan: broadcast-priced ledger -> flags -> two legs per posting -> rounded
    conditional sums per (account, day, currency, rate) -> per (account, day)
    -> owners of known accounts. The debit and credit sides meet in the same
    aggregation, so one account-day never splits and no outer join is needed."""
    daily = account_day_measures(flagged_postings(tables, params, MEASURES, asof))
    return dim.attach_account_owner(daily, tables.accounts)


def debit_measures(tables: LedgerTables, params: MartParams = MartParams()) -> DataFrame:
    return side_measures(flagged_postings(tables, params, DEBIT_MEASURES), DEBIT)


def credit_measures(tables: LedgerTables, params: MartParams = MartParams()) -> DataFrame:
    return side_measures(flagged_postings(tables, params, CREDIT_MEASURES), CREDIT)


def corporate_account(payments: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Account mart from payments-mart rows (decimal or double measures)."""
    enriched = dim.enrich_account_client(payments, accounts, clients)
    return enriched.withColumn("TotalAmt", dim.null_safe_total("PaymentAmt", "EnrollementAmt"))


def corporate_info(payments: DataFrame, clients: DataFrame) -> DataFrame:
    """Client mart from payments-mart rows: client-day totals with attributes."""
    return dim.enrich_client_attributes(dim.client_day_totals(payments, clients), clients)


def published_marts(tables: LedgerTables, params: MartParams = MartParams()) -> dict[str, DataFrame]:
    """All three marts as lazy DataFrames over one payments plan."""
    payments = corporate_payments(tables, params)
    return {
        "corporate_payments": publish(payments, schemas.CORPORATE_PAYMENTS),
        "corporate_account": publish(corporate_account(payments, tables.accounts, tables.clients),
                                     schemas.CORPORATE_ACCOUNT),
        "corporate_info": publish(corporate_info(payments, tables.clients),
                                  schemas.CORPORATE_INFO),
    }
