"""Joins between measures and the account and client dimensions.

Dimension keys are not trusted to be unique: each join uses the distinct
values it needs, so a repeated dimension row never multiplies measures, and
conflicting versions of a row each appear once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact money for re-adding 2-place measures that were stored as doubles.
MONEY = T.DecimalType(38, 2)


def money(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def account_owners(accounts: DataFrame) -> DataFrame:
    """Distinct (AccountId, ClientId) of known accounts; a NULL owner is one value."""
    return (accounts.where(F.col("AccountId").isNotNull())
            .select("AccountId", "ClientId").distinct())


def attach_account_owner(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows keyed by AccountId get one copy per distinct owner; rows of
    accounts absent from `accounts` disappear."""
    return rows.join(account_owners(accounts), "AccountId", "inner")


def known_clients(clients: DataFrame) -> DataFrame:
    return clients.where(F.col("ClientId").isNotNull()).select("ClientId").distinct()


def null_safe_total(payment: Column | str, enrollement: Column | str) -> Column:
    """Outflow plus inflow with a missing side as 0, exact, never NULL."""
    return (F.coalesce(money(payment), F.lit(0).cast(MONEY))
            + F.coalesce(money(enrollement), F.lit(0).cast(MONEY)))


def enrich_account_client(payments: DataFrame, accounts: DataFrame,
                          clients: DataFrame) -> DataFrame:
    """Payments-mart rows of known clients with each distinct client name and
    each distinct (AccountNum, DateOpen) of that account and owner."""
    names = (clients.where(F.col("ClientId").isNotNull())
             .select("ClientId", "ClientName").distinct())
    numbers = (accounts.where(F.col("AccountId").isNotNull() & F.col("ClientId").isNotNull())
               .select("AccountId", "ClientId", "AccountNum", "DateOpen").distinct())
    # accounts and clients meet first: the far longer mart is shuffled once
    return (payments.where(F.col("ClientId").isNotNull())
            .join(numbers.join(names, "ClientId"), ["AccountId", "ClientId"], "inner"))


def client_day_totals(payments: DataFrame, clients: DataFrame) -> DataFrame:
    """Daily gross turnover per known client, summed over its account-days.

    Each account-day of the payments mart counts once per owner, however many
    name or number variants it has, because the sum runs before any
    attribute join."""
    return (payments.where(F.col("ClientId").isNotNull())
            .join(known_clients(clients), "ClientId", "left_semi")
            .groupBy("ClientId", "CutoffDt")
            .agg(F.sum(null_safe_total("PaymentAmt", "EnrollementAmt")).alias("TotalAmt")))


def enrich_client_attributes(totals: DataFrame, clients: DataFrame) -> DataFrame:
    """Client-day totals with each distinct (ClientName, Type, Form,
    RegisterDate) registered for the client."""
    attrs = (clients.where(F.col("ClientId").isNotNull())
             .select("ClientId", "ClientName", "Type", "Form", "RegisterDate").distinct())
    return totals.join(attrs, "ClientId", "inner")
