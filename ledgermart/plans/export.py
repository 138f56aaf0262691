"""Copy of the ledger for analysts outside the bank: pseudonyms instead of ids, and no names,
account numbers or comments."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.masks import is_food, is_vehicle
from ledgermart.session import ship_package
from ledgermart.sources.tables import LedgerTables

MIN_KEY_BYTES = 16


def pseudonym(kind: str, ident: str, key: bytes) -> str:
    """Keyed hash of an id, 32 hex digits. `kind` keeps an account and a client with the same
    number apart."""
    return hmac.digest(key, f"{kind}:{ident}".encode(), hashlib.sha256).hex()[:32]


def _pseudonyms(kind: str, key: bytes):
    """Column function that replaces ids. The hash runs in Python, since a key within a Spark
    expression would show in query plans and event logs."""
    @F.pandas_udf("string")
    def replace(ids: pd.Series) -> pd.Series:
        return ids.map(lambda ident: pseudonym(kind, ident, key), na_action="ignore")

    def column(name: str) -> Column:
        return replace(F.col(name).cast("string"))  # as text, since pandas rounds long ids beside NULLs
    return column


def export_tables(tables: LedgerTables, key: bytes) -> dict[str, DataFrame]:
    """The tables of the export: postings, accounts and clients.

    The same key gives the same pseudonyms in every export, so exports can be joined; keep it
    secret, as whoever has it can find an id by trying all. Comments are reduced to whether
    they name a vehicle or food, and opening and registration dates to the year, because
    public registers list companies by date."""
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")
    ship_package(tables.operations.sparkSession)
    account, client = _pseudonyms("account", key), _pseudonyms("client", key)
    return {
        "postings": tables.operations.select(
            account("AccountDb").alias("payer"), account("AccountCR").alias("payee"), "DateOp", "Amount", "Currency",
            is_vehicle(F.col("Comment")).alias("vehicle"), is_food(F.col("Comment")).alias("food")),
        "accounts": tables.accounts.select(
            account("AccountId").alias("account"), client("ClientId").alias("owner"), F.year("DateOpen").alias("opened")),
        "clients": tables.clients.select(
            client("ClientId").alias("client"), "Type", "Form", F.year("RegisterDate").alias("registered")),
    }


def write_export(tables: LedgerTables, key: bytes, target: str) -> dict[str, str]:
    """Write each table of the export under `target`, which must not hold one yet; returns
    their folders."""
    folders = {}
    for name, table in export_tables(tables, key).items():
        folders[name] = f"{target.rstrip('/')}/{name}"
        table.write.parquet(folders[name])
    return folders
