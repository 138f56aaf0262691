"""Small ledgers written by tests as Parquet folders the jobs can read."""

from __future__ import annotations

import datetime

from ledgermart import schemas


def d(text: str | None) -> datetime.date | None:
    return None if text is None else datetime.date.fromisoformat(text)


def write_ledger(spark, folder: str, clients, accounts, operations, rates) -> str:
    """Write the four inputs as Parquet tables under `folder`; operations rows
    get a LoadedAt the morning after their posting date."""
    loaded = []
    for row in operations:
        day = row[2] or datetime.date(2020, 1, 1)
        at = datetime.datetime.combine(day + datetime.timedelta(days=1), datetime.time(6, 0))
        loaded.append(tuple(row) + (at,))
    frames = {
        "bank_clients": (clients, schemas.CLIENTS),
        "accounts": (accounts, schemas.ACCOUNTS),
        "operations": (loaded, schemas.OPERATIONS_LOADED),
        "currency_rates": (rates, schemas.RATES),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
