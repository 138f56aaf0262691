"""Helpers to compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("bank_clients", "accounts", "operations", "currency_rates")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Comparable form: numbers as floats, dates and timestamps as ISO text
    (midnight timestamps as dates), missing values as None."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def same_rows(left: list[tuple], right: list[tuple], tol: float = 1e-6) -> tuple[bool, str]:
    """Multiset equality with a tolerance on floats; returns (ok, message)."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} != {len(right)}"
    ls = sorted(left, key=_key)
    rs = sorted(right, key=_key)
    for a, b in zip(ls, rs):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                    return False, f"value differs: {a} vs {b}"
            elif x != y:
                return False, f"row differs: {a} vs {b}"
    return True, "ok"


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    columns = spark_df.columns
    got = spark_df.toPandas()
    want = duckdb_result(tables_dir, sql)
    missing = [c for c in columns if c not in want.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    return same_rows(rows_of(got, columns), rows_of(want, columns))
