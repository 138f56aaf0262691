"""Analytics jobs against brute-force versions and held-out accuracy."""

import decimal
import math

import pandas as pd
import pytest

from ledgermart import jobs, schemas
from ledgermart.plans import marts
from ledgermart.sources.tables import LedgerTables


@pytest.fixture(scope="module")
def odd_payments(spark, data_root):
    t = LedgerTables.from_parquet(spark, f"{data_root}/odd")
    return marts.publish(marts.corporate_payments(t), schemas.CORPORATE_PAYMENTS)


def test_top_clients_ranks_are_contiguous(spark, data_root):
    got = jobs.top_clients_by_day(spark, f"{data_root}/odd").toPandas()
    for _, g in got.groupby("CutoffDt"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 10
        ordered = g.sort_values("rank")
        assert list(ordered["TotalAmt"]) == sorted(ordered["TotalAmt"], reverse=True)
