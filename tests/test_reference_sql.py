"""Every job with reference SQL returns exactly the reference's rows, on the
small tables and on the odd copy (NULLs, repeated rows, repeated keys)."""

import pytest

from ledgermart import jobs, reference_sql
from tests.comparison import compare

NAMES = sorted(reference_sql.BY_QUERY)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_tables(spark, data_root, name):
    folder = f"{data_root}/odd"
    ok, msg = compare(getattr(jobs, name)(spark, folder), folder, reference_sql.BY_QUERY[name])
    assert ok, msg


@pytest.mark.parametrize("name", ["mart_corporate_payments", "mart_corporate_account",
                                  "mart_corporate_info", "dq_report", "cars_amt", "food_amt",
                                  "fl_amt", "corporate_payments_asof"])
def test_matches_reference_on_smallest_scale(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    ok, msg = compare(getattr(jobs, name)(spark, folder), folder, reference_sql.BY_QUERY[name])
    assert ok, msg
