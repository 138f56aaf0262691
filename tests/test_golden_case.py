"""A fifteen-posting ledger whose every mart row is known in advance.

The postings exercise the rules that are easy to get wrong: the newest-rate
rule drops older and unrated postings, CarsAmt sums the payments that are
not about vehicles, masks are case-sensitive substrings, an unknown payer's
payee side still counts, a self-transfer counts twice in TotalAmt, a bad
amount still creates rows, and money is rounded twice.
"""

import pytest

from ledgermart import jobs
from tests.ledger_builder import d, write_ledger

# The clients, accounts, rates and postings below are made up for the test.
CLIENTS = [
    (1, "Альфа", "Ю", "ООО", d("2019-01-10")),
    (2, "Бета", "Ю", "АО", d("2019-02-11")),
    (3, "Иванов", "Ф", None, d("2019-03-12")),
]
ACCOUNTS = [
    (10, "40702810000000000010", 1, d("2019-01-15")),
    (11, "40702810000000000011", 1, d("2019-01-16")),
    (20, "40702810000000000020", 2, d("2019-02-15")),
    (30, "40817810000000000030", 3, d("2019-03-15")),
    (40, "40702810000000000040", 99, d("2019-04-15")),
    (40702, "40101810000000040702", 2, d("2019-02-12")),
]
RATES = [
    ("USD", "70,00", d("2020-01-01")),
    ("USD", "80,25", d("2020-01-02")),
    ("EU", "91,25", d("2020-01-02")),
    ("RUB", "1", d("2020-01-01")),
]
OPERATIONS = [
    (10, 20, d("2020-01-02"), "100,00", "RUB", "оплата за молоко"),
    (10, 20, d("2020-01-02"), "10,00", "USD", "за автомобиль форд"),
    (10, 30, d("2020-01-02"), "50,00", "RUB", "заем"),
    (11, 40702, d("2020-01-02"), "20,00", "RUB", "налог"),
    (40802, 20, d("2020-01-02"), "2,00", "EU", "возврат"),
    (10, 20, d("2020-01-01"), "5,00", "USD", "аванс"),
    (10, 20, d("2020-01-02"), "7,00", "GBP", "аванс"),
    (20, 10, d("2020-01-03"), "30,00", "RUB", None),
    (20, 10, d("2020-01-03"), "40,00", "RUB", "свинина"),
    (20, 11, d("2020-01-03"), "60,00", "RUB", "реклама"),
    (11, 11, d("2020-01-04"), "25,00", "RUB", "перевод"),
    (40, 30, d("2020-01-04"), "0", "RUB", "Молоко"),
    (10, 20, d("2020-01-05"), "abc", "RUB", "аванс"),
    (10, 20, d("2020-01-06"), "0,50", "USD", "аванс"),
    (10, 20, d("2020-01-06"), "0,50", "EU", "аванс"),
]

N = None
# AccountId, ClientId, Payment, Enrollement, Tax, Clear, Cars, Food, FL, CutoffDt
PAYMENTS = [
    (10, 1, 952.50, N, N, N, 150.00, N, 50.00, "2020-01-02"),
    (10, 1, N, 70.00, N, N, N, 40.00, N, "2020-01-03"),
    (10, 1, N, N, N, N, N, N, N, "2020-01-05"),
    (10, 1, 85.76, N, N, N, 85.76, N, N, "2020-01-06"),
    (11, 1, 20.00, N, 20.00, N, 20.00, N, N, "2020-01-02"),
    (11, 1, N, 60.00, N, N, N, N, N, "2020-01-03"),
    (11, 1, 25.00, 25.00, N, N, 25.00, N, N, "2020-01-04"),
    (20, 2, N, 1085.00, N, 182.50, N, 100.00, N, "2020-01-02"),
    (20, 2, 130.00, N, N, N, N, N, N, "2020-01-03"),
    (20, 2, N, N, N, N, N, N, N, "2020-01-05"),
    (20, 2, N, 85.76, N, N, N, N, N, "2020-01-06"),
    (30, 3, N, 50.00, N, N, N, N, N, "2020-01-02"),
    (30, 3, N, 0.00, N, N, N, N, N, "2020-01-04"),
    (40, 99, 0.00, N, N, N, 0.00, N, 0.00, "2020-01-04"),
    (40702, 2, N, 20.00, N, N, N, N, N, "2020-01-02"),
]
ACCOUNT_TOTALS = {
    (10, "2020-01-02"): 952.50, (10, "2020-01-03"): 70.00, (10, "2020-01-05"): 0.00,
    (10, "2020-01-06"): 85.76, (11, "2020-01-02"): 20.00, (11, "2020-01-03"): 60.00,
    (11, "2020-01-04"): 50.00, (20, "2020-01-02"): 1085.00, (20, "2020-01-03"): 130.00,
    (20, "2020-01-05"): 0.00, (20, "2020-01-06"): 85.76, (30, "2020-01-02"): 50.00,
    (30, "2020-01-04"): 0.00, (40702, "2020-01-02"): 20.00,
}
CLIENT_TOTALS = {
    (1, "2020-01-02"): 972.50, (1, "2020-01-03"): 130.00, (1, "2020-01-04"): 50.00,
    (1, "2020-01-05"): 0.00, (1, "2020-01-06"): 85.76,
    (2, "2020-01-02"): 1105.00, (2, "2020-01-03"): 130.00, (2, "2020-01-05"): 0.00,
    (2, "2020-01-06"): 85.76,
    (3, "2020-01-02"): 50.00, (3, "2020-01-04"): 0.00,
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_ledger(spark, folder, CLIENTS, ACCOUNTS, OPERATIONS, RATES)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_payments_mart(spark, golden):
    got = _rows(jobs.mart_corporate_payments(spark, golden))
    got = sorted(((r[0], r[1], *r[2:9], r[9].isoformat()) for r in got), key=repr)
    assert got == sorted(PAYMENTS, key=repr)


def test_account_mart(spark, golden):
    got = {(r.AccountId, r.CutoffDt.isoformat()): r.TotalAmt
           for r in jobs.mart_corporate_account(spark, golden).collect()}
    assert got == ACCOUNT_TOTALS


def test_client_mart(spark, golden):
    rows = jobs.mart_corporate_info(spark, golden).collect()
    assert len(rows) == 11
    assert {(r.ClientId, r.CutoffDt.isoformat()): r.TotalAmt for r in rows} == CLIENT_TOTALS


def test_quality_counts(spark, golden):
    got = {r.check_name: r.violations for r in jobs.dq_report(spark, golden).collect()}
    assert got == {"duplicate_clients": 0, "duplicate_accounts": 0, "incomplete_operations": 2,
                   "zero_amounts": 1, "incomplete_clients": 1}


def test_client_mart_equals_account_mart_per_day(spark, golden):
    diffs = jobs.reconcile_account_and_client_totals(spark, golden).collect()
    assert diffs and all(r.difference == 0 for r in diffs)


def test_payments_mart_in_float_money(spark, golden):
    from ledgermart import schemas
    from ledgermart.operators.measures import MartParams
    from ledgermart.plans import marts
    from ledgermart.sources.tables import LedgerTables
    t = LedgerTables.from_parquet(spark, golden)
    df = marts.publish(marts.corporate_payments(t, MartParams(money="float")),
                       schemas.CORPORATE_PAYMENTS)
    got = sorted(((r[0], r[1], *r[2:9], r[9].isoformat()) for r in df.collect()), key=repr)
    assert got == sorted(PAYMENTS, key=repr)
