"""Trial balance, currency positions, invoices and the export on small ledgers made up for
the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from ledgermart import schemas
from ledgermart.plans import bookkeeping, export
from ledgermart.sources.tables import LedgerTables
from tests.ledger_builder import d

DAY = d("2020-01-15")
KEY = b"made up for this test"


def _operations(spark, rows):
    return spark.createDataFrame([(*r, datetime.datetime(2020, 1, 16)) if len(r) == 6 else r for r in rows],
                                 schemas.OPERATIONS_LOADED).repartition(3)


def test_trial_balance_carries_over_and_names_unequal_months(spark):
    accounts = spark.createDataFrame(
        [(1, " 407 02810", 1, None), (2, "40817", 1, None), (3, " ", 1, None), (4, "40702", 1, None), (4, "40817", 1, None)],
        schemas.ACCOUNTS)
    rows = [(1, 2, DAY, "10,00", "RUB", None), (2, 1, d("2020-03-01"), "4,00", "RUB", None),
            (3, 4, DAY, "1,00", "RUB", None), (None, 9, DAY, "2,00", None, None), (1, 2, None, "5,00", "RUB", None)]
    balance = bookkeeping.monthly_trial_balance(_operations(spark, rows), accounts)
    got = {(r.month.month, r.Currency, r.balance_account): tuple(float(x) for x in r[3:]) for r in balance.collect()}
    assert got == {(1, "RUB", "40702"): (0, 10, 0, -10), (1, "RUB", "40817"): (0, 0, 10, 10), (1, "RUB", None): (0, 1, 1, 0),
                   (1, None, None): (0, 2, 2, 0), (3, "RUB", "40702"): (-10, 0, 4, -6), (3, "RUB", "40817"): (10, 4, 0, 6)}
    off = balance.where("balance_account is null or balance_account = '40702'")
    assert {r.month.month for r in bookkeeping.unequal_sides(off).collect()} == {1, 3}


def test_positions_use_the_rate_of_each_day(spark):
    rates = spark.createDataFrame(
        [("USD", "60", d("2020-01-01")), ("USD", "61,5", d("2020-01-10")), ("USD", "61", d("2020-01-10")),
         ("USD", "?", d("2020-01-12")), ("USD", "70", d("2020-03-30")), ("USD", "99", d("2020-04-01"))], schemas.RATES)
    rows = [(1, 2, DAY, "10,00", "USD", None), (2, 2, DAY, "3,00", "USD", None), (2, None, d("2020-01-02"), "4,00", "USD", None),
            (1, 2, d("2019-12-31"), "8,00", "USD", None), (1, 2, d("2020-04-01"), "8,00", "USD", None),
            (1, 2, DAY, "8,00", "RUB", None), (1, 2, DAY, "n/a", "USD", None)]
    got = {r.AccountId: tuple(float(x) for x in r[2:]) for r in
           bookkeeping.currency_positions(_operations(spark, rows), rates).collect()}
    assert got == {1: (-10, -615, -700, -85), 2: (6, 375, 420, 45)}


@pytest.mark.parametrize(("comment", "found"), [
    ("Оплата по счету № 007 от 03.02.2020 за товар", ("007", d("2020-02-03"))),
    ("ПО CЧЁTY №5\nОТ 29.02.2020", ("5", d("2020-02-29"))),
    ("по счёту№5от01.02.2020", ("5", d("2020-02-01"))),
    ("счету № 1 от 31.02.2020, счету № 2 от 01.03.2020, счету № 3 от 02.03.2020", ("2", d("2020-03-01"))),
    ("расчету № 5 от 01.02.2020", None), ("йсчету № 5 от 01.02.2020", None),
    ("счету № 5 от 01.02.0000", None), ("счету 5 от 01.02.2020", None), ("", None), (None, None)])
def test_invoices_are_read_from_comments(spark, comment, found):
    row = spark.createDataFrame([(comment,)], "c string").select(bookkeeping.named_invoice(F.col("c")).alias("n")).first()
    assert (row.n and tuple(row.n)) == found


def test_redelivered_payments_count_once(spark):
    named = "счету № 5 от 01.02.2020"
    first, later = datetime.datetime(2020, 1, 16), datetime.datetime(2020, 1, 20)
    rows = [(1, 2, DAY, "10,00", "RUB", named, at) for at in (first, first, later)] + [
        (1, 2, None, "n/a", "RUB", "По " + named, later), (None, 2, DAY, "1", "RUB", named, first)]
    got = bookkeeping.payments_by_invoice(_operations(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(1, 2, "5", d("2020-02-01"), "RUB", 3, DAY, DAY, 20)]


def test_export_keeps_links_and_no_secrets(spark, tmp_path):
    big = 2 ** 60
    clients = spark.createDataFrame([(1, "ООО «Ромашка»", "Ю", "ООО", DAY), (None, None, None, None, None)], schemas.CLIENTS)
    accounts = spark.createDataFrame([(1, "40702", 1, DAY), (big, None, None, None)], schemas.ACCOUNTS)
    ops = _operations(spark, [(1, big, DAY, "1,00", "RUB", "хлеб"), (big + 1, None, None, None, None, None)] * 2)
    tables = LedgerTables(clients, accounts, ops, None)
    folders = export.write_export(tables, KEY, str(tmp_path / "out"))
    postings, known, registry = (spark.read.parquet(folders[n]).collect() for n in ("postings", "accounts", "clients"))
    by_day = {r.DateOp: r for r in postings}
    assert len(postings) == 4 and by_day[None].payee is None and by_day[None].food is None
    assert {r.account for r in known} == {by_day[DAY].payer, by_day[DAY].payee}
    assert by_day[None].payer not in {r.account for r in known}
    owner = {r.owner for r in known} - {None}
    assert owner == {r.client for r in registry} - {None} and not owner & {r.account for r in known}
    assert by_day[DAY].payer == export.pseudonym("account", "1", KEY) != export.pseudonym("account", "1", KEY + b"2")
    assert KEY.decode() not in export.export_tables(tables, KEY)["postings"]._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        export.export_tables(tables, b"short")
