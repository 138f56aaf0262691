"""The payments mart over time, compared builds, clients registered twice and turnover
levels, against plain versions on small tables made up for the tests."""

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pytest

from ledgermart import jobs, schemas
from ledgermart.plans import client_review, mart_history
from ledgermart.plans.marts import corporate_payments, publish
from ledgermart.sources.tables import LedgerTables


def test_history_equals_marts_of_what_had_arrived(spark, data_root):
    folder = f"{data_root}/odd"
    tables = LedgerTables.from_parquet(spark, folder)
    history = jobs.turnover_as_known(spark, folder).toPandas()
    dates = sorted(set(history["known_from"]))
    for day in (dates[len(dates) // 3], dates[-1]):
        arrived = tables.operations.where(f"to_date(LoadedAt) <= date'{day}'")
        mart = corporate_payments(tables.with_operations(arrived))
        want = {(r.AccountId, r.CutoffDt): (r.PaymentAmt, r.EnrollementAmt)
                for r in publish(mart, schemas.CORPORATE_PAYMENTS).collect()}
        got = {(r.AccountId, r.CutoffDt): tuple(None if np.isnan(x) else x for x in (r.PaymentAmt, r.EnrollementAmt))
               for r in history.itertuples()
               if r.known_from <= day and (not isinstance(r.known_to, date) or r.known_to >= day)}
        assert got == want


def _mart(spark, rows):
    day = date(2020, 2, 1)
    return spark.createDataFrame([(a, c, *m, None, None, None, None, None, day + timedelta(d)) for a, c, d, *m in rows],
                                 schemas.CORPORATE_PAYMENTS)


def test_only_differing_account_days_are_listed(spark):
    same = [(k, 1, k % 3, 5.0, None) for k in range(9)]
    streamed = same + [(20, None, 0, 1.0, None), (21, None, 1, 1.0, None), (22, 4, 7, None, None), (23, 4, 1, 2.0, 3.0)]
    batch = same + [(20, None, 0, 1.0, None), (21, None, 1, 1.0, 0.0), (23, 4, 1, 2.0, 3.5), (24, 4, 8, 1.0, 1.0)]
    found = mart_history.compare_marts(_mart(spark, streamed), _mart(spark, batch))
    assert {(r.AccountId, r.problem, r.stream_total, r.batch_total) for r in found.collect()} == {
        (21, "changed", 1.0, 1.0), (22, "missing_in_batch", 0.0, None),
        (23, "changed", 5.0, 5.5), (24, "missing_in_stream", None, 2.0)}
    assert {(r.CutoffDt.day, r.problem): r.account_days for r in mart_history.differences_by_day(found).collect()} == {
        (2, "changed"): 2, (8, "missing_in_batch"): 1, (9, "missing_in_stream"): 1}
    assert mart_history.compare_marts(_mart(spark, batch), _mart(spark, batch[::-1])).count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_clients_registered_twice_equal_comparing_all(spark):
    rng = random.Random(6)
    rows = []
    for client in range(150):  # made-up names of few letters, so that many are close
        name = "".join(rng.choice("аб ") for _ in range(rng.randint(0, 9)))
        rows.append((client % 140, name, "Ю", None, date(2000, 1, 1 + client % 2)))
    rows += [(None, "аб", "Ю", None, date(2000, 1, 1)), (900, None, "Ю", None, date(2000, 1, 1)),
             (901, " АБ  аБ ", "Ю", None, date(2000, 1, 1)), (902, "й" * 8, "Ю", None, date(2000, 1, 1)),
             (903, "й" * 8, "Ю", None, date(2000, 1, 1)), (904, "аб", "Ю", None, None)]
    plain = [(i, " ".join(n.replace("й", "й").lower().split()), d) for i, n, _, _, d in rows
             if None not in (i, n, d)]
    want = {}
    for (i, a, d), (j, b, e) in itertools.combinations(plain, 2):
        if i != j and d == e and (distance := _distance(a, b)) <= 2:
            pair = min(i, j), max(i, j)
            want[pair] = min(want.get(pair, 9), distance)
    got = client_review.same_client_candidates(spark.createDataFrame(rows, schemas.CLIENTS))
    assert {(r.id1, r.id2): r.distance for r in got.collect()} == want


def test_best_split_equals_trying_all():
    rng = np.random.default_rng(2)
    for _ in range(40):
        x = rng.normal(size=rng.integers(1, 9)) * 4

        def cost(begins, x=x):
            return sum(((r - r.mean()) ** 2).sum() + 8 for r in np.split(x, begins[1:]))

        every = [[0, *cuts] for k in range(len(x)) for cuts in itertools.combinations(range(1, len(x)), k)]
        assert cost(client_review.best_split(x, 8)) == pytest.approx(min(map(cost, every)))


def test_turnover_levels(spark):
    monday = date(2020, 1, 6)
    rows = [(1, monday + timedelta(7 * k + k % 5), 10.0 if k < 4 else 1e6) for k in range(9)] + [(2, monday, -5.0)]
    rows += [(3, monday + timedelta(7 * k), 70.0) for k in range(5)]
    totals = spark.createDataFrame(rows, "ClientId long, CutoffDt date, TotalAmt double")
    got = {tuple(r) for r in client_review.turnover_change_points(totals).collect()}
    week = lambda k: monday + timedelta(7 * k)
    assert got == {(1, week(0), week(3), 4, 10.0), (1, week(4), week(8), 5, 1e6), (2, week(0), week(0), 1, -5.0),
                   (3, week(0), week(4), 5, 70.0)}


def test_mistyped_rate_date_does_not_stretch_the_history(spark, tmp_path):
    from tests.ledger_builder import d, write_ledger
    folder = write_ledger(spark, str(tmp_path), [], [], [(1, 2, d("2020-01-05"), "2,00", "USD", None)],
                          [("USD", "60", d("2020-01-01")), ("USD", "99", d("9999-12-31"))])
    assert [r.value for r in jobs.asof_rate_conversion(spark, folder).collect()] == [120.0]
