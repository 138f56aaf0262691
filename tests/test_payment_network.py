"""Traced money, recurring payments and client ranks against plain versions, on small
ledgers made up for the tests."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from ledgermart import schemas
from ledgermart.plans import payment_network as net

DAY = date(2020, 1, 1)


def _ledger(spark, payments):
    rows = [(a, b, None if d is None else DAY + timedelta(d), amount, "RUB", None) for a, b, d, amount in payments]
    return spark.createDataFrame(rows, schemas.OPERATIONS).repartition(3)


def _trace(payments, source):
    """{account: (day, hops)} by extending every chain, a payment at a time."""
    edges = {(a, b, d) for a, b, d, x in payments if None not in (a, b, d) and x in ("5,00", "0,01")}
    best, ends = {}, {(source, -1)}
    for hops in range(1, 40):
        ends = {(b, d) for v, since in ends for a, b, d in edges if a == v and (v == source or d >= since)}
        for account, day in ends:
            if account != source and (account not in best or day < best[account][0]):
                best[account] = (day, hops)
    return best


@pytest.mark.parametrize("seed", range(3))
def test_traced_money_equals_following_every_chain(spark, seed):
    rng = random.Random(seed)
    amounts = ["5,00", "5,00", "0,01", "0", "-3,00", "n/a", None]
    payments = [(rng.choice([None, *range(14)]), rng.randrange(14), rng.choice([None, *range(12)]), rng.choice(amounts))
                for _ in range(45)]
    # several payments on one day, a closed loop, and an early but longer way to account 33
    payments += [(0, 30, 3, "5,00"), (30, 31, 3, "5,00"), (31, 32, 3, "5,00"), (32, 30, 3, "5,00"),
                 (32, 33, 3, "5,00"), (0, 33, 4, "5,00"), (7, 0, 1, "5,00"), (33, 33, 3, "5,00")] * 2
    got = {r.AccountId: ((r.first_reached - DAY).days, r.hops) for r in net.trace_money(_ledger(spark, payments), 0).collect()}
    assert got == _trace(payments, 0)
    assert got[33] == (3, 4)


def test_nothing_to_trace(spark):
    assert net.trace_money(_ledger(spark, []), 0).count() == 0


def test_recurring_payments_are_found(spark):
    weekly = [(1, 2, 7 * k + (k == 2), "5,00") for k in range(6)]
    monthly = [(3, 4, d, "5,00") for d in (0, 31, 60)]
    late = [(5, 6, d, "5,00") for d in (0, 7, 14, 21, 40, 47)]  # 4 of 5 gaps
    others = [(7, 8, d, "5,00") for d in (0, 7, 14, 21)] + [(9, 9, d, "5,00") for d in range(9)]
    rows = (weekly + monthly + late + others) * 2 + [(1, 2, 3, "0"), (1, None, 3, "5,00"), (1, 2, None, "5,00")]
    got = {(r.AccountDb, r.AccountCR): (r.period, r.payment_days, (r.last_day - r.first_day).days)
           for r in net.recurring_payments(_ledger(spark, rows)).collect()}
    assert got == {(1, 2): ("weekly", 6, 35), (3, 4): ("monthly", 3, 60), (5, 6): ("weekly", 6, 47)}


def test_ranks_match_a_dense_solution(spark):
    rng = random.Random(4)
    pairs = {(rng.randrange(20), rng.randrange(30)): rng.random() * 100 for _ in range(120)}
    pairs = {k: v for k, v in pairs.items() if k[0] != k[1]}
    clients = sorted({c for pair in pairs for c in pair})
    many, at = len(clients), {c: i for i, c in enumerate(clients)}
    passed = np.zeros((many, many))
    for (a, b), value in pairs.items():
        passed[at[b], at[a]] = value
    sums = passed.sum(axis=0)
    passed = np.where(sums > 0, passed / np.where(sums > 0, sums, 1), 1 / many)
    want = np.linalg.solve(np.eye(many) - 0.85 * passed, np.full(many, 0.15 / many))
    rows = spark.createDataFrame([(a, b, v) for (a, b), v in pairs.items()], "payer long, payee long, value double")
    got = {r.ClientId: r["rank"] for r in net.payment_rank(rows).collect()}
    assert sum(got.values()) == pytest.approx(1)
    assert [got[c] for c in clients] == pytest.approx(list(want), rel=0.01)
    assert net.payment_rank(rows.limit(0)).count() == 0
