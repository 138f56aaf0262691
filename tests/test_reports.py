"""Approximate and sampled reports against exact brute-force answers."""

import math
import re
import unicodedata

import pytest

from ledgermart import jobs
from ledgermart.plans import reports


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def test_sample_is_deterministic_and_within_bounds(spark, folder):
    ops = spark.read.parquet(f"{folder}/operations.parquet")
    n = {r[0]: r[1] for r in ops.groupBy("DateOp").count().collect()}
    first = jobs.sample_postings_by_day(spark, folder)
    counts = {r[0]: r[1] for r in first.groupBy("DateOp").count().collect()}
    for day, total in n.items():
        fn = 0.01 * total
        assert fn - 3 * math.sqrt(fn) - 2 <= counts.get(day, 0) <= fn + 3 * math.sqrt(fn) + 2
    again = jobs.sample_postings_by_day(spark, folder)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, again.collect()))


def test_quantiles_are_within_rank_error(spark, folder):
    priced = jobs.join_effective_rate(spark, folder).where("value IS NOT NULL").toPandas()
    got = jobs.approx_amount_quantiles(spark, folder).toPandas()
    for r in got.itertuples():
        values = sorted(priced.loc[priced["DateOp"] == r.DateOp, "value"])
        assert r.postings == len(values)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(values) + 1


def test_heavy_words_match_exact_counts(spark, folder):
    comments = [r.Comment for r in spark.read.parquet(f"{folder}/operations.parquet")
                .where("Comment IS NOT NULL").select("Comment").collect()]
    counts = {}
    for text in comments:
        for w in set(re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", text).lower())):
            counts[w] = counts.get(w, 0) + 1
    n = len(comments)
    got = {r.word: r.rows for r in jobs.heavy_comment_words(spark, folder).collect()}
    assert {w for w, c in counts.items() if c > 0.011 * n} <= set(got)
    assert all(counts.get(w, 0) >= 0.009 * n and abs(counts[w] - c) <= 0.001 * n
               for w, c in got.items())


def test_daily_sample_keeps_its_size_and_ignores_layout(spark, data_root):
    from ledgermart.plans.reports import sample_by_day

    ops = spark.read.parquet(f"{data_root}/sf0.001/operations.parquet")
    sizes = {r[0]: r[1] for r in ops.groupBy("DateOp").count().collect()}
    sample = sorted(map(repr, sample_by_day(ops, 0.1).collect()))
    got = {r[0]: r[1] for r in sample_by_day(ops, 0.1).groupBy("DateOp").count().collect()}
    assert all(abs(got.get(day, 0) - n * 0.1) <= 0.5 for day, n in sizes.items())
    assert sorted(map(repr, sample_by_day(ops.repartition(5), 0.1).collect())) == sample


def test_account_and_client_marts_are_compared_with_one_shuffle_each(spark):
    account = spark.createDataFrame(
        [(1, 10, "2020-01-01", 5.5), (1, 10, "2020-01-01", 5.5), (1, 11, "2020-01-01", 5.5), (2, 12, "2020-01-01", 1.0)],
        "ClientId long, AccountId long, CutoffDt string, TotalAmt double")
    client = spark.createDataFrame([(1, "2020-01-01", 11.0), (3, "2020-01-01", 2.0)],
                                   "ClientId long, CutoffDt string, TotalAmt double")
    found = reports.reconcile_account_and_client(account, client)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert {(r.ClientId, r.account_total, r.client_total, r.difference) for r in found.collect()} == {
        (1, 11, 11, 0), (2, 1, None, None), (3, None, 2, None)}
