"""Bursts found in a stream against a plain version, on postings made up for the test."""

import random
import time
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from ledgermart import schemas
from ledgermart.streaming import bursts
from ledgermart.streaming.sources import posting_stream

NOON = datetime(2020, 1, 1, 12, tzinfo=timezone.utc)


def _postings(seed):
    rng = random.Random(seed)
    at, rows = 0, []
    for _ in range(400):
        at += rng.choice([0, 1, 30, 120, 400, 599, 600, 601])
        rows.append((rng.choice([None, 1, 1, 1, 1, 2, 3]), rng.choice([None, 7, 8, 9]), None, "1,00", "RUB", None,
                     NOON + timedelta(seconds=at, microseconds=rng.choice([0, 0, 999_999]))))
    return sorted(rows, key=lambda r: r[6])


def _plain(rows, gap, least):
    series = defaultdict(list)
    for payer, payee, *_, at in rows:
        if payer is not None:
            runs = series[payer]
            if not runs or at - runs[-1][-1][0] >= timedelta(seconds=gap):
                runs.append([])
            runs[-1].append((at, payee))
    return {(payer, run[0][0], run[-1][0], len(run), len({p for _, p in run} - {None}))
            for payer, runs in series.items() for run in runs if len(run) >= least}


def _rows(df):
    rows = [(r.AccountDb, r.started.astimezone(timezone.utc), r.ended.astimezone(timezone.utc), r.postings, r.payees)
            for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("files, stop", [(1, False), (7, False), (7, True)])
def test_streamed_bursts_equal_plain_ones(spark, tmp_path, files, stop):
    rows = _postings(files)
    source, target, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for i in range(files):
        part = rows[i * len(rows) // files:(i + 1) * len(rows) // files]
        spark.createDataFrame(part, schemas.OPERATIONS_LOADED).coalesce(1).write.mode("append").parquet(source)
    if stop:
        query = bursts.start_burst_watch(posting_stream(spark, source), target, checkpoint, available_now=False)
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] < 2):
            time.sleep(0.05)
        query.stop()
    bursts.start_burst_watch(posting_stream(spark, source), target, checkpoint).awaitTermination()
    want = _plain(rows, 600, 5)
    assert len(want) > 5 and _rows(bursts.read_bursts(spark, target)) == want
    over = {b for b in want if rows[-1][6] - b[2] >= timedelta(seconds=600)}
    assert _rows(bursts.read_bursts(spark, target, with_open=False)) == over


def test_no_payers_no_bursts(spark, tmp_path):
    rows = [(None, 7, None, "1,00", "RUB", None, NOON)] * 9
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame(rows, schemas.OPERATIONS_LOADED).write.parquet(source)
    bursts.start_burst_watch(posting_stream(spark, source), target, str(tmp_path / "checkpoint")).awaitTermination()
    assert bursts.read_bursts(spark, target).count() == 0
