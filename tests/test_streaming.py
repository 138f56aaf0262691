"""Streaming jobs give the batch results, whatever the batch boundaries,
and survive a stop and restart from their checkpoint."""

import datetime
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgermart import jobs, schemas
from ledgermart.sources.tables import LedgerTables
from ledgermart.streaming import monitoring, payments
from ledgermart.streaming.sources import posting_stream
from tests.comparison import rows_of, same_rows


def _arrivals(spark, operations, folder, files):
    """Write the ledger as `files` Parquet files in LoadedAt order, one write each."""
    ordered = operations.withColumn("_slot", F.ntile(files).over(Window.orderBy("LoadedAt")))
    for i in range(1, files + 1):
        (ordered.where(F.col("_slot") == i).drop("_slot").coalesce(1)
         .write.mode("append").parquet(folder))


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return LedgerTables.from_parquet(spark, f"{data_root}/odd")


def _batch_mart(spark, data_root):
    return jobs.merge_debit_credit(spark, f"{data_root}/odd").select(
        *schemas.CORPORATE_PAYMENTS.fieldNames())


def test_streamed_payments_mart_equals_batch_mart(spark, data_root, odd, tmp_path):
    source = str(tmp_path / "arrivals")
    _arrivals(spark, odd.operations, source, 5)
    targets = payments.StreamTargets(str(tmp_path / "out"))
    q = payments.start_payments_stream(posting_stream(spark, source, 2), odd.clients,
                                       odd.accounts, odd.rates, targets, str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = payments.read_stream_payments(spark, targets)
    cols = schemas.CORPORATE_PAYMENTS.fieldNames()
    ok, msg = same_rows(rows_of(got.toPandas(), cols),
                        rows_of(_batch_mart(spark, data_root).toPandas(), cols))
    assert ok, msg
    keys = ["AccountId", "ClientId", "CutoffDt", "TotalAmt"]
    ok, msg = same_rows(rows_of(payments.read_stream_turnover(spark, targets).toPandas(), keys),
                        rows_of(jobs.null_safe_total(spark, f"{data_root}/odd").toPandas(), keys))
    assert ok, msg


def test_replayed_batches_count_once_and_storage_stays_bounded(spark, data_root, odd, tmp_path):
    targets = payments.StreamTargets(str(tmp_path / "out"))
    write = payments.payments_batch_writer(odd.clients, odd.accounts, odd.rates, targets)
    part = F.pmod(F.xxhash64(*odd.operations.columns), F.lit(4))
    for batch_id in (0, 1, 1, 2, 3, 3):
        write(odd.operations.where(part == batch_id), batch_id)
    cols = schemas.CORPORATE_PAYMENTS.fieldNames()
    ok, msg = same_rows(rows_of(payments.read_stream_payments(spark, targets).toPandas(), cols),
                        rows_of(_batch_mart(spark, data_root).toPandas(), cols))
    assert ok, msg
    for day in (tmp_path / "out" / "day_totals").glob("CutoffDt=*"):
        assert {slot.name for slot in day.iterdir()} <= {"slot=0", "slot=1"}


def test_payments_stream_resumes_after_stop(spark, data_root, odd, tmp_path):
    source = str(tmp_path / "arrivals")
    _arrivals(spark, odd.operations, source, 6)
    targets = payments.StreamTargets(str(tmp_path / "out"))
    ckpt = str(tmp_path / "ckpt")
    first = payments.start_payments_stream(posting_stream(spark, source, 1), odd.clients,
                                           odd.accounts, odd.rates, targets, ckpt,
                                           available_now=False)
    while first.lastProgress is None or first.lastProgress["batchId"] < 1:
        time.sleep(0.05)
    first.stop()
    second = payments.start_payments_stream(posting_stream(spark, source, 1), odd.clients,
                                            odd.accounts, odd.rates, targets, ckpt)
    second.awaitTermination()
    cols = schemas.CORPORATE_PAYMENTS.fieldNames()
    ok, msg = same_rows(rows_of(payments.read_stream_payments(spark, targets).toPandas(), cols),
                        rows_of(_batch_mart(spark, data_root).toPandas(), cols))
    assert ok, msg


def _posting(debit, day, loaded, amount="10,00", comment="аванс"):
    return (debit, 20, datetime.date.fromisoformat(day), amount, "RUB", comment,
            datetime.datetime.fromisoformat(loaded))


def test_late_postings_and_redeliveries(spark, tmp_path):
    # made-up postings for the test: on time, eight days late, a genuine repeat
    # in one file and a re-delivery in a later file
    rows = [
        _posting(1, "2020-01-10", "2020-01-11 06:00:00"),
        _posting(1, "2020-01-10", "2020-01-11 06:00:00"),
        _posting(2, "2020-01-10", "2020-01-17 23:59:59"),
        _posting(3, "2020-01-10", "2020-01-18 00:00:00"),
        _posting(1, "2020-01-10", "2020-01-25 06:00:00"),
        _posting(4, "2020-01-20", "2020-01-21 06:00:00"),
    ]
    df = spark.createDataFrame(rows, schemas.OPERATIONS_LOADED)
    source = str(tmp_path / "arrivals")
    _arrivals(spark, df, source, 3)
    out = str(tmp_path / "late")
    for q in monitoring.start_late_postings(posting_stream(spark, source), out,
                                            str(tmp_path / "ckpt-late")):
        q.awaitTermination()
    got = {(r.DateOp.isoformat(), r.on_time, r.late)
           for r in monitoring.read_late_postings(spark, out).collect()}
    assert got == {("2020-01-10", 3, 2), ("2020-01-20", 1, 0)}

    target = str(tmp_path / "dedup")
    q = monitoring.start_redelivery_filter(posting_stream(spark, source), target,
                                           str(tmp_path / "ckpt-dedup"))
    q.awaitTermination()
    redelivered = monitoring.read_redelivered(spark, target).collect()
    assert [(r.AccountDb, r.LoadedAt.isoformat(sep=" ")) for r in redelivered] == [
        (1, "2020-01-25 06:00:00")]
    assert monitoring.read_clean_ledger(spark, target).count() == len(rows) - 1


def test_one_delivery_in_several_batches_counts_every_row(spark, tmp_path):
    # made-up postings for the test: one delivery, so all rows arrive at one time
    rows = [_posting(n, "2020-01-10", "2020-01-11 06:00:00") for n in range(12)]
    source = tmp_path / "arrivals"
    for part in range(4):
        (spark.createDataFrame(rows[part * 3:part * 3 + 3], schemas.OPERATIONS_LOADED).coalesce(1)
         .write.mode("append").parquet(str(source)))
    for limit in (8, 30):
        out = str(tmp_path / f"late-{limit}")
        for q in monitoring.start_late_postings(posting_stream(spark, str(source), 1), out,
                                                str(tmp_path / f"ckpt-{limit}"), late_after_days=limit):
            q.awaitTermination()
        assert [tuple(r)[1:] for r in monitoring.read_late_postings(spark, out).collect()] == [(12, 0)]


def test_redelivery_filter_finds_nothing_in_its_own_output(spark, tmp_path):
    # made-up postings for the test, one of them delivered twice
    rows = [_posting(1, "2020-01-10", "2020-01-11 06:00:00"), _posting(1, "2020-01-10", "2020-01-12 06:00:00")]
    source = str(tmp_path / "arrivals")
    spark.createDataFrame(rows, schemas.OPERATIONS_LOADED).coalesce(1).write.parquet(source)
    found = []
    for turn in ("first", "second"):
        target = str(tmp_path / turn)
        monitoring.start_redelivery_filter(posting_stream(spark, source), target,
                                           str(tmp_path / f"ckpt-{turn}")).awaitTermination()
        found.append(monitoring.read_redelivered(spark, target).count())
        source = str(tmp_path / f"clean-{turn}")
        monitoring.read_clean_ledger(spark, target).write.parquet(source)
    assert found == [1, 0]
    stored = spark.read.parquet(str(tmp_path / "first" / "first_loaded"))
    plan = monitoring.days_of(stored, spark.createDataFrame(rows, schemas.OPERATIONS_LOADED))
    text = plan._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in text and "DateOp" in text.split("PartitionFilters: [")[1].split("]")[0]


def test_only_postings_that_may_be_redeliveries_are_compared(spark):
    # made-up digests for the test: 1 twice in one file, 2 in two files, 3 delivered before
    at = [datetime.datetime(2020, 1, day, 6) for day in (11, 12)]
    batch = spark.createDataFrame([(1, at[0]), (1, at[0]), (2, at[0]), (2, at[1]), (3, at[0]), (4, at[1])],
                                  "_digest long, LoadedAt timestamp")
    stored = spark.createDataFrame([(3,), (9,)], "_digest long")
    assert {r[0] for r in monitoring.doubtful_digests(batch, stored).collect()} == {2, 3}
    assert {r[0] for r in monitoring.doubtful_digests(batch, None).collect()} == {2}
