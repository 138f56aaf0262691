"""File round trips: semicolon CSV, partitioned marts, dimension snapshots."""

import datetime
import os

import pytest

from ledgermart import schemas
from ledgermart.sources.marts import mart_days, read_mart, write_mart

# Made-up registry rows for the test: quoting, Cyrillic, blanks, empty text.
CLIENTS = [
    (1, 'ООО «Ромашка»; филиал', "Ю", "ООО", datetime.date(2001, 2, 3)),
    (2, 'ИП "Иванов"', "Ю", "ИП", None),
    (3, "Петров\nПётр", "Ф", None, datetime.date(1999, 12, 31)),
    (4, "  two  blanks  ", " Ф", "", datetime.date(2010, 1, 1)),
    (None, None, None, None, None),
]


def _mart(spark, rows):
    n = None
    data = [(a, c, 1.0, n, n, n, n, n, n, datetime.date.fromisoformat(d)) for a, c, d in rows]
    return spark.createDataFrame(data, schemas.CORPORATE_PAYMENTS)


def test_sink_replaces_every_earlier_day(spark, tmp_path):
    target = str(tmp_path / "mart")
    write_mart(_mart(spark, [(1, 1, "2019-06-30"), (1, 1, "2020-01-02")]), target)
    write_mart(_mart(spark, [(2, 1, "2020-01-02"), (3, 1, "2020-01-03")]), target)
    days = {r.CutoffDt.isoformat(): r.rows for r in mart_days(spark, target,
                                                               schemas.CORPORATE_PAYMENTS).collect()}
    assert days == {"2020-01-02": 1, "2020-01-03": 1}
    assert not os.path.exists(os.path.join(target, "CutoffDt=2019-06-30"))


def test_dynamic_write_keeps_untouched_days(spark, tmp_path):
    target = str(tmp_path / "mart")
    write_mart(_mart(spark, [(1, 1, "2020-01-01"), (1, 1, "2020-01-02")]), target)
    kept = sorted(os.listdir(os.path.join(target, "CutoffDt=2020-01-01")))
    write_mart(_mart(spark, [(5, 1, "2020-01-02")]), target, only_present_days=True)
    assert sorted(os.listdir(os.path.join(target, "CutoffDt=2020-01-01"))) == kept
    got = {(r.AccountId, r.CutoffDt.isoformat()) for r in
           read_mart(spark, target, schemas.CORPORATE_PAYMENTS).collect()}
    assert got == {(1, "2020-01-01"), (5, "2020-01-02")}


def test_empty_mart_reads_as_zero_rows(spark, tmp_path):
    target = str(tmp_path / "empty")
    write_mart(_mart(spark, []), target)
    df = read_mart(spark, target, schemas.CORPORATE_INFO)
    assert df.count() == 0 and df.columns[-1] == "CutoffDt"


def test_an_unfinished_mart_is_refused(spark, tmp_path):
    """A folder with days but without the commit's marker is what a stopped build leaves."""
    target = str(tmp_path / "unfinished")
    day = datetime.date(2020, 1, 1)
    rows = spark.createDataFrame([(1, "a", "b", "c", None, 1.0, day)], schemas.CORPORATE_INFO)
    (rows.write.partitionBy("CutoffDt")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(target))
    with pytest.raises(RuntimeError):
        read_mart(spark, target, schemas.CORPORATE_INFO)
    assert read_mart(spark, target, schemas.CORPORATE_INFO, require_complete=False).count() == 1
