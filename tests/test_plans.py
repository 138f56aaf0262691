"""Plan shape of the payments mart and invariance to the partition count."""

import re

from ledgermart import schemas
from ledgermart.operators import dimensions as dim
from ledgermart.operators import sizing
from ledgermart.operators.measures import MEASURES, account_day_measures
from ledgermart.plans import mart_history, marts
from ledgermart.sources.tables import LedgerTables
from ledgermart.streaming import payments


def test_payments_mart_scans_ledger_once_without_outer_join_or_python(spark, data_root):
    t = LedgerTables.from_parquet(spark, f"{data_root}/sf0.001")
    df = marts.publish(marts.corporate_payments(t), schemas.CORPORATE_PAYMENTS)
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert physical.count("operations.parquet") == 1
    assert "FullOuter" not in physical
    assert "Python" not in physical and "ArrowEval" not in physical
    assert "BroadcastHashJoin" in physical


def test_payments_mart_independent_of_partition_count(spark, data_root):
    t = LedgerTables.from_parquet(spark, f"{data_root}/odd")
    df = marts.publish(marts.corporate_payments(t), schemas.CORPORATE_PAYMENTS)
    before = sorted(map(tuple, df.collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, df.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_one_payments_row_per_grain(spark, data_root):
    t = LedgerTables.from_parquet(spark, f"{data_root}/odd")
    df = marts.corporate_payments(t)
    assert df.count() == df.select("AccountId", "ClientId", "CutoffDt").distinct().count()


def test_beyond_broadcast_bound_the_mart_is_unchanged(spark, data_root):
    from ledgermart.operators.measures import MartParams
    t = LedgerTables.from_parquet(spark, f"{data_root}/odd")
    small = marts.publish(marts.corporate_payments(t), schemas.CORPORATE_PAYMENTS)
    unbounded = marts.publish(marts.corporate_payments(t, MartParams(max_broadcast_accounts=0)),
                              schemas.CORPORATE_PAYMENTS)
    plan = unbounded._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [AccountCR" in plan or "ShuffledHashJoin [AccountCR" in plan
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(
        map(tuple, unbounded.collect()), key=repr)


def test_both_rounding_steps_share_one_shuffle_of_the_ledger(spark, data_root):
    t = LedgerTables.from_parquet(spark, f"{data_root}/sf0.001")
    physical = account_day_measures(marts.flagged_postings(t))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*CutoffDt", physical)) == 1


def test_the_account_mart_joins_payments_once(spark, data_root):
    t = LedgerTables.from_parquet(spark, f"{data_root}/sf0.001")
    payments = marts.publish(marts.corporate_payments(t), schemas.CORPORATE_PAYMENTS).localCheckpoint()
    plan = dim.enrich_account_client(payments, t.accounts, t.clients)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().apply(0)
    assert "Join" not in plan.children().apply(0).toString()


def test_large_inputs_are_dealt_out_in_more_partitions(spark, data_root, monkeypatch):
    operations = LedgerTables.from_parquet(spark, f"{data_root}/sf0.001").operations
    size = sizing.input_bytes(operations)
    assert size > 0 and sizing.input_bytes(spark.range(3)) == 0
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", size // 40)
    assert sizing.deal_out(operations, "AccountDb").rdd.getNumPartitions() >= 40


def test_a_task_gets_no_more_of_a_larger_input(spark, data_root, monkeypatch):
    operations = LedgerTables.from_parquet(spark, f"{data_root}/sf0.001").operations
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        for tasks in (20, 60):
            monkeypatch.setattr(sizing, "BYTES_PER_TASK", sizing.GROUPING_PART * sizing.input_bytes(operations) // tasks)
            assert sizing.deal_out(operations, "AccountDb").rdd.getNumPartitions() in (tasks, tasks + 1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", str(usual))


def test_streamed_totals_are_dealt_out_once(spark):
    money = ", ".join(f"{m.name} decimal(38,8)" for m in MEASURES)
    totals = spark.createDataFrame([], f"AccountId long, CutoffDt date, Currency string, Rate decimal(18,6), {money}")
    owners = spark.createDataFrame([], "AccountId long, ClientId long")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = payments.payments_from_totals(totals, owners)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
    assert plan.count("Exchange hashpartitioning") == 2  # totals and owners


def test_turnover_history_of_a_large_ledger_runs_in_more_partitions(spark, data_root, monkeypatch):
    t = LedgerTables.from_parquet(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", sizing.input_bytes(t.operations) // 40)
    history = mart_history.turnover_as_known(marts.priced_postings(t, keep=("LoadedAt",)), t.accounts)
    assert history.rdd.getNumPartitions() >= 40
