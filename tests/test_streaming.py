"""Streaming jobs: the final tables equal the batch aggregates whatever the
arrival batches, and restarts neither lose nor double count rows."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from retainly.sources import tables
from retainly.streaming import payments as S

from .conftest import table_dir


def _land(df, landing: str, files: int) -> None:
    df.repartition(files).write.mode("append").parquet(landing)


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _folders(scratch: str) -> dict:
    base = os.path.join(scratch, "stream", uuid.uuid4().hex)
    return {k: f"{base}/{k}" for k in ("landing", "landing2", "state", "checkpoint", "out")}


def test_loan_balances_survive_restarts(spark, scratch):
    coll = tables.read_collections(spark, table_dir("odd"))
    first, second = coll.randomSplit([0.5, 0.5], seed=7)
    f = _folders(scratch)
    _land(first, f["landing"], 3)
    S.run_loan_balances(spark, f["landing"], f["state"], f["checkpoint"], max_files_per_trigger=1)
    # A restart with nothing new changes nothing.
    S.run_loan_balances(spark, f["landing"], f["state"], f["checkpoint"])
    _land(second, f["landing"], 2)
    got = S.run_loan_balances(spark, f["landing"], f["state"], f["checkpoint"], max_files_per_trigger=1)
    assert _same(got, S.loan_balance_updates(coll))


def test_newest_batch_is_known_without_reading_the_log(spark, scratch):
    f = _folders(scratch)
    write = S.upsert_writer(f["state"])
    for batch in (2, 10, 9):
        write(spark.range(3), batch)
    log = spark.read.parquet(f["state"])
    spark.sparkContext.setJobGroup(f["state"], "newest batch")
    assert S.last_batch(log) == 10
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(f["state"])
    assert log.agg(F.max(S.BATCH_COL)).first()[0] == 10
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(f["state"])
    spark.sparkContext.setJobGroup("", "")
    assert S.last_batch(spark.range(1)) == -1


def test_daily_collections_take_late_rows(spark, scratch):
    coll = tables.read_collections(spark, table_dir("odd"))
    # Late rows (value date long before recording) arrive last.
    late = F.datediff(F.to_date("created_at"), F.col("paid_at")) > 14
    on_time = coll.where(~F.coalesce(late, F.lit(False)))
    late_rows = coll.where(F.coalesce(late, F.lit(False)))
    assert late_rows.count() > 0
    f = _folders(scratch)
    _land(on_time, f["landing"], 2)
    S.run_daily_collections(spark, f["landing"], f["state"], f["checkpoint"])
    _land(late_rows, f["landing"], 1)
    got = S.run_daily_collections(spark, f["landing"], f["state"], f["checkpoint"])
    assert _same(got, S.daily_collection_updates(coll))


def test_event_log_appends_once(spark, scratch):
    base = table_dir("sf0.001")
    inst = tables.read_instalments(spark, base)
    coll = tables.read_collections(spark, base)
    f = _folders(scratch)
    _land(inst, f["landing"], 2)
    _land(coll.limit(1000), f["landing2"], 2)
    S.run_loan_events(spark, f["landing"], f["landing2"], f["out"], f["checkpoint"], 1)
    S.run_loan_events(spark, f["landing"], f["landing2"], f["out"], f["checkpoint"], 1)
    _land(coll.exceptAll(coll.limit(1000)), f["landing2"], 1)
    got = S.run_loan_events(spark, f["landing"], f["landing2"], f["out"], f["checkpoint"], 1)
    from retainly.plans.ledger import event_log

    assert _same(got, event_log(inst, coll))


def test_incremental_load_exactly_once(spark, scratch):
    coll = tables.read_collections(spark, table_dir("odd"))
    a, b = coll.randomSplit([0.3, 0.7], seed=3)
    f = _folders(scratch)
    _land(a, f["landing"], 2)
    S.run_incremental_load(spark, f["landing"], f["out"], f["checkpoint"], 1)
    S.run_incremental_load(spark, f["landing"], f["out"], f["checkpoint"], 1)
    _land(b, f["landing"], 3)
    got = S.run_incremental_load(spark, f["landing"], f["out"], f["checkpoint"], 1)
    assert _same(got, coll)
