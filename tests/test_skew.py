"""Skew: one made-up loan holding about half of all payment rows must not
land in a single task. Task metrics come from Spark's event log in the
scratch folder; broadcast joins are switched off so the shuffle paths used
on large tables are the ones measured."""

from __future__ import annotations

import glob
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from retainly.plans import ledger, loans, payments, settlement
from retainly.sources import tables
from retainly.sources.schemas import COLLECTIONS, INSTALMENTS

from retainly.operators import relational
from retainly.plans import reference_sql, reference_sql_names

from .conftest import PINNED_AS_OF, diff_with_sql, pin_as_of, table_dir

HOT_ROWS = 40_000
HOT = "hot-loan"


@pytest.fixture(scope="module")
def skewed_dir(spark, scratch):
    base = f"{scratch}/skewed"
    odd = table_dir("odd")
    inst = tables.read_instalments(spark, odd)
    coll = tables.read_collections(spark, odd)
    partner = inst.select("partner_id").first()[0]
    # Made-up rows: a hot loan with two instalments and many payments spread
    # over a year, recorded balances left empty.
    hot_inst = spark.createDataFrame(
        [(HOT, partner, None, None, None, None, None)], INSTALMENTS
    ).select(
        "loan_id", "partner_id", F.lit(0).cast("decimal(14,2)").alias("discount"),
        F.lit(500000).cast("decimal(14,2)").alias("amount_to_pay"),
        F.lit("2024-01-01 08:00:00").cast("timestamp_ntz").alias("created_at"),
        "entered_at", "deleted_at",
    )
    ids = spark.range(HOT_ROWS)
    hot_coll = ids.select(
        F.lit(partner).alias("partner_id"),
        F.lit(HOT).alias("loan_id"),
        (F.lit(1) + F.col("id") % 100).cast("decimal(14,2)").alias("amount_paid"),
        F.lit(None).cast("decimal(14,2)").alias("self_payment"),
        F.lit(None).cast("decimal(14,2)").alias("auto_debit"),
        F.lit(None).cast("decimal(14,2)").alias("balance_before"),
        F.lit(None).cast("decimal(14,2)").alias("balance_after"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 365).cast("int")).alias("paid_at"),
        F.lit("2024-06-01 12:00:00").cast("timestamp_ntz").alias("created_at"),
    )
    inst.unionByName(hot_inst).unionByName(hot_inst).write.parquet(f"{base}/customer_instalments.parquet")
    coll.unionByName(hot_coll.select(*COLLECTIONS.fieldNames())).repartition(8).write.parquet(
        f"{base}/customer_collections.parquet"
    )
    # Subscribers are not part of the skewed set, but the SQL views expect them.
    tables.read_subscribers(spark, odd).write.parquet(f"{base}/subscribers.parquet")
    tables.read_snapshots(spark, odd).write.parquet(f"{base}/subscriber_snapshots.parquet")
    return base


def _task_metrics(scratch, group: str) -> list[dict]:
    """The metrics of every task in the jobs of ``group``."""
    deadline = time.time() + 60
    while True:
        stages, ended, metrics = set(), 0, []
        events = []
        for path in glob.glob(f"{scratch}/events/*"):
            if os.path.isdir(path):
                continue
            with open(path, encoding="utf-8") as fh:
                events += [json.loads(line) for line in fh if line.strip()]
        jobs = set()
        for ev in events:
            if ev.get("Event") == "SparkListenerJobStart" and (ev.get("Properties") or {}).get("spark.jobGroup.id") == group:
                jobs.add(ev["Job ID"])
                stages.update(ev.get("Stage IDs", []))
        for ev in events:
            if ev.get("Event") == "SparkListenerJobEnd" and ev.get("Job ID") in jobs:
                ended += 1
            if ev.get("Event") == "SparkListenerTaskEnd" and ev.get("Stage ID") in stages:
                metrics.append(ev.get("Task Metrics") or {})
        if jobs and ended == len(jobs):
            return metrics
        if time.time() > deadline:
            raise AssertionError(f"event log for {group} incomplete")
        time.sleep(1)


def _max_task_records(spark, scratch, group: str) -> int:
    """Largest shuffle-read record count of one task in the jobs of ``group``."""
    return max((m.get("Shuffle Read Metrics") or {}).get("Total Records Read", 0) for m in _task_metrics(scratch, group))


JOBS = {
    "running_paid": ledger.running_paid,
    "payment_labels": ledger.payment_labels,
    "payment_milestones": ledger.payment_milestones,
    "loan_running_balance": ledger.loan_running_balance,
    "loan_status_ledger": lambda s, d: ledger.loan_status_ledger(s, d, as_of=PINNED_AS_OF),
    "loan_events_with_balances": ledger.loan_events_with_balances,
    "loan_summary": lambda s, d: loans.loan_summary(s, d, as_of=PINNED_AS_OF),
    "loan_daily_balance": lambda s, d: loans.loan_daily_balance(s, d, as_of=PINNED_AS_OF),
    "partner_portfolio_summary": loans.partner_portfolio_summary,
    "instalment_balance": loans.instalment_balance,
    "cross_partner_payments": payments.cross_partner_payments,
    "duplicate_collections": payments.duplicate_collections,
    "unallocated_payment_aging": payments.unallocated_payment_aging,
    "loan_payment_gaps": payments.loan_payment_gaps,
    "instalment_payment_allocation": settlement.instalment_payment_allocation,
    "misposted_payment_repair": settlement.misposted_payment_repair,
    "lender_month_end_close": settlement.lender_month_end_close,
}


SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    # Without coalescing, a task's records reflect how keys are spread.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def at_scale_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_hot_loan_is_not_one_task(spark, scratch, skewed_dir, at_scale_settings, name):
    group = f"skew-{name}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        JOBS[name](spark, skewed_dir).write.format("noop").mode("overwrite").save()
    finally:
        spark.sparkContext.setJobGroup("", "")
    most = _max_task_records(spark, scratch, group)
    assert most < HOT_ROWS / 2, most


@pytest.mark.parametrize("name", ["payment_labels", "loan_running_balance", "payment_milestones", "running_paid"])
def test_salted_results_match_plain_joins(spark, skewed_dir, at_scale_settings, monkeypatch, name):
    salted = JOBS[name](spark, skewed_dir)
    monkeypatch.setattr(relational, "hot_key_hashes", lambda *args: [])
    plain = JOBS[name](spark, skewed_dir)
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()


def test_running_balance_deals_payments_out_once(spark, scratch, at_scale_settings):
    base = table_dir("sf0.01")
    payments_once = tables.read_collections(spark, base).select("partner_id", "loan_id", "amount_paid", "paid_at").repartition(16, "loan_id")
    jobs = {"shuffled-balances": lambda: ledger.loan_running_balance(spark, base), "shuffled-payments": lambda: payments_once}
    shuffled = []
    for group, job in jobs.items():
        spark.sparkContext.setJobGroup(group, group)
        try:
            job().write.format("noop").mode("overwrite").save()
        finally:
            spark.sparkContext.setJobGroup("", "")
        shuffled.append(sum(m["Shuffle Write Metrics"]["Shuffle Bytes Written"] for m in _task_metrics(scratch, group) if m))
    # Besides the payments, the instalments and the keys of both are dealt out.
    assert shuffled[0] < 4 * shuffled[1], shuffled


def test_running_balance_takes_more_tasks_for_more_payments(spark, skewed_dir, at_scale_settings, monkeypatch):
    usual = ledger.loan_running_balance(spark, skewed_dir)
    monkeypatch.setattr(ledger, "PAYMENTS_PER_TASK", 2_000)
    spread = ledger.loan_running_balance(spark, skewed_dir)
    assert spread.rdd.getNumPartitions() > usual.rdd.getNumPartitions()
    assert usual.exceptAll(spread).isEmpty() and spread.exceptAll(usual).isEmpty()


def test_every_heavy_key_is_found(spark):
    # 300 keys that each hold more than a 400th of the rows.
    rows = spark.range(30_000).selectExpr("cast(id % 300 as string) as loan_id")
    assert list(relational.hot_key_hashes(rows, ["loan_id"], partitions=400).values()) == [2] * 300


def test_equal_rows_and_missing_keys_are_spread(spark, scratch, at_scale_settings):
    # Made-up rows: half of them equal, and nearly half without a key.
    spark.range(20_000).selectExpr("if(id < 10000, 'hot', if(id < 19000, null, cast(id as string))) as k").write.parquet(f"{scratch}/equal")
    big = spark.read.parquet(f"{scratch}/equal")
    small = big.where("k is not null").distinct().selectExpr("k", "length(k) as n")
    joined = relational.salted_join(big, small, ["k"], "left", spread=relational.scan_position())
    assert joined.count() == 20_000 and joined.where("n is null").count() == 9_000
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 5_000


@pytest.mark.parametrize("name", sorted(set(JOBS) & set(reference_sql_names())))
def test_salted_results_match_reference_sql(spark, scratch, skewed_dir, at_scale_settings, name):
    result = diff_with_sql(JOBS[name](spark, skewed_dir), pin_as_of(reference_sql(name)), skewed_dir, scratch)
    assert result["missing"] == 0 and result["extra"] == 0 and result["got"] == result["want"], result
