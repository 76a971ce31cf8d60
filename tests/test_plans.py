"""Physical-plan properties: every job stays in JVM expressions, filters
reach the scan, and windows are partitioned except over bounded relations
(days of a calendar, files of a table)."""

from __future__ import annotations

import inspect
import re

import pytest

from retainly.plans import catalog, churn, ledger, loans, payments, settlement, snapshots
from retainly.sources import tables

from .conftest import PINNED_AS_OF, table_dir

# Jobs that write tables or fit a model while being built are left out;
# their plans are covered by the pieces they are built from.
SKIP = {
    "loan_tables_load",
    "loan_sample_tables",
    "loan_daily_calendar",
    "collections_dedup",
    "total_charges_rejects",
    "churn_clean",
    "churn_features",
    "subscriber_csv_roundtrip",
    "sample_loan_calendar",
}
# Unpartitioned windows over relations bounded by the calendar or by the number
# of monthly exports.
BOUNDED_WINDOWS = {"daily_active_loans", "monthly_revenue_movements", "price_rise_churn_effect"}


def jobs():
    for module in (churn, snapshots, loans, ledger, payments, settlement, catalog):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name in SKIP or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                yield name, fn


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", list(jobs()))
def test_plan_is_jvm_only_and_partitioned(spark, name, fn):
    kwargs = {"as_of": PINNED_AS_OF} if "as_of" in inspect.signature(fn).parameters else {}
    plan = plan_of(fn(spark, table_dir("sf0.001"), **kwargs))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)
    if name not in BOUNDED_WINDOWS:
        assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), plan


def test_calendar_has_one_join_and_range_spread(spark):
    inst = spark.read.parquet(f"{table_dir('sf0.001')}/customer_instalments.parquet")
    coll = spark.read.parquet(f"{table_dir('sf0.001')}/customer_collections.parquet")
    plan = plan_of(loans.daily_calendar(loans.summarize_loans(inst, coll, as_of=PINNED_AS_OF), PINNED_AS_OF))
    assert len(re.findall(r"Join ", plan)) == 1
    assert "rangepartitioning(loan_id" in plan and "Generate explode" in plan


def test_activity_days_are_listed_as_dates(spark):
    plan = plan_of(loans.loan_activity_days(spark, table_dir("sf0.001"), as_of=PINNED_AS_OF))
    # One row per loan and day: nothing is left to compute on these rows.
    assert re.search(r"^\s*\+- Generate explode\(CASE WHEN .* THEN sequence\(cast\(_start\S* as date\)", plan, re.M), plan


def test_repair_reads_instalments_once_and_joins_once(spark):
    base = table_dir("sf0.001")
    plan = plan_of(settlement.repair_payments(tables.read_collections(spark, base), tables.read_instalments(spark, base)))
    assert len(re.findall(r"FileScan [^\n]*customer_instalments", plan)) == 1
    assert len(re.findall(r"Join ", plan)) == 1


def test_filters_reach_the_scan(spark):
    base = table_dir("sf0.001")
    plan = plan_of(loans.discounted_instalments(spark, base))
    assert "PushedFilters: [IsNotNull(discount), GreaterThan(discount,0.00)]" in plan
    plan = plan_of(payments.payment_history(spark, base, loan_id="x"))
    assert "EqualTo(loan_id,x)" in plan


def test_running_total_windows_per_day_not_per_row(spark):
    plan = plan_of(ledger.running_paid(spark, table_dir("sf0.001")))
    # The window input is the per-(loan, day) aggregate.
    assert re.search(r"Window \[sum\(total_paid", plan)
