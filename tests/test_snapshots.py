"""Hand-computed cases and laws of the reports on monthly subscriber exports,
and of the account table and survival curve."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from retainly.plans import churn, snapshots

from .conftest import table_dir
from .helpers import Day, snap, sub, write_tables

JAN, FEB, MAR, APR, MAY = (Day(2024, m, 1) for m in range(1, 6))


def test_history_has_a_row_per_unchanged_period(spark, scratch):
    rows = [
        snap(JAN, contract="One year"),
        snap(FEB, contract=" one YEAR"),
        snap(APR, charges=25.0),  # no row in March
        snap(APR, charges=99.0, tenure=4),  # corrected by the row with the higher tenure
        snap(MAY, charges=25.0, contract=None),
        snap(JAN, cid="b", charges=float("nan")),
        snap(FEB, cid="b", charges=None),
        snap(FEB, cid="A"),
    ]
    base = write_tables(spark, scratch, snapshots=rows)
    name = f"history_{uuid.uuid4().hex}"
    history = lambda b: sorted((r.customerID, r.valid_from, r.valid_to, r.Contract, r.MonthlyCharges, r.snapshots) for r in snapshots.subscriber_history(spark, b, name).collect())
    want = [
        ("A", FEB, None, "One year", 20.0, 1),
        ("a", JAN, APR, "One year", 20.0, 2),
        ("a", APR, MAY, "One year", 25.0, 1),
        ("a", MAY, None, None, 25.0, 1),
        ("b", JAN, None, "One year", None, 2),
    ]
    assert history(base) == want and spark.table(name).count() == 5
    assert history(write_tables(spark, scratch, snapshots=rows[::-1] + rows[:4])) == want


def test_revenue_movements_carry_missing_accounts_over(spark, scratch):
    rows = [
        snap(JAN, "a", charges=10.0), snap(MAR, "a", charges=12.0), snap(APR, "a", charges=12.0, churn="Yes"), snap(APR, "a", charges=12.0), snap(MAY, "a", charges=9.0),
        snap(JAN, "b", charges=30.0), snap(FEB, "b", charges=25.0), snap(FEB, "b", charges=20.0), snap(FEB, "b", charges=None),
        snap(MAR, "c", charges=float("nan")), snap(MAR, "d", charges=5.0, churn="Yes"), snap(APR, "d", charges=5.0, churn="yes"),
    ]
    got = snapshots.monthly_revenue_movements(spark, write_tables(spark, scratch, snapshots=rows)).orderBy("snapshot_date").collect()
    assert [tuple(r) for r in got] == [
        (JAN, 0.0, 40.0, 0.0, 0.0, 0.0, 0.0, 40.0, 2, 0, None),
        (FEB, 40.0, 0.0, 0.0, 0.0, 5.0, 0.0, 35.0, 2, 0, 0.0),
        (MAR, 35.0, 0.0, 0.0, 2.0, 0.0, 0.0, 37.0, 3, 0, 0.0),
        (APR, 37.0, 5.0, 0.0, 0.0, 0.0, 12.0, 30.0, 3, 1, pytest.approx(1 / 3)),
        (MAY, 30.0, 0.0, 9.0, 0.0, 0.0, 0.0, 39.0, 4, 0, 0.0),
    ]


def test_cohorts_count_returning_accounts_again(spark, scratch):
    rows = [
        snap(JAN, "a"), snap(FEB, "a", churn="Yes"), snap(APR, "a"),
        snap(JAN, "b"),
        snap(FEB, "c", churn="Yes"), snap(FEB, "c"),
    ]
    got = snapshots.subscriber_cohort_retention(spark, write_tables(spark, scratch, snapshots=rows)).orderBy("cohort", "snapshot_date").collect()
    assert [tuple(r) for r in got] == [
        (JAN, JAN, 0, 2, 2, 1.0), (JAN, FEB, 1, 2, 1, 0.5), (JAN, APR, 3, 2, 2, 1.0),
        (FEB, FEB, 0, 1, 0, 0.0), (FEB, APR, 2, 1, 0, 0.0),
    ]


def test_tenure_counts_full_months_since_the_last_export(spark, scratch):
    rows = [
        snap(JAN, "a", 11), snap(JAN, "a", 10), snap(MAY, "a", 99),
        snap(JAN, "b", None), snap(JAN, "c", churn="Yes"), snap(JAN, "c"), snap(MAY, "d"), snap(Day(2024, 1, 16), "e", 0), snap(FEB, "f", 72),
    ]
    base = write_tables(spark, scratch, snapshots=rows)
    got = {r.customerID: tuple(r)[1:] for r in snapshots.subscriber_tenure_at_date(spark, base, "2024-03-15").collect()}
    assert got == {"a": (JAN, 13, "13-24"), "b": (JAN, None, None), "e": (Day(2024, 1, 16), 1, "0-12"), "f": (FEB, 73, None)}


def test_price_rises_are_compared_with_steady_prices(spark, scratch):
    quiet = lambda cid, *charges, last="No": [snap(d, cid, charges=c, churn=last if i + 1 == len(charges) else "No") for i, (d, c) in enumerate(zip((JAN, FEB, MAR, APR), charges))]
    rows = [
        *quiet("raised", 10.0, 12.0, 12.0, 12.0, last="Yes"), *quiet("steady", 10.0, 10.0, 10.0, 10.0), *quiet("left", 10.0, 10.0, last="Yes"),
        *quiet("cut", 10.0, 9.0, 9.0, 9.0), snap(JAN, "gap", charges=1.0), snap(MAR, "gap", charges=2.0),
    ]
    got = snapshots.price_rise_churn_effect(spark, write_tables(spark, scratch, snapshots=rows)).collect()
    # Only February has an export before it and two after it.
    assert [tuple(r) for r in got] == [("One year", "0-12", 1, 1, 2, 1, 0.5)]


def test_expected_revenue_falls_with_the_loss_rate_of_the_segment(spark, scratch):
    rows = [snap(JAN, "a", charges=10.0), snap(JAN, "b", contract=" ONE year"), snap(FEB, "b", charges=5.0, churn="Yes"), snap(FEB, "c", charges=float("nan")), snap(FEB, "d", 99, churn=None)]
    got = {r.customerID: (r.Contract, r.TenureGroup, r.loss_rate, r.expected_revenue) for r in snapshots.subscriber_expected_revenue(spark, write_tables(spark, scratch, snapshots=rows)).collect()}
    assert got == {"a": ("One year", "0-12", 0.25, pytest.approx(10 * sum(0.75**k for k in range(12)))), "c": ("One year", "0-12", 0.25, None), "d": ("One year", None, None, None)}


def test_survival_keeps_current_subscribers_at_risk_until_their_tenure(spark, scratch):
    one = lambda i, tenure, churned, contract="One year", **k: sub(f"s{i}", tenure=tenure, churn=churned, contract=contract, **k)
    rows = [one(1, 1, "Yes"), one(2, 1, "No"), one(3, 2, "No"), one(4, 3, "Yes"), one(4, 3, "Yes"), one(5, 3, "yes"), one(6, None, "Yes"), one(7, 9, "Yes", total=" "), one(8, 4, "No", None)]
    got = churn.subscriber_survival_curve(spark, write_tables(spark, scratch, subscribers=rows)).orderBy("Contract", "tenure").collect()
    assert [tuple(r) for r in got] == [(None, 4, 1, 0, 1.0), ("One year", 1, 5, 1, 0.8), ("One year", 2, 3, 0, 0.8), ("One year", 3, 2, 2, 0.0)]


def test_survival_never_rises(spark):
    curve = churn.subscriber_survival_curve(spark, table_dir("odd")).collect()
    for contract in {r.Contract for r in curve}:
        shares = [r.survival for r in sorted(curve, key=lambda r: r.tenure) if r.Contract == contract]
        assert all(0 <= b <= a <= 1 for a, b in zip([1.0, *shares], shares))


def test_master_keeps_one_standard_record_per_account(spark, scratch):
    rows = [
        sub("a", senior="1", tenure=3, contract=" one YEAR", method="MAILED check ", total=" 12.5 "),
        sub("a", senior=" Yes", tenure=2),
        sub("b", churn="yes", charges=float("nan")), sub("b", churn="No ", charges=float("nan")),
        sub("c", total="n/a", tenure=9), sub("d", contract="weekly", tenure=None),
    ]
    name = f"accounts_{uuid.uuid4().hex}"
    accounts = lambda r: {x.customerID: x for x in churn.subscriber_master(spark, write_tables(spark, scratch, subscribers=r), name).collect()}
    got = accounts(rows)
    assert set(got) == {"a", "b", "d"}
    assert (got["a"].SeniorCitizen, got["a"].tenure, got["a"].Contract, got["a"].PaymentMethod, got["a"].TotalCharges) == ("Yes", 3, "One year", "Mailed check", 12.5)
    assert (got["b"].Churn, got["b"].MonthlyCharges, got["d"].Contract) == ("Yes", None, None)
    assert accounts(rows[::-1] + rows) == got
