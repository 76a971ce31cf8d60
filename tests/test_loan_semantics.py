"""Hand-computed loan cases for the rules that are easy to get wrong."""

from __future__ import annotations

from pyspark.sql import functions as F

from retainly.operators import relational
from retainly.plans import ledger, loans, model, payments

from .conftest import table_dir
from .helpers import P2, D, Day, T, inst, pay, write_tables

AS_OF = "2025-02-01"


def by_loan(df):
    return {r["loan_id"]: r for r in df.collect()}


def test_payments_count_once_per_instalment_row(spark, scratch):
    # Owing 100 + 50 and paying 30: the servicer's summary subtracts 30 twice.
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "100.00"), inst("a", "50.00", created=T(2024, 2, 1))],
        collections=[pay("a", "30.00", paid_at=Day(2024, 3, 1))],
    )
    assert by_loan(loans.loan_summary(spark, base, as_of=AS_OF))["a"]["balance"] == D("90.00")
    assert by_loan(loans.loan_summary_paid_once(spark, base, as_of=AS_OF))["a"]["balance"] == D("120.00")


def test_null_discount_drops_row_from_balance(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "100.00", discount=None), inst("b", "80.00", discount=None), inst("b", "20.00")],
        collections=[pay("b", "5.00", paid_at=Day(2024, 3, 1))],
    )
    rows = by_loan(loans.loan_summary(spark, base, as_of=AS_OF))
    assert rows["a"]["balance"] is None and rows["a"]["has_bal"] is None
    assert rows["a"]["amount_to_pay"] == D("100.00")
    # b: net 20 (the NULL-discount row is skipped) less 5 twice.
    assert rows["b"]["balance"] == D("10.00") and rows["b"]["amount_to_pay"] == D("100.00")


def test_calendar_rows(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[
            inst("live", "100.00", created=T(2025, 1, 30, 23), entered=T(2025, 1, 31, 1)),
            inst("gone", "100.00", created=T(2024, 5, 1), deleted=T(2024, 6, 1)),
            inst("future", "100.00", created=T(2025, 3, 1)),
            inst(None, "100.00", created=T(2025, 1, 1)),
        ],
        collections=[pay("gone", "10.00", paid_at=Day(2024, 7, 1))],
    )
    summary = loans.summarize_loans(
        spark.read.parquet(f"{base}/customer_instalments.parquet"),
        spark.read.parquet(f"{base}/customer_collections.parquet"),
        as_of=AS_OF,
    )
    rows = loans.daily_calendar(summary, AS_OF).collect()
    live = sorted(r["event_date"] for r in rows if r["loan_id"] == "live")
    assert live == [Day(2025, 1, 30), Day(2025, 1, 31), Day(2025, 2, 1)]
    for loan in ("gone", "future", None):
        assert loan not in [r["loan_id"] for r in rows if r["loan_id"] is not None]
    rest = [r for r in rows if r["event_date"] is None]
    assert len(rest) == 3 and {r["loan_id"] for r in rest} == {None}
    gone = [r for r in rest if r["deleted_at"] is not None][0]
    assert gone["end_date"] == T(2024, 7, 1) and gone["is_active"] is False


def test_activity_days_lose_last_day_when_start_time_is_late(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "100.00", created=T(2025, 1, 30, 15))],
        collections=[],
    )
    days = sorted(r["event_at"] for r in loans.loan_activity_days(spark, base, as_of=AS_OF).collect())
    # 15:00 on 30 Jan stepping by a day never reaches midnight of 1 Feb again.
    assert days == [Day(2025, 1, 30), Day(2025, 1, 31)]


def test_day_steps_as_dates_fall_on_the_days_of_the_timestamps(spark):
    noon, late = T(2024, 2, 28, 12), T(2024, 2, 28, 23, 59, 59, 999999)
    spans = [
        (noon, T(2024, 3, 1, 12)),  # the last step ends on the end itself
        (noon, T(2024, 3, 1, 11, 59, 59, 999999)),
        (noon, noon),
        (late, T(2024, 3, 1)),
        (late, T(2024, 2, 29)),
        (T(1969, 12, 30, 7), T(1970, 1, 2, 6)),
        (T(2024, 3, 1), noon),
        (None, noon),
        (noon, None),
    ]
    df = spark.createDataFrame(spans, "s timestamp_ntz, e timestamp_ntz")
    steps = relational.timestamp_day_steps(F.col("s"), F.col("e"))
    dates = relational.timestamp_day_steps(F.col("s"), F.col("e"), as_dates=True)
    rows = df.select(F.transform(steps, lambda t: F.to_date(t)).alias("want"), dates.alias("got")).collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]
    assert [r["got"] and len(r["got"]) for r in rows] == [3, 2, 1, 2, 1, 3, None, None, None]


def test_running_paid_shares_same_day_totals_and_puts_undated_last(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "100.00")],
        collections=[
            pay("a", "10.00", paid_at=Day(2024, 3, 1)),
            pay("a", "5.00", paid_at=Day(2024, 3, 1)),
            pay("a", "1.00", paid_at=Day(2024, 4, 1)),
            pay("a", "7.00", paid_at=None),
            pay("A", "2.00", paid_at=Day(2024, 1, 1)),
        ],
    )
    got = sorted((r["paid_at"] or Day(9999, 1, 1), r["amount_paid"], r["total_paid"], r["loan_id"])
                 for r in ledger.running_paid(spark, base).collect())
    assert got == [
        (Day(2024, 1, 1), D("2.00"), D("2.00"), "A"),
        (Day(2024, 3, 1), D("5.00"), D("15.00"), "a"),
        (Day(2024, 3, 1), D("10.00"), D("15.00"), "a"),
        (Day(2024, 4, 1), D("1.00"), D("16.00"), "a"),
        (Day(9999, 1, 1), D("7.00"), D("23.00"), "a"),
    ]


def test_payment_labels(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "100.00")],
        collections=[
            pay("a", "60.00", paid_at=Day(2024, 3, 1), created=T(2024, 3, 1, 10), after=D("40.00")),
            pay("a", "40.00", paid_at=Day(2024, 4, 1), created=T(2024, 4, 1, 10), after=D("0.00")),
            pay("b", "50.00", paid_at=Day(2024, 4, 1), created=T(2024, 4, 1, 10), after=D("0.00")),
        ],
    )
    got = sorted((r["loan_id"], r["event_type"], r["total_paid"]) for r in ledger.payment_labels(spark, base).collect())
    assert got == [("a", "completed", D("100.00")), ("a", "creation", D("60.00")), ("b", "creation", D("50.00"))]


def test_events_with_balances_pair_same_time_payments(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[],
        collections=[
            pay("a", "10.00", paid_at=Day(2024, 3, 1), before=D("30.00"), after=D("20.00")),
            pay("a", "20.00", paid_at=Day(2024, 3, 1), before=D("20.00"), after=D("0.00")),
            pay("a", "5.00", paid_at=Day(2024, 3, 2), before=D("0.00"), after=D("-5.00")),
        ],
    )
    rows = ledger.loan_events_with_balances(spark, base).collect()
    # Two payments at one time pair with each other: 2 x 2 rows; the
    # overpayment gives no event.
    assert len(rows) == 4
    assert sorted(r["event_type"] for r in rows) == ["completed", "completed", "payment", "payment"]


def test_instalment_level_balances(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "100.00"), inst("a", "100.00"), inst("a", "50.00", partner=P2), inst(None, "9.00")],
        collections=[pay("a", "30.00"), pay("a", "5.00", partner=P2)],
    )
    grouped = {(r["partner_id"], r["amount_to_pay"]): r for r in loans.loan_balance_grouped(spark, base).collect()}
    # Two identical rows double their payments.
    assert grouped[(inst("a", "1")[1], D("100.00"))]["total_paid"] == D("60.00")
    assert grouped[(P2, D("50.00"))]["balance"] == D("45.00")
    per_row = sorted((r["loan_id"] or "", r["balance"]) for r in loans.instalment_balance(spark, base).collect())
    assert per_row == [("", D("9.00")), ("a", D("45.00")), ("a", D("70.00")), ("a", D("70.00"))]


def test_payment_history_defaults_to_busiest_account(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[],
        collections=[pay("x", "1.00", paid_at=None), pay("x", "2.00", paid_at=Day(2024, 1, 2)), pay("y", "3.00")],
    )
    rows = payments.payment_history(spark, base).collect()
    assert [r["amount_paid"] for r in rows] == [D("2.00"), D("1.00")]
    assert payments.payment_history(spark, base, loan_id="X").count() == 0


def test_daily_balance_folds_early_payments_into_first_day(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "100.00", created=T(2025, 1, 30, 12)), inst("a", "50.00", created=T(2025, 1, 31, 8))],
        collections=[pay("a", "10.00", paid_at=Day(2025, 1, 1)), pay("a", "20.00", paid_at=None, created=T(2025, 2, 1, 9))],
    )
    got = sorted((r["event_date"], r["due"], r["paid"], r["balance"]) for r in loans.loan_daily_balance(spark, base, as_of=AS_OF).collect())
    assert got == [
        (Day(2025, 1, 30), D("100.00"), D("10.00"), D("90.00")),
        (Day(2025, 1, 31), D("150.00"), D("10.00"), D("140.00")),
        (Day(2025, 2, 1), D("150.00"), D("30.00"), D("120.00")),
    ]


def test_daily_active_loans_counts_calendar_days(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[
            inst("a", "1.00", created=T(2025, 1, 30, 12)),
            inst("b", "1.00", created=T(2025, 1, 31, 12), entered=T(2025, 1, 29)),
            inst("c", "1.00", created=T(2025, 1, 29), deleted=T(2025, 1, 30)),
        ],
    )
    got = sorted((r["event_date"], r["active_loans"]) for r in loans.daily_active_loans(spark, base, as_of=AS_OF).collect())
    assert got == [(Day(2025, 1, 29), 1), (Day(2025, 1, 30), 2), (Day(2025, 1, 31), 2), (Day(2025, 2, 1), 2)]


def test_event_log_sums_to_balance_paid_once(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "100.00"), inst("a", "40.00", discount=D("5.00")), inst("b", "10.00")],
        collections=[pay("a", "30.00", paid_at=Day(2024, 3, 1)), pay("a", "1.50"), pay("zz", "4.00")],
    )
    events = ledger.loan_events(spark, base).groupBy("loan_id").agg(F.sum("amount_change").alias("s"))
    summary = loans.loan_summary_paid_once(spark, base, as_of=AS_OF).where(F.col("balance").isNotNull())
    joined = summary.join(events, "loan_id").collect()
    assert len(joined) == 2
    assert all(r["balance"] == r["s"] for r in joined)


def test_reporting_date_accepts_text_date_and_datetime(spark):
    import datetime as dt

    from retainly.functions.columns import as_of_date

    row = spark.range(1).select(
        as_of_date("2025-02-01").alias("a"),
        as_of_date(dt.date(2025, 2, 1)).alias("b"),
        as_of_date(dt.datetime(2025, 2, 1, 13, 5)).alias("c"),
    ).first()
    assert row["a"] == row["b"] == row["c"] == Day(2025, 2, 1)


def test_calendar_partitions_follow_expected_rows(spark, scratch, monkeypatch):
    base = write_tables(
        spark,
        scratch,
        instalments=[
            inst("live", "100.00", created=T(2025, 1, 30, 23)),
            inst("gone", "100.00", created=T(2024, 5, 1), deleted=T(2024, 6, 1)),
            inst("future", "100.00", created=T(2025, 3, 1)),
        ],
    )
    summary = loans.summarize_loans(
        spark.read.parquet(f"{base}/customer_instalments.parquet"),
        spark.read.parquet(f"{base}/customer_collections.parquet"),
        as_of=AS_OF,
    )
    # 3 days for "live", one row each for the other two loans.
    monkeypatch.setattr(loans, "CALENDAR_ROWS_PER_PARTITION", 2)
    assert loans.calendar_partitions(summary, AS_OF) == 3
    assert loans.daily_calendar(summary, AS_OF, 3).count() == 5


def test_unallocated_payment_aging_buckets(spark, scratch):
    # "pool" has no instalments and no recorded balances: it is an
    # unallocated-payment account. "a" is a real loan and "orph" records a
    # balance, so neither is one.
    day = Day(2025, 1, 31)
    pool = [
        pay("pool", "10.00", paid_at=day, created=T(2025, 1, 31, 8)),
        pay("pool", "20.00", paid_at=Day(2025, 1, 1)),
        pay("pool", "20.00", paid_at=Day(2025, 1, 1)),
        pay("pool", "30.00", paid_at=Day(2024, 12, 31)),
        pay("pool", "40.00", created=T(2024, 7, 15, 12)),
        pay("pool", "50.00", paid_at=Day(2025, 2, 3)),
        pay("pool", "60.00"),
    ]
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "100.00")],
        collections=pool + [
            pay("a", "5.00", paid_at=Day(2024, 3, 1)),
            pay("orph", "7.00", paid_at=Day(2024, 3, 1), created=T(2024, 3, 1), before=D("7.00"), after=D("0.00")),
        ],
    )
    rows = payments.unallocated_payment_aging(spark, base).collect()
    assert {r["loan_id"] for r in rows} == {"pool"}
    got = {r["age_bucket"]: (r["bucket_order"], r["payments"], r["amount_paid"]) for r in rows}
    # Ages from 2025-01-31, the latest recording day: 0, 30, 30, 31, 200
    # (recording day of an undated value), -3, and one with no date at all.
    assert got == {
        "future-dated": (0, 1, D("50.00")),
        "0-30 days": (1, 3, D("50.00")),
        "31-60 days": (2, 1, D("30.00")),
        "181+ days": (5, 1, D("40.00")),
        "undated": (6, 1, D("60.00")),
    }
    young = next(r for r in rows if r["age_bucket"] == "0-30 days")
    assert young["oldest_value_day"] == Day(2025, 1, 1) and young["newest_value_day"] == day
    assert abs(sum(r["amount_share"] for r in rows) - 1.0) < 1e-12
    # A later report date ages every dated payment: 33, 63, 63, 64, 233, 30.
    later = {r["age_bucket"]: r["payments"] for r in payments.unallocated_payment_aging(spark, base, report_date="2025-03-05").collect()}
    assert later == {"0-30 days": 1, "31-60 days": 1, "61-90 days": 3, "181+ days": 1, "undated": 1}


def test_loan_payment_gaps(spark, scratch):
    # "a" is paid on three days (two payments on the first), "one" once;
    # "none" has instalments but only an undated payment; "pool" has no
    # instalments and is left out.
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "300.00"), inst("one", "50.00"), inst("none", "10.00")],
        collections=[
            pay("a", "10.00", paid_at=Day(2024, 1, 1)),
            pay("a", "15.00", created=T(2024, 1, 1, 18)),
            pay("a", "20.00", paid_at=Day(2024, 1, 11), created=T(2024, 1, 12, 9)),
            pay("a", "30.00", paid_at=Day(2024, 3, 1)),
            pay("one", "50.00", paid_at=Day(2024, 6, 1), created=T(2024, 6, 30, 10)),
            pay("none", "10.00"),
            pay("pool", "99.00", paid_at=Day(2024, 2, 1)),
        ],
    )
    rows = by_loan(payments.loan_payment_gaps(spark, base))
    assert set(rows) == {"a", "one"}
    a = rows["a"]
    assert (a["payment_days"], a["payments"], a["amount_paid"]) == (3, 4, D("75.00"))
    assert (a["first_payment_day"], a["last_payment_day"]) == (Day(2024, 1, 1), Day(2024, 3, 1))
    # Gaps of 10 and 50 days; the report date is 2024-06-30, the latest
    # recording day.
    assert a["longest_gap_days"] == 50 and a["mean_gap_days"] == 30.0
    assert a["days_since_last_payment"] == 121
    one = rows["one"]
    assert one["longest_gap_days"] is None and one["mean_gap_days"] is None
    assert one["days_since_last_payment"] == 29
    pinned = by_loan(payments.loan_payment_gaps(spark, base, report_date="2024-07-01"))
    assert pinned["a"]["days_since_last_payment"] == 122


def test_loans_without_payments_are_overpaid_when_they_owe_less_than_nothing(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("credit", "5.00", discount=D("8.00")), inst("even", "5.00"), inst("over", "5.00"), inst("unknown", "5.00", discount=None)],
        collections=[pay("even", "5.00"), pay("over", "4.00"), pay("over", "2.00", partner=P2), pay("unknown", "9.00")],
    )
    got = {tuple(r) for r in loans.overpaid_loans(spark, base).collect()}
    assert got == {("credit", D("-3.00"), D("0.00"), D("-3.00")), ("over", D("5.00"), D("6.00"), D("-1.00"))}


def test_balances_of_a_single_loan(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "10.00"), inst("a", "10.00"), inst("b", "7.00"), inst(None, "3.00")],
        collections=[pay("a", "4.00", paid_at=Day(2024, 3, 1)), pay("a", "1.00", paid_at=Day(2024, 3, 2)), pay("b", "2.00")],
    )
    for job, alone in ((loans.instalment_balance, [D("5.00")] * 2), (loans.loan_balance_grouped, [D("0.00")])):
        everything = job(spark, base)
        assert [r.balance for r in job(spark, base, loan_id="a").collect()] == alone
        assert everything.where("loan_id = 'a'").exceptAll(job(spark, base, loan_id="a")).isEmpty()
        assert [r.balance for r in everything.where("loan_id is null").collect()] == [D("3.00")]
    assert sorted(r.total_paid for r in ledger.running_paid(spark, base, loan_id="a").collect()) == [D("4.00"), D("5.00")]


def test_payments_counted_once_can_close_a_loan_or_keep_it_open(spark, scratch):
    # Owing 10 + 10 and paying 10: counted per row nothing is left, counted once 10 is.
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "10.00", created=T(2025, 1, 29)), inst("a", "10.00", created=T(2025, 1, 30))],
        collections=[pay("a", "10.00", paid_at=Day(2025, 1, 30))],
    )
    rollup = lambda once: loans.loan_rollup(spark, base, count_payments_once=once).first()
    assert (rollup(False).balance, rollup(False).active, rollup(True).balance, rollup(True).active) == (D("0.00"), False, D("10.00"), True)
    days = lambda once: loans.loan_activity_days(spark, base, as_of=AS_OF, count_payments_once=once).count()
    assert (days(False), days(True)) == (2, 4)  # until the last payment, or until the reporting date
    calendar = lambda once: loans.loan_daily_calendar(spark, base, as_of=AS_OF, table_name=f"calendar_{once}", count_payments_once=once)
    for once, balance in ((False, D("0.00")), (True, D("10.00"))):
        assert [(r.balance, r.has_bal) for r in calendar(once).collect()] == [(balance, once)] * 4


def test_ledger_has_a_row_per_instalment_and_payment(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "10.00", created=T(2024, 1, 1, 5)), inst("a", "5.00", created=T(2024, 3, 1)), inst("d", "5.00", deleted=T(2024, 6, 1)), inst(None, "3.00"), inst(None, "4.00")],
        collections=[pay("a", "10.00", paid_at=Day(2024, 2, 1)), pay("a", "2.00", paid_at=Day(2024, 4, 1)), pay("a", "3.00", paid_at=Day(2024, 4, 1)), pay("d", "1.00"), pay("x", "1.00")],
    )
    rows = ledger.loan_status_ledger(spark, base, as_of=AS_OF).collect()
    got = sorted((r.loan_id or "", r.entry_date or Day(9999, 1, 1), r.running_balance, r.event_type) for r in rows)
    assert got == [
        ("", Day(2024, 1, 10), D("3.00"), "creation"), ("", Day(2024, 1, 10), D("4.00"), "creation"),
        ("a", Day(2024, 1, 1), D("10.00"), "creation"), ("a", Day(2024, 2, 1), D("0.00"), "payment"), ("a", Day(2024, 3, 1), D("5.00"), "instalment"),
        ("a", Day(2024, 4, 1), D("0.00"), "paid off"), ("a", Day(2024, 4, 1), D("0.00"), "paid off"),
        ("d", Day(2024, 1, 10), D("5.00"), "deleted"), ("d", Day(9999, 1, 1), D("4.00"), "deleted"),
    ]
    ends = {(r.loan_id, r.has_balance): r.end_date for r in rows}
    assert ends["a", True] == T(2025, 2, 1) and ends["a", False] == T(2024, 4, 1) and ends["d", True] == T(2024, 6, 1)


def test_forecast_lets_young_loans_grow_like_older_ones(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("old", "100.00", created=T(2024, 11, 5)), inst("mid", "100.00", created=T(2024, 12, 5)), inst("new", "100.00", created=T(2025, 1, 5)), inst("next", "1.00", created=T(2025, 2, 1))],
        collections=[
            pay("old", "10.00", paid_at=Day(2024, 10, 1)), pay("old", "10.00", paid_at=Day(2024, 12, 1)), pay("old", "5.00", paid_at=Day(2025, 1, 1)),
            pay("mid", "10.00", paid_at=Day(2024, 12, 9)), pay("mid", "10.00", paid_at=Day(2025, 1, 9)), pay("new", "8.00", paid_at=Day(2025, 1, 9)), pay("new", "99.00", paid_at=Day(2025, 2, 1)),
        ],
    )
    got = sorted(tuple(r) for r in loans.loan_collections_forecast(spark, base, AS_OF).collect())
    # From age 0 to 1 payments doubled (20 to 40), from 1 to 2 they grew by a quarter (20 to 25).
    assert got == [
        (Day(2024, 12, 1), Day(2025, 2, 1), 2, D("20.00"), 25.0),
        (Day(2025, 1, 1), Day(2025, 2, 1), 1, D("8.00"), 16.0),
        (Day(2025, 1, 1), Day(2025, 3, 1), 2, D("8.00"), 20.0),
    ]


def test_repayment_is_told_from_what_was_known_after_60_days(spark, scratch):
    start = T(2024, 1, 1)  # day 60 is 1 March, day 180 is 29 June
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("paid", "10.00", created=start), inst("owing", "10.00", created=start), inst("owing", "5.00", created=T(2024, 6, 29)), inst("young", "10.00", created=T(2024, 11, 1)), inst("new", "1.00", created=T(2025, 1, 30))],
        collections=[
            pay("paid", "4.00", paid_at=Day(2024, 3, 1), created=T(2024, 3, 1)), pay("paid", "5.50", paid_at=Day(2024, 6, 29), created=T(2024, 7, 20)),
            pay("owing", "8.00", paid_at=Day(2024, 2, 1), created=T(2024, 3, 2)),  # recorded too late to be known
            pay("owing", "9.00", paid_at=Day(2024, 6, 30), created=T(2024, 6, 30)),
        ],
    )
    tables_read = [spark.read.parquet(f"{base}/{t}.parquet") for t in ("customer_instalments", "customer_collections")]
    got = {r.loan_id: (r.repaid, round(r.paid_share, 2), r.idle_days) for r in model.repayment_inputs(*tables_read, AS_OF).collect()}
    assert got == {"paid": (True, 0.4, 0.0), "owing": (False, 0.0, 60.0), "young": (None, 0.0, 60.0)}


def test_repayment_scores_rank_held_out_loans(spark):
    scores = model.loan_repayment_model(spark, table_dir("odd"), AS_OF).where("repaid is not null and crc32(loan_id) % 5 = 0").collect()
    good, bad = ([r.repayment_score for r in scores if r.repaid is kind] for kind in (True, False))
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert len(scores) > 500 and above / (len(good) * len(bad)) >= 0.8


def _plan_around_the_spread(df) -> list[str]:
    """The optimised plan after and before the rows are dealt to partitions."""
    return df._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression", 1)


def test_calendar_lists_days_after_the_shuffle(spark):
    summary = loans.loan_summary(spark, table_dir("sf0.001"), as_of="2025-02-01")
    after, before = _plan_around_the_spread(loans.daily_calendar(summary, "2025-02-01"))
    assert "sequence(" in after and "sequence(" not in before


def test_daily_balance_is_computed_before_days_are_listed(spark):
    after, _ = _plan_around_the_spread(loans.loan_daily_balance(spark, table_dir("sf0.001"), as_of="2025-02-01"))
    assert "sequence(" in after and "(due#" not in after
