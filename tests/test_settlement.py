"""Hand-computed cases and laws of settlement, month-end close and repair."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from retainly.plans import settlement
from retainly.sources import tables

from .conftest import table_dir
from .helpers import P1, P2, D, Day, T, inst, pay, write_tables


def test_payments_settle_the_oldest_instalment_first(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[
            inst("a", "50.00", created=T(2024, 2, 1)),
            inst("a", "100.00", discount=None, deleted=T(2024, 5, 1)),  # booked first, on 10 January
            inst("a", "30.00", created=T(2024, 6, 1, 8), partner=P2),
            inst("a", "5.00", discount=D("9.00"), created=T(2024, 3, 1)),  # owes nothing
            inst("b", "10.00", created=T(2024, 4, 9)),
            inst("c", "10.00"),
            inst(None, "7.00"),
        ],
        collections=[
            pay("a", "60.00", paid_at=Day(2024, 1, 20), partner=P2),
            pay("a", "60.00", created=T(2024, 3, 5, 12)),
            pay("a", "40.00", paid_at=Day(2024, 4, 1)),
            pay("a", "5.00"),  # undated: pays, but settles on no day
            pay("b", "25.00", paid_at=Day(2024, 1, 1)),
            pay("B", "25.00", paid_at=Day(2024, 1, 1)),
        ],
    )
    got = {(r.loan_id, r.net_due): (r.paid, r.open_amount, r.settled_on) for r in settlement.instalment_payment_allocation(spark, base).collect()}
    zero = D("0.00")
    assert got == {
        ("a", D("100.00")): (D("100.00"), zero, Day(2024, 3, 5)),
        ("a", D("50.00")): (D("50.00"), zero, Day(2024, 4, 1)),
        ("a", zero): (zero, zero, None),
        ("a", D("30.00")): (D("15.00"), D("15.00"), None),
        ("b", D("10.00")): (D("10.00"), zero, Day(2024, 4, 9)),  # paid before it was booked
        ("c", D("10.00")): (zero, D("10.00"), None),
        (None, D("7.00")): (zero, D("7.00"), None),
    }


def test_paid_sums_to_the_smaller_of_payments_and_dues(spark):
    inst_rows, coll = settlement._loans(spark, table_dir("odd"))
    allocated = settlement.allocate_payments(inst_rows, coll).groupBy("loan_id").agg(F.sum("paid").alias("paid"), F.sum("net_due").alias("due"))
    paid = coll.groupBy("loan_id").agg(F.sum("amount_paid").alias("total"))
    off = allocated.join(paid, "loan_id", "left").where(F.col("paid") != F.least("due", F.coalesce("total", F.lit(0))))
    assert allocated.count() > 1000 and off.count() == 0
    assert settlement.allocate_payments(inst_rows, coll).count() == inst_rows.count()


def test_statement_lists_the_period_after_an_opening_balance(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "100.00", created=T(2024, 8, 1)), inst("a", "50.00", discount=None, created=T(2024, 9, 10, 9)), inst("late", "9.00", created=T(2024, 10, 1)), inst("new", "7.00", created=T(2024, 9, 1)), inst(None, "1.00")],
        collections=[
            pay("a", "30.00", paid_at=Day(2024, 8, 31), partner=P2), pay("a", "5.00", paid_at=Day(2024, 9, 10)), pay("a", "6.00", created=T(2024, 9, 10, 1)),
            pay("a", "1.00"), pay("a", "2.00", paid_at=Day(2024, 10, 1)), pay("x", "2.00", paid_at=Day(2024, 9, 1)),
        ],
    )
    statements = lambda **k: sorted(tuple(r) for r in settlement.loan_statements(spark, base, "2024-09-01", "2024-09-30", **k).collect())
    first, tenth = Day(2024, 9, 1), Day(2024, 9, 10)
    a = [
        ("a", 0, first, "opening", D("0.00"), D("70.00")),
        ("a", 1, tenth, "instalment", D("50.00"), D("120.00")),
        ("a", 2, tenth, "payment", D("-6.00"), D("114.00")),
        ("a", 3, tenth, "payment", D("-5.00"), D("109.00")),
    ]
    assert statements() == [*a, ("new", 0, first, "opening", D("0.00"), D("0.00")), ("new", 1, first, "instalment", D("7.00"), D("7.00"))]
    assert statements(loan_id="a") == a and statements(loan_id="nobody") == []


def test_loans_roll_from_one_arrears_status_to_the_next(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a", "100.00", created=T(2024, 1, 10)), inst("b", "10.00", created=T(2024, 2, 1)), inst("c", "5.00", created=T(2024, 1, 31), deleted=T(2024, 3, 1))],
        collections=[pay("a", "40.00", paid_at=Day(2024, 3, 31)), pay("a", "60.00", partner=P2, paid_at=Day(2024, 3, 31)), pay("b", "9.50", paid_at=Day(2024, 2, 2))],
    )
    got = sorted(tuple(r)[1:] for r in settlement.loan_arrears_roll_rates(spark, base, "2024-04-29").collect())
    jan, feb, mar = Day(2024, 1, 31), Day(2024, 2, 29), Day(2024, 3, 31)
    assert got == [
        (jan, "new", "0-30", 2, D("105.00"), 1.0),
        (feb, "0-30", "0-30", 1, D("5.00"), 0.5), (feb, "0-30", "31-60", 1, D("100.00"), 0.5), (feb, "new", "repaid", 1, D("0.50"), 1.0),
        (mar, "0-30", "deleted", 1, D("5.00"), 1.0), (mar, "31-60", "0-30", 1, D("60.00"), 1.0), (mar, "repaid", "repaid", 1, D("0.50"), 1.0),
    ]


def close(spark, base):
    names = [f"close_{uuid.uuid4().hex}" for _ in range(2)]
    rows = settlement.lender_month_end_close(spark, base, *names).collect()
    return sorted(tuple(r) for r in rows), spark.table(names[1])


def test_close_rolls_balances_over_quiet_months(spark, scratch):
    loans = [inst("a", "100.00", created=T(2024, 1, 31, 23)), inst("a", "20.00", discount=None, created=T(2024, 4, 1), deleted=T(2024, 4, 2)), inst(None, "5.00", partner=P2)]
    payments = [
        pay("a", "30.00", paid_at=Day(2024, 4, 30)),
        pay("a", "10.00", created=T(2023, 12, 31)),
        pay("a", "1.00"),
        pay("a", "2.00", paid_at=Day(2024, 1, 1), partner=P2),
        pay("x", "3.00"),
    ]
    base = write_tables(spark, scratch, loans, payments)
    zero = D("0.00")
    rows, exceptions = close(spark, base)
    assert rows == [
        (P1, Day(2023, 12, 1), zero, zero, D("10.00"), D("-10.00")),
        (P1, Day(2024, 1, 1), D("-10.00"), D("100.00"), zero, D("90.00")),
        (P1, Day(2024, 2, 1), D("90.00"), zero, zero, D("90.00")),
        (P1, Day(2024, 3, 1), D("90.00"), zero, zero, D("90.00")),
        (P1, Day(2024, 4, 1), D("90.00"), D("20.00"), D("30.00"), D("80.00")),
        (P2, Day(2024, 1, 1), zero, D("5.00"), zero, D("5.00")),
    ]
    assert {(r.loan_id, r.amount_paid, r.reason) for r in exceptions.collect()} == {("a", D("1.00"), "no_date"), ("a", D("2.00"), "no_instalment"), ("x", D("3.00"), "no_instalment")}
    # Loading everything again, in another order, changes nothing.
    again = close(spark, write_tables(spark, scratch, loans[::-1] + loans, payments[::-1] + payments))
    assert again[0] == rows and again[1].count() == 3


def test_misposted_payments_find_their_loan(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("abc", "1.00"), inst("abc", "2.00"), inst("two", "1.00"), inst("two", "1.00", partner=P2), inst("Q", "1.00"), inst("q", "1.00"), inst(None, "1.00")],
        collections=[
            pay("abc", "1.00"), pay("abc", "2.00", partner=P2), pay(" ABC ", "3.00"), pay("two", "4.00"), pay("two", "5.00", partner="other"),
            pay("TWO", "6.00"), pay("Q", "7.00"), pay("q ", "8.00"), pay("none", "9.00"), pay("none", "9.00"), pay("q", "10.00", partner=P2),
        ],
    )
    names = [f"repair_{uuid.uuid4().hex}" for _ in range(2)]
    rows = settlement.misposted_payment_repair(spark, base, *names)
    got = sorted((int(r.amount_paid), r.partner_id, r.loan_id, r.match) for r in rows.collect())
    assert got == [
        (1, P1, "abc", "as_posted"), (2, P1, "abc", "repaired"), (3, P1, "abc", "repaired"), (4, P1, "two", "as_posted"), (5, "other", "two", "ambiguous"),
        (6, P1, "TWO", "ambiguous"), (7, P1, "Q", "as_posted"), (8, P1, "q ", "ambiguous"), (9, P1, "none", "unmatched"), (9, P1, "none", "unmatched"), (10, P1, "q", "repaired"),
    ]
    assert {(r.posted_partner_id, r.posted_loan_id) for r in rows.where("amount_paid = 3").collect()} == {(P1, " ABC ")}
    assert spark.table(names[1]).count() == 5


def test_payments_without_a_lender_or_loan_are_repaired_like_others(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("n", "1.00", partner=None), inst("m", "1.00", partner=None), inst("m", "1.00"), inst("m", "1.00"), inst(None, "1.00"), inst("  ", "1.00")],
        collections=[
            pay("n", "1.00", partner=None), pay("N", "2.00"), pay("m", "3.00"), pay("m", "4.00", partner=None),
            pay(None, "5.00"), pay(None, "6.00", partner=None), pay("", "7.00", partner=P2), pay("x", "8.00", partner=None),
        ],
    )
    coll = tables.read_collections(spark, base)
    rows = settlement.repair_payments(coll, tables.read_instalments(spark, base)).collect()
    assert sorted((int(r.amount_paid), r.partner_id, r.loan_id, r.match) for r in rows) == [
        (1, None, "n", "repaired"), (2, P1, "n", "repaired"), (3, P1, "m", "as_posted"), (4, None, "m", "ambiguous"),
        (5, P1, None, "unmatched"), (6, None, None, "unmatched"), (7, P1, "  ", "repaired"), (8, None, "x", "unmatched"),
    ]


def test_repairing_twice_changes_nothing_more(spark):
    loans, coll = settlement._loans(spark, table_dir("odd"))
    once = tables.materialize(settlement.repair_payments(coll, loans), "repaired")
    twice = settlement.repair_payments(once.select(coll.columns), loans)
    assert once.where("match = 'repaired'").count() > 0 and twice.where("match = 'repaired'").count() == 0
    assert twice.select(coll.columns).exceptAll(once.select(coll.columns)).count() == 0
    total = lambda df: df.agg(F.count("*"), F.sum("amount_paid")).first()
    assert total(once) == total(coll) == total(twice)
