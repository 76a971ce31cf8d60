"""Properties that tie the jobs to each other and to brute-force versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from retainly.plans import loans, payments
from retainly.sources import tables

from .conftest import table_dir


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_instalment_balance_equals_correlated_subquery(spark):
    base = table_dir("odd")
    tables.read_instalments(spark, base).createOrReplaceTempView("inst_rows")
    tables.read_collections(spark, base).createOrReplaceTempView("coll_rows")
    lateral = spark.sql(
        """
        SELECT i.partner_id, i.loan_id, i.amount_to_pay, i.discount,
               CAST(i.amount_to_pay - i.discount - COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS balance
        FROM inst_rows i,
             LATERAL (SELECT SUM(c.amount_paid) AS paid FROM coll_rows c
                      WHERE c.partner_id = i.partner_id AND c.loan_id = i.loan_id) p
        """
    )
    assert _same(loans.instalment_balance(spark, base), lateral)


def test_grouped_balance_equals_row_balance_for_distinct_instalments(spark, scratch):
    base = table_dir("odd")
    distinct_dir = f"{scratch}/distinct_instalments"
    tables.read_instalments(spark, base).dropDuplicates(["partner_id", "loan_id", "amount_to_pay", "discount"]).write.parquet(
        f"{distinct_dir}/customer_instalments.parquet"
    )
    tables.read_collections(spark, base).write.parquet(f"{distinct_dir}/customer_collections.parquet")
    grouped = loans.loan_balance_grouped(spark, distinct_dir).select("partner_id", "loan_id", "amount_to_pay", "discount", "balance")
    per_row = loans.instalment_balance(spark, distinct_dir)
    assert _same(grouped, per_row)


def test_paid_once_and_per_row_summaries_agree_on_single_row_loans(spark):
    base = table_dir("odd")
    inst = tables.read_instalments(spark, base)
    single = inst.groupBy("loan_id").count().where((F.col("count") == 1) & F.col("loan_id").isNotNull()).select("loan_id")
    a = loans.loan_summary(spark, base, as_of="2025-02-01").join(single, "loan_id")
    b = loans.loan_summary_paid_once(spark, base, as_of="2025-02-01").join(single, "loan_id")
    assert a.count() > 0 and _same(a, b)


def test_payment_gaps_equal_brute_force(spark):
    base = table_dir("odd")
    ids = {r["loan_id"] for r in tables.read_instalments(spark, base).select("loan_id").collect()}
    rows = tables.read_collections(spark, base).collect()
    report = max(r["created_at"].date() for r in rows if r["created_at"] is not None)
    days: dict[str, set] = {}
    for r in rows:
        day = r["paid_at"] or (r["created_at"].date() if r["created_at"] is not None else None)
        if r["loan_id"] in ids and day is not None:
            days.setdefault(r["loan_id"], set()).add(day)
    want = {}
    for loan, seen in days.items():
        ordered = sorted(seen)
        gaps = [(b - a).days for a, b in zip(ordered, ordered[1:])]
        want[loan] = (len(ordered), max(gaps) if gaps else None, (report - ordered[-1]).days)
    got = {
        r["loan_id"]: (r["payment_days"], r["longest_gap_days"], r["days_since_last_payment"])
        for r in payments.loan_payment_gaps(spark, base).collect()
    }
    assert got and got == want


def test_unallocated_accounts_are_orphans_with_all_their_payments(spark):
    base = table_dir("sf0.01")
    aging = payments.unallocated_payment_aging(spark, base).groupBy("loan_id").agg(
        F.sum("payments").alias("payments"), F.sum("amount_paid").cast("decimal(38,2)").alias("amount_paid")
    )
    orphans = payments.orphan_payments(spark, base)
    assert aging.count() > 0
    assert aging.join(orphans, ["loan_id", "payments", "amount_paid"], "left_anti").count() == 0
