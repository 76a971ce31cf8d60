"""Payment-side reports and data-quality checks on the collections table.

Every per-loan or per-partner report aggregates the payments first (map-side
partial aggregation), so the hot unallocated-payments account collapses to a
single row before it is shuffled or joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.functions import columns as C
from retainly.operators import stats
from retainly.sources import tables
from retainly.sources.schemas import COLLECTIONS

PAYMENT_COLUMNS = [f.name for f in COLLECTIONS.fields]


def payments_per_loan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment rows per loan, most first."""
    coll = tables.read_collections(spark, base_dir)
    return (
        coll.groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("payment_count"))
        .orderBy(F.col("payment_count").desc(), "loan_id")
    )


def busiest_loan(coll: DataFrame) -> str | None:
    """The loan_id with the most payment rows (smallest id on ties)."""
    row = (
        coll.groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("loan_id").asc())
        .select("loan_id")
        .first()
    )
    return None if row is None else row["loan_id"]


def payment_history(spark: SparkSession, base_dir: str, loan_id: str | None = None) -> DataFrame:
    """All payments of one loan in value-date order, undated last.

    Without a ``loan_id`` it shows the account with the most payments. The
    equality filter is pushed into the Parquet scan.
    """
    coll = tables.read_collections(spark, base_dir)
    if loan_id is None:
        loan_id = busiest_loan(coll)
    return coll.where(F.col("loan_id") == F.lit(loan_id)).orderBy(F.col("paid_at").asc_nulls_last(), F.xxhash64(*coll.columns))


def payments_leaving_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments after which the recorded balance was still positive."""
    return tables.read_collections(spark, base_dir).where(F.col("balance_after") > 0)


def collections_dedup(spark: SparkSession, base_dir: str, table_name: str = "collections_dedup") -> DataFrame:
    """One copy of every exactly repeated payment row, written as a table.

    ``distinct`` deduplicates map-side before the shuffle, so a group of many
    copies costs one row of network traffic per task."""
    return tables.save_table(tables.read_collections(spark, base_dir).distinct(), table_name)


def duplicate_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment rows posted more than once, with their number of copies."""
    coll = tables.read_collections(spark, base_dir)
    return (
        coll.groupBy(*PAYMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def instalment_loan_ids(inst: DataFrame) -> DataFrame:
    return inst.where(F.col("loan_id").isNotNull()).select("loan_id").distinct()


def orphan_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose loan_id matches no instalment, per loan_id.

    Payments are summed per loan first; the anti join then compares one row
    per payment loan with one row per instalment loan."""
    inst = tables.read_instalments(spark, base_dir)
    coll = tables.read_collections(spark, base_dir)
    per_loan = coll.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"), C.money(F.sum("amount_paid")).alias("amount_paid")
    )
    return per_loan.join(instalment_loan_ids(inst), "loan_id", "left_anti")


def cross_partner_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments on a known loan booked under a partner that holds none of
    that loan's instalments, per (loan, partner)."""
    inst = tables.read_instalments(spark, base_dir)
    coll = tables.read_collections(spark, base_dir)
    per_pair = coll.groupBy("loan_id", "partner_id").agg(
        F.count(F.lit(1)).alias("payments"), C.money(F.sum("amount_paid")).alias("amount_paid")
    )
    holders = inst.where(F.col("loan_id").isNotNull()).select("loan_id", "partner_id").distinct()
    return per_pair.join(instalment_loan_ids(inst), "loan_id", "left_semi").join(
        holders, ["loan_id", "partner_id"], "left_anti"
    )


def payment_split_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose borrower and debit parts (missing parts count as 0)
    do not add up to the amount paid."""
    coll = tables.read_collections(spark, base_dir)
    parts = F.coalesce("self_payment", F.lit(0)) + F.coalesce("auto_debit", F.lit(0))
    gap = (F.col("amount_paid") - parts).cast("decimal(16,2)")
    return coll.where(parts != F.col("amount_paid")).withColumn("gap", gap)


def balance_chain_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose recorded balance after is not balance before less the
    amount paid; rows missing either balance are not judged."""
    coll = tables.read_collections(spark, base_dir)
    gap = (F.col("balance_before") - F.col("amount_paid") - F.col("balance_after")).cast("decimal(16,2)")
    return coll.where(
        F.col("balance_before").isNotNull() & F.col("balance_after").isNotNull() & (gap != 0)
    ).withColumn("gap", gap)


def payment_recording_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of days from value date to recording day."""
    coll = tables.read_collections(spark, base_dir)
    lag = F.datediff(F.to_date("created_at"), F.col("paid_at")).cast("int")
    return (
        coll.where(F.col("paid_at").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("payments"), C.money(F.sum("amount_paid")).alias("amount_paid"))
    )


def monthly_collections_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly collections per partner, split into borrower payments and
    automatic debits (undated payments form a NULL month)."""
    coll = tables.read_collections(spark, base_dir)
    return coll.groupBy("partner_id", F.trunc("paid_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        C.money(F.sum("amount_paid")).alias("amount_paid"),
        C.money(F.sum("self_payment")).alias("self_payment"),
        C.money(F.sum("auto_debit")).alias("auto_debit"),
    )


def payment_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of payment amounts per partner."""
    coll = tables.read_collections(spark, base_dir)
    return stats.approx_quantiles(coll, ["partner_id"], "amount_paid", [0.5, 0.9]).select(
        "partner_id", "q", F.col("value").cast("decimal(14,2)").alias("value")
    )


LATE_AFTER_DAYS = 14


def partner_late_payment_rates(spark: SparkSession, base_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per lender and recording month: payments, payments recorded more than
    ``late_after_days`` after their value date, their share and amount.

    Only payments with both dates take part. One partial aggregation; a
    lender holding most payments is reduced map-side.
    """
    coll = tables.read_collections(spark, base_dir).where(
        F.col("paid_at").isNotNull() & F.col("created_at").isNotNull()
    )
    late = F.datediff(F.to_date("created_at"), F.col("paid_at")) > late_after_days
    n = F.count(F.lit(1))
    n_late = F.count(F.when(late, True))
    return coll.groupBy("partner_id", F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        n.alias("payments"),
        n_late.alias("late_payments"),
        (n_late.cast("double") / n).alias("late_share"),
        C.money(F.coalesce(F.sum(F.when(late, F.col("amount_paid"))), F.lit(0))).alias("late_amount"),
    )


def latest_recording_day(coll: DataFrame) -> Column:
    """The latest recording day of a payments table, as a scalar subquery
    over its one pruned column."""
    return coll.select(F.max(F.to_date("created_at"))).scalar()


def unallocated_payment_aging(
    spark: SparkSession, base_dir: str, report_date: str | dt.date | None = None
) -> DataFrame:
    """Money waiting on unallocated-payment accounts, by age.

    An unallocated-payment account is a payment loan_id that no instalment
    carries and whose payments record no balance at all: money received but
    not yet tied to a loan. Per account and age bucket it reports payments,
    amount, oldest and newest value day and the bucket's share of the
    account's amount. A payment's age is the days from its value day
    (recording day when it has no value date) to ``report_date``, which
    defaults to the latest recording day in the table.

    Payments are aggregated per (loan_id, bucket) map-side, so the hot
    account is a handful of rows per task before the shuffle. The per-loan
    balance check and total are a window over those aggregates (at most one
    row per bucket for a loan), and the instalment anti join compares the
    aggregates with one row per instalment loan.
    """
    raw = tables.read_collections(spark, base_dir)
    inst = tables.read_instalments(spark, base_dir)
    report = latest_recording_day(raw) if report_date is None else C.as_of_date(report_date)
    day = C.value_day()
    bucket_order = label = None
    for i, name, cond in C.payment_age_buckets():
        bucket_order = F.when(cond, F.lit(i)) if bucket_order is None else bucket_order.when(cond, F.lit(i))
        hit = F.col("bucket_order") == i
        label = F.when(hit, F.lit(name)) if label is None else label.when(hit, F.lit(name))
    per_bucket = (
        raw.where(F.col("loan_id").isNotNull())
        .select(
            "loan_id", "amount_paid", "balance_before", "balance_after",
            day.alias("value_day"), F.datediff(report, day).alias("age_days"),
        )
        .groupBy("loan_id", bucket_order.alias("bucket_order"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount_paid").alias("_amount"),
            F.min("value_day").alias("oldest_value_day"),
            F.max("value_day").alias("newest_value_day"),
            (F.count("balance_before") + F.count("balance_after")).alias("_balances"),
        )
    )
    account = Window.partitionBy("loan_id")
    return (
        per_bucket.withColumn("_account_balances", F.sum("_balances").over(account))
        .withColumn("_account_total", F.sum("_amount").over(account))
        .where(F.col("_account_balances") == 0)
        .join(instalment_loan_ids(inst), "loan_id", "left_anti")
        .select(
            "loan_id", label.alias("age_bucket"), "bucket_order", "payments",
            C.money(F.col("_amount")).alias("amount_paid"), "oldest_value_day", "newest_value_day",
            (F.col("_amount").cast("double") / F.col("_account_total").cast("double")).alias("amount_share"),
        )
    )


def loan_payment_gaps(spark: SparkSession, base_dir: str, report_date: str | dt.date | None = None) -> DataFrame:
    """How regularly each loan is paid: per loan with instalments and at
    least one dated payment, its payment days, payments and amount, first and
    last payment day, the longest and the mean gap in days between
    consecutive payment days, and the days from the last payment day to
    ``report_date`` (default: the latest recording day in the table).

    A payment's day is its value day, else its recording day; payments with
    neither are left out. Payments are aggregated per (loan, day) map-side
    first, so the window sees at most one row per calendar day of a loan
    whatever the number of payments; the final per-loan aggregation reuses
    the window's partitioning.
    """
    raw = tables.read_collections(spark, base_dir)
    inst = tables.read_instalments(spark, base_dir)
    report = latest_recording_day(raw) if report_date is None else C.as_of_date(report_date)
    day = C.value_day()
    days = (
        raw.where(F.col("loan_id").isNotNull() & day.isNotNull())
        .groupBy("loan_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_paid").alias("_amount"))
        .join(instalment_loan_ids(inst), "loan_id", "left_semi")
    )
    by_day = Window.partitionBy("loan_id").orderBy("day")
    n_days = F.count(F.lit(1))
    span = F.datediff(F.max("day"), F.min("day"))
    return (
        days.withColumn("_gap", F.datediff("day", F.lag("day").over(by_day)))
        .groupBy("loan_id")
        .agg(
            n_days.alias("payment_days"),
            F.sum("_n").alias("payments"),
            C.money(F.sum("_amount")).alias("amount_paid"),
            F.min("day").alias("first_payment_day"),
            F.max("day").alias("last_payment_day"),
            F.max("_gap").alias("longest_gap_days"),
            F.when(n_days > 1, span.cast("double") / (n_days - 1)).alias("mean_gap_days"),
            F.datediff(report, F.max("day")).alias("days_since_last_payment"),
        )
    )
