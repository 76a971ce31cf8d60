"""Loan balances, summaries and day calendars.

Definitions used throughout:

* *net due* of an instalment row is ``amount_to_pay - discount`` (NULL when
  the discount is NULL, and then left out of sums);
* a loan's *paid* total ``P`` and last value date come from one partial
  aggregation of the payments per ``loan_id`` -- a hot payment account
  collapses to one row before any shuffle;
* a loan's *start* is the earlier of its first booking and its first entry.

The reporting summary (:func:`summarize_loans`) follows the servicer's
statement exactly, including its known quirk: the loan's payment total is
joined onto every instalment row before summing, so a loan with ``n``
instalment rows has ``P`` subtracted ``n`` times. ``count_payments_once=True``
gives the corrected balance. Instead of joining payments to rows and
re-aggregating, both sides are aggregated per loan first and joined one-to-one;
``P * n`` is the same number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retainly.functions import columns as C
from retainly.operators import relational as R
from retainly.sources import tables


# --- per-loan aggregates --------------------------------------------------

def payment_totals(coll: DataFrame) -> DataFrame:
    """Per loan_id of payments: ``_paid`` = sum paid, ``_last_paid`` = latest
    value date."""
    return coll.groupBy("loan_id").agg(
        F.sum("amount_paid").alias("_paid"), F.max("paid_at").alias("_last_paid")
    )


def instalment_totals(inst: DataFrame) -> DataFrame:
    """Per loan_id of instalments (NULL is one group)."""
    return inst.groupBy("loan_id").agg(
        F.sum("amount_to_pay").alias("amount_to_pay"),
        F.sum("discount").alias("discount"),
        F.sum(C.net_due()).alias("_net"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("entered_at").alias("entered_at"),
        F.min("created_at").alias("created_at"),
        F.max("deleted_at").alias("deleted_at"),
        F.bool_or(F.col("deleted_at").isNull()).alias("_any_live"),
    )


def _balance(count_payments_once: bool):
    paid = F.coalesce(F.col("_paid"), F.lit(0))
    if not count_payments_once:
        paid = paid * F.col("_rows").cast("decimal(20,0)")
    return C.money(F.col("_net") - paid)


def loans_with_payments(inst: DataFrame, coll: DataFrame) -> DataFrame:
    """Per-loan instalment aggregate with the per-loan payment aggregate
    attached; both sides are one row per loan, so the join is one-to-one and
    reuses the partitioning of the two aggregations."""
    return instalment_totals(inst).join(payment_totals(coll), "loan_id", "left")


def summarize_loans(
    inst: DataFrame,
    coll: DataFrame,
    as_of: str | dt.date | None = None,
    count_payments_once: bool = False,
) -> DataFrame:
    """One row per loan: sums, balance, first and last dates, flags and span.

    ``end_date`` is the reporting date at midnight while no row is deleted,
    else the later of the deletion and the last value date.
    """
    j = loans_with_payments(inst, coll)
    balance = _balance(count_payments_once)
    is_active = F.col("deleted_at").isNull()
    end = F.when(is_active, C.as_of_date(as_of).cast("timestamp_ntz")).otherwise(
        F.greatest(F.col("deleted_at"), F.col("_last_paid").cast("timestamp_ntz"))
    )
    return j.select(
        "loan_id",
        C.money(F.col("amount_to_pay")).alias("amount_to_pay"),
        C.money(F.col("discount")).alias("discount"),
        balance.alias("balance"),
        "entered_at",
        "created_at",
        F.col("_last_paid").alias("paid_at"),
        "deleted_at",
        (balance >= 1).alias("has_bal"),
        is_active.alias("is_active"),
        F.least("created_at", "entered_at").alias("start_date"),
        end.alias("end_date"),
    )


CALENDAR_ROWS_PER_PARTITION = 1_000_000


def _expands() -> Column:
    """Loans the calendar expands into days: active, with an id."""
    return F.col("is_active") & F.col("loan_id").isNotNull()


def calendar_partitions(summary: DataFrame, as_of: str | dt.date | None = None) -> int:
    """Partitions for the calendar of ``summary``: its expected row count
    (days of every expanded loan, one row for every other loan) divided by
    ``CALENDAR_ROWS_PER_PARTITION``. One aggregation over the per-loan
    summary, which should be materialised first."""
    last = C.as_of_date(as_of)
    days = F.datediff(last, F.to_date("start_date")) + 1
    rows = summary.agg(
        F.sum(F.when(_expands() & (days > 0), days).otherwise(F.lit(1))).cast("long")
    ).first()[0] or 0
    return max(1, -(-rows // CALENDAR_ROWS_PER_PARTITION))


def daily_calendar(summary: DataFrame, as_of: str | dt.date | None = None, partitions: int | None = None) -> DataFrame:
    """Repeats each loan's summary for every date from its start through the
    reporting date while it is active and has an id; every other loan (and an
    empty range) keeps one row whose ``event_date`` and ``loan_id`` are NULL.

    The summary is range-partitioned and sorted on the reported ``loan_id``
    before the expansion, so the loans x days growth runs in parallel and keeps
    the total order by loan and day without a sort of the large output. The days
    are listed after that, so the shuffle and the sort carry one short row per
    loan. Rows without an id are dealt to several partitions by a hash.
    """
    last = C.as_of_date(as_of)
    shown = F.when(_expands() & (F.to_date("start_date") <= last), F.col("loan_id"))
    n = partitions or int(summary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = summary.withColumns({"_spread": F.xxhash64("loan_id"), "loan_id": shown})
    spread = rows.repartitionByRange(n, F.col("loan_id").asc_nulls_first(), "_spread").sortWithinPartitions(F.col("loan_id").asc_nulls_first())
    days = F.when(_expands(), R.day_series(F.to_date("start_date"), last))
    return spread.select(
        "loan_id",
        "balance",
        "has_bal",
        "entered_at",
        "created_at",
        "deleted_at",
        "paid_at",
        "is_active",
        "start_date",
        "end_date",
        F.explode_outer(days).alias("event_date"),
    )


# --- jobs -----------------------------------------------------------------

def _loans(spark: SparkSession, base_dir: str):
    return tables.read_instalments(spark, base_dir), tables.read_collections(spark, base_dir)


def loan_summary(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """The servicer's loan summary, payments counted once per instalment row."""
    return summarize_loans(*_loans(spark, base_dir), as_of=as_of)


def loan_summary_paid_once(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """The loan summary with each payment subtracted once per loan."""
    return summarize_loans(*_loans(spark, base_dir), as_of=as_of, count_payments_once=True)


def loan_daily_calendar(
    spark: SparkSession,
    base_dir: str,
    as_of: str | dt.date | None = None,
    table_name: str = "loan_daily_calendar",
    count_payments_once: bool = False,
) -> DataFrame:
    """Each loan's summary repeated for every day it is open, written as a
    table ordered by loan_id and returned as read back. The reporting date is
    settled once, so a run that passes midnight stays consistent."""
    if as_of is None:
        as_of = spark.range(1).select(F.current_date()).first()[0]
    loans = summarize_loans(*_loans(spark, base_dir), as_of=as_of, count_payments_once=count_payments_once)
    summary = tables.materialize(loans, "loan_summary")
    calendar = daily_calendar(summary, as_of, calendar_partitions(summary, as_of))
    return tables.save_table(calendar, table_name)


def draw_samples(
    inst: DataFrame, coll: DataFrame, n: int = 1000, order_by: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """``n``-row samples of each table, drawn independently: arbitrary rows,
    or the first ``n`` in ``order_by`` order for a repeatable sample (a
    top-n sort that keeps only ``n`` rows per task)."""
    if order_by:
        return inst.orderBy(*order_by).limit(n), coll.orderBy(*order_by).limit(n)
    return inst.limit(n), coll.limit(n)


def loan_sample_tables(
    spark: SparkSession,
    base_dir: str,
    n: int = 1000,
    names: tuple[str, str] = ("sample_instalments", "sample_collections"),
) -> DataFrame:
    """Saves an ``n``-row sample of each loan table as a new table; returns
    each table's row count as read back."""
    inst_s, coll_s = draw_samples(*_loans(spark, base_dir), n=n)
    out = None
    for name, df in zip(names, (inst_s, coll_s)):
        back = tables.save_table(df, name)
        counted = back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out


def sample_loan_calendar(spark: SparkSession, base_dir: str, n: int = 1000, as_of: str | dt.date | None = None) -> DataFrame:
    """The daily calendar built from ``n``-row samples of both loan tables,
    as a quick look at the full job."""
    inst_s, coll_s = draw_samples(*_loans(spark, base_dir), n=n)
    # An arbitrary sample must not be re-drawn if a task is retried.
    inst_s = tables.materialize(inst_s, "sample_instalments")
    coll_s = tables.materialize(coll_s, "sample_collections")
    return daily_calendar(summarize_loans(inst_s, coll_s, as_of=as_of), as_of)


def loan_activity_days(
    spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None, count_payments_once: bool = False
) -> DataFrame:
    """One row per loan and day open, closed loans included.

    Active here means no row deleted *and* a balance of at least 1. Days step
    from the start timestamp, so the last day is lost when the start's time
    of day is later than the end's.
    """
    inst, coll = _loans(spark, base_dir)
    j = loans_with_payments(inst.where(F.col("loan_id").isNotNull()), coll)
    balance = _balance(count_payments_once)
    active = F.col("deleted_at").isNull() & F.coalesce(balance >= 1, F.lit(False))
    start = F.least("created_at", "entered_at")
    end = F.when(active, C.as_of_date(as_of).cast("timestamp_ntz")).otherwise(
        F.greatest(F.col("deleted_at"), F.col("_last_paid").cast("timestamp_ntz"))
    )
    spans = R.spread_by_key(j.select("loan_id", start.alias("_start"), end.alias("_end")), "loan_id")
    days = R.timestamp_day_steps(F.col("_start"), F.col("_end"), as_dates=True)
    return spans.select("loan_id", F.explode(days).alias("event_at"))


def loan_rollup(spark: SparkSession, base_dir: str, count_payments_once: bool = False) -> DataFrame:
    """Per loan: sums, balance and flags; open if any row is undeleted."""
    j = loans_with_payments(*_loans(spark, base_dir))
    balance = _balance(count_payments_once)
    has_bal = balance >= 1
    return j.select(
        "loan_id",
        C.money(F.col("amount_to_pay")).alias("amount_to_pay"),
        C.money(F.col("discount")).alias("discount"),
        balance.alias("balance"),
        "entered_at",
        "created_at",
        "deleted_at",
        F.col("_any_live").alias("loan_active"),
        has_bal.alias("has_bal"),
        (F.col("_any_live") & has_bal).alias("active"),
        F.col("_last_paid").alias("paid_at"),
    )


def loan_starts(inst: DataFrame) -> DataFrame:
    """Per non-null loan_id: ``start_date`` (a date) and whether any row is deleted."""
    return (
        inst.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.to_date(F.least(F.min("created_at"), F.min("entered_at"))).alias("start_date"),
            F.max("deleted_at").alias("_deleted"),
        )
    )


def daily_active_loans(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Open loans per calendar day, counted as the daily calendar counts them.

    Rather than expanding every loan into days, loan starts are counted per
    day and accumulated over the calendar, so the work is loans + days, not
    loans x days. The calendar relation is one row per day, bounded by the
    date span.
    """
    inst = tables.read_instalments(spark, base_dir)
    last = C.as_of_date(as_of)
    starts = loan_starts(inst).where(F.col("_deleted").isNull() & (F.col("start_date") <= last))
    per_day = starts.groupBy("start_date").agg(F.count(F.lit(1)).alias("_new"))
    days = per_day.agg(F.min("start_date").alias("_first")).select(
        F.explode(R.day_series(F.col("_first"), last)).alias("event_date")
    )
    w = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(per_day, days["event_date"] == per_day["start_date"], "left")
        .select("event_date", F.sum(F.coalesce("_new", F.lit(0))).over(w).cast("bigint").alias("active_loans"))
    )


def loan_daily_balance(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Each loan's balance at the end of every day from its start through the
    reporting date, deleted loans included.

    A balance only changes on days with a booking or a payment, so the work
    is done on those change days: dues and payments are summed per (loan,
    day) -- a partial aggregation a hot loan cannot skew -- with days before
    the loan's start folded into its first day and an opening row on the
    start day. Running sums over a loan's change days (at most one row per
    calendar day) give the balance from each change day until the next, and
    only then is each interval expanded into its days. The large output is
    produced by a generator; it is never joined, sorted or windowed.
    """
    inst, coll = _loans(spark, base_dir)
    last = C.as_of_date(as_of)
    money25 = "decimal(25,2)"
    starts = loan_starts(inst).where(F.col("start_date") <= last).select("loan_id", "start_date")
    due = (
        inst.where(F.col("loan_id").isNotNull() & C.net_due().isNotNull())
        .groupBy("loan_id", F.to_date("created_at").alias("_day"))
        .agg(F.sum(C.net_due()).cast(money25).alias("_due"), F.lit(0).cast(money25).alias("_paid"))
    )
    paid = (
        coll.where(C.value_day().isNotNull())
        .groupBy("loan_id", C.value_day().alias("_day"))
        .agg(F.lit(0).cast(money25).alias("_due"), F.sum("amount_paid").cast(money25).alias("_paid"))
    )
    opening = starts.select(
        "loan_id", F.col("start_date").alias("event_date"), F.lit(0).cast(money25).alias("_due"), F.lit(0).cast(money25).alias("_paid")
    )
    changes = (
        due.unionByName(paid)
        .join(starts, "loan_id")
        .where(F.col("_day") <= last)
        .select("loan_id", F.greatest("_day", "start_date").alias("event_date"), "_due", "_paid")
        .unionByName(opening)
        .groupBy("loan_id", "event_date")
        .agg(F.sum("_due").alias("_due"), F.sum("_paid").alias("_paid"))
    )
    order = Window.partitionBy("loan_id").orderBy("event_date")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.select(
        "loan_id",
        F.col("event_date").alias("_from"),
        F.coalesce(F.date_sub(F.lead("event_date").over(order), 1), last).alias("_until"),
        C.money(F.sum("_due").over(upto)).alias("due"),
        C.money(F.sum("_paid").over(upto)).alias("paid"),
    ).withColumn("balance", C.money(F.col("due") - F.col("paid")))
    return R.spread_by_key(running, "loan_id").select(
        "loan_id",
        F.explode(F.sequence(F.col("_from"), F.col("_until"))).alias("event_date"),
        "due",
        "paid",
        "balance",
    )


def loan_payoff_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each loan's start to the first payment that left a recorded
    balance of exactly zero."""
    inst, coll = _loans(spark, base_dir)
    payoff = (
        coll.where((F.col("balance_after") == 0) & C.value_day().isNotNull())
        .groupBy("loan_id")
        .agg(F.min(C.value_day()).alias("payoff_date"))
    )
    return loan_starts(inst).join(payoff, "loan_id").select(
        "loan_id",
        "start_date",
        "payoff_date",
        F.datediff("payoff_date", "start_date").cast("int").alias("days"),
    )


def loan_balance_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Computed balance (net due less all payments) against the balance the
    servicer last recorded; ties on the latest time take the smallest."""
    inst, coll = _loans(spark, base_dir)
    net = inst.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(F.sum(C.net_due()).alias("_net"))
    recorded_row = F.when(
        F.col("created_at").isNotNull() & F.col("balance_after").isNotNull(),
        F.struct(F.col("created_at"), (-F.col("balance_after")).alias("_neg")),
    )
    paid = coll.groupBy("loan_id").agg(
        F.sum("amount_paid").alias("_paid"), F.max(recorded_row).alias("_latest")
    ).where(F.col("_latest").isNotNull())
    computed = C.money(F.col("_net") - F.col("_paid"))
    recorded = (-F.col("_latest._neg")).cast("decimal(14,2)")
    return net.join(paid, "loan_id").select(
        "loan_id",
        computed.alias("computed_balance"),
        recorded.alias("recorded_balance"),
        (computed == recorded).alias("matches"),
    )


def overpaid_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans whose payments, under any partner, exceed their net due. Without
    payments, these are loans with a negative net due."""
    inst, coll = _loans(spark, base_dir)
    net = (
        inst.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.sum(C.net_due()).alias("_net"))
        .where(F.col("_net").isNotNull())
    )
    totals = coll.groupBy("loan_id").agg(F.sum("amount_paid").alias("_paid"))
    paid = F.coalesce("_paid", F.lit(0))
    balance = F.col("_net") - paid
    return net.join(totals, "loan_id", "left").where(balance < 0).select(
        "loan_id",
        C.money(F.col("_net")).alias("net_due"),
        C.money(paid).alias("paid"),
        C.money(balance).alias("balance"),
    )


def partner_portfolio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lending partner: loans, instalment rows, net due, amount collected
    on its own loans, and deleted loans.

    Collected amounts come from payments semi-joined to the partner's
    (partner, loan) pairs, one row per pair, with heavy pairs salted.
    """
    inst, coll = _loans(spark, base_dir)
    book = inst.groupBy("partner_id").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.count(F.lit(1)).alias("instalment_rows"),
        C.money(F.sum(C.net_due())).alias("net_due"),
        F.count_distinct(F.when(F.col("deleted_at").isNotNull(), F.col("loan_id"))).alias("deleted_loans"),
    )
    pairs = inst.where(F.col("loan_id").isNotNull()).select("partner_id", "loan_id").distinct()
    collected = (
        R.salted_join(coll, pairs, ["partner_id", "loan_id"], "left_semi", hot_from=coll.select("partner_id", "loan_id"), spread=R.scan_position())
        .groupBy("partner_id")
        .agg(F.sum("amount_paid").alias("_collected"))
    )
    return book.join(collected, "partner_id", "left").select(
        "partner_id",
        "loans",
        "instalment_rows",
        "net_due",
        C.money(F.coalesce("_collected", F.lit(0))).alias("collected"),
        "deleted_loans",
    )


def latest_instalment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loan: its latest deletion time and whether it is still live."""
    inst = tables.read_instalments(spark, base_dir).select("loan_id", "deleted_at")
    latest = R.latest_per_key(inst, ["loan_id"], "deleted_at")
    return latest.select("loan_id", "deleted_at", F.col("deleted_at").isNull().alias("loan_active"))


def distinct_loan_count(spark: SparkSession, base_dir: str) -> DataFrame:
    inst = tables.read_instalments(spark, base_dir)
    return inst.agg(F.count_distinct("loan_id").alias("total_loans"))


def approx_distinct_loans(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct loans in each loan table; sketches
    merge map-side, so the cost is one scan of the loan_id column."""
    out = None
    for name in ("customer_instalments", "customer_collections"):
        est = tables.read_table(spark, base_dir, name).agg(
            F.approx_count_distinct("loan_id", rsd).cast("bigint").alias("approx_loans")
        ).select(F.lit(name).alias("table_name"), "approx_loans")
        out = est if out is None else out.unionByName(est)
    return out


def discounted_instalments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instalment rows with a positive discount (the filter reaches the scan)."""
    return tables.read_instalments(spark, base_dir).where(F.col("discount") > 0)


# --- balances per instalment row ------------------------------------------

def with_partner_payments(inst: DataFrame, coll: DataFrame) -> DataFrame:
    """``inst`` with ``_paid``, all payments under the same partner and loan.
    Rows without a loan id are spread over the tasks instead of sharing one."""
    paid = coll.groupBy("partner_id", "loan_id").agg(F.sum("amount_paid").alias("_paid"))
    return R.salted_join(inst, paid, ["partner_id", "loan_id"], "left", hot={})


def of_loan(df: DataFrame, loan_id: str | None) -> DataFrame:
    """Rows of one loan, or all of them; the filter reaches the scan."""
    return df if loan_id is None else df.where(F.col("loan_id") == loan_id)


def instalment_balance(spark: SparkSession, base_dir: str, loan_id: str | None = None) -> DataFrame:
    """Per instalment row, of all loans or of ``loan_id``: net due less every
    payment under the same partner and loan (the whole total is subtracted from
    each of the loan's rows)."""
    j = with_partner_payments(*(of_loan(t, loan_id) for t in _loans(spark, base_dir)))
    return j.select(
        "partner_id",
        "loan_id",
        "amount_to_pay",
        "discount",
        C.money(C.net_due() - F.coalesce("_paid", F.lit(0))).alias("balance"),
    )


def loan_total_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each instalment row with the total paid on its loan under its partner."""
    j = with_partner_payments(*_loans(spark, base_dir))
    return j.select("loan_id", "amount_to_pay", "discount", C.money(F.coalesce("_paid", F.lit(0))).alias("total_paid"))


def loan_balance_grouped(spark: SparkSession, base_dir: str, loan_id: str | None = None) -> DataFrame:
    """Balance per distinct (partner, loan, amount, discount), of all loans or of
    ``loan_id``, after pairing every instalment row with every matching payment.

    Pairing ``g`` identical rows with the loan's payments and summing is
    ``g * P``; the rows are counted per group and multiplied instead of
    materialising the pairs.
    """
    inst, coll = (of_loan(t, loan_id) for t in _loans(spark, base_dir))
    keys = ["partner_id", "loan_id", "amount_to_pay", "discount"]
    j = with_partner_payments(inst.groupBy(*keys).agg(F.count(F.lit(1)).alias("_g")), coll)
    total = C.money(F.coalesce(F.col("_paid") * F.col("_g").cast("decimal(20,0)"), F.lit(0)))
    return j.select(*keys, total.alias("total_paid"), C.money(C.net_due() - total).alias("balance"))


def loan_vintage_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repayment curves per vintage: the cumulative share of net due
    collected by months since the loans started.

    A vintage is the month of a loan's start; loans without a net due are
    left out. A payment counts in month ``k`` = months from the vintage to
    its value day's month (earlier payments count in month 0). One row per
    vintage and every ``k`` from 0 to the vintage's last payment month, with
    the vintage's loans, net due, amount collected through month ``k`` and
    its share of net due.

    Payments are summed per (loan, month) before they meet the loans, and
    the running sum is over at most one row per month per vintage.
    """
    inst, coll = _loans(spark, base_dir)
    per_loan = (
        inst.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.trunc(F.to_date(F.least(F.min("created_at"), F.min("entered_at"))), "month").alias("vintage"),
            F.sum(C.net_due()).alias("_net"),
        )
        .where(F.col("_net").isNotNull())
    )
    monthly = (
        coll.where(C.value_day().isNotNull())
        .groupBy("loan_id", F.trunc(C.value_day(), "month").alias("_month"))
        .agg(F.sum("amount_paid").alias("_paid"))
    )
    months = F.greatest(F.months_between("_month", "vintage").cast("int"), F.lit(0))
    collected = (
        monthly.join(per_loan.select("loan_id", "vintage"), "loan_id")
        .groupBy("vintage", months.alias("months_since_start"))
        .agg(F.sum("_paid").alias("_paid"))
    )
    vintages = per_loan.groupBy("vintage").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("_net").alias("_net_due")
    )
    last_k = collected.groupBy("vintage").agg(F.max("months_since_start").alias("_last"))
    grid = vintages.join(last_k, "vintage", "left").select(
        "vintage",
        "loans",
        "_net_due",
        F.explode(F.sequence(F.lit(0), F.coalesce("_last", F.lit(0)))).alias("months_since_start"),
    )
    w = Window.partitionBy("vintage").orderBy("months_since_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = F.coalesce(F.sum("_paid").over(w), F.lit(0))
    return grid.join(collected, ["vintage", "months_since_start"], "left").select(
        "vintage",
        F.col("months_since_start").cast("int"),
        "loans",
        C.money(F.col("_net_due")).alias("net_due"),
        C.money(to_date).alias("collected"),
        F.try_divide(to_date.cast("double"), F.col("_net_due").cast("double")).alias("collected_share"),
    )


def loan_collections_forecast(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """What the loans of each start month will still have paid by each coming
    month, from how older loans went on from the same age (chain ladder).

    Payments are summed per loan and month before they meet the loans' start
    months. From there on all tables have a row per start month and age, which
    the calendar bounds. Months that had not ended before ``as_of`` are left out.
    """
    inst, coll = _loans(spark, base_dir)
    end = F.trunc(C.as_of_date(as_of), "month")
    starts = loan_starts(inst).select("loan_id", F.trunc("start_date", "month").alias("vintage")).where(F.col("vintage") < end)
    paid = coll.groupBy("loan_id", F.trunc(C.value_day(), "month").alias("_month")).agg(F.sum("amount_paid").alias("_paid")).where(F.col("_month") < end)
    age = F.greatest(C.months_apart(F.col("_month"), F.col("vintage")), F.lit(0))
    monthly = paid.join(starts, "loan_id").groupBy("vintage", age.alias("age")).agg(F.sum("_paid").alias("_paid"))
    vintages = starts.select("vintage").distinct().withColumn("_last", C.months_apart(end, F.col("vintage")) - 1)
    observed = vintages.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("_last"))))
    by_age = Window.partitionBy("vintage").orderBy("age")
    totals = observed.join(monthly, ["vintage", "age"], "left").withColumn(
        "_total", F.coalesce(F.sum("_paid").over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    )
    totals = tables.materialize(totals.select("vintage", "_last", "age", "_total"), "vintage_totals")
    steps = totals.withColumn("_next", F.lead("_total").over(by_age)).where(F.col("_next").isNotNull()).groupBy("age").agg(F.sum("_total").alias("_from"), F.sum("_next").alias("_to"))
    growth = steps.select((F.col("age") + 1).alias("age"), F.when(F.col("_from") == 0, 1.0).otherwise(F.try_divide(F.col("_to").cast("double"), F.col("_from").cast("double"))).alias("_growth"))
    latest = totals.where(F.col("age") == F.col("_last")).select("vintage", "_last", C.money(F.col("_total")).alias("collected"))
    coming = latest.join(growth, F.col("age") > F.col("_last"))  # start months x ages
    expected = F.col("collected").cast("double") * F.product("_growth").over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    month = F.add_months("vintage", F.col("age"))
    return coming.select("vintage", month.alias("month"), F.col("age").cast("int").alias("age"), "collected", expected.alias("expected_collected"))
