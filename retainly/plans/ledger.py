"""Loan event logs, running totals and lifecycle labels.

Running totals follow a RANGE frame over the value date: payments on one
day share the day's closing total and undated payments come after every
date. They are computed with :func:`retainly.operators.relational.running_total_by_day`,
which accumulates per-day sums rather than windowing raw rows, so a loan
with a huge number of payments does not become one huge window partition.
``loan_running_balance`` windows the rows of all other loans where they are paired.
"""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retainly.functions import columns as C
from retainly.operators import relational as R
from retainly.plans.loans import of_loan
from retainly.sources import tables

EVENT_COLUMNS = ["loan_id", "event_type", "created_at", "amount_change"]


def _loans(spark: SparkSession, base_dir: str):
    return tables.read_instalments(spark, base_dir), tables.read_collections(spark, base_dir)


def creation_events(inst: DataFrame) -> DataFrame:
    """Each instalment row as a 'creation' of plus its net due."""
    return inst.select(
        "loan_id",
        F.lit("creation").alias("event_type"),
        "created_at",
        C.net_due().cast("decimal(15,2)").alias("amount_change"),
    )


def payment_events(coll: DataFrame) -> DataFrame:
    """Each payment row as a 'payment' of minus its amount."""
    return coll.select(
        "loan_id",
        F.lit("payment").alias("event_type"),
        "created_at",
        (-F.col("amount_paid")).cast("decimal(15,2)").alias("amount_change"),
    )


def event_log(inst: DataFrame, coll: DataFrame) -> DataFrame:
    return creation_events(inst).unionByName(payment_events(coll))


def loan_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed event log of creations and payments, ordered by loan and time."""
    log = event_log(*_loans(spark, base_dir))
    # The hash only spreads ties over the sort's partitions.
    return log.orderBy(F.col("loan_id").asc_nulls_last(), F.col("created_at").asc_nulls_last(), F.xxhash64(*log.columns))


def loan_events_with_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creations, payments and completing payments, each paired with every
    payment row of the same loan recorded at the same event time, taking its
    recorded balances; unmatched events keep one row with NULL balances.

    ``k`` payments of a loan at one time pair with each other, giving ``k*k``
    rows -- that is the report's definition. The pairing side is first
    collapsed to distinct (loan, time, balances) with a copy count, so a hot
    account whose rows share balances is joined once per distinct value and
    its copies are re-expanded only in the output.
    """
    inst, coll = _loans(spark, base_dir)
    t = C.event_time()
    created = inst.select(
        "loan_id",
        F.col("created_at").alias("event_time"),
        F.lit("creation").alias("event_type"),
        C.net_due().cast("decimal(15,2)").alias("amount_change"),
    )
    kind = F.when(F.col("balance_after") > 0, F.lit("payment")).when(F.col("balance_after") == 0, F.lit("completed"))
    paid = coll.where(F.col("balance_after") >= 0).select(
        "loan_id",
        t.alias("event_time"),
        kind.alias("event_type"),
        (-F.col("amount_paid")).cast("decimal(15,2)").alias("amount_change"),
    )
    events = created.unionByName(paid)
    recorded = coll.groupBy(
        F.col("loan_id").alias("_loan"), t.alias("_time"), "balance_before", "balance_after"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    cond = [events["loan_id"] == recorded["_loan"], events["event_time"] == recorded["_time"]]
    paired = events.join(recorded, cond, "left")
    copies = F.explode(F.array_repeat(F.lit(1), F.coalesce(F.col("_copies"), F.lit(1)).cast("int")))
    return (
        paired.select(
            "loan_id", "event_time", "event_type", "balance_before", "amount_change", "balance_after", copies.alias("_c")
        )
        .drop("_c")
        .orderBy(F.col("loan_id").asc_nulls_last(), F.col("balance_after").desc_nulls_first(), F.xxhash64("event_time", "event_type", "amount_change"))
    )


DAY_KEYS = ["loan_id", "paid_at"]
TOTAL_PAID = {"total_paid": "amount_paid"}


def running_paid(spark: SparkSession, base_dir: str, loan_id: str | None = None) -> DataFrame:
    """Per payment, of all loans or of ``loan_id``, the loan's cumulative amount
    paid through its value date."""
    coll = of_loan(tables.read_collections(spark, base_dir), loan_id).select("loan_id", "paid_at", "amount_paid")
    paid = R.running_total_by_day(coll, *DAY_KEYS, "amount_paid", spread=R.scan_position())
    return paid.select("loan_id", "paid_at", "amount_paid", C.money(F.col("total_paid")).alias("total_paid"))


def payment_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment: running total by value date and a label -- 'creation' for
    the loan's first recorded payment, 'completed' for its last when that
    left a zero balance, else 'payment'. A loan settled in one payment is
    'creation'. The first and last recording times come with the totals per
    loan and day, which are joined back to the payments once.
    """
    coll = tables.read_collections(spark, base_dir).select(
        "loan_id", "paid_at", "amount_paid", "created_at", "balance_after"
    )
    totals = R.daily_totals(coll, *DAY_KEYS, TOTAL_PAID, _first=(F.min, "created_at"), _last=(F.max, "created_at"))
    label = (
        F.when(F.col("created_at") == F.col("_first"), F.lit("creation"))
        .when((F.col("created_at") == F.col("_last")) & (F.col("balance_after") == 0), F.lit("completed"))
        .otherwise(F.lit("payment"))
    )
    return R.salted_join(coll, totals, DAY_KEYS, "left", null_safe=True, hot_from=coll.select(*DAY_KEYS), spread=R.scan_position()).select(
        "loan_id", "amount_paid", label.alias("event_type"), C.money(F.col("total_paid")).alias("total_paid")
    )


def instalment_milestones(inst: DataFrame) -> DataFrame:
    """Per loan: the days of its first entry, first booking and last deletion."""
    return inst.groupBy("loan_id").agg(
        F.to_date(F.min("entered_at")).alias("_entered"),
        F.to_date(F.min("created_at")).alias("_created"),
        F.to_date(F.max("deleted_at")).alias("_deleted"),
    )


def payment_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels each payment whose event day falls on a loan milestone.

    The event day is the value date, else the recording day. First match
    wins: the loan's first entry day is 'entered', its first booking day
    'creation', its last value date with a zero recorded balance 'paid off',
    its last deletion day 'deleted'; any other payment is 'payment'.
    Payments keep their own loan_id; loans without instalments only ever
    reach 'paid off' or 'payment'. ``total_paid`` is the running total by
    value date.
    """
    inst, coll = _loans(spark, base_dir)
    rows = coll.select("loan_id", "amount_paid", "paid_at", "created_at", "balance_after")
    day = C.value_day()
    label = (
        F.when(day == F.col("_entered"), F.lit("entered"))
        .when(day == F.col("_created"), F.lit("creation"))
        .when((day == F.col("_last_paid")) & (F.col("balance_after") == 0), F.lit("paid off"))
        .when(day == F.col("_deleted"), F.lit("deleted"))
        .otherwise(F.lit("payment"))
    )
    # Milestones join the totals per loan and day, and the payments only once.
    totals = R.daily_totals(rows, *DAY_KEYS, TOTAL_PAID, _last_paid=(F.max, "paid_at")).join(instalment_milestones(inst), "loan_id", "left")
    return R.salted_join(rows, totals, DAY_KEYS, "left", null_safe=True, hot_from=rows.select(*DAY_KEYS), spread=R.scan_position()).select(
        "loan_id", "amount_paid", label.alias("event_type"), C.money(F.col("total_paid")).alias("total_paid")
    )


PARTNER_LOAN = ["partner_id", "loan_id"]
DUE = ["amount_to_pay", "discount", "entered_at", "created_at", "deleted_at"]
PAIR = ["loan_id", "amount_paid", "paid_at", *DUE]
PAYMENTS_PER_TASK = 1_000_000


def _paired_within_loans(inst: DataFrame, pay: DataFrame, tasks: int | None = None) -> DataFrame:
    """Grouped pairs with their running totals, for loans that each fit one task.

    Rows are dealt out by loan once; pairing, grouping and adding up follow there.
    The partner is therefore compared as a range: as another join key it would
    have the rows dealt out anew for every step. ``tasks`` is given where the
    session's shuffle partitions are too few for the payments.
    """
    due = inst.select("loan_id", F.col("partner_id").alias("_lender"), *DUE)
    if tasks:
        pay, due = R.spread_by_key(pay, "loan_id", tasks), R.spread_by_key(due, "loan_id", tasks)
    same_lender = F.col("partner_id").between(F.col("_lender"), F.col("_lender"))
    pairs = pay.join(due, "loan_id").where(same_lender)
    upto = Window.partitionBy("loan_id").orderBy(F.col("paid_at").asc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return pairs.groupBy(*PAIR).agg(F.sum("amount_paid").alias("_paid")).withColumn("total_paid", F.sum("amount_paid").over(upto))


def _paired_across_tasks(inst: DataFrame, pay: DataFrame) -> DataFrame:
    """The same for loans with so many payments that each is spread over tasks.
    The groups are written out, as both the rows and their totals read them."""
    distinct = pay.groupBy(*PARTNER_LOAN, "amount_paid", "paid_at").agg(F.count(F.lit(1)).alias("_k"))
    pairs = R.salted_join(distinct, inst, PARTNER_LOAN, hot_from=pay.select(*PARTNER_LOAN))
    grouped = pairs.groupBy(*PAIR).agg(F.sum(F.col("amount_paid") * F.col("_k")).alias("_paid"))
    grouped = tables.materialize(grouped, "paired_payments")
    return R.running_total_by_day(grouped, *DAY_KEYS, "amount_paid", hot_from=pay.select(*DAY_KEYS))


def _unpaid_instalments(inst: DataFrame, pay: DataFrame) -> DataFrame:
    """Instalments without a payment, grouped across loans. Those without a loan
    id match nothing and stay out of the join, where they would share a task."""
    has_loan = F.col("loan_id").isNotNull()
    unpaid = inst.where(has_loan).join(pay.select(*PARTNER_LOAN).distinct(), PARTNER_LOAN, "left_anti")
    return unpaid.unionByName(inst.where(~has_loan)).select(*DUE).distinct()


def loan_running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grouped instalment and payment: paid, running total, running
    balance and a label, grouped as the servicer's draft grouped them.

    Instalment rows pair with payments of the same partner and loan; pairs
    are grouped by the payment's loan, amount and value date and the
    instalment's amount, discount and three times. ``total_paid`` adds each
    group's single payment amount over the loan's groups up to its value
    date (so equal same-day payments count once); groups without a payment
    get a NULL loan_id and NULL total, and skip the running total entirely.
    Only loans with very many payments are spread over several tasks.
    """
    inst, coll = _loans(spark, base_dir)
    pay = coll.select(*PARTNER_LOAN, "amount_paid", "paid_at")
    tasks = ceil(pay.count() / PAYMENTS_PER_TASK)
    if tasks <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        tasks = None
    hot = R.hot_key_hashes(pay, ["loan_id"], tasks)
    is_hot = R.has_key_hash(["loan_id"], hot)
    g = _paired_within_loans(inst.where(~is_hot), pay.where(~is_hot), tasks)
    if hot:
        g = g.unionByName(_paired_across_tasks(inst.where(is_hot), pay.where(is_hot)))
    g = g.unionByName(_unpaid_instalments(inst, pay), allowMissingColumns=True)
    paid = F.coalesce(F.col("_paid"), F.lit(0))
    label = (
        F.when(F.col("deleted_at").isNotNull(), F.lit("deleted"))
        .when(C.net_due() - paid == 0, F.lit("paid off"))
        .otherwise(F.lit("creation"))
    )
    return g.select(
        "loan_id",
        "amount_to_pay",
        "discount",
        C.money(paid).alias("paid"),
        C.money(F.col("total_paid")).alias("total_paid"),
        C.money(C.net_due() - F.coalesce(F.col("total_paid"), F.lit(0))).alias("running_balance"),
        label.alias("event_type"),
        "entered_at",
        "created_at",
        F.col("paid_at").alias("last_payment_at"),
        "deleted_at",
    )


def loan_status_ledger(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """One row per instalment and one per payment of its loan: the balance it
    left, flags, lifespan and a lifecycle label.

    * ``entry_date`` is the day of booking, or a payment's value day;
    * ``total_paid`` and ``running_balance`` (net due booked less payments) are
      the loan's at the end of that day; undated payments come last;
    * ``active``: no instalment of the loan is deleted; ``has_balance``: the
      running balance is above 0;
    * ``start_date`` is the earlier of first booking and first entry;
      ``end_date`` the reporting date while active with a balance, else the later
      of the last deletion and the last value day;
    * ``event_type``: 'deleted' on loans that are not active, 'creation' for the
      earliest booking, 'paid off' for payments that left a balance of 0 on the
      last value day, else 'instalment' or 'payment'.

    Payments of loans without instalments are left out. An instalment without a
    loan id stands for itself. Dues, payments and dates are summed up per loan and
    day, and these sums are joined back to the rows once.
    """
    inst, coll = _loans(spark, base_dir)
    last_day = F.lit(dt.date(9999, 12, 31))  # where undated payments sort
    booked = inst.select("loan_id", F.to_date("created_at").alias("_day"), "amount_to_pay", "discount", C.net_due().alias("_due"), "created_at", "entered_at", "deleted_at")
    paid = coll.select("loan_id", F.coalesce(C.value_day(), last_day).alias("_day"), C.value_day().alias("_paid_on"), "amount_paid")
    entries = booked.unionByName(paid, allowMissingColumns=True)
    ends = {"_created": (F.min, "created_at"), "_entered": (F.min, "entered_at"), "_deleted": (F.max, "deleted_at"), "_last_paid": (F.max, "_paid_on")}
    known = entries.where(F.col("loan_id").isNotNull())
    change = F.coalesce("_due", F.lit(0)) - F.coalesce("amount_paid", F.lit(0))
    days = R.daily_totals(known.withColumn("_change", change), "loan_id", "_day", {"_balance": "_change", "_total_paid": "amount_paid"}, **ends)
    days = days.where(F.col("_created").isNotNull())
    rows = R.salted_join(entries, days, ["loan_id", "_day"], "left", hot_from=entries.select("loan_id", "_day"), spread=R.scan_position())
    is_instalment = F.col("created_at").isNotNull()
    rows = rows.where(is_instalment | F.col("_created").isNotNull())

    balance = C.money(F.coalesce("_balance", "_due"))
    deleted = F.coalesce("_deleted", "deleted_at")
    active, has_balance = deleted.isNull(), F.coalesce(balance > 0, F.lit(False))
    end = F.when(has_balance & active, C.as_of_date(as_of).cast("timestamp_ntz")).otherwise(F.greatest(deleted, F.col("_last_paid").cast("timestamp_ntz")))
    created = F.coalesce("_created", "created_at")
    label = (
        F.when(~active, "deleted")
        .when(F.col("created_at") == created, "creation")
        .when(is_instalment, "instalment")
        .when((balance == 0) & (F.col("_paid_on") == F.col("_last_paid")), "paid off")
        .otherwise("payment")
    )
    return rows.select(
        "loan_id",
        F.when(F.col("_day") != last_day, F.col("_day")).alias("entry_date"),
        "amount_to_pay",
        "discount",
        "amount_paid",
        C.money(F.coalesce("_total_paid", F.lit(0))).alias("total_paid"),
        balance.alias("running_balance"),
        active.alias("active"),
        has_balance.alias("has_balance"),
        F.least(created, F.coalesce("_entered", "entered_at")).alias("start_date"),
        end.alias("end_date"),
        label.alias("event_type"),
    )
