"""Settling payments against instalments, loan statements and arrears, repairing
misposted payments and closing the books of each lender."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.functions import columns as C
from retainly.operators import relational as R
from retainly.plans.loans import of_loan
from retainly.sources import tables

BOOK_KEYS = ["partner_id", "loan_id"]


def _loans(spark: SparkSession, base_dir: str):
    return tables.read_instalments(spark, base_dir), tables.read_collections(spark, base_dir)


def due() -> Column:
    """Amount owed after discount; a missing discount is its declared default, 0."""
    return F.col("amount_to_pay") - F.coalesce("discount", F.lit(0))


# --- oldest-first settlement ----------------------------------------------

def dues_in_order(inst: DataFrame) -> DataFrame:
    """Instalments of known loans with ``net_due`` and ``_due``, what the loan owes
    up to and including the row in order of booking."""
    rows = inst.select("*", F.greatest(due(), F.lit(0)).cast("decimal(38,2)").alias("net_due"), F.to_date("created_at").alias("_day"))
    ties = [c for c in inst.columns if c not in ("loan_id", "created_at")]
    order = [F.col("created_at"), *[F.col(c).asc_nulls_last() for c in ties]]
    return R.in_order(rows, "loan_id", "_day", "net_due", order, total="_due").withColumn("_due", C.money(F.col("_due")))


def payment_curves(coll: DataFrame) -> DataFrame:
    """Per loan: ``_paid``, all it has paid, and ``_curve``, the total reached by
    each of its value days. A loan has at most one entry per calendar day,
    however many payments it takes."""
    days = coll.groupBy("loan_id", C.value_day().alias("_day")).agg(F.sum("amount_paid").alias("_sum"))
    upto = Window.partitionBy("loan_id").orderBy(F.col("_day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.withColumn("_total", C.money(F.sum("_sum").over(upto)))
    dated = F.when(F.col("_day").isNotNull(), F.struct("_total", "_day"))
    return totals.groupBy("loan_id").agg(C.money(F.sum("_sum")).alias("_paid"), F.collect_list(dated).alias("_curve"))


def allocate_payments(inst: DataFrame, coll: DataFrame) -> DataFrame:
    """Settles every loan's payments against its instalments, oldest first."""
    known = dues_in_order(inst.where(F.col("loan_id").isNotNull())).join(payment_curves(coll), "loan_id", "left")
    left = F.coalesce("_paid", F.lit(0)) - (F.col("_due") - F.col("net_due"))  # by earlier instalments
    covering = F.filter("_curve", lambda x: x["_total"] >= F.col("_due"))
    settled = F.array_min(F.transform(covering, lambda x: x["_day"]))
    known = known.select(
        *BOOK_KEYS,
        "created_at",
        "net_due",
        C.money(F.greatest(F.least("net_due", left), F.lit(0))).alias("paid"),
        F.when(settled.isNotNull() & (F.col("net_due") > 0), F.greatest(settled, F.to_date("created_at"))).alias("settled_on"),
    )
    nothing = {"paid": F.lit(0).cast("decimal(38,2)"), "settled_on": F.lit(None).cast("date")}
    unknown = inst.where(F.col("loan_id").isNull()).select(*BOOK_KEYS, "created_at", C.money(F.greatest(due(), F.lit(0))).alias("net_due")).withColumns(nothing)
    return known.unionByName(unknown).select(
        "loan_id", "partner_id", "created_at", "net_due", "paid", C.money(F.col("net_due") - F.col("paid")).alias("open_amount"), "settled_on"
    )


def instalment_payment_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instalment row: what is paid, what is still open and the day on which
    it was settled, with payments of any partner going to the oldest first."""
    return allocate_payments(*_loans(spark, base_dir))


# --- statements ------------------------------------------------------------

def loan_statements(
    spark: SparkSession, base_dir: str, first_day: str | dt.date | None = None, last_day: str | dt.date | None = None, loan_id: str | None = None
) -> DataFrame:
    """Statements of all loans or of ``loan_id`` for a period, by default the last
    full month: line 0 has the opening balance, further lines the instalments and
    payments of the period with the balance after each.

    Payments count under any partner, and undated ones not at all. The opening
    balance is one more entry ahead of the others, so balances come from a single
    running total.
    """
    first = F.trunc(F.add_months(F.current_date(), -1), "month") if first_day is None else C.as_of_date(first_day)
    last = F.last_day(F.add_months(F.current_date(), -1)) if last_day is None else C.as_of_date(last_day)
    inst, coll = (of_loan(t, loan_id) for t in _loans(spark, base_dir))
    loans = inst.where(F.col("loan_id").isNotNull())
    owed = loans.select("loan_id", F.to_date("created_at").alias("_day"), F.lit("instalment").alias("entry"), C.money(due()).alias("amount"))
    known = R.salted_join(coll, loans.select("loan_id").distinct(), ["loan_id"], "left_semi", hot_from=coll.select("loan_id"), spread=R.scan_position())
    paid = known.select("loan_id", C.value_day().alias("_day"), F.lit("payment").alias("entry"), C.money(-F.col("amount_paid")).alias("amount"))
    entries = owed.unionByName(paid).where(F.col("_day") <= last)
    before = F.coalesce(F.sum(F.when(F.col("_day") < first, F.col("amount"))), F.lit(0))
    opening = entries.groupBy("loan_id").agg(C.money(before).alias("amount")).withColumns({"_day": F.date_sub(first, 1), "entry": F.lit("opening")})
    lines = entries.where(F.col("_day") >= first).unionByName(opening)
    told = R.in_order(lines, "loan_id", "_day", "amount", [F.col("entry"), F.col("amount")])
    is_opening = F.col("entry") == "opening"
    return told.select(
        "loan_id",
        (F.col("_place") - 1).cast("int").alias("line"),
        F.greatest("_day", first).alias("entry_date"),
        "entry",
        F.when(is_opening, F.lit(0)).otherwise(F.col("amount")).cast("decimal(38,2)").alias("amount"),
        C.money(F.col("_total")).alias("balance"),
    )


# --- arrears ---------------------------------------------------------------

def loan_arrears_roll_rates(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Per lender and month end, how many loans moved from one arrears status to
    another since the month end before.

    A loan under one lender is 'new' before its first instalment, then 'deleted'
    once a row is, 'repaid' with a balance below 1, else in a band of days since
    its last payment or, without one, since its first booking. Instalments and
    payments are summed per loan and month; only then is a loan repeated for the
    month ends it lives through.
    """
    day = C.as_of_date(as_of)
    inst, coll = _loans(spark, base_dir)
    inst = inst.where(F.col("loan_id").isNotNull())
    own = R.salted_join(coll, inst.select(*BOOK_KEYS).distinct(), BOOK_KEYS, "left_semi", hot_from=coll.select(*BOOK_KEYS), spread=R.scan_position())
    events = [
        inst.select(*BOOK_KEYS, F.to_date("created_at").alias("_day"), C.money(due()).alias("_change"), F.to_date("created_at").alias("_created")),
        inst.select(*BOOK_KEYS, F.greatest(F.to_date("created_at"), F.to_date("deleted_at")).alias("_day"), F.to_date("deleted_at").alias("_deleted")).where("_deleted is not null"),
        own.select(*BOOK_KEYS, C.value_day().alias("_day"), C.money(-F.col("amount_paid")).alias("_change"), C.value_day().alias("_paid")),
    ]
    dated = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events).withColumn("month_end", F.last_day("_day"))
    ends = {"_created": F.min, "_deleted": F.min, "_paid": F.max}
    monthly = dated.where(F.col("month_end") <= day).groupBy(*BOOK_KEYS, "month_end").agg(F.sum("_change").alias("_change"), *[f(c).alias(c) for c, f in ends.items()])
    account = Window.partitionBy(*BOOK_KEYS).orderBy("month_end")  # a row per month
    upto = account.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = monthly.select(
        *BOOK_KEYS,
        "month_end",
        F.coalesce(F.add_months(F.lead(F.trunc("month_end", "month")).over(account), -1), F.trunc(F.date_add(day, 1), "month") - F.expr("interval 1 month")).cast("date").alias("_until"),
        C.money(F.coalesce(F.sum("_change").over(upto), F.lit(0))).alias("balance"),
        *[f(c).over(upto).alias(c) for c, f in ends.items()],
    )
    months = F.expr("sequence(trunc(month_end, 'month'), _until, interval 1 month)")
    lived = states.where(F.col("_created").isNotNull()).withColumn("_month", F.explode(months)).withColumn("month_end", F.last_day("_month"))
    idle = F.datediff("month_end", F.coalesce("_paid", "_created"))
    status = F.when(F.col("_deleted").isNotNull(), "deleted").when(F.col("balance") < 1, "repaid")
    for most, band in ((30, "0-30"), (60, "31-60"), (90, "61-90")):
        status = status.when(idle <= most, band)
    told = lived.withColumn("status", status.otherwise("91+"))
    told = told.withColumn("previous_status", F.coalesce(F.lag("status").over(account), F.lit("new")))
    moves = ["partner_id", "month_end", "previous_status"]
    counts = told.groupBy(*moves, "status").agg(F.count(F.lit(1)).alias("accounts"), C.money(F.sum("balance")).alias("balance"))
    return counts.withColumn("roll_rate", F.col("accounts") / F.sum("accounts").over(Window.partitionBy(*moves)))


# --- month-end close -------------------------------------------------------

def lender_month_end_close(
    spark: SparkSession, base_dir: str, table_name: str = "lender_month_end_close", exceptions_table: str = "lender_close_exceptions"
) -> DataFrame:
    """Per lender and month without gaps: opening balance, newly due, collected
    and closing balance, written as a table.

    Repeated rows count once. Payments that match no instalment of their lender
    ('no_instalment') or have no day ('no_date') don't count; they go to the
    exceptions table with that reason.
    """
    inst, coll = _loans(spark, base_dir)
    inst = inst.distinct()
    pairs = inst.where(F.col("loan_id").isNotNull()).select(*BOOK_KEYS).distinct().withColumn("_known", F.lit(True))
    matched = R.salted_join(coll.distinct(), pairs, BOOK_KEYS, "left", hot_from=coll.select(*BOOK_KEYS))
    reason = F.when(F.col("_known").isNull(), "no_instalment").when(C.value_day().isNull(), "no_date")
    payments = tables.materialize(matched.select(*coll.columns, reason.alias("reason")), "close_payments")
    tables.save_table(payments.where(F.col("reason").isNotNull()), exceptions_table)

    month = lambda day: F.trunc(day, "month").alias("month")
    nothing = F.lit(0).cast("decimal(38,2)")
    owed = inst.groupBy("partner_id", month(F.to_date("created_at"))).agg(C.money(F.sum(due())).alias("net_due"), nothing.alias("collected"))
    paid = payments.where(F.col("reason").isNull()).groupBy("partner_id", month(C.value_day())).agg(nothing.alias("net_due"), C.money(F.sum("amount_paid")).alias("collected"))
    monthly = owed.unionByName(paid).groupBy("partner_id", "month").agg(*[C.money(F.sum(c)).alias(c) for c in ("net_due", "collected")])
    lender = Window.partitionBy("partner_id").orderBy("month")  # a row per month
    moved = C.money(F.col("net_due") - F.col("collected"))
    closing = C.money(F.sum(moved).over(lender.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    until = F.coalesce(F.add_months(F.lead("month").over(lender), -1), F.col("month"))
    closed = monthly.select("partner_id", "month", "net_due", "collected", closing.alias("closing_balance"), until.alias("_until"))
    # Months in which nothing happened carry the balance on.
    filled = closed.withColumn("_month", F.explode(F.expr("sequence(month, _until, interval 1 month)")))
    own = F.col("_month") == F.col("month")
    in_month = lambda c: F.when(own, F.col(c)).otherwise(nothing)
    close = filled.select(
        "partner_id",
        F.col("_month").alias("month"),
        C.money(F.col("closing_balance") - in_month("net_due") + in_month("collected")).alias("opening_balance"),
        in_month("net_due").alias("net_due"),
        in_month("collected").alias("collected"),
        "closing_balance",
    )
    return tables.save_table(close, table_name)


# --- misposted payments -----------------------------------------------------

def repair_payments(coll: DataFrame, inst: DataFrame) -> DataFrame:
    """Every payment with the lender and loan it belongs to, those it was posted
    under, and how they were found (``match``).

    Candidates are the lender-loan pairs of instalments with the payment's loan
    id or, only where there are none, with one that differs in case or outer
    white space. Only a single candidate repairs a payment. The search reads either
    table once and runs over their distinct pairs, grouped by loan id as compared;
    payments then take the outcome for the misposted ones, heavy pairs spread out.
    """
    known = inst.where(F.col("loan_id").isNotNull()).select(*BOOK_KEYS, F.lit(True).alias("_known"))
    posted = coll.select(*BOOK_KEYS, F.lit(False).alias("_known"))
    pairs = known.unionByName(posted).groupBy(*BOOK_KEYS).agg(F.bool_or("_known").alias("_known"), F.bool_or(~F.col("_known")).alias("_posted"))
    # Ordered by loan id, so that one sort serves both windows.
    loose = Window.partitionBy("_folded").orderBy("loan_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    exact = Window.partitionBy("_folded", "loan_id")
    candidate = F.when(F.col("_known"), F.struct(*BOOK_KEYS))
    found = lambda by, n, pair: {n: F.count(candidate).over(by), pair: F.min(candidate).over(by)}
    searched = pairs.withColumn("_folded", C.folded(F.col("loan_id"))).withColumns(found(loose, "_loose", "_loose_pair")).withColumns(found(exact, "_exact", "_exact_pair"))
    candidates = F.when(F.col("_exact") > 0, F.col("_exact")).otherwise(F.col("_loose"))
    match = F.when(candidates == 1, "repaired").when(candidates > 1, "ambiguous").otherwise("unmatched")
    as_posted = F.col("_known") & F.col("partner_id").isNotNull()
    misposted = searched.where(F.col("_posted") & ~as_posted).select(*BOOK_KEYS, match.alias("match"), F.when(match == "repaired", F.coalesce("_exact_pair", "_loose_pair")).alias("_pair"))
    rows = R.salted_join(coll, misposted, BOOK_KEYS, "left", null_safe=True, hot_from=coll.select(*BOOK_KEYS), spread=R.scan_position())
    return rows.select(
        *[F.coalesce(F.col(f"_pair.{c}"), F.col(c)).alias(c) for c in BOOK_KEYS],
        *[c for c in coll.columns if c not in BOOK_KEYS],
        *[F.col(c).alias(f"posted_{c}") for c in BOOK_KEYS],
        F.coalesce("match", F.lit("as_posted")).alias("match"),
    )


def misposted_payment_repair(
    spark: SparkSession, base_dir: str, table_name: str = "repaired_payments", exceptions_table: str = "misposted_payments"
) -> DataFrame:
    """All payments, misposted ones under the loan and lender they belong to,
    written as a table. Those that fit no loan or several also go to the
    exceptions table."""
    inst, coll = _loans(spark, base_dir)
    repaired = tables.save_table(repair_payments(coll, inst), table_name)
    tables.save_table(repaired.where(F.col("match").isin("ambiguous", "unmatched")), exceptions_table)
    return repaired
