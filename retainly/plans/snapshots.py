"""Subscriber history from the monthly exports.

Every export lists the accounts of one day, with gaps, repeats and corrected
rows. All jobs first reduce them to one row per account and day, so that repeats
and the order of rows change nothing. An account that an export leaves out stays
as it was: its state only changes on days for which it has a row. Reports over
time therefore add up changes, and never expand accounts into all days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.functions import columns as C
from retainly.sources import tables

TRACKED = ["InternetService", "Contract", "PaymentMethod", "MonthlyCharges", "Churn"]


def counted_rows(snapshots: DataFrame) -> DataFrame:
    """The row that counts per account and day: the one with the highest tenure,
    on ties the greatest values from left to right. NULL is lowest."""
    rows = snapshots.withColumn("MonthlyCharges", C.nan_to_null(F.col("MonthlyCharges")))
    best = rows.groupBy("customerID", "snapshot_date").agg(F.max(F.struct("tenure", *TRACKED)).alias("_row"))
    return best.select("customerID", "snapshot_date", "_row.*")


def account_states(snapshots: DataFrame) -> DataFrame:
    """Per account and day of an export that lists it: ``subscribed`` (no row
    says that it churned), its highest ``charge``, else 0, and ``tenure``."""
    return snapshots.groupBy("customerID", "snapshot_date").agg(
        (~F.bool_or(F.coalesce(F.col("Churn") == "Yes", F.lit(False)))).alias("subscribed"),
        F.coalesce(F.max(C.nan_to_null(F.col("MonthlyCharges"))), F.lit(0.0)).alias("charge"),
        F.max("tenure").alias("tenure"),
    )


def versions(snapshots: DataFrame) -> DataFrame:
    """One row per account and period in which the tracked columns stayed the
    same, apart from case and surrounding white space in texts.

    The windows hold at most one row per export for an account, and share one
    shuffle with each other.
    """
    rows = counted_rows(snapshots)
    account = Window.partitionBy("customerID").orderBy("snapshot_date")
    same = F.lit(True)
    for name in TRACKED:
        value = F.col(name) if name == "MonthlyCharges" else C.folded(F.col(name))
        same = same & value.eqNullSafe(F.lag(value).over(account))
    numbered = rows.withColumns(
        {"_at": F.row_number().over(account), "_last": F.count(F.lit(1)).over(Window.partitionBy("customerID")), "_same": same}
    )
    starts = numbered.where((F.col("_at") == 1) | ~F.col("_same"))
    next_at = F.coalesce(F.lead("_at").over(account), F.col("_last") + 1)
    return starts.select(
        "customerID",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(account).alias("valid_to"),
        *TRACKED,
        (next_at - F.col("_at")).cast("bigint").alias("snapshots"),
    )


# --- jobs -----------------------------------------------------------------

def subscriber_history(spark: SparkSession, base_dir: str, table_name: str = "subscriber_history") -> DataFrame:
    """The history of all accounts, written as a table. It depends on which rows
    the exports hold and not on how often: loading one again changes nothing."""
    return tables.save_table(versions(tables.read_snapshots(spark, base_dir)), table_name)


def monthly_revenue_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export date, what changed the recurring charges since the date before:
    added, returned, raised, lowered and lost, with the subscriber churn rate.

    Every row of an account is compared with its own row before, which tells its
    state on the previous date. Movements are summed per date, and only these
    sums are accumulated.
    """
    account = Window.partitionBy("customerID").orderBy("snapshot_date")
    earlier = account.rowsBetween(Window.unboundedPreceding, -1)
    moves = account_states(tables.read_snapshots(spark, base_dir)).select(
        "snapshot_date",
        F.col("subscribed").alias("now"),
        F.coalesce(F.lag("subscribed").over(account), F.lit(False)).alias("before"),
        F.coalesce(F.bool_or("subscribed").over(earlier), F.lit(False)).alias("ever"),
        "charge",
        F.lag("charge").over(account).alias("_old"),
    )
    now, before, ever = F.col("now"), F.col("before"), F.col("ever")
    change = F.col("charge") - F.col("_old")
    total = lambda when, what: F.coalesce(F.sum(F.when(when, what)), F.lit(0.0))
    daily = moves.groupBy("snapshot_date").agg(
        total(now & ~ever, F.col("charge")).alias("added"),
        total(now & ~before & ever, F.col("charge")).alias("returned"),
        total(now & before & (change > 0), change).alias("raised"),
        total(now & before & (change < 0), -change).alias("lowered"),
        total(~now & before, F.col("_old")).alias("lost"),
        F.count_if(now & ~before).alias("_joined"),
        F.count_if(~now & before).alias("lost_subscribers"),
    )
    upto = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per export
    net = F.col("added") + F.col("returned") + F.col("raised") - F.col("lowered") - F.col("lost")
    sums = daily.withColumns({"closing": F.sum(net).over(upto), "subscribers": F.sum(F.col("_joined") - F.col("lost_subscribers")).over(upto)})
    dates = Window.orderBy("snapshot_date")
    return sums.select(
        "snapshot_date",
        F.coalesce(F.lag("closing").over(dates), F.lit(0.0)).alias("opening"),
        "added",
        "returned",
        "raised",
        "lowered",
        "lost",
        "closing",
        "subscribers",
        "lost_subscribers",
        F.try_divide(F.col("lost_subscribers").cast("double"), F.lag("subscribers").over(dates).cast("double")).alias("churn_rate"),
    )


def subscriber_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the accounts first seen in one export, how many are still subscribed at
    each later one.

    Accounts that join, leave or return count +1 or -1 on that day; a cohort's
    running sum over these days is the number retained.
    """
    account = Window.partitionBy("customerID").orderBy("snapshot_date")
    subscribed = F.col("subscribed").cast("int")
    changes = account_states(tables.read_snapshots(spark, base_dir)).select(
        F.min("snapshot_date").over(Window.partitionBy("customerID")).alias("cohort"),
        "snapshot_date",
        (subscribed - F.coalesce(F.lag(subscribed).over(account), F.lit(0))).alias("_change"),
        F.lag("snapshot_date").over(account).isNull().alias("_first"),
    )
    daily = changes.groupBy("cohort", "snapshot_date").agg(F.sum("_change").alias("_change"), F.count_if("_first").alias("_accounts"))
    cohorts = daily.where(F.col("_accounts") > 0).select("cohort", F.col("_accounts").alias("subscribers"))
    dates = daily.select("snapshot_date").distinct()
    # Both sides have a row per export.
    grid = cohorts.join(dates, dates["snapshot_date"] >= cohorts["cohort"])
    upto = Window.partitionBy("cohort").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    retained = F.sum(F.coalesce("_change", F.lit(0))).over(upto)
    return grid.join(daily.drop("_accounts"), ["cohort", "snapshot_date"], "left").select(
        "cohort",
        "snapshot_date",
        C.months_apart(F.col("snapshot_date"), F.col("cohort")).alias("months_since"),
        "subscribers",
        retained.alias("retained"),
        (retained / F.col("subscribers")).alias("retention_rate"),
    )


def subscriber_tenure_at_date(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Every account subscribed on ``as_of`` (default today) with its months of
    tenure and tenure group on that day, carried forward from its last export."""
    day = C.as_of_date(as_of)
    states = account_states(tables.read_snapshots(spark, base_dir).where(F.col("snapshot_date") <= day))
    latest = states.groupBy("customerID").agg(F.max(F.struct("snapshot_date", "subscribed", "tenure")).alias("_row"))
    last = F.col("_row.snapshot_date")
    months = C.months_apart(day, last) - (F.dayofmonth(day) < F.dayofmonth(last)).cast("int")
    tenure = (F.col("_row.tenure") + months).cast("int")
    return latest.where("_row.subscribed").select(
        "customerID", last.alias("last_snapshot"), tenure.alias("tenure_at_date"), C.tenure_group(tenure).alias("TenureGroup")
    )


def segments(rows: DataFrame) -> DataFrame:
    """Adds the standard contract type and the tenure group of each row."""
    return rows.withColumns({"Contract": C.standard_label(F.col("Contract"), list(C.CONTRACT_KIND)), "TenureGroup": C.tenure_group(F.col("tenure"))})


def price_rise_churn_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract type and tenure group: how many subscribers left within two
    exports of a price rise, and how many would have at the rate of those whose
    price stayed the same.

    Exports are numbered, so that "the export before" is a neighbouring row of the
    account with the number before.
    """
    rows = tables.read_snapshots(spark, base_dir)
    # A row per export.
    exports = rows.select("snapshot_date").distinct().select("snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("_n"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_last"))
    account = Window.partitionBy("customerID").orderBy("_n")
    churned = F.coalesce(F.col("Churn") == "Yes", F.lit(False))
    numbered = segments(counted_rows(rows)).join(exports, "snapshot_date").withColumn("_churned", churned)
    before = lambda c: F.when(F.lag("_n").over(account) == F.col("_n") - 1, F.lag(c).over(account))
    seen = numbered.select(
        "Contract",
        "TenureGroup",
        "_n",
        "_last",
        (F.col("MonthlyCharges") - before("MonthlyCharges")).alias("_rise"),
        before("_churned").alias("_left_before"),
        F.bool_or("_churned").over(account.rangeBetween(0, 2)).alias("_lost"),
    ).where((F.col("_rise") >= 0) & ~F.col("_left_before") & (F.col("_n") + 2 <= F.col("_last")))
    raised, steady = F.col("_rise") > 0, F.col("_rise") == 0
    counts = seen.groupBy("Contract", "TenureGroup").agg(
        F.count_if(raised).alias("raised"),
        F.count_if(raised & F.col("_lost")).alias("raised_lost"),
        F.count_if(steady).alias("steady"),
        F.count_if(steady & F.col("_lost")).alias("steady_lost"),
    )
    return counts.withColumn("expected_lost", F.try_divide((F.col("raised") * F.col("steady_lost")).cast("double"), F.col("steady").cast("double")))


def subscriber_expected_revenue(spark: SparkSession, base_dir: str, months: int = 12) -> DataFrame:
    """Revenue to expect from each current subscriber over the next ``months``,
    if it leaves as often per month as its contract type and tenure group."""
    rows = segments(counted_rows(tables.read_snapshots(spark, base_dir)))
    segment = ["Contract", "TenureGroup"]
    left = F.avg(F.when(F.col("Churn").isNotNull(), (F.col("Churn") == "Yes").cast("double")))
    rates = rows.groupBy(*segment).agg(left.alias("loss_rate"))
    latest = rows.groupBy("customerID").agg(F.max(F.struct("snapshot_date", "Churn", *segment, "MonthlyCharges")).alias("_row"))
    current = latest.select("customerID", "_row.*").where(~F.coalesce(F.col("Churn") == "Yes", F.lit(False)))
    # At most 20 segments.
    same = [current[c].eqNullSafe(rates[c]) for c in segment]
    told = current.join(F.broadcast(rates), same, "left").select("customerID", *[current[c] for c in segment], "MonthlyCharges", "loss_rate")
    stays = sum(((1 - F.col("loss_rate")) ** k for k in range(1, months)), F.when(F.col("loss_rate").isNotNull(), 1.0))
    return told.withColumn("expected_revenue", F.col("MonthlyCharges") * stays)
