"""Subscriber attrition: cleaning, features, segment rates and distributions.

A subscriber row is *clean* when its ``TotalCharges`` text is a plain decimal
number. Cleaning, recoding and bucketing are one scan-project-filter stage
with no shuffle; each report is then a single partial/final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.functions import columns as C
from retainly.operators import stats
from retainly.sources import tables
from retainly.sources.schemas import SUBSCRIBERS

RAW_COLUMNS = [f.name for f in SUBSCRIBERS.fields]


# --- building blocks over DataFrames -------------------------------------

def clean_subscribers(raw: DataFrame, senior_map: dict[str, int] = C.YES_NO) -> DataFrame:
    """Keeps rows whose TotalCharges parses, and derives the cleaned columns.

    TotalCharges becomes a double; SeniorCitizen is recoded through
    ``senior_map``, by default exactly 'Yes' -> 1 and 'No' -> 0 (anything else,
    including '0' and '1', becomes NULL, as the original export did); pass
    ``SENIOR_FLAG`` to keep 0/1 flags; MonthlyCharges NaN becomes NULL;
    ChurnNumeric and TenureGroup are appended. Other columns pass unchanged.
    """
    kept = raw.where(C.is_plain_number(F.col("TotalCharges")))
    out = []
    for name in RAW_COLUMNS:
        if name == "TotalCharges":
            out.append(C.to_number(F.col(name)).alias(name))
        elif name == "SeniorCitizen":
            out.append(C.map_exact(F.col(name), senior_map).cast("int").alias(name))
        elif name == "MonthlyCharges":
            out.append(C.nan_to_null(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    extra = [F.col(c) for c in kept.columns if c not in RAW_COLUMNS]
    return kept.select(
        *extra,
        *out,
        C.yes_no_flag(F.col("Churn")).alias("ChurnNumeric"),
        C.tenure_group(F.col("tenure")).alias("TenureGroup"),
    )


def add_charge_band(clean: DataFrame) -> DataFrame:
    return clean.withColumn("MonthlyChargeGroup", C.charge_band(F.col("MonthlyCharges")))


def charge_sample(clean: DataFrame) -> DataFrame:
    """Clean rows with a known monthly charge and a known churn value."""
    return clean.where(F.col("MonthlyCharges").isNotNull() & F.col("Churn").isNotNull())


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_subscribers(tables.read_subscribers(spark, base_dir))


# --- jobs ----------------------------------------------------------------

def churn_clean(spark: SparkSession, base_dir: str, export_path: str | None = None, senior_map: dict[str, int] = C.YES_NO) -> DataFrame:
    """The cleaned subscriber export, written as header-first CSV without an
    index, and returned as a DataFrame."""
    result = clean_subscribers(tables.read_subscribers(spark, base_dir), senior_map)
    tables.csv_write(result, export_path or tables.work_dir(spark, "churn_clean"))
    return result


def churn_features(spark: SparkSession, base_dir: str, export_path: str | None = None) -> DataFrame:
    """Cleaned subscribers plus MonthlyChargeGroup, led by ``row_index``, the
    row's 0-based position in the input (dropped rows leave gaps). Written
    as the second CSV export with the index column first."""
    raw = tables.read_with_position(spark, tables.table_path(base_dir, "subscribers"), SUBSCRIBERS)
    result = add_charge_band(clean_subscribers(raw))
    tables.csv_write(result, export_path or tables.work_dir(spark, "churn_features"))
    return result


def churn_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.count_by_class(clean(spark, base_dir), "Contract", "Churn")


def churn_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.count_by_class(clean(spark, base_dir), "TenureGroup", "Churn")


def charge_distribution(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    """30-bin histogram of MonthlyCharges per Churn value over the pooled range."""
    return stats.histogram_by_class(charge_sample(clean(spark, base_dir)), "MonthlyCharges", "Churn", bins)


def charge_density_by_churn(spark: SparkSession, base_dir: str, grid: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian density of MonthlyCharges per Churn value, scaled to overlay
    the histogram."""
    return stats.kde_by_class(charge_sample(clean(spark, base_dir)), "MonthlyCharges", "Churn", grid, bins)


def churn_rate_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.rate_by(clean(spark, base_dir), ["Contract"])


def churn_rate_by_charge(spark: SparkSession, base_dir: str) -> DataFrame:
    df = clean(spark, base_dir).select(
        C.charge_band(F.col("MonthlyCharges")).alias("MonthlyChargeGroup"),
        C.charge_band_order(F.col("MonthlyCharges")).alias("band_order"),
        "ChurnNumeric",
    )
    return stats.rate_by(df, ["MonthlyChargeGroup", "band_order"]).orderBy("band_order")


def churn_rate_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.rate_by(clean(spark, base_dir), ["TenureGroup"])


def churn_rate_by_payment_method(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.rate_by(clean(spark, base_dir), ["PaymentMethod"])


def churn_rate_by_senior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates for seniors against others, from the *raw* senior flag (the
    cleaned column has already lost the 0/1 spelling)."""
    raw = tables.read_subscribers(spark, base_dir).where(C.is_plain_number(F.col("TotalCharges")))
    df = raw.select(
        C.senior_category(F.col("SeniorCitizen")).alias("senior_category"),
        C.yes_no_flag(F.col("Churn")).alias("ChurnNumeric"),
    )
    return stats.rate_by(df, ["senior_category"])


def churn_segment_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    df = add_charge_band(clean(spark, base_dir))
    return stats.rate_by(df, ["Contract", "TenureGroup", "MonthlyChargeGroup"])


def churn_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each numeric driver with ChurnNumeric."""
    return stats.correlations_with(clean(spark, base_dir), ["MonthlyCharges", "tenure", "TotalCharges"], "ChurnNumeric")


def senior_category(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.read_subscribers(spark, base_dir)
    return raw.select("customerID", "SeniorCitizen", C.senior_category(F.col("SeniorCitizen")).alias("senior_category"))


def simplify_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract to Monthly/Term and PaymentMethod to Automatic/Manual; values
    outside the known spellings stay as they are."""
    raw = tables.read_subscribers(spark, base_dir)
    return raw.select(
        "customerID",
        C.map_exact(F.col("Contract"), C.CONTRACT_KIND, F.col("Contract")).alias("Contract"),
        C.map_exact(F.col("PaymentMethod"), C.PAYMENT_KIND, F.col("PaymentMethod")).alias("PaymentMethod"),
    )


def subscriber_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the raw export, in table order: type, present values
    (NaN counts as missing, blank text as present) and total rows."""
    return stats.column_profile(tables.read_subscribers(spark, base_dir))


def subscriber_csv_roundtrip(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Writes the raw export as header-first CSV into a fresh folder and
    reads it back with the declared schema."""
    folder = path or tables.work_dir(spark, "subscriber_csv")
    tables.csv_write(tables.read_subscribers(spark, base_dir), folder)
    return tables.csv_read(spark, folder, SUBSCRIBERS)


def total_charges_rejects(spark: SparkSession, base_dir: str, table_name: str = "subscriber_rejects") -> DataFrame:
    """Rows cleaning drops, with the reason, written to a quarantine table.
    Together with :func:`clean_subscribers` every input row lands once."""
    raw = tables.read_subscribers(spark, base_dir)
    tc = F.col("TotalCharges")
    reason = (
        F.when(tc.isNull(), F.lit("missing"))
        .when(tc.rlike(C.BLANK), F.lit("blank"))
        .otherwise(F.lit("not_numeric"))
    )
    rejects = raw.where(tc.isNull() | ~C.is_plain_number(tc)).withColumn("reason", reason)
    return tables.save_table(rejects, table_name)


def duplicate_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with two or more records, and how many distinct versions.

    Two aggregations: rows are first collapsed per distinct full row (map-side
    deduplication; grouping treats NULL = NULL and NaN = NaN), then counted
    per account.
    """
    raw = tables.read_subscribers(spark, base_dir)
    versions = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("customerID")
        .agg(F.sum("_copies").cast("bigint").alias("records"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("records") >= 2)
    )


def approx_charge_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of MonthlyCharges per Churn."""
    df = charge_sample(clean(spark, base_dir))
    return stats.approx_quantiles(df, ["Churn"], "MonthlyCharges", [0.25, 0.5, 0.75, 0.9])


def churn_rate_by_internet_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers, churned and churn rate per raw internet service value."""
    return stats.rate_by(clean(spark, base_dir), ["InternetService"])


def subscriber_master(spark: SparkSession, base_dir: str, table_name: str = "subscriber_accounts") -> DataFrame:
    """One record per account with a clean row, written as a table: the row with
    the highest tenure, on ties the greatest values from left to right. Labels
    get their standard spelling, so that variants of it change nothing."""
    raw = tables.read_subscribers(spark, base_dir).where(C.is_plain_number(F.col("TotalCharges")))
    yes_no = ("Partner", "Dependents", "PaperlessBilling", "Churn")
    standard = {
        "gender": C.standard_label(F.col("gender"), C.GENDERS),
        "SeniorCitizen": C.standard_label(F.col("SeniorCitizen"), C.YES_NO_LABELS, {"1": "Yes", "0": "No"}),
        "InternetService": C.standard_label(F.col("InternetService"), C.INTERNET_SERVICES),
        "Contract": C.standard_label(F.col("Contract"), list(C.CONTRACT_KIND)),
        "PaymentMethod": C.standard_label(F.col("PaymentMethod"), list(C.PAYMENT_KIND)),
        "MonthlyCharges": C.nan_to_null(F.col("MonthlyCharges")),
        "TotalCharges": C.to_number(F.col("TotalCharges")),
        **{c: C.standard_label(F.col(c), C.YES_NO_LABELS) for c in yes_no},
    }
    values = [c for c in RAW_COLUMNS if c != "customerID"]
    best = raw.withColumns(standard).groupBy("customerID").agg(F.max(F.struct(F.col("tenure").alias("_rank"), *values)).alias("_row"))
    return tables.save_table(best.select("customerID", *[f"_row.{c}" for c in values]), table_name)


def subscriber_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of subscribers expected to stay beyond each month of tenure, per
    contract (Kaplan-Meier): current subscribers count as at risk up to their
    tenure. Rows are counted per contract and tenure before anything is
    accumulated."""
    rows = clean(spark, base_dir).where(F.col("tenure").isNotNull() & F.col("ChurnNumeric").isNotNull())
    counts = rows.groupBy("Contract", "tenure").agg(F.count(F.lit(1)).alias("_rows"), F.sum("ChurnNumeric").alias("churned"))
    months = Window.partitionBy("Contract").orderBy("tenure")
    at_risk = F.sum("_rows").over(months.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = counts.withColumn("at_risk", at_risk).withColumn("_stay", 1 - F.col("churned") / F.col("at_risk"))
    survival = F.product("_stay").over(months.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return stay.select("Contract", "tenure", "at_risk", "churned", survival.alias("survival"))
