"""Learned scores: churn propensity per cleaned subscriber, and how likely a
loan is to be repaid.

Both are logistic regressions. The churn model is a Spark ML pipeline, so both training (distributed gradient
aggregation) and scoring run on the executors. Text categories are
normalised (case and surrounding spaces) before indexing so that spelling
variants of one category share a coefficient. The model inputs are
materialised once, since fitting passes over them several times. Rows whose position is a
multiple of 5 are held out from training for evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.functions import columns as C
from retainly.plans.churn import clean_subscribers
from retainly.plans.loans import loan_starts
from retainly.sources import tables
from retainly.sources.schemas import SUBSCRIBERS

CATEGORICAL = [
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "InternetService",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "TenureGroup",
]
NUMERIC = ["tenure", "MonthlyCharges", "TotalCharges"]
HOLD_OUT_EVERY = 5


def _norm(col: Column) -> Column:
    return F.coalesce(F.lower(F.trim(col.cast("string"))), F.lit("missing"))


def model_inputs(raw: DataFrame) -> DataFrame:
    """Cleaned subscribers with normalised categories and imputed numbers.

    ``SeniorCitizen`` is taken from the raw flag (the cleaned column keeps
    only the Yes/No spelling); missing numbers become 0 with a 0/1 flag."""
    base = clean_subscribers(raw.withColumn("_senior_raw", F.col("SeniorCitizen")))
    cols = [F.col("row_index"), F.col("customerID"), F.col("ChurnNumeric")]
    for c in CATEGORICAL:
        src = F.col("_senior_raw") if c == "SeniorCitizen" else F.col(c)
        cols.append(_norm(src).alias(f"cat_{c}"))
    for c in NUMERIC:
        v = F.col(c).cast("double")
        cols.append(F.coalesce(v, F.lit(0.0)).alias(f"num_{c}"))
        cols.append(F.when(v.isNull(), 1.0).otherwise(0.0).alias(f"miss_{c}"))
    cols.append(F.log1p(F.greatest(F.coalesce(F.col("TotalCharges"), F.lit(0.0)), F.lit(0.0))).alias("num_log_total"))
    return base.select(*cols)


def churn_pipeline() -> Pipeline:
    idx = StringIndexer(
        inputCols=[f"cat_{c}" for c in CATEGORICAL], outputCols=[f"idx_{c}" for c in CATEGORICAL], handleInvalid="keep"
    )
    ohe = OneHotEncoder(
        inputCols=[f"idx_{c}" for c in CATEGORICAL], outputCols=[f"ohe_{c}" for c in CATEGORICAL], handleInvalid="keep"
    )
    features = [f"ohe_{c}" for c in CATEGORICAL] + [f"num_{c}" for c in NUMERIC] + [f"miss_{c}" for c in NUMERIC]
    assembler = VectorAssembler(inputCols=features + ["num_log_total"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[idx, ohe, assembler, lr])


def is_held_out(row_index: Column) -> Column:
    return row_index % HOLD_OUT_EVERY == 0


def churn_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fits the pipeline on labelled training rows and scores every cleaned
    subscriber; returns ``row_index, customerID, churn_score``."""
    raw = tables.read_with_position(spark, tables.table_path(base_dir, "subscribers"), SUBSCRIBERS)
    # Fitting passes over the inputs several times; write them once.
    data = tables.materialize(model_inputs(raw), "churn_model_inputs")
    train = data.where(F.col("ChurnNumeric").isNotNull() & ~is_held_out(F.col("row_index"))).withColumn(
        "label", F.col("ChurnNumeric").cast("double")
    )
    model = churn_pipeline().fit(train)
    scored = model.transform(data)
    return scored.select(
        "row_index", "customerID", vector_to_array("probability")[1].alias("churn_score")
    )


SEEN_DAYS, REPAID_DAYS = 60, 180
LOAN_FEATURES = ["open_share", "paid_share", "settled", "log_due", "payments", "idle_days", "instalments", "deleted"]


def repayment_inputs(inst: DataFrame, coll: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Per loan that is ``SEEN_DAYS`` old: ``start_date``, ``repaid`` (whether less
    than 1 is owed after ``REPAID_DAYS``, NULL if these are not over), and features
    from what was recorded in its first ``SEEN_DAYS`` about those days.

    Payments are summed per loan and pair of days before they meet the loans.
    """
    day = C.as_of_date(as_of)
    starts = loan_starts(inst).select("loan_id", "start_date").where(F.date_add("start_date", SEEN_DAYS) <= day)
    seen, judged = F.date_add("start_date", SEEN_DAYS), F.date_add("start_date", REPAID_DAYS)
    booked = F.to_date("created_at")
    due = F.col("amount_to_pay") - F.coalesce("discount", F.lit(0))
    owed = inst.join(starts, "loan_id").groupBy("loan_id", "start_date").agg(
        F.coalesce(F.sum(F.when(booked <= judged, due)), F.lit(0)).alias("_due_judged"),
        F.coalesce(F.sum(F.when(booked <= seen, due)), F.lit(0)).cast("double").alias("_due"),
        F.count_if(booked <= seen).cast("double").alias("instalments"),
        F.coalesce(F.bool_or((booked <= seen) & (F.to_date("deleted_at") <= seen)), F.lit(False)).cast("double").alias("deleted"),
    )
    daily = coll.groupBy("loan_id", C.value_day().alias("_day"), booked.alias("_booked")).agg(F.sum("amount_paid").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    known = (F.col("_day") <= seen) & (F.col("_booked") <= seen)
    paid = daily.join(starts, "loan_id").groupBy("loan_id").agg(
        F.sum(F.when(F.col("_day") <= judged, F.col("_sum"))).alias("_paid_judged"),
        F.sum(F.when(known, F.col("_sum"))).cast("double").alias("_paid"),
        F.sum(F.when(known, F.col("_n"))).cast("double").alias("payments"),
        F.max(F.when(known, F.col("_day"))).alias("_last"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    share = F.least(F.greatest(zero(F.try_divide(zero("_paid"), F.col("_due"))), F.lit(0.0)), F.lit(2.0))
    balance = F.col("_due") - zero("_paid")
    return owed.join(paid, "loan_id", "left").select(
        "loan_id",
        "start_date",
        F.when(judged <= day, F.col("_due_judged") - zero("_paid_judged") < 1).alias("repaid"),
        F.greatest(1 - share, F.lit(0.0)).alias("open_share"),
        share.alias("paid_share"),
        (balance < 1).cast("double").alias("settled"),
        F.log1p(F.greatest("_due", F.lit(0.0))).alias("log_due"),
        F.log1p(zero("payments")).alias("payments"),
        F.least(F.greatest(F.coalesce(F.datediff(seen, "_last"), F.lit(SEEN_DAYS)), F.lit(0)), F.lit(SEEN_DAYS)).cast("double").alias("idle_days"),
        "instalments",
        "deleted",
    )


def loan_repayment_model(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """How likely each loan is to be repaid within 180 days, told from its first
    60. A fifth of the loans, by a hash of the id, is held out of learning. Where
    no loan is old enough to learn from, every score is 0.5."""
    inputs = repayment_inputs(tables.read_instalments(spark, base_dir), tables.read_collections(spark, base_dir), as_of)
    data = tables.materialize(inputs, "repayment_inputs")
    train = data.where(F.col("repaid").isNotNull() & (F.crc32("loan_id") % HOLD_OUT_EVERY != 0)).withColumn("label", F.col("repaid").cast("double"))
    if train.isEmpty():
        return data.select("loan_id", "start_date", "repaid", F.lit(0.5).alias("repayment_score"))
    assembler = VectorAssembler(inputCols=LOAN_FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.001)]).fit(train)
    return model.transform(data).select("loan_id", "start_date", "repaid", vector_to_array("probability")[1].alias("repayment_score"))
