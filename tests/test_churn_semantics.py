"""Hand-computed subscriber cases, plus the jobs checked by brute force,
round trip or held-out accuracy instead of SQL."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from retainly.plans import churn, loans, model, payments

from .conftest import table_dir
from .helpers import sub, write_tables


def test_total_charges_parsing_and_rejects(spark, scratch):
    # Made-up subscriber records covering each spelling of TotalCharges.
    rows = [
        sub("1", total="29.85"),
        sub("2", total=" 1e3 "),
        sub("3", total=" "),
        sub("4", total=""),
        sub("5", total="NaN"),
        sub("6", total="n/a"),
        sub("7", total="1,234.50"),
        sub("8", total=None),
        sub("9", total="-.5"),
    ]
    base = write_tables(spark, scratch, subscribers=rows)
    kept = {r["customerID"]: r["TotalCharges"] for r in churn.clean(spark, base).collect()}
    assert kept == {"1": 29.85, "2": 1000.0, "9": -0.5}
    rejects = {r["customerID"]: r["reason"] for r in churn.total_charges_rejects(spark, base, "rejects_case").collect()}
    assert rejects == {"3": "blank", "4": "blank", "5": "not_numeric", "6": "not_numeric", "7": "not_numeric", "8": "missing"}


def test_recoding_and_buckets(spark, scratch):
    rows = [
        sub("a", senior="Yes", tenure=0, charges=19.99, churn="Yes"),
        sub("b", senior="1", tenure=12, charges=20.0, churn="yes"),
        sub("c", senior="No", tenure=13, charges=99.99, churn="No "),
        sub("d", senior=" Yes", tenure=72, charges=100.0, churn=None),
        sub("e", senior=None, tenure=73, charges=float("nan"), churn="No"),
        sub("f", senior="0", tenure=None, charges=None, churn="No"),
    ]
    base = write_tables(spark, scratch, subscribers=rows)
    got = {r["customerID"]: r for r in churn.churn_features(spark, base, scratch + "/features_case").collect()}
    assert [got[k]["SeniorCitizen"] for k in "abcdef"] == [1, None, 0, None, None, None]
    assert [got[k]["ChurnNumeric"] for k in "abcdef"] == [1, None, None, None, 0, 0]
    assert [got[k]["TenureGroup"] for k in "abcdef"] == [None, "0-12", "13-24", "49-72", None, None]
    assert [got[k]["MonthlyChargeGroup"] for k in "abcdef"] == ["<20", "20–39", "80–99", "100+", "100+", "100+"]
    assert got["e"]["MonthlyCharges"] is None
    assert [got[k]["row_index"] for k in "abcdef"] == [0, 1, 2, 3, 4, 5]
    seniors = {r["customerID"]: r["senior_category"] for r in churn.senior_category(spark, base).collect()}
    assert [seniors[k] for k in "abcdef"] == ["Yes", "Yes", "No", None, None, "No"]


def test_row_index_keeps_gaps(spark):
    base = table_dir("sf0.001")
    feats = churn.churn_features(spark, base)
    raw_rows = spark.read.parquet(f"{base}/subscribers.parquet").count()
    idx = sorted(r["row_index"] for r in feats.select("row_index").collect())
    assert len(set(idx)) == len(idx) and idx[0] >= 0 and idx[-1] < raw_rows
    assert len(idx) == churn.clean(spark, base).count()


def test_clean_and_rejects_cover_every_row(spark):
    base = table_dir("odd")
    raw = spark.read.parquet(f"{base}/subscribers.parquet").count()
    assert churn.clean(spark, base).count() + churn.total_charges_rejects(spark, base, "rejects_odd").count() == raw


def test_histogram_counts_add_up(spark):
    base = table_dir("odd")
    hist = churn.charge_distribution(spark, base)
    sample = churn.charge_sample(churn.clean(spark, base))
    per_class = {r["Churn"]: r["n"] for r in hist.groupBy("Churn").agg(F.sum("n").alias("n")).collect()}
    want = {r["Churn"]: r["count"] for r in sample.groupBy("Churn").count().collect()}
    assert per_class == want
    assert hist.count() == 30 * len(want)


def test_density_matches_numpy(spark):
    base = table_dir("sf0.001")
    sample = churn.charge_sample(churn.clean(spark, base))
    values = {}
    for r in sample.select("Churn", "MonthlyCharges").collect():
        values.setdefault(r["Churn"], []).append(r["MonthlyCharges"])
    lo0 = min(min(v) for v in values.values())
    hi0 = max(max(v) for v in values.values())
    x = lo0 + np.arange(200) * (hi0 - lo0) / 199
    got = {(r["Churn"], r["grid_index"]): r["density"] for r in churn.charge_density_by_churn(spark, base).collect()}
    for label, vals in values.items():
        v = np.array(vals)
        if len(v) < 2 or v.std(ddof=1) == 0:
            continue
        h = v.std(ddof=1) * len(v) ** -0.2
        dens = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        for j in range(200):
            assert math.isclose(got[(label, j)], dens[j], rel_tol=1e-9, abs_tol=1e-12)


def _rank_ok(values, q, v, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + slack) * n and at_or_below >= (q - slack) * n


def test_approx_charge_quantiles_rank_error(spark):
    base = table_dir("sf0.01")
    sample = churn.charge_sample(churn.clean(spark, base))
    groups = {}
    for r in sample.select("Churn", "MonthlyCharges").collect():
        groups.setdefault(r["Churn"], []).append(r["MonthlyCharges"])
    got = churn.approx_charge_quantiles(spark, base).collect()
    assert len(got) == 4 * len(groups)
    for r in got:
        assert _rank_ok(groups[r["Churn"]], r["q"], r["value"])


def test_payment_amount_quantiles_rank_error(spark):
    base = table_dir("sf0.01")
    groups = {}
    for r in spark.read.parquet(f"{base}/customer_collections.parquet").select("partner_id", "amount_paid").collect():
        groups.setdefault(r["partner_id"], []).append(r["amount_paid"])
    got = payments.payment_amount_quantiles(spark, base).collect()
    assert len(got) == 2 * len(groups)
    for r in got:
        assert _rank_ok(groups[r["partner_id"]], r["q"], r["value"])


def test_approx_distinct_loans_within_five_percent(spark):
    base = table_dir("sf0.1")
    got = {r["table_name"]: r["approx_loans"] for r in loans.approx_distinct_loans(spark, base).collect()}
    for name, est in got.items():
        exact = spark.read.parquet(f"{base}/{name}.parquet").agg(F.count_distinct("loan_id")).first()[0]
        assert abs(est - exact) <= 0.05 * exact, (name, est, exact)


def test_churn_model_held_out_auc(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    base = table_dir("sf0.1")
    scores = model.churn_propensity_model(spark, base)
    labels = churn.churn_features(spark, base).select("row_index", "ChurnNumeric")
    held = scores.join(labels, "row_index").where(
        model.is_held_out(F.col("row_index")) & F.col("ChurnNumeric").isNotNull()
    )
    assert held.count() >= 500
    assert scores.count() == churn.clean(spark, base).count()
    assert scores.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(
        held.withColumn("label", F.col("ChurnNumeric").cast("double"))
    )
    assert auc >= 0.75, auc
