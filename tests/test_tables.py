"""Sinks and table jobs: samples, typed loads, column listings, exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retainly.plans import catalog, loans, payments
from retainly.sources import tables
from retainly.sources.schemas import SUBSCRIBERS

from .conftest import table_dir
from .helpers import P1, P2, D, inst, pay, write_tables


def _sub_multiset(sample, source) -> bool:
    return sample.exceptAll(source).count() == 0


def test_sample_tables_are_sub_multisets(spark):
    base = table_dir("odd")
    counts = {r["table_name"]: r["row_count"] for r in loans.loan_sample_tables(spark, base).collect()}
    assert counts == {"sample_instalments": 1000, "sample_collections": 1000}
    assert _sub_multiset(spark.table("sample_instalments"), tables.read_instalments(spark, base))
    assert _sub_multiset(spark.table("sample_collections"), tables.read_collections(spark, base))


def test_sample_calendar_uses_samples(spark):
    base = table_dir("sf0.001")
    cal = loans.sample_loan_calendar(spark, base, n=50, as_of="2025-02-01")
    ids = {r["loan_id"] for r in cal.select("loan_id").distinct().collect()}
    assert 0 < len(ids) <= 50


def test_typed_load_is_idempotent_and_keeps_explicit_nulls(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[
            inst("a", "10.00", discount=None),
            inst("b" * 101, "10.00"),
            inst("c", "10.00", partner="NOT-A-UUID"),
        ],
        collections=[pay("a", "1.00"), pay("a", "2.00", partner="x"), pay("Z" * 101, "1.00")],
    )
    first = sorted(tuple(r) for r in catalog.loan_tables_load(spark, base, database="default").collect())
    again = sorted(tuple(r) for r in catalog.loan_tables_load(spark, base, database="default").collect())
    assert first == again == [("customer_collections", 1, 2), ("customer_instalments", 1, 2)]
    assert spark.table("default.customer_instalments").first()["discount"] is None
    rules = {r["broken_rules"] for r in spark.table("default.customer_instalments_quarantine").collect()}
    assert rules == {"loan_id_too_long", "partner_id_not_uuid"}
    # The declared default fills a column a writer leaves out.
    spark.sql(
        "INSERT INTO default.customer_collections (partner_id, loan_id, amount_paid) "
        "VALUES ('11111111-1111-1111-1111-111111111111', 'q', 3.00)"
    )
    row = spark.table("default.customer_collections").where(F.col("loan_id") == "q").first()
    assert row["self_payment"] == D("0.00") and row["auto_debit"] == D("0.00")


def test_constraint_counts_are_exact(spark, scratch):
    base = write_tables(
        spark,
        scratch,
        instalments=[inst("a" * 100, "1.00"), inst("b" * 101, "1.00"), inst("c", None, partner=None), inst("d", None, created=None), inst("e", "1.00", partner="X")],
        collections=[pay("a", "1.00"), pay(None, None), pay("c" * 101, "1.00", partner="11111111-1111-1111-1111-11111111111G"), pay(None, "1.00", partner=None)],
    )
    got = {(r.table_name.removeprefix("customer_"), r.rule): r.violations for r in catalog.loan_constraint_violations(spark, base).collect()}
    assert got == {
        ("instalments", "partner_id_null"): 1, ("instalments", "partner_id_not_uuid"): 1, ("instalments", "amount_to_pay_null"): 2,
        ("instalments", "created_at_null"): 1, ("instalments", "loan_id_too_long"): 1,
        ("collections", "partner_id_null"): 1, ("collections", "partner_id_not_uuid"): 1, ("collections", "loan_id_null"): 2,
        ("collections", "loan_id_too_long"): 1, ("collections", "amount_paid_null"): 1,
    }


def test_only_an_exact_copy_is_released(spark, scratch, monkeypatch):
    first = write_tables(spark, scratch, collections=[pay("a", "1.00"), pay("a", "1.00"), pay("b", "2.00", partner=P2)])
    second = write_tables(spark, scratch, collections=[pay("c", "5.00")])
    release = lambda base: sorted(tuple(r) for r in catalog.payments_table_release(spark, base, "live_payments", "staged_payments").collect())
    want = [(P1, 2, 1, D("2.00")), (P2, 1, 1, D("2.00"))]
    assert release(first) == want and release(first) == want
    digest = catalog.table_digest
    with monkeypatch.context() as patch:  # as if the staged copy had lost a row
        patch.setattr(catalog, "table_digest", lambda df: digest(df.limit(0) if df.inputFiles() and "staged_payments" in df.inputFiles()[0] else df))
        with pytest.raises(ValueError, match="0 rows of 1"):
            release(second)
    assert spark.table("live_payments").count() == 3 and not spark.catalog.tableExists("staged_payments")
    assert release(second) == [(P1, 1, 1, D("5.00"))] and not spark.catalog.tableExists("staged_payments")


def test_digest_tells_tables_apart(spark):
    digest = lambda rows: catalog.table_digest(spark.createDataFrame(rows, "a string, b string"))
    rows = [("x", None), ("y", "z"), ("y", "z")]
    assert digest(rows) == digest(rows[::-1])
    assert len({digest(r) for r in (rows, rows[:2], [(None, "x"), *rows[1:]], [("x", None), ("y", "z"), ("x", None)])}) == 4


def test_column_types(spark):
    got = [tuple(r) for r in catalog.loan_column_types(spark, table_dir("sf0.001")).orderBy("table_name", "ordinal").collect()]
    assert got[:3] == [
        ("customer_collections", "partner_id", 1, "string"),
        ("customer_collections", "loan_id", 2, "string"),
        ("customer_collections", "amount_paid", 3, "decimal(14,2)"),
    ]
    assert ("customer_instalments", "created_at", 5, "timestamp_ntz") in got
    assert ("customer_collections", "paid_at", 8, "date") in got


def test_csv_round_trip_is_exact(spark, scratch):
    base = table_dir("odd")
    back = tables.csv_read(spark, tables.csv_write(tables.read_subscribers(spark, base), scratch + "/csv_rt"), SUBSCRIBERS)
    src = tables.read_subscribers(spark, base)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_dedup_table_has_no_copies(spark):
    base = table_dir("odd")
    dedup = payments.collections_dedup(spark, base, "dedup_case")
    assert dedup.count() == dedup.distinct().count() == tables.read_collections(spark, base).distinct().count()


def test_latest_per_key_prefers_latest_and_handles_all_null(spark):
    from retainly.operators.relational import latest_per_key

    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", None, "z"), ("b", None, "w"), (None, 2, "v")],
        "k string, t int, v string",
    )
    got = sorted((r["k"] or "", r["t"], r["v"]) for r in latest_per_key(df, ["k"], "t").collect())
    assert got == [("", 2, "v"), ("a", 3, "y"), ("b", None, "w")]


def test_csv_read_infers_types_without_schema(spark, scratch):
    df = spark.createDataFrame([("a", 1, 2.5)], "s string, i int, d double")
    back = tables.csv_read(spark, tables.csv_write(df, scratch + "/csv_infer"))
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "int", "double"]


def test_rename_table(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("rename_src")
    spark.sql("DROP TABLE IF EXISTS rename_dst")
    assert tables.rename_table(spark, "rename_src", "rename_dst").count() == 3


def test_ordered_sample_is_repeatable(spark):
    base = table_dir("sf0.001")
    inst, coll = loans.draw_samples(
        tables.read_instalments(spark, base), tables.read_collections(spark, base), n=5, order_by=["created_at", "loan_id"]
    )
    assert [r["loan_id"] for r in inst.collect()] == [r["loan_id"] for r in inst.collect()]
    assert coll.count() == 5


def test_uuid_rule_rejects_a_final_line_break(spark):
    from retainly.functions.columns import is_lower_uuid

    uuid = "0a1b2c3d-0000-1111-2222-333344445555"
    rows = spark.createDataFrame([(uuid,), (uuid + "\n",), (uuid.upper(),)], "u string")
    assert [r[0] for r in rows.select(is_lower_uuid(rows.u)).collect()] == [True, False, False]


def test_tables_load_beside_files_of_an_earlier_catalog(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS shared_warehouse")
    folder = spark.sql("DESCRIBE DATABASE shared_warehouse").where("info_name = 'Location'").first()["info_value"]
    for name in ("customer_collections", "customer_instalments_quarantine"):
        spark.range(3).write.parquet(f"{folder}/{name}")
    for _ in range(2):
        counts = {r["table_name"]: r["loaded"] + r["quarantined"] for r in catalog.loan_tables_load(spark, table_dir("odd"), "shared_warehouse").collect()}
        assert counts == {name: tables.read_table(spark, table_dir("odd"), name).count() for name in catalog.LOAN_TABLES}
    assert spark.read.parquet(f"{folder}/customer_collections").count() == 3


def test_release_beside_files_of_an_earlier_catalog(spark):
    folder = spark.conf.get("spark.sql.warehouse.dir")
    spark.range(3).write.parquet(f"{folder}/released_payments")
    for _ in range(2):
        released = catalog.payments_table_release(spark, table_dir("odd"), "released_payments", "staged_payments")
        assert released.agg({"payments": "sum"}).first()[0] == tables.read_collections(spark, table_dir("odd")).count()
    assert spark.read.parquet(f"{folder}/released_payments").count() == 3
