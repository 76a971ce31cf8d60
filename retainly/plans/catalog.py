"""Typed loan tables: loading with constraint checks, violation counts and
column listings.

The declared constraints of the loan tables (NOT NULL columns, the 100-char
loan id, lower-case uuid partners) are not enforced by Parquet tables, so
they are checked here as one table-wide pass before rows are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.functions import columns as C
from retainly.sources import tables
from retainly.sources.schemas import COLLECTIONS_DDL, INSTALMENTS_DDL

MAX_LOAN_ID = 100


def _rules(table: str) -> list[tuple[str, Column]]:
    """(rule, broken) pairs for one loan table; ``broken`` is never NULL."""
    partner = F.col("partner_id")
    loan = F.col("loan_id")
    common = [
        ("partner_id_null", partner.isNull()),
        ("partner_id_not_uuid", partner.isNotNull() & ~C.is_lower_uuid(partner)),
    ]
    too_long = ("loan_id_too_long", loan.isNotNull() & (F.length(loan) > MAX_LOAN_ID))
    if table == "customer_instalments":
        return common + [
            ("amount_to_pay_null", F.col("amount_to_pay").isNull()),
            ("created_at_null", F.col("created_at").isNull()),
            too_long,
        ]
    return common + [("loan_id_null", loan.isNull()), too_long, ("amount_paid_null", F.col("amount_paid").isNull())]


LOAN_TABLES = ("customer_instalments", "customer_collections")


def constraint_violations(df: DataFrame, table: str) -> DataFrame:
    """One row per rule with the number of rows breaking it (zero included),
    from a single aggregation pass."""
    rules = _rules(table)
    wide = df.agg(*[F.count(F.when(broken, True)).alias(f"_{name}") for name, broken in rules])
    rows = F.array(
        *[F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("rule"), F.col(f"_{n}").alias("violations")) for n, _ in rules]
    )
    return wide.select(F.inline(rows))


def loan_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for name in LOAN_TABLES:
        counts = constraint_violations(tables.read_table(spark, base_dir, name), name)
        out = counts if out is None else out.unionByName(counts)
    return out


def broken_rules(table: str) -> Column:
    """Comma-separated names of the rules a row breaks, NULL if none."""
    names = [F.when(broken, F.lit(name)) for name, broken in _rules(table)]
    joined = F.concat_ws(",", *names)
    return F.when(joined != "", joined)


def create_loan_tables(spark: SparkSession, database: str = "default") -> None:
    """Creates the typed loan tables if they do not exist yet."""
    ddl = {"customer_instalments": INSTALMENTS_DDL, "customer_collections": COLLECTIONS_DDL}
    for name in LOAN_TABLES:
        tables.create_table(spark, f"spark_catalog.{database}.{name}", ddl[name])


def loan_tables_load(spark: SparkSession, base_dir: str, database: str = "default") -> DataFrame:
    """Loads both raw loan tables into typed tables, quarantining invalid rows.

    The typed tables are created once with their declared columns (money
    parts default to 0 when a writer omits them); every run replaces their
    contents and those of the ``<table>_quarantine`` tables, so re-running is
    idempotent. Valid rows are written unchanged, so an explicit NULL stays
    NULL. Returns per table the loaded and quarantined counts, read back
    from the written tables.
    """
    create_loan_tables(spark, database)
    out = None
    for name in LOAN_TABLES:
        target = f"spark_catalog.{database}.{name}"
        quarantine = f"spark_catalog.{database}.{name}_quarantine"
        raw = tables.read_table(spark, base_dir, name).withColumn("_broken", broken_rules(name))
        valid = raw.where(F.col("_broken").isNull()).drop("_broken")
        valid.select(*spark.table(target).columns).write.insertInto(target, overwrite=True)
        bad = raw.where(F.col("_broken").isNotNull()).withColumnRenamed("_broken", "broken_rules")
        tables.save_table(bad, quarantine)
        tagged = spark.table(target).select(F.lit(1).alias("_l"), F.lit(0).alias("_q")).unionByName(
            spark.table(quarantine).select(F.lit(0).alias("_l"), F.lit(1).alias("_q"))
        )
        row = tagged.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("loaded"),
            F.coalesce(F.sum("_q"), F.lit(0)).cast("bigint").alias("quarantined"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def loan_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of the two loan tables with its Spark type, as stored."""
    rows = []
    for name in LOAN_TABLES:
        schema = spark.read.parquet(tables.table_path(base_dir, name)).schema
        for i, f in enumerate(schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")


def table_digest(df: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes: equal for tables with the same
    rows, repeated ones as often, in any order. One scan without a shuffle."""
    missing = F.concat(*[F.col(c).isNull().cast("string") for c in df.columns])  # hashes skip NULLs
    sums = [F.sum(F.xxhash64(F.lit(seed), missing, *df.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())


def payments_table_release(
    spark: SparkSession, base_dir: str, live: str = "customer_collections", staging: str = "staging_customer_collections"
) -> DataFrame:
    """Puts a new delivery of all payments live in place of the earlier table.

    The delivery is loaded into a typed staging table and compared with what was
    delivered. Only an exact copy goes live, by renaming; the earlier table is
    kept as ``<live>_until_<time>``, to go back to. The staging table has a folder
    of its own, so that renaming moves no files. On any failure the earlier
    table stays live and the staging table is dropped (its files stay). Returns rows, loans and
    amount per lender, read from the live table.
    """
    delivery = tables.read_collections(spark, base_dir)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {staging} ({COLLECTIONS_DDL}) USING parquet LOCATION '{tables.own_folder(spark, staging)}'")
    aside = None
    try:
        delivery.write.insertInto(staging, overwrite=True)
        staged, delivered = table_digest(spark.table(staging)), table_digest(delivery)
        if staged != delivered:
            raise ValueError(f"{staging} differs from the delivery: {staged[0]} rows of {delivered[0]}, or changed values")
        if spark.catalog.tableExists(live):
            name = f"{live}_until_{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S_%f}"
            tables.rename_table(spark, live, name)
            aside = name
        released = tables.rename_table(spark, staging, live)
    except Exception:
        if aside and not spark.catalog.tableExists(live):
            tables.rename_table(spark, aside, live)
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise
    return released.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("loan_id").alias("loans"), C.money(F.sum("amount_paid")).alias("amount_paid")
    )
