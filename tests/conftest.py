"""Shared fixtures: one local Spark session, the table folders, and a DuckDB
comparison of a job's result with its reference SQL."""

from __future__ import annotations

import os
import tempfile
import uuid

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("subscribers", "subscriber_snapshots", "customer_instalments", "customer_collections")
PINNED_AS_OF = "2025-02-01"


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    """``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd`` under the data root."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    os.makedirs(os.path.join(scratch, "events"), exist_ok=True)
    session = (
        SparkSession.builder.master("local[8]")
        .appName("retainly-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", os.path.join(scratch, "events"))
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.compress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def pin_as_of(sql: str) -> str:
    return sql.replace("current_date", f"DATE '{PINNED_AS_OF}'")


def diff_with_sql(df: DataFrame, sql: str, base_dir: str, scratch: str, float_digits: int = 8) -> dict:
    """Writes ``df`` to Parquet and compares it with ``sql`` in DuckDB as
    multisets. Doubles are rounded to ``float_digits`` decimals. Returns the
    row counts and the sizes of both one-sided differences."""
    path = os.path.join(scratch, "results", uuid.uuid4().hex)
    df.write.parquet(path)
    con = duck(base_dir)
    con.execute(f"CREATE TEMP TABLE got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE want AS {sql}")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    want_desc = con.execute("DESCRIBE want").fetchall()
    want_cols = [r[0] for r in want_desc]
    assert got_cols == want_cols, (got_cols, want_cols)

    def proj(table: str) -> str:
        items = []
        for name, typ in [(r[0], r[1]) for r in con.execute(f"DESCRIBE {table}").fetchall()]:
            q = f'"{name}"'
            items.append(f"round({q}, {float_digits}) AS {q}" if typ in ("DOUBLE", "FLOAT") else q)
        return f"SELECT {', '.join(items)} FROM {table}"

    out = {
        "got": con.execute("SELECT COUNT(*) FROM got").fetchall()[0][0],
        "want": con.execute("SELECT COUNT(*) FROM want").fetchall()[0][0],
        "missing": con.execute(f"SELECT COUNT(*) FROM ({proj('want')} EXCEPT ALL {proj('got')})").fetchall()[0][0],
        "extra": con.execute(f"SELECT COUNT(*) FROM ({proj('got')} EXCEPT ALL {proj('want')})").fetchall()[0][0],
    }
    con.close()
    return out
