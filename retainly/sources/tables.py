"""Reading the raw tables and writing results.

Every reader takes the folder that holds the tables and applies the declared
schema, so the Parquet scan prunes columns and receives pushed filters.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retainly.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of one table inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscribers")


def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscriber_snapshots")


def read_instalments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_instalments")


def read_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_collections")


def read_with_position(spark: SparkSession, path: str, schema, position_col: str = "row_index") -> DataFrame:
    """Reads Parquet data and numbers its rows 0, 1, 2, ... in file order.

    The position is the row's index inside its file plus the number of rows
    in all files that sort before it. Only the per-file counts (one row per
    file) are aggregated, accumulated and broadcast; the data itself is not
    shuffled, so that a large file is still read by many tasks.
    """
    raw = spark.read.schema(schema).parquet(path)
    cols = [F.col(f.name) for f in schema.fields]
    located = raw.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row_in_file"),
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        (
            F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).select("_file", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return located.join(F.broadcast(offsets), "_file").select(
        (F.col("_offset") + F.col("_row_in_file")).cast("bigint").alias(position_col), *cols
    )


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the cluster's shared area.

    The shared area is ``spark.checkpoint.dir``. A local session without one uses
    the SQL warehouse; a cluster has to name a folder that all machines share.
    Each call gets its own sub-folder, so runs never overwrite each other.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/retainly/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Cuts the lineage of ``df`` by writing it out once.

    With a checkpoint directory on the session this is a reliable
    ``checkpoint()``; otherwise the rows are written as Parquet under
    :func:`work_dir` and read back. Either way a lost executor later re-reads
    the written rows instead of recomputing (or, for a sample, re-drawing)
    them.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the warehouse for the files of table ``name``."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _is_folder_taken(error: PySparkException) -> bool:
    """Whether a table could not be made because its usual folder holds files.

    A session with a catalog of its own leaves such files in a shared warehouse.
    They may belong to someone, so they stay, and the table gets another folder.
    """
    return error.getCondition() == "LOCATION_ALREADY_EXISTS"


def create_table(spark: SparkSession, name: str, columns: str) -> None:
    """Creates the Parquet table ``name`` if the catalog does not have it yet."""
    create = f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"
    try:
        spark.sql(create)
    except PySparkException as error:
        if not _is_folder_taken(error):
            raise
        spark.sql(f"{create} LOCATION '{own_folder(spark, name)}'")


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a Parquet table, replacing its contents, and returns the
    table as read back."""
    writer = df.write.mode("overwrite").format("parquet")
    try:
        writer.saveAsTable(name)
    except PySparkException as error:
        if not _is_folder_taken(error):
            raise
        writer.option("path", own_folder(df.sparkSession, name)).saveAsTable(name)
    return df.sparkSession.table(name)


# CSV options that keep text byte for byte: no trimming, quotes doubled,
# NULL written as nothing. The empty string is written as "" and read back
# as the empty string (the defaults of ``emptyValue`` on each side).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def csv_write(df: DataFrame, path: str) -> str:
    """Writes a header-first CSV folder at ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


# On reading, the parser substitutes ``nullValue`` only for an *unquoted*
# empty field, and every token equal to ``nullValue`` becomes NULL. A NUL
# character as the marker therefore maps written NULLs back to NULL while a
# quoted "" stays the empty string.
CSV_READ_NULL = "\u0000"


def csv_read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads a header-first CSV folder, such as one written by
    :func:`csv_write`. With a declared ``schema`` the read is a single pass;
    without one Spark infers the types, which costs an extra pass."""
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", CSV_READ_NULL)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("mode", "FAILFAST").csv(path)


def rename_table(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Renames a catalog table and returns it under its new name."""
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
    return spark.table(new)
