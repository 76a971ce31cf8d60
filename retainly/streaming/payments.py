"""Streaming versions of the payment aggregates and the event log.

Per-key aggregates (loan balances, daily collections) use Spark's stateful
streaming aggregation without a watermark, because no payment may be
dropped as late: a payment recorded weeks after its value date still
updates its own day. The state is bounded by the number of keys (loans, or
partner-days), not by the number of payments; use the RocksDB state store
provider for large key counts.

Each micro-batch emits only the keys it changed (update mode). They are
written to an upsert log -- a Parquet folder partitioned by batch id,
overwriting that batch's partition -- so a batch replayed after a failure
replaces its own output instead of appending it twice. The current table is
the newest row per key in the log (:func:`read_upsert_log`). Every run ends by
writing that table out beside the log (:func:`fold_upsert_log`), so that a read
takes the last such table and the batches after it, not the whole history.

The event log and the incremental load are plain appends through the
Parquet file sink, whose commit log makes every batch visible exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.plans.ledger import creation_events, payment_events
from retainly.sources.schemas import COLLECTIONS, INSTALMENTS

BATCH_COL = "_batch_id"


def file_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files in ``source_dir`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def upsert_writer(path: str):
    """foreachBatch function writing a batch's changed keys to the log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(path)
        )

    return write


def last_batch(table: DataFrame) -> int:
    """The newest batch that :func:`upsert_writer` wrote to ``table``, or -1. It
    stands in the folders' names, so no file of the history is opened for it."""
    folders = (file.rpartition(f"/{BATCH_COL}=")[2] for file in table.inputFiles())
    return max((int(folder.partition("/")[0]) for folder in folders), default=-1)


def folded_table(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The last table that :func:`fold_upsert_log` wrote, and the batch it goes
    up to; nothing and -1 before the first."""
    try:
        folded = spark.read.parquet(f"{path}_folded")
    except AnalysisException:
        return None, -1
    upto = last_batch(folded)
    return folded.where(F.col(BATCH_COL) == upto), upto


def unfolded_batches(spark: SparkSession, path: str, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """The newest row of every key with its batch, and the batch up to which all
    was folded. Older batches are pruned by their partition."""
    log = spark.read.parquet(path)
    folded, upto = folded_table(spark, path)
    if folded is not None:
        log = log.where(F.col(BATCH_COL) > upto).unionByName(folded)
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]), upto


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key in an upsert log.

    ``max_by`` over the batch id is a partial aggregate, so even a key
    changed in every batch is reduced map-side."""
    return unfolded_batches(spark, path, keys)[0].drop(BATCH_COL)


def fold_upsert_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Writes the current table under the last batch it holds and returns it.
    Folding again without new batches writes nothing."""
    last = last_batch(spark.read.parquet(path))
    current, upto = unfolded_batches(spark, path, keys)
    if last > upto:
        upsert_writer(f"{path}_folded")(current.drop(BATCH_COL), last)
    return folded_table(spark, path)[0].drop(BATCH_COL)


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def loan_balance_updates(payments: DataFrame) -> DataFrame:
    """Per loan: payment rows, amount paid, latest value date and latest
    recording time."""
    return payments.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount_paid").cast("decimal(38,2)").alias("amount_paid"),
        F.max("paid_at").alias("last_paid_at"),
        F.max("created_at").alias("last_created_at"),
    )


def daily_collection_updates(payments: DataFrame) -> DataFrame:
    """Per partner and value date (NULL its own group): rows and amount."""
    return payments.groupBy("partner_id", "paid_at").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount_paid").cast("decimal(38,2)").alias("amount_paid"),
    )


def run_loan_balances(
    spark: SparkSession, source_dir: str, state_path: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Processes every payment file that has arrived, updating the per-loan
    state, and returns the current per-loan table."""
    stream = file_stream(spark, source_dir, COLLECTIONS, max_files_per_trigger)
    _run(loan_balance_updates(stream).writeStream.outputMode("update").foreachBatch(upsert_writer(state_path)), checkpoint_dir)
    return fold_upsert_log(spark, state_path, ["loan_id"])


def run_daily_collections(
    spark: SparkSession, source_dir: str, state_path: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Processes every payment file that has arrived, updating the daily
    per-partner totals (late payments update their own day), and returns
    the current table."""
    stream = file_stream(spark, source_dir, COLLECTIONS, max_files_per_trigger)
    _run(
        daily_collection_updates(stream).writeStream.outputMode("update").foreachBatch(upsert_writer(state_path)),
        checkpoint_dir,
    )
    return fold_upsert_log(spark, state_path, ["partner_id", "paid_at"])


def run_loan_events(
    spark: SparkSession,
    instalments_dir: str,
    payments_dir: str,
    log_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Appends creation and payment events from both streams to the event
    log and returns the log."""
    inst = file_stream(spark, instalments_dir, INSTALMENTS, max_files_per_trigger)
    coll = file_stream(spark, payments_dir, COLLECTIONS, max_files_per_trigger)
    events = creation_events(inst).unionByName(payment_events(coll))
    _run(events.writeStream.format("parquet").outputMode("append").option("path", log_path), checkpoint_dir)
    return spark.read.parquet(log_path)


def run_incremental_load(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Appends newly arrived payment files to the payments table, exactly
    once, and returns the table."""
    stream = file_stream(spark, source_dir, COLLECTIONS, max_files_per_trigger)
    _run(stream.writeStream.format("parquet").outputMode("append").option("path", table_path), checkpoint_dir)
    return spark.read.schema(COLLECTIONS).parquet(table_path)
