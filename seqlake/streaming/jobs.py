"""Structured Streaming jobs over tables that arrive as files in a folder.

Every job reads new Parquet files of one table name from a folder, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` with batch-keyed, overwrite-mode
output directories: a batch replayed after a restart rewrites the same directory, so each
input row lands exactly once. ``run_available`` drives a query with ``availableNow`` and
returns when everything present has been processed; calling it again resumes from the
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.operators.state import COLLECTION_KEY, FILE_KEY
from seqlake.functions import keep_rows
from seqlake.operators.variants import RECORD_COLUMNS, vcf_outcomes
from seqlake.session import new_run_dir
from seqlake.sources.control import scan_log_errors
from seqlake.sources.dbsnp import read_dbsnp


def table_stream(spark: SparkSession, folder: str, name: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """New files of the tables ``<name>.parquet`` / ``<name>*.parquet`` under ``folder`` as a stream.

    A table is one file or, as Spark writes it, a folder of files. A batch takes whole files up to
    ``bytes_per_batch`` and at least one, so many small files do not make many small batches.
    """
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{folder}/{name}*.parquet")
    )


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append") -> None:
    """Process everything available now through ``handle(batch, batch_id)``, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def stream_dbsnp_to_vcf(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Convert variant lines to VCF records as they arrive; errors go to a quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        outcome = vcf_outcomes(read_dbsnp(batch, keep_line=True), "compat", keep=("line",))
        good = keep_rows(outcome, F.col("error").isNull()).select(*RECORD_COLUMNS)
        bad = keep_rows(outcome, F.col("error").isNotNull()).select("path", "line_no", "line", "error")
        _write_batch(good, f"{out_root}/records", batch_id)
        _write_batch(bad, f"{out_root}/quarantine", batch_id)

    run_available(stream, handle, checkpoint)


def stream_log_alerts(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """An alert row for every alarming task-log line, as control lines arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(scan_log_errors(batch), f"{out_root}/alerts", batch_id)

    run_available(stream, handle, checkpoint)


def _changes_of(history: DataFrame) -> DataFrame:
    """New / changed rows of listings ordered by (listed_at, listing_id) per entry."""
    from pyspark.sql import Window

    w = Window.partitionBy("source", "parent", "name").orderBy("listed_at", "listing_id")
    prev = F.lag("remote_timestring").over(w)
    first = F.row_number().over(w) == 1
    rows = history.select("*", prev.alias("previous"), first.alias("_first"))
    kind = F.when(F.col("_first"), "new").when(~F.col("remote_timestring").eqNullSafe(F.col("previous")), "changed")
    return rows.select(
        "source", "parent", "name", "listed_at", "remote_timestring",
        F.when(~F.col("_first"), F.col("previous")).alias("previous"), kind.alias("kind"),
    ).where(F.col("kind").isNotNull())


def stream_listing_changes(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Keep the change rows of every entry touched by each batch of listings.

    Listings are kept (once per listing_id) in a history table; for the entries a batch
    touches, their changes are recomputed over their whole history, so late rows take their
    place by ``listed_at``. The current result per entry is the one of the newest batch.
    """
    spark = stream.sparkSession
    history_root = f"{out_root}/history"
    key = ["source", "parent", "name"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["listing_id"]).write.mode("overwrite").parquet(f"{history_root}/part={batch_id}")
        everything = spark.read.parquet(history_root).where(F.col("part") <= batch_id).drop("part")
        touched = batch.select(*key).distinct()
        rows = _changes_of(everything.dropDuplicates(["listing_id"]).join(touched, key))
        _write_batch(rows, f"{out_root}/changes", batch_id)

    run_available(stream, handle, checkpoint)


def current_listing_changes(spark: SparkSession, out_root: str) -> DataFrame:
    """The change rows of each entry from the newest batch that touched it."""
    changes = spark.read.parquet(f"{out_root}/changes")
    key = ["source", "parent", "name"]
    newest = changes.groupBy(*key).agg(F.max("batch").alias("batch"))
    return changes.join(newest, [*key, "batch"]).drop("batch")


def stream_file_state(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Streaming aggregation of every file's newest event and newest ``download_ended`` event.

    ``max_by`` on (timestamp, id) makes the result independent of arrival order: a late, older
    row never replaces newer state. Aggregation state lives in the checkpoint, so a restart
    resumes without counting any row twice.
    """
    rows = stream.withColumn("secondary_id", F.coalesce(F.col("secondary_id"), F.lit("")))
    ended = F.col("status") == "download_ended"
    agg = rows.groupBy(*FILE_KEY).agg(
        F.max_by(F.struct("status", "timestamp"), F.struct("timestamp", "id")).alias("last"),
        F.max_by(F.when(ended, F.struct("timestamp", "checksum")), F.when(ended, F.struct("timestamp", "id"))).alias("ended"),
    )
    run_available(agg, _overwrite_state(out_root), checkpoint, mode="complete")


def stream_collection_status(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Streaming aggregation of every collection's newest event and last completion time."""
    rows = stream.withColumn("secondary_id", F.coalesce(F.col("secondary_id"), F.lit("")))
    agg = rows.groupBy(*COLLECTION_KEY).agg(
        F.max_by(F.struct("status", "timestamp", "addendum"), F.struct("timestamp", "id")).alias("last"),
        F.max(F.when(F.col("status") == "download_complete", F.col("timestamp"))).alias("last_complete"),
    )
    run_available(agg, _overwrite_state(out_root), checkpoint, mode="complete")


def _overwrite_state(out_root: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/state")

    return handle


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_run_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def stream_dbsnp_to_vcf_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """VCF records of ``dbsnp_lines`` converted as a stream."""
    out, ckpt = _dirs(spark, "stream-vcf")
    stream_dbsnp_to_vcf(table_stream(spark, folder, "dbsnp_lines"), out, ckpt)
    return spark.read.parquet(f"{out}/records").drop("batch")


def stream_log_alerts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for alarming task-log lines of ``control_lines`` as a stream."""
    out, ckpt = _dirs(spark, "stream-alerts")
    stream_log_alerts(table_stream(spark, folder, "control_lines"), out, ckpt)
    return spark.read.parquet(f"{out}/alerts").drop("batch")


def stream_listing_changes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """First appearances and time-string changes of remote entries, as a stream."""
    out, ckpt = _dirs(spark, "stream-listing")
    stream_listing_changes(table_stream(spark, folder, "listing"), out, ckpt)
    return current_listing_changes(spark, out)


def stream_file_state_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Current status and last good download of every file, from the event log as a stream."""
    out, ckpt = _dirs(spark, "stream-file-state")
    stream_file_state(table_stream(spark, folder, "file_events"), out, ckpt)
    return spark.read.parquet(f"{out}/state").select(
        *FILE_KEY,
        F.col("last.status").alias("last_status"), F.col("last.timestamp").alias("last_timestamp"),
        F.col("ended.timestamp").alias("last_ended"), F.col("ended.checksum").alias("last_checksum"),
    )


def stream_collection_status_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of every collection, from collection events as a stream."""
    out, ckpt = _dirs(spark, "stream-collection-status")
    stream_collection_status(table_stream(spark, folder, "collection_events"), out, ckpt)
    return spark.read.parquet(f"{out}/state").select(
        *COLLECTION_KEY, F.col("last.status").alias("status"), F.col("last.timestamp").alias("timestamp"),
        F.col("last.addendum").alias("addendum"), "last_complete",
    )
