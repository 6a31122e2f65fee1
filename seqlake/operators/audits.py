"""Reports on the mirror: volumes of multi-part databases, and how long refreshes take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqlake.operators.state import COLLECTION_KEY, keyed_events
from seqlake.session import read_table
from seqlake.sources.control import read_alias_volumes, read_manifests
from seqlake.sources.listing import scan_listing

#: Staged files of a quarterly snapshot: source, collection, quarter and name.
SNAPSHOT_FILE = r"^([^/]+)/([^/]+)/([0-9]{4}-[1-4])/([^/]+)$"


def newest_snapshot_files(local_files: DataFrame) -> DataFrame:
    """Files in the newest staged quarter of each collection: source, collection, archive, digest.

    Of several rows for one path the last modified counts. ``digest`` is the MD5 of the bytes,
    taken before any shuffle, and NULL where there are none.
    """
    staged = local_files.where((F.col("root") == "staging") & F.col("rel_path").rlike(SNAPSHOT_FILE))
    row = F.struct("is_dir", F.md5("content").alias("digest"))
    current = staged.groupBy("rel_path").agg(F.max_by(row, F.struct("modified_at", "file_id")).alias("row"))
    part = {name: F.regexp_extract("rel_path", SNAPSHOT_FILE, i) for i, name in enumerate(("source", "collection", "quarter", "archive"), 1)}
    files = current.where(~F.col("row.is_dir")).select(*[c.alias(name) for name, c in part.items()], "row.digest")
    newest = files.groupBy("source", "collection").agg(F.max("quarter").alias("quarter"))
    return files.join(newest, ["source", "collection", "quarter"]).drop("quarter")


def volume_check(control_lines: DataFrame, listing: DataFrame, local_files: DataFrame) -> DataFrame:
    """For every volume of every alias file: is it listed remotely, staged, and intact?

    An alias file at ``<source>/<remote directory>/<folder>/<file>`` names archives of that remote
    directory. ``checksum_ok`` compares the staged bytes with the first line of the archive's
    digest file that names it, and is NULL where one of the two is missing.
    """
    parts = F.split("alias", "/")
    directory = F.array_join(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 3, F.lit(0))), "/")
    volumes = read_alias_volumes(control_lines).select(
        "alias", "collection", "position", "volume", "archive", F.get(parts, 0).alias("source"), directory.alias("parent"),
        F.concat_ws("/", F.get(parts, 0), directory, "digest").alias("manifest"), F.substring_index("archive", "/", -1).alias("base"),
    )
    remote = scan_listing(listing).where(~F.col("is_dir")).select("source", "parent", F.col("name").alias("archive"), F.lit(True).alias("listed"))
    lines = read_manifests(control_lines).where(F.col("name").isNotNull()).select(
        "manifest", F.substring_index("name", "/", -1).alias("base"), "name", F.struct("line_no", "checksum").alias("entry")
    )
    named = (F.col("name") == F.col("archive")) | F.col("name").endswith(F.concat(F.lit("/"), F.col("archive")))
    published = volumes.join(lines, ["manifest", "base"]).where(named).groupBy("alias", "position").agg(F.min("entry").alias("entry"))
    found = (
        volumes.join(remote, ["source", "parent", "archive"], "left")
        .join(newest_snapshot_files(local_files), ["source", "collection", "archive"], "left")
        .join(published, ["alias", "position"], "left")
    )
    return found.select(
        "alias", "collection", "position", "volume",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.col("digest").isNotNull().alias("staged"),
        (F.col("digest") == F.col("entry.checksum")).alias("checksum_ok"),
    )


def _seconds(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def run_times(file_events: DataFrame, collection_events: DataFrame) -> DataFrame:
    """For every completed refresh of a collection: when it began, completed and was copied.

    A run reaches from one outcome (complete or failed) to the next, so downloads of a run that
    stopped without one count into the next. Events are first reduced to one row for each moment
    of a collection. What a window sorts is thus bounded by time, however many files there are.
    """
    started = keyed_events(file_events).where("status = 'downloading'").select(*COLLECTION_KEY, "timestamp", "status")
    logged = started.unionByName(keyed_events(collection_events).select(*COLLECTION_KEY, "timestamp", "status"))

    def has(*status: str) -> Column:
        return F.coalesce(F.max(F.col("status").isin(*status)), F.lit(False))

    moments = logged.groupBy(*COLLECTION_KEY, "timestamp").agg(
        has("downloading").alias("begins"), has("download_complete", "download_fail").alias("ends"), has("download_fail").alias("fails"),
        has("copying_to_final").alias("copying"), has("copying_complete").alias("copied"),
    )
    before = Window.partitionBy(*COLLECTION_KEY).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    ends = F.col("ends").cast("long")
    moments = moments.withColumn("run", F.coalesce(F.sum(ends).over(before), F.lit(0)))

    def first(flag: str) -> Column:
        return F.min(F.when(F.col(flag), F.col("timestamp")))

    runs = moments.groupBy(*COLLECTION_KEY, "run").agg(first("begins").alias("started"), first("ends").alias("completed"), F.max("fails").alias("failed"))
    # Copies follow the outcome that they belong to.
    copies = moments.where("copying OR copied").groupBy(*COLLECTION_KEY, (F.col("run") + ends - 1).alias("run")).agg(
        first("copying").alias("copy_started"), first("copied").alias("copy_completed"))
    complete = runs.where("started IS NOT NULL AND completed IS NOT NULL AND NOT failed")
    return complete.join(copies, [*COLLECTION_KEY, "run"], "left").select(
        *COLLECTION_KEY, "started", "completed", "copy_started", "copy_completed",
        _seconds("started", "completed").alias("download_seconds"),
        _seconds("started", "copy_started").alias("copy_start_seconds"),
        _seconds("started", "copy_completed").alias("copy_end_seconds"),
    )


def volume_check_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """State of every volume that the alias files in ``control_lines`` name."""
    return volume_check(*(read_table(spark, folder, name) for name in ("control_lines", "listing", "local_files")))


def run_times_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Duration of every completed refresh in the two event logs."""
    return run_times(read_table(spark, folder, "file_events"), read_table(spark, folder, "collection_events"))
