"""Mirror state: event logs, change detection, verification and per-collection outcomes.

The file event log is append-only; "the newest event" of a file is chosen by timestamp, then
id, with ``max_by`` aggregations (partial, skew-safe: one file refreshed daily holds a tenth of
all events and still reduces map-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqlake.operators.catalogue import FILE_ROW_KEY, SPEC_KEY, CatalogueInputs
from seqlake.session import materialize, new_run_dir, read_table
from seqlake.sources.local_files import bsd_sum

FILE_KEY = ["source", "primary_id", "secondary_id", "type", "filename"]
COLLECTION_KEY = ["source", "primary_id", "secondary_id", "type"]
FAILED_STATUSES = ["download_fail", "remote_checksum_fail"]


def keyed_events(events: DataFrame) -> DataFrame:
    """Events with a NULL ``secondary_id`` read as ``''``."""
    return events.withColumn("secondary_id", F.coalesce(F.col("secondary_id"), F.lit("")))


def _newest(events: DataFrame, key: list[str]) -> DataFrame:
    other = [c for c in events.columns if c not in key]
    return events.groupBy(*key).agg(
        F.max_by(F.struct(*other), F.struct("timestamp", "id")).alias("_e")
    ).select(*key, "_e.*")


def latest_file_state(events: DataFrame, status: str | None = "download_ended") -> DataFrame:
    """The newest event (of ``status``, or of any status when None) of every file key.

    Values of the chosen event are taken as they are; an empty one never falls back to an
    older event. Output: key, id, status, timestamp, remote_timestring, checksum, addendum.
    """
    rows = keyed_events(events)
    rows = rows if status is None else rows.where(F.col("status") == status)
    return _newest(rows.select(*FILE_KEY, "id", "status", "timestamp", "remote_timestring", "checksum", "addendum"),
                   FILE_KEY)


def latest_collection_status(events: DataFrame) -> DataFrame:
    """Newest event of every collection key, and its last ``download_complete`` time."""
    rows = keyed_events(events)
    newest = _newest(rows.select(*COLLECTION_KEY, "id", "status", "timestamp", "addendum"), COLLECTION_KEY)
    complete = rows.where(F.col("status") == "download_complete").groupBy(*COLLECTION_KEY).agg(
        F.max("timestamp").alias("last_complete"))
    return newest.join(complete, COLLECTION_KEY, "left").select(
        *COLLECTION_KEY, "status", "timestamp", "addendum", "last_complete")


def compact_file_events(events: DataFrame) -> DataFrame:
    """One row per distinct event (all columns but ``id`` equal, NULLs equal): smallest id."""
    rest = [c for c in events.columns if c != "id"]
    compact = events.groupBy(*rest).agg(F.min("id").alias("id"))
    return compact.select(*events.columns)


def download_failure_report(events: DataFrame) -> DataFrame:
    """Per file with failures: how many of each kind, the last one, and whether a good
    download (a ``download_ended`` event) came after it. Reads compacted events."""
    rows = keyed_events(compact_file_events(events))
    failed = F.col("status").isin(*FAILED_STATUSES)
    per_file = rows.groupBy(*FILE_KEY).agg(
        F.count(F.when(F.col("status") == "remote_checksum_fail", 1)).cast("bigint").alias("checksum_fails"),
        F.count(F.when(F.col("status") == "download_fail", 1)).cast("bigint").alias("download_fails"),
        F.max(F.when(failed, F.col("timestamp"))).alias("last_failure"),
        F.max(F.when(F.col("status") == "download_ended", F.col("timestamp"))).alias("_last_ended"),
    )
    return per_file.where(F.col("last_failure").isNotNull()).select(
        *FILE_KEY, "checksum_fails", "download_fails", "last_failure",
        F.coalesce(F.col("_last_ended") > F.col("last_failure"), F.lit(False)).alias("recovered"),
    )


def unfinished_downloads(events: DataFrame) -> DataFrame:
    """Files whose newest event is ``downloading``: started, never finished. Reads compacted
    events; ``last_ended`` is the newest ``download_ended`` time before the start."""
    rows = keyed_events(compact_file_events(events))
    newest = _newest(rows.select(*FILE_KEY, "id", "status", "timestamp"), FILE_KEY)
    started = newest.where(F.col("status") == "downloading").select(*FILE_KEY, F.col("timestamp").alias("started"))
    ended = rows.where(F.col("status") == "download_ended").select(*FILE_KEY, F.col("timestamp").alias("_ended"))
    earlier = F.when(F.col("_ended") < F.col("started"), F.col("_ended"))
    before = started.join(ended, FILE_KEY, "left").groupBy(*FILE_KEY, "started").agg(F.max(earlier).alias("last_ended"))
    return before.select(*FILE_KEY, "started", "last_ended")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


CHANGE_COLUMNS = [
    *SPEC_KEY, "ordinal", "primary_id", "filename", "remote_timestring", "staged", "prev_timestring",
    "prev_checksum", "remote_checksum", "action", "error",
]


def detect_changes(
    paths: DataFrame,
    checksums: DataFrame,
    entries: DataFrame,
    local_files: DataFrame,
    events: DataFrame,
    force: bool = False,
) -> DataFrame:
    """``download``, ``skip`` or ``touch`` for every file of ``resolve_paths``.

    A file the listing does not show with a time is an error (action NULL). Otherwise, first
    rule that holds: forced or not staged -> download; previous time string non-empty and
    equal to the remote one -> skip; previous checksum non-empty and equal to the published one
    -> touch (log a new time); otherwise download. Rows keep remote_path, local_path, layout,
    type and checksum_type for later steps.
    """
    remote = entries.select(
        F.col("source"), F.col("parent").alias("_dir"), F.col("name").alias("filename"),
        F.col("remote_timestring"),
    )
    sums = checksums.select(*FILE_ROW_KEY, "remote_checksum")
    staged = local_files.where((F.col("root") == "staging") & ~F.col("is_dir")).select(
        F.col("rel_path").alias("local_path"), F.lit(True).alias("staged")
    ).distinct()
    prev = latest_file_state(events, "download_ended").select(
        *FILE_KEY, F.col("remote_timestring").alias("prev_timestring"), F.col("checksum").alias("prev_checksum")
    )
    rows = (
        paths.select("*", _directory(F.col("remote_path")).alias("_dir"))
        .join(remote, ["source", "_dir", "filename"], "left")
        .join(sums, FILE_ROW_KEY, "left")
        .join(staged, "local_path", "left")
        .join(prev, FILE_KEY, "left")
    )
    is_staged = F.coalesce(F.col("staged"), F.lit(False))

    def filled(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    error = F.when(F.col("remote_timestring").isNull(), F.lit("no remote time for the file"))
    action = (
        F.when(error.isNotNull(), F.lit(None).cast("string"))
        .when(F.lit(force) | ~is_staged, "download")
        .when(filled("prev_timestring") & (F.col("prev_timestring") == F.col("remote_timestring")), "skip")
        .when(filled("prev_checksum") & (F.col("prev_checksum") == F.col("remote_checksum")), "touch")
        .otherwise("download")
    )
    return rows.select(
        *SPEC_KEY, "ordinal", "primary_id", "filename", "remote_timestring", is_staged.alias("staged"),
        "prev_timestring", "prev_checksum", "remote_checksum", action.alias("action"), error.alias("error"),
        "remote_path", "local_path", "layout", "type", "checksum_type",
    )


def with_local_checksums(rows: DataFrame, local_files: DataFrame) -> DataFrame:
    """``rows`` whose ``local_path`` is staged, with the file's checksum of their ``checksum_type``.

    The block sum, which needs a step for every byte, is only taken of files that are compared by it.
    """
    by_sum = F.col("checksum_type") == "sum"
    summed = rows.where(by_sum).select(F.col("local_path"), F.lit(True).alias("_summed")).distinct()
    content = F.coalesce("content", F.lit(b"").cast("binary"))
    staged = local_files.where((F.col("root") == "staging") & ~F.col("is_dir")).select(F.col("rel_path").alias("local_path"), content.alias("_content"))
    sums = staged.join(summed, "local_path", "left").select(
        "local_path", F.md5("_content").alias("_md5"), bsd_sum(F.when(F.col("_summed"), F.col("_content"))).alias("_sum"))
    return rows.join(sums, "local_path").withColumn("local_checksum", F.when(by_sum, F.col("_sum")).otherwise(F.col("_md5"))).drop("_md5", "_sum")


VERIFY_COLUMNS = [*SPEC_KEY, "ordinal", "filename", "local_checksum", "remote_checksum", "status", "addendum",
                  "modified", "checksum"]


def verify_files(changes: DataFrame, local_files: DataFrame) -> DataFrame:
    """Status to log, and whether the file changed, for every downloaded file.

    The fetched bytes are those of ``local_files`` at the file's local staging path.
    """
    return judge_downloads(with_local_checksums(changes.where(F.col("action") == "download"), local_files))


def judge_downloads(rows: DataFrame) -> DataFrame:
    """Compare each download's ``local_checksum`` with the published and the previous one.

    ``rows`` are change decisions with that column; most of their columns are kept.
    """
    has_remote = F.col("remote_checksum").isNotNull()
    equal_prev = F.col("local_checksum").eqNullSafe(F.col("prev_checksum"))
    verified = F.col("remote_checksum") == F.col("local_checksum")
    status = F.when(has_remote & ~verified, "remote_checksum_fail").otherwise("download_ended")
    addendum = (
        F.when(~has_remote & equal_prev, "checksum_updated")
        .when(~has_remote, F.lit(None).cast("string"))
        .when(verified, "remote_checksum_verified")
        .otherwise(F.format_string("local:%s, remote:%s", F.col("local_checksum"), F.col("remote_checksum")))
    )
    modified = F.when(~has_remote, ~equal_prev).otherwise(verified)
    return rows.select(
        *SPEC_KEY, "ordinal", "filename", "local_checksum", "remote_checksum",
        status.alias("status"), addendum.alias("addendum"), modified.alias("modified"),
        F.when(status == "download_ended", F.col("local_checksum")).alias("checksum"),
        "primary_id", "type", "remote_timestring", "prev_checksum", "local_path",
    )


def collection_outcomes(changes: DataFrame, verified: DataFrame) -> DataFrame:
    """``download_complete`` or ``download_fail`` (with the first failed file) per collection.

    Rows keep primary_id and type, the collection event key.
    """
    failed_verify = verified.where(F.col("status").isin(*FAILED_STATUSES)).select(
        *FILE_ROW_KEY, F.lit(True).alias("_vfail"))
    rows = changes.join(failed_verify, FILE_ROW_KEY, "left")
    fails = F.col("error").isNotNull() | F.coalesce(F.col("_vfail"), F.lit(False))
    per = rows.groupBy(*SPEC_KEY).agg(
        F.count("*").alias("files"),
        F.count(F.when(F.col("action") == "download", 1)).alias("downloads"),
        F.min_by(F.when(fails, F.col("filename")), F.when(fails, F.col("ordinal"))).alias("failed_file"),
        F.max(fails.cast("int")).alias("_any_fail"),
        F.first("primary_id", ignorenulls=True).alias("primary_id"),
        F.first("type", ignorenulls=True).alias("type"),
    )
    return per.select(
        *SPEC_KEY,
        F.when(F.col("_any_fail") == 1, "download_fail").otherwise("download_complete").alias("status"),
        "failed_file",
        F.col("files").cast("bigint").alias("files"),
        F.col("downloads").cast("bigint").alias("downloads"),
        "primary_id", "type",
    )


AUDIT_COLUMNS = [*SPEC_KEY, "filename", "local_path", "local_checksum", "remote_checksum", "result", "published_same"]


def checksum_audit(checksums: DataFrame, local_files: DataFrame) -> DataFrame:
    """Staged catalogue files with a manifest, against it: match, mismatch or no entry; and
    whether the published copy holds the same bytes (NULL when there is none).

    Bytes are compared through digests computed before the join, never shipped whole.
    """
    staged_digest = local_files.where((F.col("root") == "staging") & ~F.col("is_dir")).select(
        F.col("rel_path").alias("local_path"), F.sha2(F.coalesce("content", F.lit(b"").cast("binary")), 256).alias("_sd"))
    published = local_files.where((F.col("root") == "published") & ~F.col("is_dir")).select(
        F.col("rel_path").alias("local_path"), F.sha2(F.coalesce("content", F.lit(b"").cast("binary")), 256).alias("_pd"))
    rows = with_local_checksums(checksums, local_files).join(staged_digest, "local_path").join(published, "local_path", "left")
    result = (
        F.when(F.col("remote_checksum").isNull(), "no_entry")
        .when(F.col("remote_checksum") == F.col("local_checksum"), "match")
        .otherwise("mismatch")
    )
    same = F.when(F.col("_pd").isNotNull(), F.col("_pd") == F.col("_sd"))
    return rows.select(*SPEC_KEY, "filename", "local_path", "local_checksum", "remote_checksum",
                       result.alias("result"), same.alias("published_same"))


def touch_events(changes: DataFrame, at: Column | None = None) -> DataFrame:
    """The ``download_ended`` / ``timestring_updated`` events of the touch decisions (no ids)."""
    at = at if at is not None else F.current_timestamp()
    return changes.where(F.col("action") == "touch").select(
        "filename", "primary_id", "secondary_id", "source", "type",
        F.lit("download_ended").alias("status"),
        at.alias("timestamp"),
        "remote_timestring",
        F.col("prev_checksum").alias("checksum"),
        F.lit("timestring_updated").alias("addendum"),
    )


def append_events(new_events: DataFrame, log: str) -> DataFrame:
    """Append to the event table at ``log`` those events that it lacks, and return exactly these.

    An event that equals a logged one in all columns but the id is left out, so a repeated run
    with the same times adds nothing. New ids lie above every id in the table; they are fixed by
    saving the rows first, and no single task has to number them.
    """
    spark = new_events.sparkSession
    logged = spark.read.parquet(log)
    columns = [c for c in logged.columns if c != "id"]
    top = logged.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    fresh = new_events.select(*columns).subtract(logged.select(*columns))
    appended = materialize(fresh.select((top + 1 + F.monotonically_increasing_id()).alias("id"), *columns).select(*logged.columns), "new-events")
    appended.write.mode("append").parquet(log)
    return appended


def copied_log(events: DataFrame) -> str:
    """A new event table with the rows of ``events``, for runs that must not change the original."""
    log = new_run_dir(events.sparkSession, "event-log")
    events.write.parquet(log)
    return log


class StateInputs(CatalogueInputs):
    """Catalogue tables plus the event logs."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.file_events = read_table(spark, folder, "file_events")

    def changes(self, force: bool = False, as_of: Column | None = None) -> DataFrame:
        def build() -> DataFrame:
            return detect_changes(self.paths(as_of), self.checksums(as_of), self.entries, self.local_files,
                                  self.file_events, force)

        if as_of is not None:
            return build().checkpoint()
        return self._saved(f"changes-{force}", build)

    def verified(self, force: bool = False, as_of: Column | None = None) -> DataFrame:
        if as_of is not None:
            return verify_files(self.changes(force, as_of), self.local_files).checkpoint()
        return self._saved(f"verified-{force}", lambda: verify_files(self.changes(force), self.local_files))


def file_version_history(events: DataFrame) -> DataFrame:
    """Each version of every file, with the time from which and until which it was in place.

    A version is a run of finished downloads with one checksum. Repeated and late writes of an event
    change nothing; of several downloads at one time the last written counts. ``valid_to`` is NULL
    for the current version, and ``last_confirmed`` is when its checksum was last seen.
    """
    key = ["source", "primary_id", "secondary_id", "type", "filename"]
    ended = compact_file_events(events).where((F.col("status") == "download_ended") & (F.col("checksum") != "")).select(
        *[F.coalesce(c, F.lit("")).alias(c) if c == "secondary_id" else c for c in key], "timestamp", "id", "checksum")
    at_once = ended.groupBy(*key, "timestamp").agg(F.max_by("checksum", "id").alias("checksum"))
    in_time = Window.partitionBy(*key).orderBy("timestamp")
    starts = ~F.col("checksum").eqNullSafe(F.lag("checksum").over(in_time))
    numbered = at_once.withColumn("starts", starts).withColumn("version", F.sum(F.col("starts").cast("int")).over(in_time).cast("int"))
    versions = numbered.groupBy(*key, "version").agg(
        F.first("checksum").alias("checksum"), F.min("timestamp").alias("valid_from"), F.max("timestamp").alias("last_confirmed"))
    valid_to = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("version"))
    return versions.select(*key, "version", "checksum", "valid_from", valid_to.alias("valid_to"), "last_confirmed")


def version_history_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every file in ``file_events``."""
    return file_version_history(read_table(spark, folder, "file_events"))


def latest_file_state_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Newest ``download_ended`` event of every file in ``file_events``."""
    return latest_file_state(read_table(spark, folder, "file_events")).drop("status")


def latest_collection_status_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of every collection in ``collection_events``."""
    return latest_collection_status(read_table(spark, folder, "collection_events"))


def compact_file_events_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The file event log without repeated writes, saved as a new table."""
    out = new_run_dir(spark, "compact-file-events")
    compact_file_events(read_table(spark, folder, "file_events")).write.parquet(out)
    return spark.read.parquet(out)


def failure_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Download failures per file in ``file_events``."""
    return download_failure_report(read_table(spark, folder, "file_events"))


def changes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Change decision for every expanded file."""
    return StateInputs(spark, folder).changes().select(*CHANGE_COLUMNS)


def verified_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Verification of every file the change decision downloads."""
    return StateInputs(spark, folder).verified().select(*VERIFY_COLUMNS)


def outcomes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Download outcome of every collection."""
    s = StateInputs(spark, folder)
    return collection_outcomes(s.changes(), s.verified()).select(
        *SPEC_KEY, "status", "failed_file", "files", "downloads")


def checksum_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The staged tree audited against the manifests."""
    c = CatalogueInputs(spark, folder)
    return checksum_audit(c.checksums(), c.local_files).select(*AUDIT_COLUMNS)


def append_touch_events_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Append the touch decisions to a copy of the file event log and return the new events."""
    s = StateInputs(spark, folder)
    return append_events(touch_events(s.changes()), copied_log(s.file_events))


# Reference SQL (DuckDB) for the compaction of repeated event writes.
COMPACT_FILE_EVENTS_SQL = r"""
SELECT min(id) AS id, filename, primary_id, secondary_id, source, type, status, timestamp, remote_timestring,
       checksum, addendum
FROM file_events
GROUP BY ALL
"""

# Reference SQL (DuckDB) for the newest download_ended event of every file.
LATEST_FILE_STATE_SQL = r"""
SELECT source, primary_id, coalesce(secondary_id, '') AS secondary_id, type, filename, id, timestamp,
       remote_timestring, checksum, addendum
FROM (
  SELECT *, row_number() OVER (PARTITION BY source, primary_id, coalesce(secondary_id, ''), type, filename
                               ORDER BY timestamp DESC, id DESC) AS rn
  FROM file_events WHERE status = 'download_ended'
)
WHERE rn = 1
"""

# Reference SQL (DuckDB) for the current status of every collection.
LATEST_COLLECTION_STATUS_SQL = r"""
WITH e AS (SELECT *, coalesce(secondary_id, '') AS sid FROM collection_events),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, primary_id, sid, type ORDER BY timestamp DESC, id DESC) AS rn
    FROM e) WHERE rn = 1
),
complete AS (
  SELECT source, primary_id, sid, type, max(timestamp) AS last_complete
  FROM e WHERE status = 'download_complete' GROUP BY ALL
)
SELECT n.source, n.primary_id, n.sid AS secondary_id, n.type, n.status, n.timestamp, n.addendum, c.last_complete
FROM newest n LEFT JOIN complete c USING (source, primary_id, sid, type)
"""

# Reference SQL (DuckDB) for the failure report over the compacted log.
FAILURE_REPORT_SQL = r"""
WITH c AS (
  SELECT min(id) AS id, filename, primary_id, secondary_id, source, type, status, timestamp, remote_timestring,
         checksum, addendum
  FROM file_events GROUP BY ALL
), k AS (SELECT *, coalesce(secondary_id, '') AS sid FROM c)
SELECT source, primary_id, sid AS secondary_id, type, filename,
       count(*) FILTER (WHERE status = 'remote_checksum_fail') AS checksum_fails,
       count(*) FILTER (WHERE status = 'download_fail') AS download_fails,
       max(timestamp) FILTER (WHERE status IN ('remote_checksum_fail', 'download_fail')) AS last_failure,
       coalesce(max(timestamp) FILTER (WHERE status = 'download_ended')
                > max(timestamp) FILTER (WHERE status IN ('remote_checksum_fail', 'download_fail')), false) AS recovered
FROM k
GROUP BY source, primary_id, sid, type, filename
HAVING count(*) FILTER (WHERE status IN ('remote_checksum_fail', 'download_fail')) > 0
"""

# Reference SQL (DuckDB) for files whose download started and never finished.
UNFINISHED_SQL = r"""
WITH c AS (
  SELECT min(id) AS id, filename, primary_id, secondary_id, source, type, status, timestamp
  FROM file_events GROUP BY ALL
), k AS (SELECT *, coalesce(secondary_id, '') AS sid FROM c),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, primary_id, sid, type, filename ORDER BY timestamp DESC, id DESC) AS rn
    FROM k) WHERE rn = 1 AND status = 'downloading'
)
SELECT n.source, n.primary_id, n.sid AS secondary_id, n.type, n.filename, n.timestamp AS started,
       (SELECT max(e.timestamp) FROM k e
        WHERE e.source = n.source AND e.primary_id = n.primary_id AND e.sid = n.sid AND e.type = n.type
          AND e.filename = n.filename AND e.status = 'download_ended' AND e.timestamp < n.timestamp) AS last_ended
FROM newest n
"""

# Reference SQL (DuckDB) for the versions of every file.
FILE_VERSION_HISTORY_SQL = r"""
WITH c AS (
  SELECT min(id) AS id, filename, primary_id, secondary_id, source, type, status, timestamp, remote_timestring,
         checksum, addendum
  FROM file_events GROUP BY ALL
), e AS (
  SELECT source, primary_id, coalesce(secondary_id, '') AS secondary_id, type, filename, timestamp,
         arg_max(checksum, id) AS checksum
  FROM c WHERE status = 'download_ended' AND checksum <> '' GROUP BY ALL
), s AS (
  SELECT *, checksum IS DISTINCT FROM lag(checksum) OVER f AS starts FROM e
  WINDOW f AS (PARTITION BY source, primary_id, secondary_id, type, filename ORDER BY timestamp)
), v AS (
  SELECT *, sum(starts::INT) OVER f AS version FROM s
  WINDOW f AS (PARTITION BY source, primary_id, secondary_id, type, filename ORDER BY timestamp)
), g AS (
  SELECT source, primary_id, secondary_id, type, filename, version::INT AS version, any_value(checksum) AS checksum,
         min(timestamp) AS valid_from, max(timestamp) AS last_confirmed
  FROM v GROUP BY ALL
)
SELECT source, primary_id, secondary_id, type, filename, version, checksum, valid_from,
       lead(valid_from) OVER (PARTITION BY source, primary_id, secondary_id, type, filename ORDER BY version) AS valid_to,
       last_confirmed
FROM g
"""
