"""Small control files read from the ``control_lines`` table: checksum manifests, database
alias files and task logs. Each reader is a filter and projection over lines; the alias reader
adds one aggregation per alias file to find its first ``DBLIST`` line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.functions import base_name
from seqlake.session import read_table

WHITESPACE_EDGES = r"^\s+|\s+$"


def manifest_kind(path) -> F.Column:
    """'sum' for ``CHECKSUMS``, 'md5' for ``md5sum.txt`` or ``*.md5``, else NULL."""
    name = base_name(path)
    return F.when(name == "CHECKSUMS", "sum").when((name == "md5sum.txt") | name.endswith(".md5"), "md5")


def read_manifests(control_lines: DataFrame) -> DataFrame:
    """Checksum manifests as ``(manifest, kind, line_no, checksum, name, error)``.

    md5 lines hold ``<md5> <name>``; sum lines hold ``<sum> <blocks> <name>`` and give the
    checksum ``<sum padded to 5 digits>_<blocks>``. Blank lines are skipped; lines with the wrong
    number of tokens keep NULL checksum and name and an error.
    """
    kind = manifest_kind(F.col("path"))
    trimmed = F.regexp_replace(F.col("line"), WHITESPACE_EDGES, "")
    rows = control_lines.select(
        F.col("path").alias("manifest"), kind.alias("kind"), "line_no", trimmed.alias("_t")
    ).where(F.col("kind").isNotNull() & (F.col("_t") != ""))
    tokens = F.split(F.col("_t"), r"\s+")
    n = F.size(tokens)
    first = F.get(tokens, 0)
    padded = F.when(F.length(first) < 5, F.lpad(first, 5, "0")).otherwise(first)
    ok = ((F.col("kind") == "md5") & (n == 2)) | ((F.col("kind") == "sum") & (n == 3))
    checksum = F.when(ok & (F.col("kind") == "md5"), first).when(
        ok, F.concat(padded, F.lit("_"), F.get(tokens, 1))
    )
    name = F.when(ok, F.get(tokens, n - 1))
    error = F.when(~ok, F.format_string("expected %d tokens, found %d",
                                        F.when(F.col("kind") == "md5", 2).otherwise(3), n))
    return rows.select(
        "manifest", "kind", F.col("line_no").cast("int").alias("line_no"),
        checksum.alias("checksum"), name.alias("name"), error.alias("error"),
    )


def read_alias_volumes(control_lines: DataFrame) -> DataFrame:
    """Volumes named by the first ``DBLIST`` line of every ``.pal`` / ``.nal`` alias file."""
    aliases = control_lines.where(F.col("path").rlike(r"\.(pal|nal)$"))
    tokens = F.filter(F.split(F.col("line"), r'[\s"]+'), lambda x: x != "")
    dblist = aliases.select("path", "line_no", tokens.alias("tokens")).where(
        F.get(F.col("tokens"), 0) == "DBLIST"
    )
    first = dblist.groupBy("path").agg(F.min_by("tokens", "line_no").alias("tokens"))
    volumes = first.select(
        "path", F.posexplode(F.slice("tokens", F.lit(2), F.size("tokens"))).alias("position", "volume")
    )
    return volumes.select(
        F.col("path").alias("alias"),
        F.regexp_replace(base_name(F.col("path")), r"\.[^.]*$", "").alias("collection"),
        F.col("position").cast("int").alias("position"),
        "volume",
        F.concat("volume", F.lit(".tar.gz")).alias("archive"),
        F.concat("volume", F.lit(".tar.gz.md5")).alias("digest"),
    )


LOG_ALERT_PATTERN = "(?i)error|exception|fail"


def scan_log_errors(control_lines: DataFrame) -> DataFrame:
    """Task-log lines mentioning an error, exception or failure, with 0-based line index."""
    return control_lines.where(
        F.col("path").endswith(".log") & F.col("line").rlike(LOG_ALERT_PATTERN)
    ).select(
        F.col("path").alias("log"),
        (F.col("line_no") - 1).cast("int").alias("line_index"),
        "line",
    )


def manifests_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every checksum manifest line in ``control_lines``."""
    return read_manifests(read_table(spark, folder, "control_lines"))


def alias_volumes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every alias-file volume in ``control_lines``."""
    return read_alias_volumes(read_table(spark, folder, "control_lines"))


def log_errors_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every alarming task-log line in ``control_lines``."""
    return scan_log_errors(read_table(spark, folder, "control_lines"))


# Reference SQL (DuckDB) for the log scan and the manifest reader.
LOG_ERRORS_SQL = r"""
SELECT path AS log, CAST(line_no - 1 AS INTEGER) AS line_index, line
FROM control_lines
WHERE path LIKE '%.log' AND regexp_matches(lower(line), 'error|exception|fail')
"""

MANIFESTS_SQL = r"""
WITH m AS (
  SELECT path AS manifest,
         CASE WHEN split_part(path, '/', -1) = 'CHECKSUMS' THEN 'sum'
              WHEN split_part(path, '/', -1) = 'md5sum.txt' OR path LIKE '%.md5' THEN 'md5' END AS kind,
         CAST(line_no AS INTEGER) AS line_no,
         regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS trimmed
  FROM control_lines
)
SELECT manifest, kind, line_no,
       CASE WHEN kind = 'md5' AND len(t) = 2 THEN t[1]
            WHEN kind = 'sum' AND len(t) = 3 THEN (CASE WHEN length(t[1]) < 5 THEN lpad(t[1], 5, '0') ELSE t[1] END) || '_' || t[2] END AS checksum,
       CASE WHEN (kind = 'md5' AND len(t) = 2) OR (kind = 'sum' AND len(t) = 3) THEN t[len(t)] END AS name,
       CASE WHEN NOT ((kind = 'md5' AND len(t) = 2) OR (kind = 'sum' AND len(t) = 3))
            THEN 'expected ' || (CASE WHEN kind = 'md5' THEN 2 ELSE 3 END) || ' tokens, found ' || len(t) END AS error
FROM m
WHERE kind IS NOT NULL AND trimmed <> ''
"""
