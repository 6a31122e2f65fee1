"""Remote directory listings: the current state of every entry.

A directory is listed many times; each entry keeps its newest listing. The reduction is a
``max_by`` aggregation, so Spark combines map-side and a directory listed daily for years
does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.session import read_table

ENTRY_KEY = ["source", "parent", "name"]
LISTING_COLUMNS = ["source", "parent", "name", "is_dir", "size", "remote_timestring", "listed_at"]


def scan_listing(listing: DataFrame, pattern: str | None = None) -> DataFrame:
    """One row per (source, parent, name): the listing with the greatest ``listed_at``, ties
    broken by the greatest ``listing_id``. ``pattern`` keeps names containing a match."""
    rows = listing if pattern is None else listing.where(F.col("name").rlike(pattern))
    latest = rows.groupBy(*ENTRY_KEY).agg(
        F.max_by(
            F.struct("is_dir", "size", "remote_timestring", "listed_at"),
            F.struct("listed_at", "listing_id"),
        ).alias("_row")
    )
    return latest.select(*ENTRY_KEY, "_row.*")


def file_size_quantiles(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source: file count, exact total bytes and approximate q50/q90/q99 of file sizes.

    ``entries`` are current listing rows (``scan_listing``); directories and unknown sizes
    are left out. The quantiles come from a mergeable sketch (``percentile_approx``): each
    returned size is one of the source's sizes, its rank within ``n / accuracy`` of the exact
    rank, so a source with billions of files needs no sort and no single-task group.
    """
    files = entries.where(~F.col("is_dir") & F.col("size").isNotNull())
    return files.groupBy("source").agg(
        F.count("*").cast("bigint").alias("files"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "source", "files", "total_bytes",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["q50", "q90", "q99"])],
    )


def file_size_quantiles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Remote file size quantiles per source over the current ``listing`` state."""
    return file_size_quantiles(listing_from_tables(spark, folder))


def listing_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every remote entry in the ``listing`` table."""
    return scan_listing(read_table(spark, folder, "listing"))


# Reference SQL (DuckDB) for the current listing state.
SCAN_LISTING_SQL = r"""
SELECT source, parent, name, is_dir, size, remote_timestring, listed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY source, parent, name ORDER BY listed_at DESC, listing_id DESC) AS rn
  FROM listing
)
WHERE rn = 1
"""
