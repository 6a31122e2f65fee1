"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers; a larger group is numbered in several blocks.
BLOCK_ROWS = 50_000


def numbered(rows: DataFrame, key: str, order: list[str], name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each value of ``key``.

    A group is cut into blocks by a hash of its ``order`` columns. Blocks are numbered side by
    side and each starts where the blocks before it end, so no task ever holds a whole group.
    ``rows`` is read three times and must give the same rows each time, so save it first. Rows
    with equal ``order`` columns are numbered in any order. A null key is a group of its own.
    """
    blocks = max(1, ceil(rows.count() / block_rows))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = rows.groupBy(F.col(key).alias("_key"), F.col("_block").alias("_of")).agg(F.count("*").alias("_size"))
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_key", "_of", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(key, "_block").orderBy(*order)) - 1
    return (
        rows.withColumn("_place", place)
        .join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_of")))
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_block", "_place", "_key", "_of", "_start")
    )
