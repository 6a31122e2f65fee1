"""Shards by jump consistent hashing: a key's shard follows from the key and the shard count.

There is no table of ring positions to keep. When a shard is appended, a key either stays where
it is or moves into the new shard, so only one part in ``shards + 1`` of the data is rewritten.
The hash is the one published by Lamping and Veach (2014).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.llm.numbering import numbered
from seqlake.session import materialize, read_table

SHARDS = 24
#: Bytes that a stored row needs besides its text: the length of its id.
ROW_BYTES = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        target = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving, target = moving[target < shards], target[target < shards]
        shard[moving] = target
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null keys share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy().astype(np.int64).view(np.uint64), shards))

    return place(F.xxhash64(key))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every document its shard and its slot there, and its shard once one more is added.

    Returns doc_id, size (UTF-8 bytes of the text plus the id's), text_crc32, law, shard, slot
    and grown_shard. A null text has no bytes. Documents with the same id share a shard.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    slots = numbered(materialize(placed, "shards"), "shard", ["doc_id", "text_crc32"], "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(rows: DataFrame, key: str, path: str, shards: int = SHARDS, files_per_shard: int = 1) -> None:
    """Write ``rows`` with one folder for each shard, split into files by a hash of the key."""
    spread = F.pmod(F.xxhash64(F.lit("file"), key), F.lit(files_per_shard))
    placed = rows.withColumn("shard", shard_of(F.col(key), shards))
    placed.repartition(shards * files_per_shard, "shard", spread).write.partitionBy("shard").parquet(path)


def shards_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in their shards."""
    return shard_documents(read_table(spark, folder, "documents"))
