"""Totals of a fixed size over any number of rows, added up by the tasks that read them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlake.llm.textarrays import distinct, slices, words

#: Numbers that travel in one row.
BLOCK = 1 << 14
#: Counters of texts by hashed word.
COUNTERS = 1 << 20


def totals(rows: DataFrame, column: str, size: int, kind: type, part_of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Add up ``part_of`` over all slices of a text column: an array of ``size`` numbers."""
    schema, kind = "block int, numbers binary", np.dtype(kind)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for part in slices(batch, column):
                total += part_of(part.column(column))
        blocks = [total[at : at + BLOCK].tobytes() for at in range(0, size, BLOCK)]
        yield pa.record_batch([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], ["block", "numbers"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(numbers, kind) for numbers in table.column("numbers").to_pylist()], axis=0, dtype=kind)
        return pa.table({"block": table.column("block")[:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    found = np.zeros(size, kind)
    for row in rows.select(column).mapInArrow(collect, schema).groupBy("block").applyInArrow(add, schema).collect():
        found[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = np.frombuffer(row["numbers"], kind)
    return found


def word_counts(documents: DataFrame) -> np.ndarray:
    """In how many texts the words of each hash bucket occur. Words that share one seem commoner."""

    def count(texts: pa.Array) -> np.ndarray:
        found = words(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
        cells = distinct(owner * COUNTERS + word_buckets(found.hash))
        return np.bincount(cells % COUNTERS, minlength=COUNTERS)

    return totals(documents, "text", COUNTERS, np.int64, count)


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    """The counter of each hashed word."""
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)
