"""Similarity digests of documents from their improbable byte windows.

Every window of bytes is ranked by how rare its entropy is in text. A window that is the rarest
of its neighbourhood often enough is a feature. Features go, in the order of the text, into a
chain of small Bloom filters of fixed capacity, so a digest grows with its text and a change in
one place leaves the other filters as they are. Digests are compared by the bits that filters
share beyond what chance gives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.llm.textarrays import mix, slices, text_bytes
from seqlake.session import read_table

#: Bytes in a window, and windows in a neighbourhood.
WINDOW = 32
#: Bytes below which a text is brief, and in one of its windows.
BRIEF, BRIEF_WINDOW = 128, 8
#: Neighbourhoods in which a window must be the rarest.
VOTES = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5

#: Entropy, as a share of the largest possible, that is most common in text, and below which a
#: window is a mere repetition.
COMMON, LEAST = 0.78, 0.3

#: Documents in a range of ids that one task goes through.
RANGE_DOCUMENTS = 2_000
MOST_RANGES = 10_000

_NO_ID = -(1 << 63)
_AT_BITS = np.int64(40)
_ABSENT = np.iinfo(np.int64).max
_LANES = 2048
_SCALE = 1 << 16
#: n * log2(n) in whole steps, so that the sum over a window does not depend on where it began.
_TERMS = np.array([0] + [round(n * log2(n) * _SCALE) for n in range(1, WINDOW + 1)], np.int64)
_GROWTH = np.diff(_TERMS)


def entropy_sums(data: np.ndarray) -> np.ndarray:
    """For each window of ``data`` the sum of n log n over its byte counts n.

    The windows are dealt into lanes that move one byte at a time, all in step.
    """
    n = len(data) - WINDOW + 1
    steps = -(-n // _LANES)
    lanes = -(-n // steps)
    padded = np.zeros(lanes * steps + WINDOW, np.uint8)
    padded[: len(data)] = data
    columns = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, steps + WINDOW)[::steps].T).astype(np.int64)
    columns += np.arange(columns.shape[1]) * 256
    counts, total = np.zeros(columns.shape[1] * 256, np.int64), np.zeros(columns.shape[1], np.int64)
    sums = np.empty((steps, columns.shape[1]), np.int64)
    for step in range(steps + WINDOW - 1):
        seen = counts[columns[step]]
        total += _GROWTH[seen]
        counts[columns[step]] = seen + 1
        if step >= WINDOW - 1:
            first = columns[step - WINDOW + 1]
            sums[step - WINDOW + 1] = total
            left = counts[first] - 1
            total -= _GROWTH[left]
            counts[first] = left
    return sums.T.reshape(-1)[:n]


def rarity(sums: np.ndarray) -> np.ndarray:
    """Rank of each window, 0 for the rarest; repetitions rank last."""
    entropy = 1 - sums / (_SCALE * WINDOW * log2(WINDOW))
    rank = 1000 - np.round(1000 * np.abs(entropy - COMMON)).astype(np.int64)
    return np.where(entropy < LEAST, 1001, rank)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and 64-bit hash of every feature of several texts that follow each other.

    In a brief text, where few windows fit, every short window is a feature. An empty text has
    none.
    """
    sizes = np.diff(offsets)
    runs = {i: data[offsets[i] : offsets[i + 1]].tobytes() for i in np.flatnonzero((sizes > 0) & (sizes < BRIEF)).tolist()}
    parts = [(i, run[at : at + BRIEF_WINDOW]) for i, run in runs.items() for at in range(max(1, len(run) - BRIEF_WINDOW + 1))]
    short = np.array([i for i, _ in parts], np.int64)
    brief = mix(np.array([int.from_bytes(part) for _, part in parts], np.uint64) + np.uint64(1))
    if not (sizes >= BRIEF).any():
        return short, brief
    owner = np.repeat(np.arange(len(sizes)), sizes)[: len(data) - WINDOW + 1]
    at = np.arange(len(owner))
    within = (at + WINDOW <= offsets[owner + 1]) & (sizes[owner] >= BRIEF)
    # A neighbourhood is as many windows as a window has bytes, so it never reaches into the next
    # text: the windows across the edge are as many less one, and count as absent.
    key = np.full(len(at) + 2 * WINDOW, _ABSENT)
    key[WINDOW:-WINDOW] = np.where(within, (rarity(entropy_sums(data)) << _AT_BITS) + at, _ABSENT)
    span = 1
    while span < WINDOW:
        key, span = np.minimum(key[:-span], key[span:]), 2 * span
    rarest = key[key < _ABSENT] & ((np.int64(1) << _AT_BITS) - 1)
    votes = np.bincount(rarest, minlength=len(at))
    picked = np.flatnonzero(votes >= VOTES)
    hashes = np.zeros(len(picked), np.uint64)
    for column in np.lib.stride_tricks.sliding_window_view(data, WINDOW)[picked].view(np.uint64).T:
        hashes = mix(hashes * np.uint64(3) + column)
    texts = np.concatenate([owner[picked], short])
    order = np.argsort(texts, kind="stable")
    return texts[order], np.concatenate([hashes, brief])[order]


def digests(texts: pa.Array) -> list[bytes]:
    """The chained Bloom filters of each text, one after the other; none for an empty text."""
    data, offsets = text_bytes(texts)
    owner, hashes = features(data, offsets)
    edges = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    out = []
    for a, b in zip(edges, edges[1:]):
        first = np.sort(np.unique(hashes[a:b], return_index=True)[1])  # a repeated window counts once
        own = hashes[a:b][first]
        bits = np.zeros(-(-len(own) // FILTER_FEATURES) * FILTER_BITS, bool)
        base = np.arange(len(own)) // FILTER_FEATURES * FILTER_BITS
        for i in range(BITS_PER_FEATURE):
            bits[base + (own >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
        out.append(np.packbits(bits).tobytes())
    return out


def likeness(one: bytes, other: bytes) -> float:
    """How alike two digests are, from 0 to 1.

    Each filter of the shorter chain meets the filter of the other chain that it shares most bits
    with, beyond those that chance gives. Two empty texts are alike, an empty and another are not.
    """
    size = FILTER_BITS // 8
    chains = [[(f := int.from_bytes(d[i : i + size]), f.bit_count()) for i in range(0, len(d), size)] for d in (one, other)]
    short, long = sorted(chains, key=len)
    if not short:
        return float(not long)
    total = 0.0
    for bits, n in short:
        best = 0.0
        for others, m in long:
            chance = n * m / FILTER_BITS
            best = max(best, ((bits & others).bit_count() - chance) / (min(n, m) - chance))
        total += best * n
    return total / sum(n for _, n in short)


def edit(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the beginning of ``following``."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def _texts(texts: list[str]) -> list[bytes]:
    batch = pa.record_batch([pa.array(texts, pa.large_string())], ["text"])
    return [digest for part in slices(batch, "text") for digest in digests(part.column("text"))]


FINGERPRINTS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _fingerprint_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = None
    for batch in batches:
        for first in range(0, len(batch), 256):
            rows = batch.iloc[first : first + 256]
            rows = rows.assign(digest=_texts(rows["text"].tolist()))
            held = rows if held is None else pd.concat([held, rows])
            yield _compared(held)
            held = held.iloc[-1:]  # waits for the row after it


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """Fingerprints of all rows but the last; those kept only as the next of another give none."""
    pairs = [(a, b) for a, b in zip(rows.itertuples(), rows.iloc[1:].itertuples()) if not a.edge]
    edited = [edit(a.text, b.text) for a, b in pairs]
    made = [
        (a.doc_id, len(a.text), hashlib.sha256(text.encode()).hexdigest(), base64.b64encode(a.digest).decode(), base64.b64encode(digest).decode(), likeness(a.digest, digest), likeness(a.digest, b.digest))
        for (a, b), text, digest in zip(pairs, edited, _texts(edited))
    ]
    return pd.DataFrame(made, columns=[field.split()[0] for field in FINGERPRINTS.split(", ")])


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare it with both neighbours.

    The next document is the one with the next lower doc_id (equal ids: by text), after the last
    the first; the edited form takes its last third from there. Null texts count as empty. Equal
    texts have equal fingerprints. Rows with a null doc_id come last.

    Documents are dealt out by ranges of doc_id. The first document of a range is the next of the
    last one in the range above, so it goes to both: no range needs to see another.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = min(MOST_RANGES, rows.count() // RANGE_DOCUMENTS + 1)
    marks = [i / ranges for i in range(1, ranges + 1)]
    found = rows.agg(F.percentile_approx("doc_id", marks, 10 * MOST_RANGES).alias("tops")).first()["tops"]
    tops = np.unique(np.array(found or [0], np.int64))  # ids that exist; the last is the largest

    @F.pandas_udf("array<int>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(tops, ids.to_numpy())
        top = tops[own] == ids.to_numpy()
        return pd.Series([[r, (r + 1) % len(tops)] if t else [r] for r, t in zip(own.tolist(), top.tolist())])

    dealt = rows.select("doc_id", "text", F.posexplode(ranges_of("doc_id")).alias("edge", "range"))
    ordered = dealt.repartition("range").sortWithinPartitions("range", "edge", F.desc("doc_id"), "text")
    made = ordered.select("doc_id", "text", (F.col("edge") == 1).alias("edge")).mapInPandas(_fingerprint_rows, FINGERPRINTS)
    return made.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def fingerprints_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(read_table(spark, folder, "documents"))
