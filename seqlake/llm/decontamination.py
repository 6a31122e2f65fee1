"""Find benchmark items that have leaked into documents, reworded ones included.

Items and documents are cut into overlapping passages, weighted by how rare their words are in the
documents (TF-IDF). A randomised singular value decomposition of all benchmark passages, worked out
by the tasks that read them, gives the directions of a latent space. Document passages whose cosine
with an item is high there are candidates. Both lengths are taken in the latent space, so a copy of
an item stays near it however many items share the directions. A candidate is a leak if most of the
item's words, and most of those of its answer, follow each other in the document (longest common
subsequence).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.llm.textarrays import Words, slices, words
from seqlake.llm.totals import COUNTERS, totals, word_buckets, word_counts
from seqlake.session import read_table

#: Words in a passage, and words from one passage of a document to the next.
PASSAGE, STEP = 24, 8
#: Columns of the passage matrix, which words are hashed to; latent directions, and rounds to find them.
COLUMNS, DIRECTIONS, ROUNDS = 1 << 15, 128, 2
LEAST_COSINE = 0.5
#: Share of a document passage's squared length in words that the benchmark has, at least.
LEAST_KNOWN = 0.25
#: Passages whose words are looked up at once.
TOGETHER = 2048
#: Shares of an item's words, and of its answer's, that a leak has in order.
LEAST_SHARE, LEAST_ANSWER_SHARE = 0.7, 0.5
#: The end of an item that stands for its answer.
ANSWER = 0.25
#: Items that all documents are searched for at once; a larger benchmark takes several passes.
ITEMS = 4_000

LEAKS = "doc_id long, item_id long, cosine double, share double, answer_share double, first_word long, last_word long"


def weights(counts: np.ndarray, documents: int) -> np.ndarray:
    """Inverse document frequency of each counter of words."""
    return np.log((documents + 1) / (counts + 0.5)).clip(0.05).astype(np.float32)


def passages(n: int, step: int) -> np.ndarray:
    """First words of the passages of a text of ``n`` words; the last one ends with the text."""
    return np.append(np.arange(0, max(0, n - PASSAGE), step), max(0, n - PASSAGE))


def cut(first: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of all passages of several texts, which begin at ``first``."""
    begins = [passages(b - a, step) + a if b > a else np.empty(0, np.int64) for a, b in zip(first.tolist(), first[1:].tolist())]
    owner = np.repeat(np.arange(len(begins)), [len(begin) for begin in begins])
    begin = np.concatenate([np.empty(0, np.int64), *begins])
    return owner, begin, np.minimum(begin + PASSAGE, first[owner + 1])


def weighted(buckets: np.ndarray, begin: np.ndarray, end: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns and weights of the words of each passage; weights past its end are 0."""
    place = begin[:, None] + np.arange(PASSAGE)
    own = buckets[np.minimum(place, len(buckets) - 1)]
    return own % COLUMNS, idf[own] * (place < end[:, None])


def project(columns: np.ndarray, weight: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The passages' latent vectors."""
    return np.matmul(weight[:, None, :], directions[columns])[:, 0]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; those without length stay as they are."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def latent_directions(benchmark: DataFrame, idf: np.ndarray) -> np.ndarray:
    """Directions in which the benchmark's passages vary most, one row for each column of words.

    Random directions are multiplied by the passage matrix and its transpose, summed up over all
    tasks, and made orthogonal again. What travels has a fixed size, whatever the benchmark's.
    """
    directions = np.random.default_rng(1).standard_normal((COLUMNS, DIRECTIONS)).astype(np.float32)
    for _ in range(ROUNDS):

        def multiplied(texts: pa.Array, by: np.ndarray = directions) -> np.ndarray:
            found, out = words(texts), np.zeros(by.shape, np.float32)
            _, begin, end = cut(found.first, PASSAGE // 2)
            for at in range(0, len(begin), TOGETHER):
                columns, weight = weighted(word_buckets(found.hash), begin[at : at + TOGETHER], end[at : at + TOGETHER], idf)
                weight = unit(weight)
                shares = (weight[:, :, None] * project(columns, weight, by)[:, None, :]).reshape(-1, DIRECTIONS)
                order = np.argsort(columns, axis=None)
                column, first = np.unique(columns.ravel()[order], return_index=True)
                out[column] += np.add.reduceat(shares[order], first)
            return out.ravel()

        product = totals(benchmark, "text", directions.size, np.float32, multiplied).reshape(directions.shape)
        squares, turned = np.linalg.eigh(product.T.astype(np.float64) @ product)
        real = squares > 1e-9 * squares[-1]
        directions = np.zeros_like(directions)
        directions[:, : real.sum()] = product @ (turned[:, real] / np.sqrt(squares[real]))
    return directions


def common_subsequence(words_of: dict[int, int], text: list[int]) -> int:
    """Length of the longest common subsequence; ``words_of`` has a bit for each place of a word."""
    row = 0
    for word in text:
        joined = row | words_of.get(word, 0)
        row = joined & ~(joined - (row << 1 | 1))
    return row.bit_count()


def _places(item: np.ndarray) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        out[word] = out.get(word, 0) | 1 << i
    return out


class Target(NamedTuple):
    """Items to search for: their hashed words, and the latent vectors and owners of their passages."""

    items: list[np.ndarray]
    known: np.ndarray
    vectors: np.ndarray
    owners: np.ndarray


def target(text: Words, idf: np.ndarray, directions: np.ndarray) -> Target:
    """What to search for, from the words of the items."""
    buckets, known = word_buckets(text.hash), np.zeros(COUNTERS, bool)
    known[buckets] = True
    owners, begin, end = cut(text.first, PASSAGE // 2)
    parts = [np.empty((0, DIRECTIONS), np.float32)]
    for at in range(0, len(begin), TOGETHER):
        parts.append(project(*weighted(buckets, begin[at : at + TOGETHER], end[at : at + TOGETHER], idf), directions))
    return Target([text.hash[a:b] for a, b in zip(text.first, text.first[1:])], known, unit(np.concatenate(parts)), owners)


def _candidates(text: Words, wanted: Target, idf: np.ndarray, directions: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """Text, first word, item and cosine of document passages near a benchmark passage."""
    owner, begin, end = cut(text.first, STEP)
    buckets = word_buckets(text.hash)
    squares = idf[buckets].astype(np.float64) ** 2
    whole, shared = (np.concatenate([[0.0], np.cumsum(x)]) for x in (squares, squares * wanted.known[buckets]))
    near = np.flatnonzero(shared[end] - shared[begin] >= LEAST_KNOWN * (whole[end] - whole[begin]))
    for at in range(0, len(near), TOGETHER):
        own = near[at : at + TOGETHER]
        cosines = unit(project(*weighted(buckets, begin[own], end[own], idf), directions)) @ wanted.vectors.T
        for p, v in zip(*np.nonzero(cosines >= LEAST_COSINE)):
            yield int(owner[own[p]]), int(begin[own[p]]), int(wanted.owners[v]), float(cosines[p, v])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item.

    Returns doc_id, item_id, the best cosine, the shares of the item's and its answer's words found
    in order, and the words of the document between which they were looked for. Items and
    documents without words, null included, match nothing; repeated rows give repeated results.
    """
    idf = weights(word_counts(documents), documents.count())
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL AND item_id IS NOT NULL")
    directions = latent_directions(benchmark, idf)
    blocks = max(1, ceil(benchmark.count() / ITEMS))
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        text = words(pa.array(rows["text"], pa.large_string()))
        part = _search(documents, rows["item_id"].tolist(), target(text, idf, directions), idf, directions)
        found = part if found is None else found.union(part)
    return found


def _search(documents: DataFrame, item_ids: list[int], wanted: Target, idf: np.ndarray, directions: np.ndarray) -> DataFrame:
    """Leaks of items in all documents."""
    items = wanted.items

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = [_places(item) for item in items]
        answers = [_places(item[-ceil(len(item) * ANSWER) :]) for item in items]
        for batch in batches:
            for part in slices(batch, "text"):
                text = words(part.column("text"))
                ids = part.column("doc_id").to_pylist()
                best: dict[tuple[int, int], tuple] = {}
                for owner, begin, item, cosine in _candidates(text, wanted, idf, directions):
                    size = len(items[item])
                    a, b = max(text.first[owner], begin - size), min(text.first[owner + 1], begin + PASSAGE + size)
                    near = text.hash[a:b].tolist()
                    share = common_subsequence(places[item], near) / size
                    if share < LEAST_SHARE:
                        continue
                    answer = common_subsequence(answers[item], near) / ceil(size * ANSWER)
                    if answer >= LEAST_ANSWER_SHARE:
                        row = (share, answer, cosine, int(a - text.first[owner]), int(b - text.first[owner]))
                        best[owner, item] = max(best.get((owner, item), row), row)
                rows = [(ids[owner], item_ids[item], cosine, share, answer, a, b) for (owner, item), (share, answer, cosine, a, b) in best.items()]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64(), pa.int64())
                columns = zip(*rows) if rows else ([] for _ in kinds)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [field.split()[0] for field in LEAKS.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, LEAKS)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    leaked = find_leaks(documents, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return documents.join(leaked, documents["doc_id"] == leaked["_leaked"], "left_anti")


def leaks_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
