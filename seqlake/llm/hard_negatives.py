"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products. Rows are searched in buckets of similar length, each with one sorted
list per coordinate. From the least score still wanted follows, for each of an anchor's largest
coordinates (its focus), the range in which a row's coordinate must lie to reach that score. Only
rows in all of these ranges are multiplied out.

Least scores come from a first search over a share of the rows. Whatever that share holds, the
second search goes over all rows, so the result is exact and only its cost depends on the share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlake.session import materialize

#: Positives of an anchor, and negatives of a positive.
WANTED = 5
#: Least score of a negative, in hundredths of its positive's score.
PERCENT = 80
#: Steps that a component is rounded down to, for each unit.
STEPS = 256
#: Rows of similar length that share sorted coordinate lists.
BUCKET_ROWS = 2048
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: Numbers in the vectors of the anchors that are searched for at once: 32 MB.
BLOCK_NUMBERS = 1 << 22
#: Rows of the first search.
FIRST_ROWS = 20_000

FOUND = "anchor_id long, slot int, id long, score long"


class Anchors(NamedTuple):
    """What to search for: for each anchor one or more slots, each a range of wanted scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows that can take part, as id, label and vector of whole numbers.

    Rows with a null id, label or vector, or with a null, NaN or infinite component, are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(F.lit(float(STEPS)) * x.cast("double")).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), steps.alias("vector")
    )


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector; missing components are 0 and those beyond ``width`` are left out."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    owner = np.repeat(np.arange(len(vectors)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    out[owner[inside], place[inside]] = vectors.flatten().to_numpy(zero_copy_only=False)[inside]
    return out


def feasible(focus: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest coordinate of a unit vector that reaches ``cosine`` with an anchor.

    ``focus`` holds the same coordinate of the anchor's unit vector. Ranges are a little wide, so
    that rounding excludes nothing.
    """
    own, most = np.arccos(np.clip(focus, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    low = np.where(own + most >= np.pi, -1, np.cos(np.minimum(own + most, np.pi)))
    high = np.where(own <= most, 1, np.cos(np.maximum(own - most, 0)))
    return low - 1e-6, high + 1e-6


def candidates(units: np.ndarray, lengths: np.ndarray, anchors: Anchors, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each anchor the rows of a bucket that may reach its least score, where there are any."""
    least = anchors.low.min(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = least / (sizes * np.where(least > 0, lengths.max(), lengths.min()))
    cosine = np.where(np.isnan(cosine), -1, cosine)
    alive = np.flatnonzero(cosine <= 1 + 1e-9)
    own = anchors.vectors[alive] / np.maximum(sizes[alive], 1)[:, None]
    focus = np.argsort(-np.abs(own), axis=1)[:, :FOCUS]
    low, high = feasible(np.take_along_axis(own, focus, axis=1), cosine[alive][:, None])
    order = np.argsort(units, axis=0)
    first, last = np.zeros(focus.shape, int), np.zeros(focus.shape, int)
    for coordinate in np.unique(focus):
        values, at = units[order[:, coordinate], coordinate], focus == coordinate
        first[at], last[at] = np.searchsorted(values, low[at]), np.searchsorted(values, high[at], "right")
    narrowest = np.argmin(last - first, axis=1)
    everything = np.arange(len(units))
    for i in np.flatnonzero((last > first).all(axis=1)):
        k = narrowest[i]
        if last[i, k] - first[i, k] == len(units):
            yield alive[i], everything
            continue
        rows = order[first[i, k] : last[i, k], focus[i, k]]
        inside = units[rows[:, None], focus[i]]
        yield alive[i], rows[((inside >= low[i]) & (inside <= high[i])).all(axis=1)]


def best(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the highest scores, smaller ids first among equal ones."""
    if len(scores) > 4 * WANTED:
        rows = np.flatnonzero(scores >= np.partition(scores, -WANTED)[-WANTED])
        return rows[np.lexsort((ids[rows], -scores[rows]))[:WANTED]]
    return np.lexsort((ids, -scores))[:WANTED]


def search(rows: DataFrame, anchors: Anchors, same_label: bool) -> DataFrame:
    """The best rows for each slot of each anchor: anchor_id, slot, id, score and rank from 1."""
    width = anchors.vectors.shape[1]
    sizes = np.linalg.norm(anchors.vectors, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = anchors._replace(low=anchors.low.copy())
        kept: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            lengths = np.linalg.norm(vectors, axis=1)
            ids, labels = (batch.column(name).to_numpy() for name in ("id", "label"))
            longest = np.argsort(-lengths)
            for at in range(0, len(longest), BUCKET_ROWS):
                bucket = longest[at : at + BUCKET_ROWS]
                units = vectors[bucket] / np.maximum(lengths[bucket], 1)[:, None]
                for i, found in candidates(units, lengths[bucket], wanted, sizes):
                    found = bucket[found]
                    found = found[((labels[found] == wanted.labels[i]) == same_label) & (ids[found] != wanted.ids[i])]
                    scores = vectors[found] @ wanted.vectors[i]
                    for slot in range(wanted.low.shape[1]):
                        inside = (scores >= wanted.low[i, slot]) & (scores <= wanted.high[i, slot])
                        if inside.any():
                            old_scores, old_ids = kept.get((i, slot), (scores[:0], ids[:0]))
                            both, names = np.append(old_scores, scores[inside]), np.append(old_ids, ids[found][inside])
                            top = best(both, names)
                            kept[i, slot] = both[top], names[top]
                            if len(top) == WANTED:
                                wanted.low[i, slot] = both[top[-1]]
        if kept:
            counts = [len(names) for _, names in kept.values()]
            places = np.repeat(np.array([*kept]), counts, axis=0)
            columns = [wanted.ids[places[:, 0]], places[:, 1].astype(np.int32), np.concatenate([x for _, x in kept.values()])]
            scores = np.clip(np.concatenate([x for x, _ in kept.values()]), -(2.0**63), 2.0**63 - 1024).astype(np.int64)
            yield pa.record_batch([pa.array(x) for x in (*columns, scores)], ["anchor_id", "slot", "id", "score"])

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= WANTED)


def search_twice(rows: DataFrame, count: int, anchors: Anchors, same_label: bool) -> DataFrame:
    """Like :func:`search`, after a share of the rows has told which scores are worth looking for."""
    share = ceil(count / FIRST_ROWS)
    if share > 1:
        some = search(rows.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0), anchors, same_label)
        full = some.where(F.col("rank") == WANTED).select("anchor_id", "slot", "score").toPandas()
        low, place = anchors.low.copy(), np.argsort(anchors.ids)
        at = place[np.searchsorted(anchors.ids, full["anchor_id"], sorter=place)]
        low[at, full["slot"]] = np.maximum(low[at, full["slot"]], full["score"])
        anchors = anchors._replace(low=low)
    return search(rows, anchors, same_label)


def mine(vectors: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives for the anchors: rows whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. A component x counts as
    floor(256 * x), and a score is the inner product of such vectors, the shorter one filled up with
    zeros. Scores are exact up to 2**53 and rounded beyond that. Higher scores come first, then
    smaller ids. An anchor's positives are its first five other rows of the same label. For each
    positive, the first five rows of other labels follow that score at least 80 % of it and not
    more than it. Nothing lies in that range if the positive's score is below 0. Rows that share an id stay
    apart; one of them, the least by label and vector, is the anchor. An empty table gives no rows.

    Anchors are handled in blocks of a fixed size, each searched in all rows.
    """
    rows = materialize(whole_vectors(vectors), "vectors")
    anchors = rows.where(F.col("id") % every == 0)
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = ceil(anchors.count() * max(width or 1, 1) / BLOCK_NUMBERS)
    mined = []
    for block in range(blocks):
        one = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
        table = one.select("id", "row.*").toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels = (table.column(name).to_numpy() for name in ("id", "label"))
        open_ends = np.full((len(ids), 1), np.inf)
        wanted = Anchors(ids, labels, matrix(pa.concat_arrays(table.column("vector").chunks), max(width, 1)), -open_ends, open_ends)
        positives = materialize(search_twice(rows, count, wanted, same_label=True), "positives")
        found = positives.select("anchor_id", "rank", "score").toPandas()
        low, high = np.full((len(ids), WANTED), np.inf), np.full((len(ids), WANTED), -np.inf)
        place = np.argsort(ids)
        at = place[np.searchsorted(ids, found["anchor_id"], sorter=place)], found["rank"] - 1
        high[at], low[at] = found["score"], -(-PERCENT * found["score"] // 100)
        low[low > high] = np.inf
        negatives = search_twice(rows, count, wanted._replace(low=low, high=high), same_label=False)
        named = positives.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        pairs = negatives.join(named, ["anchor_id", "slot"])
        mined.append(materialize(pairs.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    if not mined:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionAll, mined)
