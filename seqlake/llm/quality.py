"""Rate documents with an ordinal regression on hashed text and keep those likely good enough.

One weight for each hashed feature gives a document a single score. Ordered thresholds on that
score give the chance of each grade (a cumulative-link model), so grades are neither numbers nor
separate classes, and every rating teaches the same weights. The chance that a document reaches a
grade decides whether it is kept.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlake.llm.textarrays import range_hashes, slices, words
from seqlake.session import read_table

FEATURES = 1 << 16
#: Rated documents to learn from; more ratings are thinned to about this many by a hash of the id.
RATED_DOCUMENTS = 6_000
STEPS = 150
LEARNING_RATE = 0.2
PENALTY = 1e-5
#: Grade that a document must reach, with at least this probability, to be kept.
LEAST_GRADE = 1
LEAST_PROBABILITY = 0.5


class QualityModel(NamedTuple):
    """Weights of the hashed features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaching(self, scores: np.ndarray) -> np.ndarray:
        """For each score the probability of reaching grade 1, 2 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -60, 60)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hashed feature and its value, one row for each feature that a text has.

    Features are a text's words, the last three bytes of each word, and words seen before in the
    same text; each counts by its share of the words, damped by a square root.
    """
    found = words(texts)
    n = np.diff(found.first)
    owner = np.repeat(np.arange(len(n)), n)
    tails = range_hashes(found.data, np.maximum(found.start, found.end - 3), found.end)
    # The text in the upper bits: sorting brings equal words of one text together.
    own = np.sort((found.hash >> np.uint64(20)) | (owner.astype(np.uint64) << np.uint64(44)))
    repeated = (own[1:][own[1:] == own[:-1]] >> np.uint64(44)).astype(np.int64)
    buckets = np.concatenate([found.hash, tails * np.uint64(3)]) % np.uint64(FEATURES - 1)
    cells = np.concatenate([np.concatenate([owner, owner]) * FEATURES + buckets.astype(np.int64), repeated * FEATURES + FEATURES - 1])
    cells.sort()
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])
    row, counts = cells[first] // FEATURES, np.diff(np.append(first, len(cells)))
    return row, cells[first] % FEATURES, np.sqrt(counts / n[row])


def fit(rows: np.ndarray, features: np.ndarray, values: np.ndarray, grades: np.ndarray) -> QualityModel:
    """Fit the cumulative-link model by gradient steps of adaptive size (Adam).

    If all grades are 0, one threshold remains that hardly any text reaches.
    """
    top = max(int(grades.max()), 1)
    share = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    start = np.log((1 - share) / share)
    state = np.concatenate([np.zeros(FEATURES), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    first, second = np.zeros_like(state), np.zeros_like(state)
    above = (grades[:, None] > np.arange(top)).astype(float)
    for step in range(1, STEPS + 1):
        gaps = np.exp(state[FEATURES + 1 :])
        model = QualityModel(state[:FEATURES], state[FEATURES] + np.concatenate([[0.0], np.cumsum(gaps)]))
        error = model.reaching(np.bincount(rows, values * model.weights[features], len(grades))) - above
        by_threshold = -error.mean(axis=0)
        slope = np.concatenate([
            np.bincount(features, values * error.sum(axis=1)[rows], FEATURES) / len(grades) + PENALTY * model.weights,
            by_threshold.sum(keepdims=True),
            gaps * np.cumsum(by_threshold[::-1])[::-1][1:],
        ])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        state = state - LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(state[FEATURES + 1 :])
    return QualityModel(state[:FEATURES].astype(np.float32), state[FEATURES] + np.concatenate([[0.0], np.cumsum(gaps)]))


_FEATURE_ROWS = T.StructType([T.StructField("features", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.FloatType()))])


@F.arrow_udf(_FEATURE_ROWS)
def _hashed(texts: pa.Array) -> pa.Array:
    parts = []
    for part in slices(pa.record_batch([texts], ["text"]), "text"):
        row, feature, value = text_features(part.column("text"))
        edges = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(edges, pa.array(x)) for x in (feature.astype(np.int32), value.astype(np.float32))]
        parts.append(pa.StructArray.from_arrays(lists, _FEATURE_ROWS.names))
    return pa.concat_arrays(parts)


def train(documents: DataFrame, ratings: DataFrame, most: int = RATED_DOCUMENTS) -> QualityModel:
    """Learn from ``ratings`` (doc_id, grade from 0 up) of ``documents``.

    Only ratings with an id and a grade count. The features of about ``most`` of them, chosen by a
    hash of the id, go to the driver; that sample is all the training ever sees.
    """
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", "grade")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int((1 << 20) * min(1.0, most / max(1, rated.count()))))
    sample = documents.select("doc_id", "text").where(part).join(rated.where(part), "doc_id")
    rows = sample.select("grade", _hashed("text").alias("found")).select("grade", "found.*").toPandas()
    if rows.empty:
        return QualityModel(np.zeros(FEATURES, np.float32), np.array([-1.0]))
    sizes = rows["features"].map(len).to_numpy()
    joined = [np.concatenate(rows[c].tolist()) for c in ("features", "values")]
    return fit(np.repeat(np.arange(len(rows)), sizes), *joined, rows["grade"].to_numpy())


_GRADED = T.StructType([T.StructField("expected_grade", T.DoubleType()), T.StructField("reaching", T.ArrayType(T.DoubleType()))])


def grade(text, model: QualityModel):
    """Column with the expected grade of a text and the probability of reaching each grade.

    A text without words, null included, has the score 0 and so the grade of an average text.
    """

    @F.pandas_udf(_GRADED)
    def graded(texts: pd.Series) -> pd.DataFrame:
        scores = []
        for part in slices(pa.record_batch([pa.array(texts, pa.large_string())], ["text"]), "text"):
            row, feature, value = text_features(part.column("text"))
            scores.append(np.bincount(row, value * model.weights[feature], part.num_rows))
        reaching = model.reaching(np.concatenate(scores))
        return pd.DataFrame({"expected_grade": reaching.sum(axis=1), "reaching": list(reaching)})

    return graded(text)


def rate_documents(documents: DataFrame, model: QualityModel, least_grade: int = LEAST_GRADE, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """One row for each document: doc_id, expected_grade, probability of ``least_grade``, kept."""
    graded = documents.select("doc_id", grade(F.col("text"), model).alias("found"))
    probability = F.element_at("found.reaching", least_grade)
    return graded.select("doc_id", "found.expected_grade", probability.alias("probability"), (probability >= least_probability).alias("kept"))


def keep_good(documents: DataFrame, model: QualityModel, least_grade: int = LEAST_GRADE, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """The documents likely to reach ``least_grade``, with all their columns."""
    return documents.where(F.element_at(grade(F.col("text"), model)["reaching"], least_grade) >= least_probability)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings from yes-or-no labels: 0 is junk, 1 well formed but toxic, 2 good."""
    good = F.col("quality") == 1
    return labels.select("doc_id", F.when(good, F.when(F.col("toxic") == 1, 1).otherwise(2)).when(~good, 0).alias("grade"))


def rated_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, rated by a model of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    return rate_documents(documents, train(documents, graded_labels(read_table(spark, folder, "labels"))))
