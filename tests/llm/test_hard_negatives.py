"""Hard negatives against a search by force, odd rows included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def mined_by_force(rows, every):
    """All (anchor, positive, rank, negative, positive score, negative score)."""
    whole = [(i, label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, vector, label in rows if vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for i, label, vector in whole:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), j, theirs == label) for j, theirs, other in whole if j != i)
        for score, j, _ in [x for x in scored if x[2]][:5]:
            near = [x for x in scored if not x[2] and 80 * -score <= 100 * -x[0] <= 100 * -score][:5]
            out += [(i, j, rank, k, -score, -other) for rank, (other, k, _) in enumerate(near, 1)]
    return sorted(out)


def clustered(rng, count, spread):
    """Unit vectors around a few centres, each label at several of them."""
    centres = rng.normal(size=(8, 12))
    vectors = centres[rng.integers(0, 8, count)] + spread * rng.normal(size=(count, 12))
    return (vectors / np.linalg.norm(vectors, axis=1)[:, None] * rng.choice([0.5, 1, 3], count)[:, None]).tolist()


@pytest.mark.parametrize("spread", [0.1, 2.0])
def test_equal_to_a_search_by_force(spark, monkeypatch, spread):
    rng = np.random.default_rng(3)
    rows = [(i, vector, int(rng.integers(0, 3))) for i, vector in enumerate(clustered(rng, 600, spread))]
    rows += [(600 + i, rows[7][1], i % 3) for i in range(60)]  # many copies of one vector
    table = spark.createDataFrame(rows, SCHEMA)
    expected = mined_by_force(rows, 20)
    assert expected and sorted(map(tuple, hard_negatives.mine(table, 20).collect())) == expected
    # The same with small buckets, several blocks of anchors and a first search over a share of the rows.
    for name, value in (("BUCKET_ROWS", 16), ("BLOCK_NUMBERS", 150), ("FIRST_ROWS", 150)):
        monkeypatch.setattr(hard_negatives, name, value)
    assert sorted(map(tuple, hard_negatives.mine(table, 20).collect())) == expected


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [0.9, 0.5], 1), (2, [0.9, 0.4], 2), (3, None, 1), (4, [1.0, None], 1), (5, [math.nan, 1.0], 2), (6, [math.inf, 1.0], 2)]
    rows += [(7, [1.0, 0.5], None), (8, [], 1), (9, [0.9], 2), (10, [0.0, 0.0], 2), (20, [], 2), (30, [-1.0, -1.0], 3), (40, [1.0, 0.5, 9.0], 2)]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"id": F.lit("id"), "score": F.lit(None), "rank": F.lit(0)})
    assert sorted(map(tuple, hard_negatives.mine(table, 10).collect())) == mined_by_force(rows, 10)
    assert hard_negatives.mine(table.limit(0)).count() == 0
    assert hard_negatives.mine(table.where("vec_id = 0")).count() == 0


def test_few_rows_are_multiplied_out_when_scores_must_be_high():
    rng = np.random.default_rng(5)
    units = np.array(clustered(rng, 2000, 0.1))
    units /= np.linalg.norm(units, axis=1)[:, None]
    anchors = hard_negatives.Anchors(np.arange(50), np.zeros(50), units[:50], np.full((50, 1), 0.98), np.full((50, 1), np.inf))
    found = dict(hard_negatives.candidates(units, np.ones(2000), anchors, np.ones(50)))
    assert sum(map(len, found.values())) < 0.5 * 50 * 2000
    assert all({*np.flatnonzero(units @ units[i] >= 0.98)} <= {*found[i]} for i in range(50))
