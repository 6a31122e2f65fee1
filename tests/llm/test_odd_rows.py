"""Operators over odd rows, and against plain Python on small random ones."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqlake.llm import decontamination, fingerprints, line_dedup, packing, sharding, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, white space, a very long text, rows given twice, and columns named like results."""
    rows = [(1, None, None), (2, "", "x"), (3, " \n ", "x"), (4, "zog zog", "x"), (4, "zog zog", "x"), (None, "zog zog", "y"), (5, "é1 zog\n" * 40_000, "y")]
    clashing = {name: F.lit(7) for name in ("score", "item_id", "length", "sequence_id", "shard", "site", "lines")}
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(clashing)


def test_toxicity_of_odd_rows(spark, odd):
    # "zog" stands for an insult here.
    table = spark.createDataFrame([(i, "a zog here" if i % 2 else "a page here", i % 2) for i in range(200)], "doc_id long, text string, label int")
    model = toxicity.train(table, table.select("doc_id", "label"))
    rows = toxicity.score_documents(odd, model).collect()
    assert len(rows) == 7 and all(0 <= row.score <= 1 for row in rows)
    insults, plain = ({row.score for row in rows if row.doc_id in ids} for ids in ((4, None), (1, 2, 3)))
    assert len(insults) == len(plain) == 1 and max(plain) < min(insults)
    assert toxicity.score_documents(odd.limit(0), model).count() == 0


def test_packing_of_odd_rows(odd):
    placed = packing.pack_documents(odd, VOCABULARY).toPandas().sort_values(["sequence_id", "offset"])
    vocabulary = packing.load_vocabulary(VOCABULARY)
    assert placed.length.sum() == sum(len(packing.token_ids(row.text, vocabulary)) for row in odd.select("text").collect())
    for _, pieces in placed.groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 1024
    assert packing.pack_documents(odd.limit(0), VOCABULARY).count() == 0


def test_leaks_in_odd_rows(spark, odd):
    rng = random.Random(31)
    item = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))
    leaky = odd.withColumn("text", F.when(F.col("doc_id") == 4, F.lit(f"zog {item} zog")).otherwise(F.col("text")))
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, " "), (3, None)], "item_id long, text string").withColumn("doc_id", F.lit(9))
    assert {(row.doc_id, row.item_id) for row in decontamination.find_leaks(leaky, benchmark).collect()} == {(4, 1)}
    kept = decontamination.without_leaks(leaky, benchmark)
    assert kept.columns == odd.columns and kept.count() == 5
    assert decontamination.find_leaks(leaky.limit(0), benchmark).count() == 0


def test_line_dedup_equals_counting_by_hand(spark, odd):
    rng = random.Random(37)
    shared = [f"line {i}" for i in range(12)]
    pages = []
    for i in range(600):
        site = rng.choice(["a", "a", "a", "b", None])
        lines = [f"own {rng.randint(0, 250)}", *(line for at, line in enumerate(shared) if rng.random() < 0.3 / (at + 1) ** 2)]
        pages.append((i, site, "\n".join(rng.sample(lines, len(lines)))))
    expected = {}
    for site in ("a", "b", None):
        contents = {frozenset(text.split("\n")) for _, of, text in pages if of == site}
        holders = {line: sum(line in content for content in contents) for content in contents for line in content}
        least = max(0.01 * len(contents), min(3, 0.05 * len(contents)))
        common = {line for line, n in holders.items() if n >= 3 and n > least}
        expected |= {i: "\n".join(line for line in text.split("\n") if line not in common) for i, of, text in pages if of == site}
    table = spark.createDataFrame(pages, "doc_id long, source string, text string")
    got = {row.doc_id: row.text for row in line_dedup.drop_boilerplate(table, ratio=0.01).collect()}
    assert got == expected and any(got[i] != text for i, _, text in pages)
    rows = line_dedup.drop_boilerplate(odd)
    assert rows.columns == odd.columns and rows.count() == 7 and line_dedup.drop_boilerplate(odd.limit(0)).count() == 0


def test_shards_equal_those_of_one_key_at_a_time():
    def shard_of(key, shards):
        at, following = -1, 0
        while following < shards:
            at = following
            key = (key * 2862933555777941757 + 1) % 2**64
            following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
        return at

    keys = [0, 1, 2**63, 2**64 - 1, *(random.Random(41).getrandbits(64) >> i % 40 for i in range(500))]
    for shards in (1, 2, 24, 1000):
        assert sharding.jump_hash(np.array(keys, np.uint64), shards).tolist() == [shard_of(key, shards) for key in keys]


def test_fingerprints_of_odd_rows(odd):
    rows = fingerprints.fingerprint_documents(odd).collect()
    assert len(rows) == 7 and all(0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1 for row in rows)
    alike = {row.fingerprint for row in rows if row.n_chars == len("zog zog")}
    assert len(alike) == 1 and {row.fingerprint for row in rows if row.n_chars == 0} != alike
