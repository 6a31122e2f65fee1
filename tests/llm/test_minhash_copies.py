"""Near copies against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqlake.llm import minhash_copies


def made_up(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def linked_by_force(texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    label = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i], label[i] == i) for i in texts}


@pytest.mark.parametrize("long_list", [minhash_copies.LONG_LIST, 2])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(minhash_copies, "LONG_LIST", long_list)
    rng = random.Random(7)
    texts = {0: None, 1: "", 2: "A b", 3: "a\tB", 4: "b a", 5: "One", 6: "one", 7: " \n", 8: "é " * 50_000, 9: "a b c d e", 10: "a b c d e f"}
    for size in (5, 12, 60, 60, 200):
        base = made_up(rng, size)
        for _ in range(40):  # copies of copies, so that families are chains
            base = list(base)
            for _ in range(rng.randint(0, 1 + size // 12)):
                base[rng.randrange(size)] = made_up(rng, 1)[0]
            texts[len(texts)] = " ".join(base)
    passage = made_up(rng, 80)
    for own in range(60):  # no copies, though they share most words; every fifth has a copy
        words = passage + made_up(rng, 20)
        for copy in range(1 + (own % 5 == 0)):
            texts[len(texts)] = " ".join(words[copy * 3 :])
    table = spark.createDataFrame([(i, text, 1) for i, text in texts.items()], "doc_id long, text string, id long").withColumns({"key": F.lit(1), "signature": F.lit("s")})
    found = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in minhash_copies.link_copies(table).collect()}
    assert found == linked_by_force(texts)
    kept = minhash_copies.keep_first(table)
    assert kept.columns == table.columns and kept.count() == sum(keep for _, _, keep in found.values())


def test_odd_tables(spark):
    rows = [(1, "x y z"), (1, "x y z"), (None, "x y z"), (2, "X Y Z"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((row.doc_id or 0, row.component_id, row.kept) for row in minhash_copies.link_copies(table).where("doc_id IS NOT NULL").collect())
    assert found == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert minhash_copies.link_copies(table).count() == 5
    assert minhash_copies.link_copies(table.limit(0)).count() == 0


def test_all_signatures_in_range_share_a_key():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 1 << 16, (3000, minhash_copies.PLACES))
    other = one.copy()
    for row in other:
        row[rng.choice(minhash_copies.PLACES, minhash_copies.MOST_APART, replace=False)] ^= 1
    assert (minhash_copies.chunk_keys(one) == minhash_copies.chunk_keys(other)).any(axis=1).all()


def test_signatures_agree_as_often_as_sets_do():
    rng = np.random.default_rng(5)
    agree = []
    for _ in range(300):
        values = rng.integers(0, 1 << 63, 240).astype(np.uint64)
        one, other = minhash_copies.signatures([values[:216], values[24:]])
        agree.append((one == other).sum())
    assert abs(np.mean(agree) / minhash_copies.PLACES - 0.8) < 0.01
    assert abs(np.std(agree) - 2.77) < 0.4  # as of independent hash functions


def test_signatures_are_not_sent_whole_to_every_task(spark, tmp_path):
    signature = F.sequence(F.lit(1), F.lit(minhash_copies.PLACES)).alias("signature")
    parity = F.array_repeat(F.lit(0).cast("long"), minhash_copies.PARITY // 64).alias("parity")
    spark.range(100).select("id", signature, F.lit(9).alias("n"), parity).write.parquet(f"{tmp_path}/classes")
    pairs = spark.range(99).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    close = minhash_copies.near(pairs, spark.read.parquet(f"{tmp_path}/classes"))
    assert close.count() == 99
    assert "Broadcast" not in close._jdf.queryExecution().executedPlan().toString()


def test_texts_just_below_the_least_similarity_are_not_compared(spark):
    rng = random.Random(11)
    base = made_up(rng, 150)
    family = []
    for _ in range(60):  # made-up texts that share about 70 % of their word pairs with each other
        copy = list(base)
        for place in rng.sample(range(0, 150, 2), 7):
            copy[place] = made_up(rng, 1)[0] + "x"
        family.append(" ".join(copy))
    table = spark.createDataFrame(list(enumerate(family)), "doc_id long, text string")
    classes = minhash_copies.signed(table).select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "signature", "parity").localCheckpoint()
    pairs = classes.select(F.col("id").alias("a")).join(classes.select(F.col("id").alias("b"))).where("a < b")
    assert minhash_copies.near(pairs, classes).count() < pairs.count() / 10


def test_a_parity_sketch_never_rules_out_similar_sets():
    rng = np.random.default_rng(9)
    for size in (9, 90, 900, 9000):  # 8 of 10 word pairs are in both sets
        values = rng.integers(0, 1 << 63, size // 9 * 10).astype(np.uint64)
        one, other = values[: size // 9 * 9], values[size // 9 :]
        odd = np.bitwise_count((minhash_copies.parity(one) ^ minhash_copies.parity(other)).view(np.uint64)).sum()
        assert minhash_copies.may_be_similar(int(odd), len(one) + len(other))
