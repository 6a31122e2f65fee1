"""All stages of the corpus pipeline in a row, over made-up documents with odd ones among them."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"


def sentences(rng, n):
    words = ["river", "stone", "garden", "winter", "letter", "market", "silver", "window", "forest", "bridge", "candle", "harbour"]
    return " ".join(" ".join(f"{rng.choice(words)}{rng.randint(1, 60)}" for _ in range(8)).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good pages, junk, near copies, a leaked item, a shared notice, and odd rows."""
    rng = random.Random(23)
    good = [sentences(rng, 12) for _ in range(120)]
    junk = [" ".join(rng.choices(["$$$", "###", "click", "!!!", "http", "0101"], k=80)) for _ in range(60)]
    item = sentences(random.Random(29), 5)
    texts = dict(enumerate(good + junk))
    texts |= {200: good[0], 201: good[1] + " One more.", 202: f"{sentences(rng, 10)} {item} {sentences(rng, 10)}"}
    notice = "All rights reserved by the people who keep this site."
    texts = {i: f"{text}\n{notice}" if i < 120 else text for i, text in texts.items()}
    texts |= {300: None, 301: "", 302: " \n\t ", 303: sentences(rng, 9000)}
    rows = [(i, text, "en", "site", len(text or ""), 1) for i, text in texts.items()]
    rows += [(2, texts[2], None, None, None, None), (None, texts[3], "en", "site", 1, 1)]  # a repeated id and no id
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(180) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
        kept.append({row.doc_id: row.text for row in docs.collect()})
    rated, deduped, single, clean = kept
    good = set(range(120))
    assert good <= set(rated) and not set(range(120, 180)) & set(rated)
    assert set(deduped) == set(rated) and not any("All rights reserved" in (deduped[i] or "") for i in good)
    assert good <= set(single) and None in single and not {200, 201} & set(single)
    assert set(single) - set(clean) == {202}

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    placed = pieces.groupBy("sequence_id").agg(F.sum("length").alias("ids")).agg(F.max("ids")).first()[0]
    assert placed <= 1024 and {row.doc_id for row in pieces.select("doc_id").distinct().collect()} == set(clean)


def test_no_documents_give_no_pieces(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        (rows.limit(0) if name == "documents" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
