"""Corpus operators against brute force on small made-up rows, odd ones included."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqlake.llm import decontamination, fingerprints, line_dedup, ngram_join, packing, quality, sharding, toxicity, url_filter

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def made_up(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, an empty and a brief text, repeated rows, and columns named like results."""
    rows = [(1, None, "x"), (2, "", None), (3, "a b", "x"), (4, "a b", "x"), (4, "a b", "x"), (5, "é " * 3000, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"score": F.lit(1), "n": F.lit("n"), "row": F.lit(2)})


def test_jump_hash_moves_keys_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    for shards in (1, 7, 24):
        before, after = sharding.jump_hash(keys, shards), sharding.jump_hash(keys, shards + 1)
        assert set(after[before != after]) == {shards}
        assert abs((before != after).mean() - 1 / (shards + 1)) < 0.02


def test_slots_have_no_gaps(spark, odd):
    rows = sharding.shard_documents(odd, 2).toPandas()
    assert len(rows) == 6 and rows["size"].min() == 8
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])
    assert sharding.shard_documents(odd.limit(0)).count() == 0


def best_fit(counts, capacity):
    rooms = []
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        room = min((room for room in rooms if room >= length), default=None)
        if room is None:
            room = capacity
        else:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def test_plans_hold_every_piece_and_are_near_the_bound():
    rng = random.Random(3)
    for capacity in (10, 64, 1024):
        for _ in range(15):
            counts = {rng.randint(1, capacity): rng.randint(1, 50) for _ in range(rng.randint(1, 40))}
            groups = packing.plan_sequences(counts, capacity)
            held = dict.fromkeys(counts, 0)
            for bins, group in groups:
                assert sum(length * times for length, times in group) <= capacity
                for length, times in group:
                    held[length] += bins * times
            assert held == counts
            # Fixed sets cost nothing, and best fit needs at most 11/9 of the fewest for the rest.
            assert sum(bins for bins, _ in groups) <= 11 / 9 * best_fit(counts, capacity) + 1


def test_ids_equal_those_of_the_tokenizer_library():
    from tokenizers import Tokenizer

    tokenizer, vocabulary = Tokenizer.from_file(VOCABULARY), packing.load_vocabulary(VOCABULARY)
    for text in ("", "It's  5 o'clock\n\n été 東京 🙂", "a<|endoftext|>b", " \t x", "x" * 3000, "a" + " " * 1_000_000 + "b", "\n" * 1_000_000):
        assert packing.token_ids(text, vocabulary).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_packed_sequences_give_back_the_ids(spark, odd):
    unique = odd.dropDuplicates(["doc_id"])
    placed = packing.pack_documents(unique, VOCABULARY, 64)
    sequences = {row.sequence_id: row.ids for row in packing.training_sequences(unique, placed, VOCABULARY).collect()}
    vocabulary = packing.load_vocabulary(VOCABULARY)
    texts = {row.doc_id: row.text for row in unique.collect()}
    for row in placed.collect():
        want = packing.token_ids(texts[row.doc_id], vocabulary)[row.start : row.start + row.length].tolist()
        assert sequences[row.sequence_id][row.offset : row.offset + row.length] == want


def linked_by_force(texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = {0: None, 1: "", 2: "A b", 3: "a\tB", 4: "b a"}
    for _ in range(8):
        base = made_up(rng, 60).split()
        for _ in range(6):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(60)] = made_up(rng, 1)
            texts[len(texts)] = " ".join(words)
    table = spark.createDataFrame([(i, text, 1) for i, text in texts.items()], "doc_id long, text string, n long")
    assert {row.doc_id: row.component_id for row in ngram_join.link_documents(table).collect()} == linked_by_force(texts)
    assert ngram_join.link_documents(table.limit(0)).count() == 0


def test_lines_on_many_pages_of_a_site_go(spark):
    pages = [(i, f"menu\nown {i}\n\nrare" if i < 3 else f" menu \nown {i}", "big") for i in range(100)] + [(100, "menu", None), (101, None, "big")]
    table = spark.createDataFrame(pages, "doc_id long, text string, source string").withColumn("site", F.lit("other"))
    got = {row.doc_id: row.text for row in line_dedup.drop_boilerplate(table).collect()}
    assert got[0] == "own 0\n\nrare" and got[50] == "own 50" and got[100] == "menu" and got[101] is None


def test_a_notice_on_few_pages_of_a_large_site_goes_and_copied_pages_stay(spark):
    notice = made_up(random.Random(17), 60)
    pages = [(i, f"own {i}\n{notice}" if i % 100 == 0 else f"own {i}", "big") for i in range(2000)]
    pages += [(i, "copied\npage", "big") for i in range(2000, 2020)]
    got = {row.doc_id: row.text for row in line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert got == {i: f"own {i}" if i < 2000 else "copied\npage" for i in range(2020)}


def test_equal_texts_have_equal_fingerprints_and_edits_stay_near(spark, odd):
    rng = random.Random(7)
    texts = [made_up(rng, 200) for _ in range(40)]
    rows = [(i, text) for i, text in enumerate(texts + texts[:5])]
    got = fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas().set_index("doc_id")
    assert (got.fingerprint[:5].to_numpy() == got.fingerprint[40:].to_numpy()).all()
    assert got.near_edited.min() > 0.5 > got.near_next.max()
    assert fingerprints.fingerprint_documents(odd).count() == 6
    assert fingerprints.fingerprint_documents(odd.limit(0)).count() == 0


def test_longest_rule_wins_and_odd_addresses_are_judged(spark):
    urls = ["http://WWW.Example.com/en/x?q#f", "http://a.example.com/en/", "http://b.com", "ftp://x.net/es/1", "http://royal-casino.example.org/slots", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("h"))
    rows = url_filter.judge_pages(pages, url_filter.train(url_filter.labelled_urls(spark))).orderBy("page_id").collect()
    assert [row.rule for row in rows] == ["www.example.com/en/", "example.com/en/", None, "net/es/", None, None, None]
    assert [row.verdict for row in rows][:5] == ["allow", "block", "allow", "block", "block"]
    assert (rows[0].host, rows[0].path, rows[2].path, rows[5].host, rows[6].path) == ("www.example.com", "/en/x", "", "", "")


def test_unseen_addresses_long_ones_included(spark):
    # Addresses made up for the test; none is among those that the model learns from.
    wanted = ["https://www.city-museum.example.org/en/history", "http://school-library.example.net/de/books", "https://bird-news.example.info/en/7"]
    unwanted = ["https://mega-casino.example.com/en/bonus-slots", "http://viagra-pills.example.info/de/order", "https://xxx-adult-cams.example.org/fr/2"]
    long = "https://example.org/é" + "ab/" * 100_000
    pages = spark.createDataFrame(list(enumerate([*wanted, *unwanted, long])), "page_id long, url string")
    model = url_filter.train(url_filter.labelled_urls(spark))
    rows = url_filter.judge_pages(pages, model).orderBy("page_id").collect()
    assert [row.unwanted >= 0.5 for row in rows[:6]] == [False] * 3 + [True] * 3 and len(rows[6].path) == 300_002
    assert url_filter.judge_pages(pages.limit(0), model).count() == 0
    text = spark.range(1).select(url_filter.grams(F.lit("aé🙂")).alias("all")).first()["all"]
    assert text == ["^aé", "aé🙂", "é🙂$", "^aé🙂", "aé🙂$", "^aé🙂$"]


def test_a_very_long_disguised_word_is_restored():
    letters = np.log(np.full((toxicity.SYMBOLS**3, toxicity.SYMBOLS), 1 / toxicity.SYMBOLS))
    restored = toxicity.restore("z4" * 100_000, letters)
    assert len(restored) == 200_000 and restored == "za" * 100_000


def test_leaks_are_found_when_reworded(spark):
    rng = random.Random(11)
    items = [made_up(rng, 30) for _ in range(12)]
    texts = [made_up(rng, 300) for _ in range(60)]
    texts[3] += " " + items[2].upper() + " " + made_up(rng, 50)
    texts[9] = made_up(rng, 70) + " " + " ".join(w for i, w in enumerate(items[5].split()) if i % 9) + " " + made_up(rng, 90)
    documents = spark.createDataFrame([*enumerate(texts), (60, None), (61, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (12, None), (13, "")], "item_id long, text string")
    assert {(row.doc_id, row.item_id) for row in decontamination.find_leaks(documents, benchmark).collect()} == {(3, 2), (9, 5)}
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_copies_and_reworded_items_are_found_in_a_large_benchmark(spark):
    rng = random.Random(13)
    items = [made_up(rng, 30) for _ in range(4000)]
    leaked = [" ".join(word for at, word in enumerate(items[100 * i].split()) if i % 2 or at % 7) for i in range(40)]
    texts = [" ".join([made_up(rng, 50), item, made_up(rng, 50)]) for item in leaked]
    documents, benchmark = (spark.createDataFrame([*enumerate(rows)], f"{key} long, text string") for key, rows in (("doc_id", texts), ("item_id", items)))
    assert {(row.doc_id, row.item_id) for row in decontamination.find_leaks(documents, benchmark).collect()} == {(i, 100 * i) for i in range(40)}


def test_disguised_words_are_restored_and_held_out_scores_are_right(spark, medium):
    documents, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    letters = toxicity.letter_model(documents)
    assert [toxicity.restore(word, letters) for word in ("1d1ot", "stuuupid", "s.t.u.p.i.d")] == ["idiot", "stupid", "stupid"]
    got = toxicity.scored_from_tables(spark, medium).join(labels, "doc_id").where("held_out").toPandas()
    assert got[got.toxic == 0].predicted.mean() < 0.03 and got[got.toxic == 1].predicted.mean() > 0.6


def test_disguised_insults_score_like_plain_ones(spark, medium):
    documents, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train(documents, labels.select("doc_id", F.col("toxic").alias("label")))
    # Insults made up for the test, the plain spelling of each first.
    spelled = [("idiot", "i d 1 o t", "iddiot", "!diot", "|diot", "id!o+"), ("trash", "t r @ s h", "trrash", "+rash"), ("loser", "l 0 s e r", "losser", "|oser")]
    rows = [(i, k, " ".join([word] * 3)) for i, words in enumerate(spelled) for k, word in enumerate(words)]
    table = spark.createDataFrame(rows, "insult int, way int, text string")
    scores = {(row.insult, row.way): row.score for row in table.select("insult", "way", toxicity.toxicity(F.col("text"), model).alias("score")).collect()}
    clean = spark.createDataFrame([("",)], "text string").select(toxicity.toxicity(F.col("text"), model)).first()[0]
    assert all(scores[i, 0] > 2 * clean for i in range(len(spelled)))
    assert {key: score for key, score in scores.items() if score < 0.99 * scores[key[0], 0]} == {}


def test_scores_do_not_depend_on_how_far_labels_are_thinned(spark):
    rng = random.Random(19)
    # "zog" stands for an insult here: in 60 % of toxic and 5 % of other documents.
    toxic = [i % 10 == 0 for i in range(6000)]
    rows = [(i, made_up(rng, 5) + " zog" * (rng.random() < (0.6 if bad else 0.05)), int(bad)) for i, bad in enumerate(toxic)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    seen = spark.createDataFrame([("zog",)], "text string")
    whole, thinned = (seen.select(toxicity.toxicity(F.col("text"), toxicity.train(table, table.select("doc_id", "label"), most))).first()[0] for most in (6000, 600))
    assert abs(whole - 0.57) < 0.1 and abs(thinned - whole) < 0.12


def test_quality_of_documents_not_learned_from(spark, medium, odd):
    documents, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    model = quality.train(documents, quality.graded_labels(labels.where(~held_out)))
    assert (np.diff(model.thresholds) > 0).all()
    got = quality.rate_documents(documents, model).join(labels.where(held_out), "doc_id").toPandas()
    assert (got.kept == (got.quality == 1)).mean() > 0.95
    assert quality.rate_documents(odd, model).count() == 6 and quality.keep_good(odd, model).columns == odd.columns


def test_a_single_grade_can_be_learned(spark):
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    model = quality.train(documents, documents.select("doc_id", F.lit(0).alias("grade")))
    assert len(model.thresholds) == 1 and quality.keep_good(documents, model).count() == 0
