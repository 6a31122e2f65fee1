"""Near copies by b-bit MinHash signatures and a Hamming join that misses no pair in its range.

A signature holds 16 bits from each of 48 MinHashes of a document's word pairs. It is split into
12 chunks of 4. If two signatures differ at 23 places or fewer, some chunk differs at one place or
none (pigeonhole). So each chunk is filed four times, every time with another place left out, and
all such pairs meet under one of these 48 keys. Two documents that are just similar enough (0.8)
differ at more than 23 places once in 300,000 pairs; at a similarity of 0.85 once in 70 million.

Each document also has a parity sketch: its word pairs are dealt over 1024 places, and a bit tells
which places got an odd number. Where the bits of two documents differ, a word pair is in one of them
only. Too many such places prove that a pair is not similar enough, so that no link is lost and few
texts are compared in vain.

Pairs that meet and whose signatures are near are confirmed on the full sets. Each document is
first compared with one that leads most of the lists it is in, which joins large families by few
comparisons. After that only pairs not yet connected are compared, all of them.

Many documents may share a long passage and yet be no copies. All of them stand in the same long
lists, where pairs would grow with the square of their number. Such documents are paired only if
they also share one of their rarest word pairs, as any two that are similar enough do. This holds
for any order of the word pairs that is the same for all documents. So a sample is enough to tell
which are common, and only the first few of each document are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlake.llm.components import components
from seqlake.llm.textarrays import mix, shingle_sets, slices, words
from seqlake.session import materialize, read_table

WIDTH = 2
#: Least similarity, in hundredths.
PERCENT = 80
CHUNKS, CHUNK = 12, 4
PLACES = CHUNKS * CHUNK
#: Places at which the signatures of a pair may differ: less than two for each chunk.
MOST_APART = 2 * CHUNKS - 1

#: Documents under one key up to which all of them are paired.
LONG_LIST = 50

#: Bits of a parity sketch, and of the shorter one that travels with single word pairs.
PARITY, SHORT = 1024, 512
#: Documents by which common word pairs are told from rare ones, and the most of them that are told.
SAMPLE, COMMON = 20_000, 500_000

#: Multipliers of the hash functions, drawn once from a fixed seed.
_FACTORS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)

SIGNED = "doc_id long, n_shingles long, set_key binary, signature array<int>, parity array<long>"


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set of hashes 16 bits of the least value of each hash function."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), PLACES), np.int32)
    for place, factor in enumerate(_FACTORS):
        spread = (values ^ factor) * factor
        spread ^= spread >> np.uint64(29)
        spread *= _FACTORS[place - 1]
        out[:, place] = mix(np.minimum.reduceat(spread, starts)) & np.uint64(0xFFFF)
    return out


def parity(found: np.ndarray) -> np.ndarray:
    """Whether each place of the sketch holds an odd number of the hashes, as longs."""
    counts = np.bincount((found % np.uint64(PARITY)).astype(np.int64), minlength=PARITY)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def may_be_similar(odd_places: Column, sizes: Column) -> Column:
    """Whether sets with so many places of different parity, and ``sizes`` in all, can be similar enough."""
    return odd_places * (100 + PERCENT) <= sizes * (100 - PERCENT)


def signed(documents: DataFrame) -> DataFrame:
    """For each document the size and digest of its set of word pairs, its signature and its parity sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(words(part.column("text")), WIDTH)
                filled = [found for found in sets if len(found)]
                made = iter(signatures(filled)) if filled else iter(())
                keys = [hashlib.blake2b(found.tobytes(), digest_size=16).digest() for found in sets]
                columns = [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary())]
                signs = pa.array([next(made) if len(found) else None for found in sets], pa.list_(pa.int32()))
                odd = pa.array([parity(found) if len(found) else None for found in sets], pa.list_(pa.int64()))
                yield pa.record_batch([*columns, signs, odd], ["doc_id", "n_shingles", "set_key", "signature", "parity"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SIGNED)


def chunk_keys(signs: np.ndarray) -> np.ndarray:
    """For each signature its 48 keys: a chunk without one of its places, and which one it lacks."""
    chunks = signs.astype(np.int64).reshape(len(signs), CHUNKS, CHUNK)
    keys = np.empty_like(chunks)
    for left_out in range(CHUNK):
        first, second, third = (chunks[:, :, place] for place in range(CHUNK) if place != left_out)
        keys[:, :, left_out] = first << 32 | second << 16 | third
    return (keys.reshape(len(signs), PLACES) * 64) + np.arange(PLACES)


def filed(classes: DataFrame) -> DataFrame:
    """One row (key, id) for each key of each class of equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = chunk_keys(batch.column("signature").flatten().to_numpy().reshape(-1, PLACES))
            yield pa.record_batch([pa.array(keys.ravel()), pa.array(np.repeat(batch.column("id").to_numpy(), PLACES))], ["key", "id"])

    return classes.select("id", "signature").mapInArrow(run, "key long, id long")


def near(pairs: DataFrame, classes: DataFrame, most: int = MOST_APART) -> DataFrame:
    """The distinct pairs (a, b) that may be similar enough and whose signatures differ at up to ``most`` places.

    All signatures together are too large to be sent to every task, though their files look small.
    """
    one, other = (classes.select(*(F.col(name).alias(f"{name}_{side}") for name in ("id", "n", "signature", "parity"))).hint("merge") for side in ("a", "b"))
    both = pairs.select("a", "b").distinct().join(one, F.col("a") == F.col("id_a")).join(other, F.col("b") == F.col("id_b"))
    differ = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: (x != y).cast("int")), F.lit(0), lambda total, x: total + x)
    odd = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    return both.where(may_be_similar(odd, F.col("n_a") + F.col("n_b"))).select("a", "b", differ.alias("apart")).where(F.col("apart") <= most)


@F.arrow_udf(T.BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for part in slices(pa.record_batch([left, right], ["left", "right"]), "left"):
        for small in slices(part, "right"):
            for one, other in zip(*(shingle_sets(words(small.column(side)), WIDTH) for side in ("left", "right"))):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                out.append(100 * shared >= PERCENT * (len(one) + len(other) - shared))
    return pa.array(out, pa.bool_())


def word_pairs(documents: DataFrame) -> DataFrame:
    """One row (token) for each word pair of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = shingle_sets(words(part.column("text")), WIDTH)
                yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64))], ["token"])

    return documents.select("text").mapInArrow(run, "token long")


def common_word_pairs(documents: DataFrame) -> np.ndarray:
    """The word pairs that several documents of a sample hold, the most common one last."""
    share = SAMPLE / max(documents.count(), SAMPLE)
    sample = documents.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    held = word_pairs(sample).groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    most = held.orderBy(F.desc("holders"), "token").limit(COMMON).toPandas()
    return most["token"].to_numpy(np.int64)[::-1].view(np.uint64)


def rarest(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """The first fifth of the word pairs of each document, rare ones first: token, at and the other columns."""
    order = np.argsort(common)
    ordered = common[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, places = [], []
                for found in shingle_sets(words(part.column("text")), WIDTH):
                    rank = np.zeros(len(found), np.int64)
                    if len(ordered):
                        place = np.minimum(np.searchsorted(ordered, found), len(ordered) - 1)
                        rank = np.where(ordered[place] == found, order[place] + 1, 0)
                    at = np.arange(len(found))
                    at = at[(len(found) - at) * 100 >= len(found) * PERCENT]
                    tokens.append(found[np.lexsort((found, rank))[at]])
                    places.append(at)
                owner = pa.array(np.repeat(np.arange(len(tokens)), [len(at) for at in places]))
                rest = part.drop_columns(["text"]).take(owner)
                yield pa.record_batch([pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(places)), *rest.columns], ["token", "at", *rest.schema.names])

    kept = [field for field in documents.schema if field.name != "text"]
    return documents.mapInArrow(run, T.StructType([T.StructField("token", T.LongType()), T.StructField("at", T.LongType()), *kept]))


def leaders(shared: DataFrame) -> DataFrame:
    """For each document (a) the one (b) that leads most of its lists.

    ``shared`` has key, id and length, the number of documents under the key. An original stands in
    longer lists than its copies, which differ from each other more than from it; so it leads.
    """
    reach = shared.groupBy("id").agg(F.sum("length").alias("reach"))
    lead = shared.join(reach, "id").groupBy("key").agg(F.max_by("id", F.struct("reach", "id")).alias("lead"))
    met = shared.join(lead, "key").where("id != lead").groupBy("id", "lead").agg(F.count("*").alias("times"))
    return met.groupBy(F.col("id").alias("a")).agg(F.max_by("lead", F.struct("times", "lead")).alias("b"))


def sharing_rare(apart: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents in different parts that share a word pair rare enough.

    ``apart`` has id, part, the parity sketch and n, the size of the set. With rare word pairs first,
    two similar sets have the first one that they share near the beginning of both: among the first
    fifth of the larger set, and the first ninth of the smaller one.
    """
    step = SHORT // 64
    # Places that are added up have an odd number if an odd number of them has.
    short = [reduce(Column.bitwiseXOR, (F.col("parity")[i] for i in range(word, PARITY // 64, step))).alias(f"odd_{word}") for word in range(step)]
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(apart.select("id", "part", "n", *short), "id")
    texts = materialize(texts, "crowded-texts")
    first = materialize(rarest(texts, common_word_pairs(texts)), "rare")
    x, y = first.alias("x"), first.where((F.col("n") - F.col("at")) * (100 + PERCENT) >= F.col("n") * 2 * PERCENT).alias("y")
    left, sizes = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")), F.col("x.n") + F.col("y.n")
    odd = reduce(Column.__add__, (F.bit_count(F.col(f"x.odd_{word}").bitwiseXOR(F.col(f"y.odd_{word}"))) for word in range(step)))
    enough = (F.col("y.n") <= F.col("x.n")) & (left * (100 + PERCENT) >= sizes * PERCENT) & may_be_similar(odd, sizes)
    met = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.part") != F.col("y.part")) & enough)
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose full sets are similar enough."""
    pairs = materialize(pairs.select("a", "b"), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = materialize(documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi"), "texts")
    one, other = (texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")) for side in ("a", "b"))
    return materialize(pairs.join(one, "a").join(other, "b").where(_similar("text_a", "text_b")).select("a", "b"), "links")


def link_copies(documents: DataFrame) -> DataFrame:
    """For every document its component of near copies, and whether it is the one to keep.

    Returns doc_id, n_shingles (distinct word pairs), component_id (the smallest doc_id connected
    through links) and kept. Texts are lower-cased in A-Z and split at ASCII white space; a single
    word is a set of its own. Texts without words, null included, link with nothing and are kept.
    Rows that share a doc_id are one document; rows with a null doc_id stand for themselves. Very
    long texts are used whole.
    """
    documents = documents.select("doc_id", "text")
    sets = materialize(signed(documents), "signatures")
    filled = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    one = [F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("n"), F.any_value("signature").alias("signature"), F.any_value("parity").alias("parity")]
    classes = materialize(filled.groupBy("set_key").agg(*one), "classes")
    shared = materialize(filed(classes).withColumn("length", F.count("*").over(Window.partitionBy("key"))).where("length > 1"), "shared")
    first = confirmed(near(leaders(shared), classes, PLACES), documents)
    known = components(first)

    parts = shared.join(known, shared["id"] == known["node"], "left").select("key", "id", "length", F.coalesce("component", "id").alias("part"))
    mixed = parts.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    apart = materialize(parts.join(mixed, "key"), "apart")
    brief, long = apart.where(F.col("length") <= LONG_LIST), apart.where(F.col("length") > LONG_LIST)
    x, y = brief.alias("x"), brief.alias("y")
    met = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.part") < F.col("y.part"))).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    crowded = materialize(long.select("id", "part").distinct().join(classes.select("id", "n", "parity"), "id"), "crowded")
    close = materialize(near(met.union(sharing_rare(crowded, documents)), classes), "near")

    # First the nearest partner of each document, then every pair that is still apart.
    both = close.union(close.select("b", "a", "apart"))
    nearest = both.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    linked = first.union(confirmed(nearest, documents))
    known = components(linked)
    one, other = (known.select(F.col("node").alias(side), F.col("component").alias(f"part_{side}")) for side in ("a", "b"))
    rest = close.join(one, "a", "left").join(other, "b", "left").where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b"))
    joined = components(linked.union(confirmed(rest, documents)))

    found = sets.join(classes.select("set_key", "id"), "set_key", "left").join(joined, F.col("id") == F.col("node"), "left")
    component = F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("id")), "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_first(documents: DataFrame) -> DataFrame:
    """The documents without near copies of one with a smaller doc_id."""
    copies = link_copies(documents).where("NOT kept").select(F.col("doc_id").alias("_copy")).distinct()
    return documents.join(copies, documents["doc_id"] == copies["_copy"], "left_anti")


def copies_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their component of near copies."""
    return link_copies(read_table(spark, folder, "documents"))
