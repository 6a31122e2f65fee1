"""Link documents whose sets of word runs overlap enough, without comparing all pairs.

Two documents link when the Jaccard similarity of their five-word shingles is at least 0.8. With
shingles in one common order, rare ones first, linked documents must share one among the first
fifth of each (the prefix). Documents with the same prefix and size behave alike in that test, so
they are collapsed into one group; groups that share a prefix shingle are candidates, and their
members are compared by their texts.

Only what is connected matters, not every pair. Each document is therefore first compared with one
partner that it shares most with. That joins a family of near copies, however large, by as many
comparisons as it has members. After that only pairs not yet connected are compared, all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlake.llm.components import components
from seqlake.llm.textarrays import Words, distinct, runs, shingle_sets, slices, words
from seqlake.llm.totals import word_buckets, word_counts
from seqlake.session import materialize, read_table

WIDTH = 5
#: Least similarity, in hundredths.
PERCENT = 80

#: A word's count is cut off here, to leave room for the hash in a rank.
COMMONEST = (1 << 20) - 1
#: Documents with one prefix shingle up to which they are paired at once.
LONG_LIST = 50
#: Ids to look up texts by are sent to all tasks up to this number, and joined by a shuffle beyond.
SMALL_IDS = 1_000_000


def ranked_shingles(found: Words, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its sorted shingle hashes and the same shingles as ranks, rarest first.

    A shingle is as common as its rarest word, by the number of documents with words of that hash.
    Its rank holds that in the upper 20 bits. Only time depends on it, never which texts link.
    """
    hashes, spans = runs(found, WIDTH)
    rarest = np.minimum(counts[word_buckets(found.hash)], COMMONEST).astype(np.uint64)
    common = rarest.copy()
    for k in range(1, WIDTH):
        rarest[: len(rarest) - k] = np.minimum(rarest[: len(rarest) - k], common[k:])
    for a, b in zip(found.first, found.first[1:]):
        if 0 < b - a < WIDTH:
            rarest[a] = common[a:b].min()
    ranks = (rarest << np.uint64(43)) | (hashes & np.uint64((1 << 43) - 1))
    return [(distinct(hashes[a:b]), distinct(ranks[a:b])) for a, b in spans]


def needed_overlap(size: int, percent: int = PERCENT) -> int:
    """Shingles that a set shares at least with any set it links with."""
    return -(-percent * size // 100)


SETS = "doc_id long, n_shingles long, set_key binary, group_key binary, prefix array<long>"


def shingled(documents: DataFrame, counts: np.ndarray) -> DataFrame:
    """For each document the size, digest and prefix of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, sets, groups, prefixes = [], [], [], []
                for shingles, ranks in ranked_shingles(words(part.column("text")), counts):
                    prefix = ranks[: len(shingles) - needed_overlap(len(shingles)) + 1].astype(np.int64)
                    sizes.append(len(shingles))
                    sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    groups.append(hashlib.blake2b(prefix.tobytes() + len(shingles).to_bytes(8), digest_size=16).digest())
                    prefixes.append(prefix)
                columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(groups, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "group_key", "prefix"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SETS)


@F.arrow_udf(T.BooleanType())
def _linked(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    both = pa.record_batch([left, right], ["left", "right"])
    for part in slices(both, "left"):
        for small in slices(part, "right"):
            for one, other in zip(*(shingle_sets(words(small.column(side)), WIDTH) for side in ("left", "right"))):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                out.append(100 * shared >= PERCENT * (len(one) + len(other) - shared))
    return pa.array(out, pa.bool_())


@F.arrow_udf(T.ArrayType(T.LongType()))
def _shingles(texts: pa.Array) -> pa.Array:
    parts = [sets for part in slices(pa.record_batch([texts], ["text"]), "text") for sets in shingle_sets(words(part.column("text")), WIDTH)]
    return pa.array([shingles.view(np.int64) for shingles in parts], pa.list_(pa.int64()))


def texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents in ``ids``, a saved table with a column id."""
    ids = F.broadcast(ids) if ids.count() <= SMALL_IDS else ids
    return documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids.select("id"), "id", "left_semi")


def verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose texts are similar enough."""
    pairs = materialize(pairs.select("a", "b").distinct(), "pairs")
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids")
    texts = materialize(texts_of(documents, ids), "texts")
    left, right = (texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")) for side in ("a", "b"))
    return materialize(pairs.join(left, "a").join(right, "b").where(_linked("text_a", "text_b")).select("a", "b"), "links")


def _may_link(n: Column, at: Column, m: Column, to: Column) -> Column:
    """Whether sets of n and m shingles can link if the first they share is at these places."""
    enough = F.least(n - at, m - to) * (100 + PERCENT) >= (n + m) * PERCENT
    return enough & (F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT)


def _unconnected(x: DataFrame, y: DataFrame, once: Column) -> DataFrame:
    """Pairs of documents, aliased x and y, that share a shingle, may link and are in two parts."""
    may = _may_link(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"))
    met = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.part") != F.col("y.part")) & once & may)
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def link_documents(documents: DataFrame) -> DataFrame:
    """For every document the size of its shingle set and its component of linked documents.

    Returns doc_id, n_shingles and component_id, the smallest doc_id connected through links. Texts
    are lower-cased in A-Z and split at ASCII white space; a text of fewer than five words has one
    shingle, the whole. Texts without words, null included, link with nothing. Rows with the same
    doc_id are one document; rows with a null doc_id stand for themselves.
    """
    documents = documents.select("doc_id", "text")
    sets = materialize(shingled(documents, word_counts(documents)), "shingles")
    filled = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(filled.groupBy("set_key", "group_key").agg(F.min("doc_id").alias("class_id")), "classes")
    groups = classes.groupBy("group_key").agg(F.min("class_id").alias("group_id"), F.count("*").alias("members"))

    # Prefix shingles of one document for each group, as far as others have them too.
    leaders = filled.join(groups, (filled["doc_id"] == groups["group_id"]) & (filled["group_key"] == groups["group_key"]))
    posted = leaders.select("group_id", "members", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "token"))
    token = Window.partitionBy("token")
    lists = posted.withColumn("holders", F.sum("members").over(token))
    shared = materialize(lists.where("holders > 1").drop("holders"), "shared")

    # One comparison for each group, with the partner it meets most, and for each other member. An
    # original has most of its prefix in common with its copies, so it leads the lists it is in.
    degree = shared.groupBy(F.col("group_id").alias("held")).agg((F.count("*") / F.max("n")).alias("degree"))
    led = shared.join(degree, shared["group_id"] == degree["held"]).withColumn("lead", F.max(F.struct("degree", "group_id", "n", "at")).over(token))
    met = led.where((F.col("lead.group_id") != F.col("group_id")) & _may_link(F.col("n"), F.col("at"), F.col("lead.n"), F.col("lead.at")))
    met = met.groupBy("group_id", F.col("lead.group_id").alias("partner")).agg(F.count("*").alias("times"))
    closest = met.groupBy(F.col("group_id").alias("a")).agg(F.max_by("partner", F.struct("times", "partner")).alias("b"))
    members = classes.join(groups.where("members > 1"), "group_key").select("group_id", F.col("class_id").alias("member"))
    first = verified(closest.union(members.where("member != group_id").select("member", "group_id")), documents)
    known = components(first)

    # Every other pair that shares a prefix shingle and is not connected yet. Documents in long lists
    # are few, so their shingles are ranked anew by how many of them really have each one.
    every = shared.join(members, "group_id", "left").withColumn("id", F.coalesce("member", "group_id"))
    every = every.join(known, every["id"] == known["node"], "left").select("token", "id", "n", "at", F.coalesce("component", "id").alias("part"))
    mixed = every.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("length")).where("low < high")
    listed = materialize(every.join(mixed.select("token", "length"), "token"), "listed")
    brief = listed.where(F.col("length") <= LONG_LIST)
    near = _unconnected(brief.alias("x"), brief.alias("y"), F.col("x.id") < F.col("y.id"))
    apart = materialize(listed.where(F.col("length") > LONG_LIST).select("id", "part").distinct(), "apart")
    held = texts_of(documents, apart).select("id", F.explode(_shingles("text")).alias("token"))
    sizes = Window.partitionBy("id")
    ranked = held.withColumn("holders", F.count("*").over(token)).withColumn("n", F.count("*").over(sizes)).withColumn("at", F.row_number().over(sizes.orderBy("holders", "token")) - 1)
    prefix = ranked.where((F.col("holders") > 1) & (F.col("at") * 100 <= F.col("n") * (100 - PERCENT)))
    every = materialize(prefix.join(apart, "id").select("token", "id", "n", "at", "part"), "open")
    largest = every.groupBy("token", "part").agg(F.count("*").alias("size")).groupBy("token").agg(F.max_by("part", F.struct("size", "part")).alias("largest"))
    every = every.join(largest, "token")
    rest, others = every.where("part != largest").alias("x"), every.alias("y")
    far = _unconnected(rest, others, (F.col("y.part") == F.col("y.largest")) | (F.col("x.part") < F.col("y.part")))
    second = verified(near.union(far), documents)
    joined = components(first.union(second)) if not second.isEmpty() else known

    found = sets.join(classes.select("set_key", "class_id"), "set_key", "left").join(joined, F.col("class_id") == F.col("node"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("class_id")), "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without those linked, directly or not, to one with a smaller doc_id.

    The id tells documents apart: rows that share one stay or go together, and rows without one stay.
    """
    found = link_documents(documents)
    repeated = found.where("component_id < doc_id").select(F.col("doc_id").alias("_repeated")).distinct()
    return documents.join(repeated, documents["doc_id"] == repeated["_repeated"], "left_anti")


def linked_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their component of near copies."""
    return link_documents(read_table(spark, folder, "documents"))
