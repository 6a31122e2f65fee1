"""Find where short reads fit their genome, with a few mismatches and on either strand.

A read with at most ``most`` mismatches, cut into ``most + 1`` parts, has one part that fits
exactly. Equal stretches of bases have equal anchors: the smallest of their short pieces, in a
scrambled order. So only the anchors of the genome and of the parts travel, a few numbers for
every fifth base or so, and not each stretch of the genome. Wherever anchors meet, the whole read
is compared once, base by base. A part that repeats all over a genome only adds rows to that
comparison; none of its places is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlake.functions import reverse_complement
from seqlake.operators.kmer_runs import SCRAMBLE
from seqlake.session import materialize, spread_partitions
from seqlake.sources.fasta import DEFAULT_CHUNK, read_fasta_chunks

MOST_MISMATCHES = 3
#: Bases in an anchor. Fewer give fewer anchors; more meet fewer places by chance.
ANCHOR = 18
#: Most bases of a part that are looked up.
LONGEST_SEED = 40
#: Bases taken at a time, which bounds the memory of a task.
BASES_AT_ONCE = 1_000_000


def genome_of(path: Column) -> Column:
    """The directory of a sequence file; its files make up one genome."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def anchors_of(texts: list[bytes], k: int, m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place and value of the anchor of every ``k`` bases in upper-case ``texts``.

    The anchor is the first of the least pieces of ``m`` bases. Neighbours mostly share theirs,
    which is given once. Stretches with other letters than A, C, G and T have none.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    value = np.full(256, 4, np.uint64)
    value[list(b"ACGT")] = range(4)
    codes = value[data]
    starts = max(len(data) - k + 1, 0)
    bad = np.concatenate([[0], np.cumsum(codes == 4)])
    valid = bad[k:] == bad[: len(bad) - k]
    parts = np.zeros(max(len(data) - m + 1, 0), np.uint64)
    for i in range(m):
        parts = parts * np.uint64(4) + codes[i : len(parts) + i]
    parts *= np.uint64(SCRAMBLE)
    least, place = parts[:starts].copy(), np.arange(starts)
    for i in range(1, k - m + 1):
        lower = np.flatnonzero(parts[i : starts + i] < least)
        least[lower], place[lower] = parts[lower + i], lower + i
    chosen = np.unique(place[valid])
    ends = np.cumsum([len(text) + 1 for text in texts])
    text = np.searchsorted(ends, chosen, side="right")
    return text, chosen - np.concatenate([[0], ends])[text], parts[chosen].view(np.int64)


def anchors(rows: DataFrame, k: int, longest: int) -> DataFrame:
    """One row (id, place, anchor) for each anchor in ``rows`` (id, at, salt, bases).

    Places count from ``at``, where the bases begin. ``salt`` keeps the anchors of different genomes apart. No row has more than ``longest`` bases.
    """
    step = max(1, BASES_AT_ONCE // longest)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                texts = [bases.encode("ascii", "replace") for bases in part.column("bases").to_pylist()]
                text, place, value = anchors_of(texts, k, min(k, ANCHOR))
                ids, begins, salts = (part.column(name).to_numpy()[text] for name in ("id", "at", "salt"))
                yield pa.record_batch([pa.array(ids), pa.array((begins + place).astype(np.int32)), pa.array(value ^ salts)], ["id", "place", "anchor"])

    return rows.select("id", "at", "salt", "bases").where(F.col("bases").isNotNull()).mapInArrow(find, "id long, place int, anchor long")


def seeds(reads: DataFrame, k: int, most: int = MOST_MISMATCHES) -> DataFrame:
    """The first ``k`` bases of each part of each strand (number, genome, bases): id, at, salt and bases."""
    part = F.floor(F.length("bases") / (most + 1)).cast("int")
    starts = reads.select("*", F.explode(F.transform(F.sequence(F.lit(0), F.lit(most)), lambda i: i * part)).alias("at"))
    return starts.select(F.col("number").alias("id"), "at", F.xxhash64("genome").alias("salt"), F.substring("bases", F.col("at") + 1, F.lit(k)).alias("bases"))


def surrounded(chunks: DataFrame, chunk: int, more: int) -> DataFrame:
    """Upper-case chunks, numbered, with up to ``more`` bases ``before`` and ``after`` each."""
    key = ["path", "record_line", "offset"]
    spread = chunks.repartition(spread_partitions(chunks.sparkSession), *key)
    ahead = chunks.select("path", "record_line", (F.col("offset") + chunk).alias("offset"), F.substring("bases", -more, more).alias("before"))
    behind = chunks.select("path", "record_line", (F.col("offset") - chunk).alias("offset"), F.substring("bases", 1, more).alias("after"))
    joined = spread.join(ahead, key, "left").join(behind, key, "left")
    texts = (F.upper(F.coalesce(name, F.lit(""))).alias(name) for name in ("before", "bases", "after"))
    return joined.select(F.monotonically_increasing_id().alias("chunk"), genome_of(F.col("path")).alias("genome"), "path", "seq_id", "record_line", "offset", *texts)


def mismatches(read: Column, place: Column) -> Column:
    """Places at which two strings of one length differ; letters other than A, C, G and T always do."""
    differ = F.zip_with(F.split(read, ""), F.split(place, ""), lambda a, b: ((a != b) | ~a.isin(*"ACGT")).cast("int"))
    return F.aggregate(differ, F.lit(0), lambda total, x: total + x)


def align_reads(reads: DataFrame, fasta_lines: DataFrame, most: int = MOST_MISMATCHES, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The places where each read fits its genome with the fewest mismatches, at most ``most``.

    ``reads``: read_id (unique), genome (a directory of sequence files) and bases. Output:
    read_id, path, seq_id, position (0-based, on the forward strand), strand ('-' where the
    reverse complement fits) and mismatches; equally good places all stay. A read that fits
    nowhere gives one row of nulls. Case does not matter.

    The shortest read decides how long the looked-up parts are; all reads need a base for each
    part, and at most ``chunk`` bases.
    """
    shortest, longest = reads.agg(F.min(F.length("bases")), F.max(F.length("bases"))).first()
    if shortest is None:
        return reads.select("read_id", *(F.lit(None).cast(kind).alias(name) for name, kind in PLACE.items()))
    k = min(shortest // (most + 1), LONGEST_SEED)
    if not k or longest > chunk:
        raise ValueError(f"reads must have {most + 1} to {chunk} bases")
    chunks = materialize(surrounded(read_fasta_chunks(fasta_lines, chunk), chunk, int(longest)), "genome-chunks")
    around = chunks.select(F.col("chunk").alias("id"), F.lit(0).alias("at"), F.xxhash64("genome").alias("salt"), F.concat("bases", F.substring("after", 1, k - 1)).alias("bases"))
    index = anchors(around, k, chunk + k).select("anchor", F.col("id").alias("chunk"), F.col("place").alias("there"))

    # Strands have even and odd numbers, so that only numbers travel until a place is compared.
    saved = materialize(reads.select((F.monotonically_increasing_id() * 2).alias("read"), "read_id", "genome", F.upper("bases").alias("bases")), "reads")
    both = F.array(F.struct(F.col("read").alias("number"), "bases"), F.struct((F.col("read") + 1).alias("number"), reverse_complement("bases").alias("bases")))
    strands = saved.select("genome", F.inline(both))
    met = anchors(seeds(strands, k, most), k, k).join(index, "anchor")
    votes = met.select(F.col("id").alias("number"), "chunk", (F.col("there") - F.col("place")).alias("start")).repartition("number").distinct()

    placed = votes.join(strands.withColumnRenamed("bases", "read"), "number").join(chunks, ["chunk", "genome"])
    place = F.substring(F.concat("before", "bases", "after"), F.length("before") + F.col("start") + 1, F.length("read"))
    inside = (F.col("start") + F.length("before") >= 0) & (F.length("place") == F.length("read"))
    compared = placed.withColumn("place", place).where(inside).withColumn("mismatches", mismatches(F.col("read"), F.col("place")))
    strand = F.when(F.col("number") % 2 == 0, "+").otherwise("-").alias("strand")
    # A place across the border of two chunks may be found from either.
    fits = materialize(compared.where(F.col("mismatches") <= most).select(
        (F.col("number") - F.col("number") % 2).alias("read"), "path", "seq_id", "record_line", (F.col("offset") + F.col("start")).alias("position"), strand, "mismatches").distinct(), "fits")
    fewest = fits.groupBy("read").agg(F.min("mismatches").alias("mismatches"))
    return saved.select("read", "read_id").join(fits.join(fewest, ["read", "mismatches"]), "read", "left").select("read_id", *PLACE)


PLACE = {"path": "string", "seq_id": "string", "position": "long", "strand": "string", "mismatches": "int"}
