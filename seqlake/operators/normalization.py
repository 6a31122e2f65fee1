"""Variants as VCF records that depend only on how they change the genome.

A variant table may place the same insertion or deletion anywhere in a repeat, and gives it no
anchor base. Here every change is checked against the genome, cut to the bases that differ,
moved as far left as the repeat goes, and given the base beside it.
"""

from __future__ import annotations

import os.path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlake.functions import keep_rows
from seqlake.operators.genome import PLACE, bases_between, chromosomes, genome_folder
from seqlake.operators.variants import annotate_variants, standard_info, vcf_header, vcf_path, vcf_record_line
from seqlake.session import materialize, new_run_dir, read_table
from seqlake.sources.dbsnp import read_dbsnp
from seqlake.sources.fasta import DEFAULT_CHUNK, read_fasta_chunks
from seqlake.sources.text_files import write_text_files

COLUMNS = ["path", "line_no", "id", "chrom", "allele", "pos", "ref", "alt", "error"]
#: Bases inserted or deleted before the 0-based position ``at`` of a genome record.
INDEL = ["genome", "record_line", "at", "unit"]


@F.pandas_udf(T.IntegerType())
def _common_start(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([len(os.path.commonprefix(pair)) for pair in zip(one, other)], dtype="int32")


def steps_left(before: str, unit: str) -> int:
    """How far an indel of ``unit`` can move left into the bases ``before`` it and change the same."""
    steps, n = 0, len(unit)
    while steps < len(before) and before[-1 - steps] == unit[-1 - steps % n]:
        steps += 1
    return steps


@F.pandas_udf(T.IntegerType())
def _steps_left(before: pd.Series, unit: pd.Series) -> pd.Series:
    return pd.Series([steps_left(*pair) for pair in zip(before, unit)], dtype="int32")


def _turned(text: Column, steps: Column) -> Column:
    """``text`` with its last ``steps`` (modulo its length) letters put in front."""
    last = (steps % F.length(text)).cast("int")
    return F.concat(F.substring(text, F.length(text) - last + 1, last), F.substring(text, F.lit(1), F.length(text) - last))


def leftmost(indels: DataFrame, chunks: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Where each distinct indel (see ``INDEL``) begins when moved left: ``to``, and the base before it.

    An indel meets one genome chunk a round. Only those in a repeat that fills the chunk go on to the
    one before, so nearly all end in the first round. ``before`` is '' at the start of a sequence.
    """
    here = chunks.select(F.col("path").alias("genome"), "record_line", "offset", "bases")
    moving = materialize(indels.select(*INDEL, F.col("at").alias("to")).distinct(), "indels")
    done = moving.where("to = 0").withColumn("before", F.lit(""))
    moving = moving.where("to > 0")
    while not moving.isEmpty():
        offset = (F.floor((F.col("to") - 1) / chunk) * chunk).cast("long")
        met = moving.withColumn("offset", offset).join(here, ["genome", "record_line", "offset"])
        met = met.withColumn("left", F.upper(F.substring("bases", F.lit(1), (F.col("to") - F.col("offset")).cast("int"))))
        met = met.withColumn("steps", _steps_left("left", _turned(F.col("unit"), F.col("at") - F.col("to"))))
        rest = F.length("left") - F.col("steps")
        met = materialize(met.select(*INDEL, (F.col("to") - F.col("steps")).alias("to"), F.when(rest > 0, F.substring("left", rest, F.lit(1))).otherwise("").alias("before")), "indels")
        stopped = (F.col("before") != "") | (F.col("to") == 0)
        done = done.unionByName(met.where(stopped))
        moving = met.where(~stopped).drop("before")
    return done


def normalize_variants(variants: DataFrame, genome: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One row for each valid variant and allele other than the reference, with its VCF record.

    ``genome`` holds FASTA text lines; a variant table's genome is in the ``chromFa`` folder beside it.
    Of all replacements with the same effect, the record has the one with the fewest bases, the
    leftmost of these. Variants that do not fit the genome have an ``error`` and no record. ``info``
    is the variant's INFO text, '.' where it has none.
    """
    def plain(bases: Column) -> Column:
        return F.when(bases == "", "-").otherwise(F.upper(bases))

    valid = keep_rows(annotate_variants(variants), F.col("error").isNull()).withColumn("info", standard_info())
    reference = plain(F.col("ref_ucsc"))
    others = F.array_distinct(F.filter(F.transform(F.split("oriented", "/"), plain), lambda x: x != reference))
    others = F.when(F.col("allele_error").isNull(), others)
    single = valid.select(
        "path", "line_no", F.col("name").alias("id"), "chrom", F.col("chrom_start").alias("start"), F.col("chrom_end").alias("stop"), "info",
        F.when(reference == "-", "").otherwise(reference).alias("old"), "allele_error", F.explode_outer(others).alias("allele"), genome_folder("path").alias("folder"),
    )
    chunks = read_fasta_chunks(genome, chunk)
    error = (
        F.when(F.col("allele").isNull(), F.coalesce("allele_error", F.lit("no alternate allele")))
        .when(~F.col("allele").rlike("^(-|[ACGT]+)$"), "allele with other letters than A, C, G and T")
        .when(F.col("records").isNull(), "no sequence for the chromosome")
        .when(F.col("records") > 1, "several sequences for the chromosome")
        .when((F.col("start") < 0) | (F.col("stop") < F.col("start")) | (F.col("stop") > F.col("record.length")), "range outside the sequence")
        .when(F.col("stop") - F.col("start") != F.length("old"), "reference allele of another length than its range")
    )
    placed = single.join(chromosomes(chunks), ["folder", "chrom"], "left").withColumn("error", error)
    # One base more than the variant covers: the anchor of a change at the start of a sequence.
    end = F.when(F.col("error").isNull(), F.least(F.col("stop") + 1, F.col("record.length")))
    placed = materialize(placed.select("*", F.col("record.path").alias("genome"), F.col("record.record_line").alias("record_line"), end.alias("end")).drop("record", "records", "folder"), "placed-variants")
    seen = placed.join(bases_between(placed, chunks, chunk), PLACE, "left").withColumn("bases", F.coalesce("bases", F.lit("")))
    differs = F.substring("bases", F.lit(1), F.length("old")) != F.col("old")
    seen = seen.withColumn("error", F.coalesce("error", F.when(differs, "reference allele differs from the genome")))

    new = F.when(F.col("allele") == "-", "").otherwise(F.coalesce("allele", F.lit("")))
    cut = seen.withColumn("new", new).withColumn("same_end", _common_start(F.reverse("old"), F.reverse("new")))
    for name in ("old", "new"):
        cut = cut.withColumn(name, F.substring(name, F.lit(1), F.length(name) - F.col("same_end")))
    cut = cut.withColumn("same", _common_start("old", "new"))
    removed, added = (F.substring(name, F.col("same") + 1, F.length(name)) for name in ("old", "new"))
    cut = cut.select(
        "path", "line_no", "id", "chrom", "allele", "info", "error", "genome", "record_line", (F.col("start") + F.col("same")).alias("at"),
        removed.alias("removed"), added.alias("added"), F.substring("bases", F.length("old") + 1, F.lit(1)).alias("after"),
    )
    indel = F.col("error").isNull() & ((F.col("removed") == "") | (F.col("added") == ""))
    cut = materialize(cut.withColumn("unit", F.when(indel, F.concat("removed", "added"))), "cut-variants")

    moved = cut.join(leftmost(cut.where(F.col("unit").isNotNull()), chunks, chunk), INDEL, "left")
    steps = F.col("at") - F.col("to")
    unit = _turned(F.col("unit"), steps)
    # After a move to the start, the repeat goes on behind the indel with the same base.
    behind = F.when(steps > 0, F.substring(unit, 1, 1)).otherwise(F.col("after"))
    error = F.coalesce("error", F.when((F.col("to") == 0) & (behind == ""), "nothing left of the sequence"))

    def record(bases: str) -> Column:
        changed = F.when(F.col(bases) == "", "").otherwise(unit)
        return F.when(F.col("unit").isNull(), F.col(bases)).when(F.col("to") > 0, F.concat("before", changed)).otherwise(F.concat(changed, behind))

    pos = F.when(F.col("unit").isNull(), F.col("at") + 1).otherwise(F.greatest("to", F.lit(1)))
    made = moved.select("path", "line_no", "id", "chrom", "allele", "info", pos.alias("pos"), record("removed").alias("ref"), record("added").alias("alt"), error.alias("error"))
    fits = F.col("error").isNull()
    return made.select(*(F.when(fits, F.col(c)).alias(c) if c in ("pos", "ref", "alt") else c for c in COLUMNS), "info")


def normalize_variant_files(lines: DataFrame, genome: DataFrame, root: str) -> DataFrame:
    """Write one VCF file for each variant table below ``root``, and rejected variants aside.

    Returns the saved rows of :func:`normalize_variants`.
    """
    normalize_variants(read_dbsnp(lines), genome).write.parquet(f"{root}/variants")
    made = lines.sparkSession.read.parquet(f"{root}/variants")
    good = made.where("error IS NULL")
    tables = lines.select(vcf_path("path").alias("file"), F.lit(None).cast("string").alias("line"), F.lit(0).alias("line_no"), F.lit("").alias("allele")).distinct()
    records = good.select(vcf_path("path").alias("file"), vcf_record_line(good).alias("line"), "line_no", "allele")
    write_text_files(records.unionByName(tables), f"{root}/vcf", ["line_no", "allele"], vcf_header(), numbered="line_no")
    made.where("error IS NOT NULL").write.parquet(f"{root}/rejected")
    return made.select(*COLUMNS)


def normalized_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """VCF records of every variant in ``dbsnp_lines``, also written as files."""
    return normalize_variant_files(read_table(spark, folder, "dbsnp_lines"), read_table(spark, folder, "fasta_lines"), new_run_dir(spark, "normalized"))
