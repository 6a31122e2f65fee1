"""Gene tables put to use: what variants hit and do, which proteins transcripts code for, and which
transcripts of two tables are the same."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlake.functions import replace_last_extension, reverse_complement
from seqlake.functions.rows import keep_rows
from seqlake.operators.genome import PLACE, bases_between, chromosomes, directory, genome_folder
from seqlake.operators.sequences import fasta_lines, write_fasta_records
from seqlake.operators.variants import annotate_variants as annotate_alleles
from seqlake.session import materialize, new_run_dir, read_table
from seqlake.sources.dbsnp import read_dbsnp
from seqlake.sources.fasta import DEFAULT_CHUNK, read_fasta_chunks
from seqlake.sources.genepred import read_genepred

#: Bases in one join bin. Variants meet only transcripts that reach into their bin.
BIN = 1 << 15
#: Parts of a transcript from the least to the most telling.
REGIONS = ("intron", "noncoding", "untranslated", "coding")

#: The standard genetic code, codons in the order TTT, TTC, TTA, TTG, TCT and so on; X for others.
BASES = "TCAG"
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGGX"


def _bins(start: str, end: str) -> Column:
    first = F.floor(F.col(start) / BIN)
    return F.explode(F.sequence(first, F.greatest(first, F.floor((F.col(end) - 1) / BIN))))


def _hit(start: Column, end: Column) -> Column:
    """Whether the variant meets the range; an insertion must lie strictly inside."""
    return (start < end) & (F.col("chrom_start") < end) & (F.col("chrom_end") > start)


def annotate_variants(variants: DataFrame, transcripts: DataFrame) -> DataFrame:
    """One row for each valid variant and gene table beside it, with the genes that it falls in.

    ``region`` is the most telling part of any transcript that the variant hits, or intergenic.
    Chromosomes are cut into bins, so that a large one is spread over many tasks; a pair that
    shares several bins is counted in the first.
    """
    columns = ["path", "line_no", "name", "chrom", "chrom_start", "chrom_end"]
    placed = materialize(keep_rows(variants, F.col("error").isNull()).select(*columns, directory("path").alias("folder")), "variants")
    tables = transcripts.select(F.col("path").alias("gene_path"), directory("path").alias("folder")).distinct()
    genes = keep_rows(transcripts, F.col("error").isNull() & (F.col("tx_start") < F.col("tx_end"))).select(
        F.col("path").alias("gene_path"), directory("path").alias("folder"), "chrom", "tx_start", "tx_end", "cds_start", "cds_end", "name2",
        F.arrays_zip("exon_starts", "exon_ends").alias("exons"), _bins("tx_start", "tx_end").alias("bin"),
    )
    met = placed.select("*", _bins("chrom_start", "chrom_end").alias("bin")).join(genes, ["folder", "chrom", "bin"])
    first_shared = F.col("bin") == F.floor(F.greatest("chrom_start", "tx_start") / BIN)
    met = met.where(_hit(F.col("tx_start"), F.col("tx_end")) & first_shared)
    exon = F.exists("exons", lambda x: _hit(x["exon_starts"], x["exon_ends"]))
    coding = F.exists("exons", lambda x: _hit(F.greatest(x["exon_starts"], F.col("cds_start")), F.least(x["exon_ends"], F.col("cds_end"))))
    part = F.when(coding, 4).when(exon & (F.col("cds_start") < F.col("cds_end")), 3).when(exon, 2).otherwise(1)
    key = ["path", "line_no", "gene_path"]
    found = met.groupBy(*key).agg(
        F.max(part).alias("part"), F.count("*").alias("transcripts"), F.sort_array(F.collect_set(F.when(F.col("name2") != "", F.col("name2")))).alias("genes")
    )
    region = F.get(F.array(*map(F.lit, REGIONS)), F.col("part") - 1)
    return placed.join(tables, "folder").join(found, key, "left").select(
        *key, "name", "chrom", F.coalesce(region, F.lit("intergenic")).alias("region"),
        F.coalesce("transcripts", F.lit(0)).cast("long").alias("transcripts"),
        F.coalesce("genes", F.array().cast("array<string>")).alias("genes"),
    )


def translated(bases: str) -> str:
    """The protein that upper-case coding bases stand for; bases after the last codon are dropped."""
    letters = np.frombuffer(bases.encode("latin-1", "replace"), np.uint8)
    value = np.full(256, 64)
    value[list(BASES.encode())] = range(4)
    codons = value[letters[: len(letters) // 3 * 3]].reshape(-1, 3) @ [16, 4, 1]
    return np.frombuffer(AMINO_ACIDS.encode(), np.uint8)[np.minimum(codons, 64)].tobytes().decode()


@F.pandas_udf(T.StringType())
def _translate(bases: pd.Series) -> pd.Series:
    return bases.map(translated, na_action="ignore")


def coding_sequences(transcripts: DataFrame, genome: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The coding bases of every valid coding transcript, from the ``chromFa`` folder beside its table.

    ``genome`` holds FASTA text lines. The coding ``parts`` of exons, by start, are cut at the borders
    of genome chunks and joined with these, so no task reads a whole chromosome. ``bases`` are in
    reading direction, from the first whole codon on, after ``skipped`` bases. A transcript whose
    chromosome is missing, ambiguous or too short gets an error in place of bases.
    """
    columns = ["path", "line_no", "name", "chrom", "strand"]
    items = F.transform(
        F.arrays_zip("exon_starts", "exon_ends", "exon_frames"),
        lambda x: F.struct(F.greatest(x["exon_starts"], F.col("cds_start")).alias("start"), F.least(x["exon_ends"], F.col("cds_end")).alias("end"), x["exon_frames"].alias("frame")),
    )
    coding = keep_rows(transcripts, F.col("error").isNull() & (F.col("cds_start") < F.col("cds_end"))).select(
        *columns, F.array_max("exon_ends").alias("reach"), F.array_sort(F.filter(items, lambda x: x["start"] < x["end"])).alias("parts"),
        genome_folder("path").alias("folder"),
    )
    chunks = read_fasta_chunks(genome, chunk)
    error = (
        F.when(F.col("records").isNull(), "no sequence for the chromosome")
        .when(F.col("records") > 1, "several sequences for the chromosome")
        .when(F.col("reach") > F.col("record.length"), "exon beyond the end of the sequence")
    )
    located = materialize(coding.join(chromosomes(chunks), ["folder", "chrom"], "left").withColumn("error", error), "coding")

    parts = located.where("error IS NULL").select("path", "line_no", F.col("record.path").alias("genome"), F.col("record.record_line").alias("record_line"), F.posexplode("parts").alias("at", "part"))
    parts = parts.select("path", "line_no", "at", "genome", "record_line", "part.start", "part.end")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "bases"))), lambda x: x["bases"]), "")
    spliced = parts.join(bases_between(parts, chunks, chunk), PLACE).groupBy("path", "line_no").agg(joined.alias("plus"))

    backward = F.col("strand") == "-"
    frame = F.try_element_at("parts", F.when(backward, -1).otherwise(1))["frame"]
    skipped = F.when(frame.isin(1, 2), 3 - frame).otherwise(0)
    read = F.coalesce(F.when(backward, reverse_complement("plus")).otherwise(F.col("plus")), F.lit(""))
    read = F.substring(read, skipped + 1, F.length(read))
    return located.join(spliced, ["path", "line_no"], "left").select(*columns, "parts", skipped.alias("skipped"), F.when(F.col("error").isNull(), read).alias("bases"), "error")


def proteins(transcripts: DataFrame, genome: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The protein of every valid coding transcript; see :func:`coding_sequences` for errors."""
    columns = ["path", "line_no", "name", "chrom", "strand"]
    made = coding_sequences(transcripts, genome, chunk).select(*columns, _translate("bases").alias("protein"), "error")
    return made.select(*columns, "protein", F.length(F.regexp_replace("protein", "[^*]", "")).alias("stops"), "error")


def amino_acid(codon: Column) -> Column:
    """The amino acid of one upper-case codon, X if it has other letters than A, C, G and T."""
    number = F.conv(F.translate(codon, BASES, "0123"), 4, 10).cast("int")
    return F.when(codon.rlike(f"^[{BASES}]{{3}}$"), F.substring(F.lit(AMINO_ACIDS), number + 1, F.lit(1))).otherwise("X")


def variant_effects(variants: DataFrame, coding: DataFrame) -> DataFrame:
    """What each single-base variant does to the proteins of the transcripts that it falls in.

    ``coding`` are rows of :func:`coding_sequences`. One row for each variant, other base and
    transcript with the variant in a translated codon. Variants meet transcripts by bins of the
    genome, and a transcript's bases only travel with the transcript.
    """
    valid = keep_rows(annotate_alleles(variants), F.col("error").isNull() & F.col("allele_error").isNull() & (F.col("chrom_end") == F.col("chrom_start") + 1))
    letters = F.array_distinct(F.filter(F.transform(F.split("oriented", "/"), F.upper), lambda x: x.isin(*BASES)))
    changes = valid.select(
        "path", "line_no", F.col("name").alias("id"), "chrom", F.col("chrom_start").alias("at"), directory("path").alias("folder"),
        F.floor(F.col("chrom_start") / BIN).alias("bin"), F.explode(letters).alias("alt"),
    )
    genes = materialize(coding.where(F.col("error").isNull() & (F.length("bases") >= 3)), "coding-sequences")
    genes = genes.select(
        F.col("path").alias("gene_path"), F.col("line_no").alias("gene_line_no"), F.col("name").alias("transcript"), "chrom", directory("path").alias("folder"),
        "strand", "parts", "skipped", "bases", F.array_min("parts.start").alias("first"), F.array_max("parts.end").alias("last"),
    ).select("*", _bins("first", "last").alias("bin"))
    met = changes.join(genes, ["folder", "chrom", "bin"])

    backward = F.col("strand") == "-"

    def total(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0).cast("long"), lambda sum_, x: sum_ + x["end"] - x["start"])

    # Where the variant is in the spliced bases; overlapping exons hold it more than once.
    inside = F.filter(F.transform("parts", lambda x, i: F.when(
        (x["start"] <= F.col("at")) & (F.col("at") < x["end"]), total(F.slice("parts", 1, i)) + F.col("at") - x["start"])), lambda x: x.isNotNull())
    met = met.withColumn("inside", inside).where(F.size("inside") > 0)
    read = F.transform("inside", lambda x: F.when(backward, total(F.col("parts")) - 1 - x).otherwise(x) - F.col("skipped"))
    whole = F.floor(F.length("bases") / 3) * 3
    met = met.withColumn("read", F.filter(read, lambda x: (x >= 0) & (x < whole))).where(F.size("read") > 0)
    met = met.withColumn("codon", F.floor(F.array_min("read") / 3).cast("int"))
    met = met.withColumn("old", F.substring("bases", F.col("codon") * 3 + 1, F.lit(3))).withColumn("base", F.when(backward, reverse_complement("alt")).otherwise(F.col("alt")))
    place = (F.array_min("read") - F.col("codon") * 3 + 1).cast("int")
    met = met.where(F.substring("old", place, F.lit(1)) != F.col("base"))
    new = F.concat(*(F.when(F.array_contains("read", (F.col("codon") * 3 + i).cast("long")), F.col("base")).otherwise(F.substring("old", i + 1, 1)) for i in range(3)))
    found = met.select(
        "path", "line_no", "id", "alt", "gene_path", "gene_line_no", "transcript", (F.col("codon") + 1).alias("codon"),
        amino_acid(F.col("old")).alias("amino_ref"), amino_acid(new).alias("amino_alt"),
    )
    ref, alt = F.col("amino_ref"), F.col("amino_alt")
    effect = F.when((ref == "X") | (alt == "X"), "unknown").when(ref == alt, "synonymous").when(alt == "*", "stop_gained").when(ref == "*", "stop_lost").otherwise("missense")
    return found.withColumn("effect", effect)


def match_gene_tables(transcripts: DataFrame, table: str = "refGene.txt", other: str = "ensGene.txt") -> DataFrame:
    """The most similar transcripts of ``other`` for each valid one of ``table`` in the same directory.

    Similarity is the share of the bases in the exons of either transcript that both have, on one
    strand. Exons are merged, so that each base counts once, and cut into bins of the genome.
    """
    # A range that begins inside the one before it extends that one.
    ranges = F.array_sort(F.filter(F.transform(F.arrays_zip("exon_starts", "exon_ends"), lambda x: F.struct(x["exon_starts"].alias("start"), x["exon_ends"].alias("end"))), lambda x: x["start"] < x["end"]))
    reached = F.transform("ranges", lambda x, i: F.struct(
        F.greatest(x["start"], F.coalesce(F.array_max(F.slice("ranges", 1, i)["end"]), x["start"])).alias("start"), x["end"].alias("end")))
    valid = keep_rows(transcripts, F.col("error").isNull()).withColumn("ranges", ranges)
    valid = valid.select(
        "path", "line_no", "name", "chrom", "strand", directory("path").alias("folder"), F.substring_index("path", "/", -1).alias("table"),
        F.filter(reached, lambda x: x["start"] < x["end"]).alias("ranges"),
    ).where(F.col("table").isin(table, other))
    size = F.aggregate("ranges", F.lit(0).cast("long"), lambda sum_, x: sum_ + x["end"] - x["start"])
    valid = materialize(valid.withColumn("size", size), "gene-ranges")

    pieces = valid.select("*", F.explode("ranges").alias("range")).select("*", "range.start", "range.end").select("*", _bins("start", "end").alias("bin"))
    pieces = pieces.withColumn("start", F.greatest("start", F.col("bin") * BIN)).withColumn("end", F.least("end", (F.col("bin") + 1) * BIN))
    where = ["folder", "chrom", "strand", "bin"]
    ours = pieces.where(F.col("table") == table).select(*where, "path", "line_no", "start", "end", "size")
    theirs = pieces.where(F.col("table") == other).select(*where, F.col("line_no").alias("match_line_no"), F.col("name").alias("match_name"), F.col("start").alias("from"), F.col("end").alias("to"), F.col("size").alias("match_size"))
    both = F.least("end", "to") - F.greatest("start", "from")
    shared = ours.join(theirs, where).where(both > 0).groupBy("path", "line_no", "match_line_no", "match_name", "size", "match_size").agg(F.sum(both).alias("shared"))
    pairs = materialize(shared.select("path", "line_no", "match_line_no", "match_name", (F.col("shared") / (F.col("size") + F.col("match_size") - F.col("shared"))).alias("similarity")), "gene-pairs")
    best = pairs.groupBy("path", "line_no").agg(F.max("similarity").alias("similarity"))
    back = pairs.groupBy("path", "match_line_no").agg(F.max("similarity").alias("most"))
    matched = pairs.join(best, ["path", "line_no", "similarity"]).join(back, ["path", "match_line_no"])
    matched = matched.select("path", "line_no", "match_line_no", "match_name", "similarity", (F.col("similarity") == F.col("most")).alias("mutual"))
    return valid.where(F.col("table") == table).select("path", "line_no", "name").join(matched, ["path", "line_no"], "left").select(
        "path", "line_no", "name", "match_line_no", "match_name", F.coalesce("similarity", F.lit(0.0)).alias("similarity"), F.coalesce("mutual", F.lit(False)).alias("mutual"))


def build_proteome(gene_lines: DataFrame, genome: DataFrame, root: str) -> DataFrame:
    """Write one protein FASTA for each gene table below ``root``, and list failed transcripts.

    Returns the saved proteins, failed ones included.
    """
    proteins(read_genepred(gene_lines), genome).write.parquet(f"{root}/proteins")
    made = gene_lines.sparkSession.read.parquet(f"{root}/proteins")
    good = made.where("error IS NULL").select(
        replace_last_extension(F.col("path"), ".proteins.fa").alias("file"), F.col("line_no").alias("record_key"), F.col("name").alias("seq_id"),
        F.lit(None).cast("string").alias("description"), F.lit(0).cast("long").alias("offset"), F.col("protein").alias("bases"),
    )
    order = good.select("file", "record_key", F.length("bases").cast("long").alias("length"), F.col("record_key").alias("rank"))
    write_fasta_records(fasta_lines(good, order), f"{root}/fasta")
    made.where("error IS NOT NULL").write.parquet(f"{root}/failed")
    return made


def annotated_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Genes and regions hit by every variant in ``dbsnp_lines``."""
    return annotate_variants(read_dbsnp(read_table(spark, folder, "dbsnp_lines")), read_genepred(read_table(spark, folder, "genepred_lines")))


def proteome_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Proteins of every gene table in ``genepred_lines``, also written as FASTA files."""
    return build_proteome(read_table(spark, folder, "genepred_lines"), read_table(spark, folder, "fasta_lines"), new_run_dir(spark, "proteome"))


def effects_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of every single-base variant in ``dbsnp_lines`` on the proteins of ``genepred_lines``."""
    coding = coding_sequences(read_genepred(read_table(spark, folder, "genepred_lines")), read_table(spark, folder, "fasta_lines"))
    return variant_effects(read_dbsnp(read_table(spark, folder, "dbsnp_lines")), coding)


def matched_tables_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Counterparts of the transcripts of every ``refGene.txt`` in ``genepred_lines``."""
    return match_gene_tables(read_genepred(read_table(spark, folder, "genepred_lines")))
