"""FASTA text lines to sequence records cut into fixed-size chunks.

A chromosome can be hundreds of millions of bases on millions of lines, so nothing here groups
a whole file or a whole record into one task. Each line's record and base offset come from a
two-level prefix sum:

1. lines are cut into blocks of ``BLOCK_LINES`` consecutive line numbers; a window inside each
   block gives the running base count and the last header seen;
2. one small row per block carries the block's totals, and a window over the blocks of a file
   (a few thousand rows even for a whole genome) gives what precedes each block;
3. an equi-join on (path, block) combines the two.

Chunks are then built from line pieces grouped by (path, record, chunk number), a group of at
most ``chunk / line width + 1`` pieces. Record statistics are partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqlake.session import materialize, read_table

BLOCK_LINES = 4096
DEFAULT_CHUNK = 10_000


def assign_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per FASTA line: its record (the header's ``record_line``) and base offset in the record.

    Output: path, line_no, is_header, text (line without trailing white space), length (bases
    on the line, 0 for headers), record_line, offset (bases of the record before this line).
    Lines before a file's first header get a NULL record_line.
    """
    text = F.regexp_replace(F.col("line"), r"\s+$", "")
    base = lines.select(
        "path",
        F.col("line_no").cast("long").alias("line_no"),
        text.alias("text"),
        F.col("line").startswith(">").alias("is_header"),
    ).select(
        "*",
        F.when(F.col("is_header"), F.lit(0)).otherwise(F.length("text")).cast("long").alias("length"),
        F.floor(F.col("line_no") / block_lines).alias("block"),
    )
    in_block = Window.partitionBy("path", "block").orderBy("line_no")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    local = base.select(
        "*",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("cum_in_block"),
    ).select(
        "*",
        F.last(F.when(F.col("is_header"), F.col("line_no")), ignorenulls=True).over(upto).alias("hdr_line_in_block"),
        F.last(F.when(F.col("is_header"), F.col("cum_in_block")), ignorenulls=True).over(upto).alias("hdr_cum_in_block"),
    )
    blocks = local.groupBy("path", "block").agg(
        F.sum("length").alias("block_bases"),
        F.max(F.when(F.col("is_header"), F.col("line_no"))).alias("block_hdr_line"),
        F.max_by(F.when(F.col("is_header"), F.col("cum_in_block")), F.when(F.col("is_header"), F.col("line_no"))).alias(
            "block_hdr_cum"
        ),
    )
    by_block = Window.partitionBy("path").orderBy("block")
    prior = by_block.rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(
        "*", F.coalesce(F.sum("block_bases").over(prior), F.lit(0)).alias("cum_before")
    ).select(
        "path",
        "block",
        "cum_before",
        F.last("block_hdr_line", ignorenulls=True).over(prior).alias("prev_hdr_line"),
        F.last(F.col("cum_before") + F.col("block_hdr_cum"), ignorenulls=True).over(prior).alias("prev_hdr_global"),
    )
    joined = local.join(prefix, ["path", "block"])
    global_offset = F.col("cum_before") + F.col("cum_in_block")
    in_block_hdr_global = F.col("cum_before") + F.col("hdr_cum_in_block")
    return joined.select(
        "path",
        "line_no",
        "is_header",
        "text",
        "length",
        F.coalesce("hdr_line_in_block", "prev_hdr_line").alias("record_line"),
        (global_offset - F.when(F.col("hdr_line_in_block").isNotNull(), in_block_hdr_global).otherwise(
            F.col("prev_hdr_global")
        )).alias("offset"),
    )


def _header_parts(header: Column) -> tuple[Column, Column]:
    """The name and the description, NULL without one, on a header line."""
    description = F.regexp_replace(F.regexp_extract(header, r"^>\S*(.*)$", 1), r"^\s+|\s+$", "")
    return F.regexp_extract(header, r"^>(\S*)", 1).alias("seq_id"), F.when(description != "", description).alias("description")


def _counted(rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Length, N count, lower-case count and G/C count of all rows with equal ``keys``."""

    def count_of(pattern: str) -> Column:
        return F.coalesce(F.sum(F.length(F.regexp_replace("bases", pattern, ""))), F.lit(0)).cast("long")

    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("length"),
        count_of("[^Nn]").alias("n_bases"),
        count_of("[^a-z]").alias("masked"),
        count_of("[^GCgc]").alias("gc"),
        *more,
    )


def record_stats(assigned: DataFrame) -> DataFrame:
    """Per record: length, N count, lower-case count and G/C count (a partial aggregation)."""
    rows = assigned.where(F.col("record_line").isNotNull()).select(
        "path", "record_line", "length",
        F.when(F.col("is_header"), F.col("text")).alias("header"),
        F.when(~F.col("is_header"), F.col("text")).alias("bases"),
    )
    records = _counted(rows, ["path", "record_line"], F.max("header").alias("header"))
    return records.select("*", *_header_parts(F.col("header"))).select(
        "path", "seq_id", "record_line", "description", "length", "n_bases", "masked", "gc"
    )


def read_fasta_chunks(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Records as chunks: path, record_line, seq_id, description, offset, bases.

    ``offset`` is a multiple of ``chunk``; only a record's last chunk may be shorter, and a
    record without bases gives one chunk with offset 0 and bases ''. The chunks are saved in the
    shared folder, so that whatever uses them several times reads the text lines once.
    """
    assigned = assign_records(lines).where(F.col("record_line").isNotNull() & (F.col("is_header") | (F.col("length") > 0)))
    o = F.col("offset")
    end = o + F.col("length")
    c = F.lit(chunk).cast("long")
    # A header is an empty piece in front of its record's first chunk.
    first = F.floor(o / c)
    exploded = assigned.select(
        "path", "record_line", "offset", "text", "length", "is_header",
        F.explode(F.sequence(first, F.greatest(first, F.floor((end - 1) / c)))).alias("chunk_no"),
    )
    lo = F.greatest(F.col("chunk_no") * c, o)
    hi = F.least((F.col("chunk_no") + 1) * c, end)
    piece = F.when(F.col("is_header"), "").otherwise(F.substring("text", (lo - o + 1).cast("int"), (hi - lo).cast("int")))
    pieces = exploded.select(
        "path",
        "record_line",
        "chunk_no",
        F.when(F.col("is_header"), F.col("text")).alias("header"),
        F.struct(o.alias("at"), piece.alias("piece")).alias("p"),
    )
    chunks = materialize(pieces.groupBy("path", "record_line", "chunk_no").agg(
        F.max("header").alias("header"),
        F.array_join(F.transform(F.array_sort(F.collect_list("p")), lambda x: x["piece"]), "").alias("bases"),
    ).select("path", "record_line", (F.col("chunk_no") * c).alias("offset"), "header", "bases"), "fasta-chunks")
    headers = chunks.where(F.col("header").isNotNull()).select("path", "record_line", *_header_parts(F.col("header")))
    return headers.join(chunks, ["path", "record_line"]).select(
        "path", "record_line", "seq_id", "description", "offset", "bases"
    )


def chunk_stats(chunks: DataFrame) -> DataFrame:
    """The rows of ``record_stats`` from a record's chunks instead of its lines."""
    return _counted(chunks.withColumn("length", F.length("bases").cast("long")), ["path", "seq_id", "record_line", "description"])


def read_fasta(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """FASTA records as (path, seq_id, description, offset, bases) chunks."""
    return read_fasta_chunks(lines, chunk).drop("record_line")


def fasta_from_tables(spark: SparkSession, folder: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every record of the ``fasta_lines`` table in chunks."""
    return read_fasta(read_table(spark, folder, "fasta_lines"), chunk)


def sequence_lengths_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record length, N, soft-masked and G/C counts over ``fasta_lines``."""
    stats = record_stats(assign_records(read_table(spark, folder, "fasta_lines")))
    return stats.select(
        "path", "seq_id", F.col("record_line").cast("int").alias("record_line"), "description",
        "length", "n_bases", "masked", "gc",
    )
