"""Find the genome beside a table, and read pieces of it without loading whole chromosomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlake.sources.fasta import DEFAULT_CHUNK, chunk_stats

#: A piece of a genome record, 0-based, its end excluded.
PLACE = ["genome", "record_line", "start", "end"]


def directory(path: str) -> Column:
    """The part of a path before its last '/', '' without one."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def genome_folder(path: str) -> Column:
    """The folder of chromosome files beside a table."""
    return F.concat_ws("/", F.when(directory(path) != "", directory(path)), F.lit("chromFa"))


def chromosomes(chunks: DataFrame) -> DataFrame:
    """Each folder's sequence names: folder, chrom, how many records have it, and one of them.

    ``record`` holds path, record_line and length.
    """
    return chunk_stats(chunks).groupBy(directory("path").alias("folder"), F.col("seq_id").alias("chrom")).agg(
        F.count("*").alias("records"), F.min(F.struct("path", "record_line", "length")).alias("record")
    )


def bases_between(places: DataFrame, chunks: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The upper-case ``bases`` of each distinct place (see ``PLACE``) that is not empty."""
    size = F.lit(chunk).cast("long")
    wanted = places.select(*PLACE).where(F.col("start") < F.col("end")).distinct()
    pieces = wanted.select("*", (F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((F.col("end") - 1) / size)))).alias("n"))
    here = chunks.select(F.col("path").alias("genome"), "record_line", "offset", "bases")
    low, high = F.greatest("offset", "start"), F.least(F.col("offset") + size, F.col("end"))
    piece = F.substring("bases", (low - F.col("offset") + 1).cast("int"), (high - low).cast("int"))
    # Spark cuts the pieces out before this shuffle; inside the aggregation every place would bring whole chunks.
    found = pieces.withColumn("offset", F.col("n") * size).join(here, ["genome", "record_line", "offset"]).select(*PLACE, "offset", piece.alias("piece")).repartition(*PLACE)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", "piece"))), lambda x: x["piece"]), "")
    return found.groupBy(*PLACE).agg(F.upper(joined).alias("bases"))
