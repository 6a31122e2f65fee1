"""Local staged and published file trees held as the ``local_files`` table.

MD5 is a built-in expression. The classic 16-bit BSD block sum (rotate right by one bit, then add
the byte) needs each byte's result for the next, so it runs in Python over blocks of bytes.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqlake.functions import base_name
from seqlake.session import read_table


def block_sum(blocks: Iterable[bytes]) -> str:
    """``<16-bit sum as 5 digits>_<1024-byte blocks>`` of the bytes in ``blocks``."""
    total = size = 0
    for block in blocks:
        size += len(block)
        for byte in block:
            total = ((total >> 1) + ((total & 1) << 15) + byte) & 0xFFFF
    return f"{total:05d}_{-(-size // 1024)}"


@F.arrow_udf(T.StringType())
def _block_sums(contents: pa.Array) -> pa.Array:
    return pa.array([None if content is None else block_sum([content]) for content in (c.as_py() for c in contents)], pa.string())


def bsd_sum(content: Column) -> Column:
    """The block sum of a binary column, NULL for NULL."""
    return _block_sums(content)


def checksum_files(local_files: DataFrame) -> DataFrame:
    """MD5 and BSD sum of every file (directories skipped)."""
    files = local_files.where(~F.col("is_dir"))
    content = F.coalesce(F.col("content"), F.lit(b"").cast("binary"))
    return files.select(
        "root",
        "rel_path",
        F.octet_length(content).cast("bigint").alias("size"),
        F.md5(content).alias("md5"),
        bsd_sum(content).alias("bsd_sum"),
    )


def classify_files(local_files: DataFrame) -> DataFrame:
    """Staged files labelled gzip, tar or plain by suffix (any case), with the unpacked name."""
    files = local_files.where((F.col("root") == "staging") & ~F.col("is_dir"))
    name = base_name(F.col("rel_path"))
    lower = F.lower(name)
    suffix_len = (
        F.when(lower.endswith(".tar.gz"), 7)
        .when(lower.endswith(".tar"), 4)
        .when(lower.endswith(".gz"), 3)
        .otherwise(0)
    )
    kind = F.when(lower.endswith(".tar.gz") | lower.endswith(".tar"), "tar").when(
        lower.endswith(".gz"), "gzip"
    ).otherwise("plain")
    return files.select(
        "rel_path",
        name.alias("file_name"),
        kind.alias("kind"),
        F.substring(name, F.lit(1), F.length(name) - suffix_len).alias("unpacked"),
    )


def ignored_when_new(rel_path: Column) -> Column:
    """Whether a file's name keeps it from being published: hidden, temporary or compressed."""
    name = base_name(rel_path)
    return name.startswith(".") | name.contains("~") | name.contains(".gz")


def publish_diff(local_files: DataFrame) -> DataFrame:
    """Staged entries to copy into the published tree: ``new`` or ``changed``.

    Bytes are compared through a SHA-256 digest computed before the join, so the shuffle moves
    digests, not file contents.
    """
    def side(root: str, prefix: str) -> DataFrame:
        return local_files.where(F.col("root") == root).select(
            "rel_path",
            F.col("is_dir").alias(f"{prefix}_is_dir"),
            F.col("size").alias(f"{prefix}_size"),
            F.sha2(F.col("content"), 256).alias(f"{prefix}_digest"),
        )

    joined = side("staging", "s").join(side("published", "p"), "rel_path", "left")
    absent = F.col("p_is_dir").isNull()
    new = absent & (F.col("s_is_dir") | ~ignored_when_new(F.col("rel_path")))
    differs = ~F.col("s_is_dir") & ~absent & (
        ~F.col("s_size").eqNullSafe(F.col("p_size")) | ~F.col("s_digest").eqNullSafe(F.col("p_digest"))
    )
    reason = F.when(new, "new").when(differs, "changed")
    return joined.select("rel_path", F.col("s_is_dir").alias("is_dir"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def staged_copies(paths: DataFrame, local_files: DataFrame) -> DataFrame:
    """The ``paths`` rows whose file is staged, with its place in the tree (``rel_path``).

    A quarterly collection's files are looked for in the latest quarter that it has staged.
    """
    staged = local_files.where((F.col("root") == "staging") & ~F.col("is_dir")).select("rel_path")
    part = F.split("rel_path", "/")
    quarters = staged.where(F.col("rel_path").rlike("^[^/]+/[^/]+/[0-9]{4}-[1-4]/")).groupBy(
        F.get(part, 0).alias("source"), F.get(part, 1).alias("name")).agg(F.max(F.get(part, 2)).alias("_quarter"))
    in_quarter = F.concat_ws("/", "source", "name", "_quarter", "filename")
    place = F.when(F.col("layout") == "quarterly", in_quarter).otherwise(F.col("local_path"))
    return paths.join(quarters, ["source", "name"], "left").withColumn("rel_path", place).drop("_quarter").join(staged.distinct(), "rel_path")


def checksums_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """MD5 and BSD sum of every file in ``local_files``."""
    return checksum_files(read_table(spark, folder, "local_files"))


def classified_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Kind and unpacked name of every staged file in ``local_files``."""
    return classify_files(read_table(spark, folder, "local_files"))


def publish_diff_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Staged entries of ``local_files`` that publishing would copy."""
    return publish_diff(read_table(spark, folder, "local_files"))


# Reference SQL (DuckDB) for the file classification and the publish diff.
CLASSIFY_FILES_SQL = r"""
WITH f AS (
  SELECT rel_path, split_part(rel_path, '/', -1) AS file_name FROM local_files
  WHERE root = 'staging' AND NOT is_dir
), k AS (
  SELECT *, CASE WHEN lower(file_name) LIKE '%.tar.gz' THEN 7 WHEN lower(file_name) LIKE '%.tar' THEN 4
                 WHEN lower(file_name) LIKE '%.gz' THEN 3 ELSE 0 END AS n
  FROM f
)
SELECT rel_path, file_name,
       CASE WHEN n IN (7, 4) THEN 'tar' WHEN n = 3 THEN 'gzip' ELSE 'plain' END AS kind,
       left(file_name, length(file_name) - n) AS unpacked
FROM k
"""

PUBLISH_DIFF_SQL = r"""
WITH s AS (SELECT * FROM local_files WHERE root = 'staging'),
     p AS (SELECT * FROM local_files WHERE root = 'published')
SELECT s.rel_path, s.is_dir,
       CASE WHEN p.rel_path IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM s LEFT JOIN p ON s.rel_path = p.rel_path
WHERE (p.rel_path IS NULL AND (s.is_dir OR NOT (
         starts_with(split_part(s.rel_path, '/', -1), '.')
         OR contains(split_part(s.rel_path, '/', -1), '~')
         OR contains(split_part(s.rel_path, '/', -1), '.gz'))))
   OR (p.rel_path IS NOT NULL AND NOT s.is_dir AND (s.size IS DISTINCT FROM p.size OR s.content IS DISTINCT FROM p.content))
"""
