"""Drop boilerplate lines: lines that a site repeats on many of its pages.

The share is relative to the site, so a menu on every page of a small site goes while a phrase
that many sites use once stays. A site cannot have many such lines: each stands on a fixed share
of its pages. They are therefore gathered for each site and meet its pages in one join; pages of
a large site are spread over several keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.session import read_table

#: A line on more than this share of a site's pages is boilerplate. Sentences written for one page do
#: not recur on others by chance. Brief ones such as "Yes." do, but seldom on more than one page in
#: some hundreds; a notice or menu that only a small section of a site has is well above that.
RATIO = 0.002
#: Up to this many pages may share a line by chance, unless they are more than this share of the site.
BY_CHANCE, LARGE_SHARE = 3, 0.05
#: A line on fewer pages is never boilerplate, however small the site is.
LEAST_PAGES = 3
#: Keys over which the pages of one site are spread.
SPREAD = 64


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The hashed boilerplate lines of each site. ``pages`` has columns site and text.

    A line counts once for a page, without the spaces around it. Blank lines never count. Pages of a
    site with the same lines count as one, or else a page copied a few times would lose its whole
    text. Pages without a site are one site together.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_key))
    pages = pages.select("site", lines.alias("lines")).distinct()
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("pages"))
    totals = pages.groupBy(F.col("site").alias("of")).agg(F.count("*").alias("total"))
    common = counts.where(F.col("pages") >= least_pages).join(totals, F.col("site").eqNullSafe(F.col("of")))
    by_chance = F.least(F.lit(float(BY_CHANCE)), F.col("total") * LARGE_SHARE)
    return common.where(F.col("pages") > F.greatest(F.col("total") * ratio, by_chance)).groupBy("site").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(documents: DataFrame, site: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Remove the boilerplate lines of every document's site from its text.

    Keeps all rows and columns, whatever their names; an n_chars column follows the new text. A
    null text stays null, and a text of boilerplate only becomes empty.
    """
    common = boilerplate_lines(documents.select(F.col(site).alias("site"), "text"), ratio, least_pages)
    common = common.select("site", "lines", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    rows = documents.select(F.struct("*").alias("row"), F.pmod(F.xxhash64("text"), F.lit(SPREAD)).cast("int").alias("spread"))
    found = rows.join(common, F.col(f"row.{site}").eqNullSafe(F.col("site")) & (F.col("spread") == F.col("part")), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda x: (F.trim(x) == "") | ~F.array_contains("lines", _line_key(x)))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    found = found.select("row", text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def deduped_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return drop_boilerplate(read_table(spark, folder, "documents"))
