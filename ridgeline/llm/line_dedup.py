"""Removal of a site's boilerplate lines by how many of its pages carry them.

A line that stands on more than a given share of a site's pages (a licence note, a
greeting, a navigation line) says nothing about any one of them.  Relative to the
site, the rule is the same for sites of ten pages and of ten million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.lookups import MAX_BYTES
from ridgeline.sources.scratch import fresh_folder

# Tasks that share the pages of one site when the lines are too many to go to every executor.
PARTS = 64


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, site: str, text: str, ratio: float) -> DataFrame:
    """(site, lines): the keys of lines on more than ``ratio`` of the site's pages.

    A line counts once per page, and one that a single page carries is no boilerplate.
    A site has at most (mean distinct lines per page) / ``ratio`` such lines, so the
    array stays short however large the site is.
    """
    site_key = F.coalesce(F.col(site), F.lit(""))
    # The page itself is not shuffled: distinct lines are taken within each text.
    lines = pages.select(site_key.alias("site"), F.explode(F.array_distinct(F.transform(
        F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != ""), _line_key))).alias("line"))
    carried = lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("carried")).where("carried > 1")
    totals = pages.groupBy(site_key.alias("site")).agg(F.count(F.lit(1)).alias("pages"))
    # One row per line is left here, and one per site.
    common = carried.join(totals, "site").where(F.col("carried") > F.lit(ratio) * F.col("pages"))
    return common.groupBy("site").agg(F.collect_list("line").alias("lines"))


def _with_site_lines(pages: DataFrame, common: DataFrame, max_bytes: int) -> DataFrame:
    """(page, site, lines): each page with its site's lines.

    Up to ``max_bytes``, as measured, the lines go to every executor and the pages stay where
    they are.  Beyond, a site's pages are shuffled in PARTS parts, each with a copy of its lines.
    """
    spark = pages.sparkSession
    path = fresh_folder(spark, "site-lines")
    common.write.parquet(path)
    common = spark.read.parquet(path)
    held = common.agg(F.sum(F.octet_length("site") + 8 * F.size("lines") + 64)).first()[0] or 0
    if held <= max_bytes:
        return pages.join(F.broadcast(common), "site", "left")
    parts = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64("page"), F.lit(PARTS)).cast("int")
    return pages.withColumn("part", part).join(parts, ["site", "part"], "left")


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.02,
                     max_bytes: int = MAX_BYTES) -> DataFrame:
    """Every page with its boilerplate lines removed: the page's columns and ``n_lines``, ``n_dropped``.

    Lines are compared without outer spaces; blank lines are neither counted nor
    dropped.  A NULL site is a site of its own, shared by all such pages.  A NULL text
    stays NULL with no lines.  Input columns named like the new ones are replaced;
    all others stay, whatever their names.
    """
    given = pages.drop("n_lines", "n_dropped")
    whole = given.select(F.struct(*given.columns).alias("page"), F.coalesce(F.col(site), F.lit("")).alias("site"))
    joined = _with_site_lines(whole, boilerplate_lines(pages, site, text, ratio), max_bytes)
    split = joined.select("page", F.col("lines").alias("common"), F.split(F.col("page")[text], "\n").alias("own"))
    keep = F.when(F.col("common").isNull(), F.col("own")).otherwise(F.filter(
        "own", lambda x: (F.trim(x) == "") | ~F.array_contains("common", _line_key(x))))
    kept = split.withColumn("kept", keep)
    columns = [(F.array_join("kept", "\n") if c == text else F.col("page")[c]).alias(c) for c in given.columns]
    count = lambda a: F.coalesce(F.size(a), F.lit(0)).cast("long")
    filled = F.col("own").isNotNull()
    return kept.select(*columns, F.when(filled, count("own")).otherwise(0).alias("n_lines"),
                       F.when(filled, count("own") - count("kept")).otherwise(0).alias("n_dropped"))
