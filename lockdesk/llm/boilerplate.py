"""Boilerplate lines of a site: those that stand in more than a given share of its different texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize
from .sizes import join_small


def site_lines(pages: DataFrame, site: str, ratio: float, least_pages: int, same: float = 0.8) -> DataFrame:
    """(_site, _boilerplate): hashes of each site's lines on over ``ratio`` of its pages and on ``least_pages`` at least.

    Pages with the same text count as one.  So do versions of a text, else many near copies would make their own
    lines boilerplate: a page that consists of often repeated lines to ``same`` of its characters or more counts
    under the longest of them, together with all others like it.
    The number of lines is at most the site's mean lines per page over ``ratio``.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.struct(
        F.length(x).alias("size"), F.xxhash64(x).alias("line"))))
    texts = materialize(pages.where(F.col(site).isNotNull()).select(
        F.col(site).alias("_site"), F.xxhash64("text").alias("text"),
        F.coalesce(lines, F.array().cast("array<struct<size: int, line: bigint>>")).alias("lines")).distinct())
    total = texts.groupBy("_site").agg(F.count("*").alias("pages"))
    wide = (F.col("n") >= least_pages) & (F.col("n") > ratio * F.col("pages"))
    counts = texts.select("_site", F.explode("lines.line").alias("line")).groupBy("_site", "line").agg(F.count("*").alias("n"))
    often = (counts.where(F.col("n") >= least_pages).join(total, "_site").where(wide)
             .groupBy("_site").agg(F.collect_list("line").alias("often"), F.max("pages").alias("pages")))

    shared = F.filter("lines", lambda x: F.array_contains("often", x["line"]))
    size = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda sum, x: sum + x["size"])
    version = F.when(size("shared") >= same * size("lines"), F.array_max("shared")["line"]).otherwise(F.col("text"))
    holders = join_small(texts, often, "_site", size="sum(size(often))").withColumn("shared", shared).where("size(shared) > 0")
    versions = holders.select("_site", "pages", version.alias("version"), F.explode("shared.line").alias("line")).distinct()
    return (versions.groupBy("_site", "line").agg(F.count("*").alias("n"), F.max("pages").alias("pages")).where(wide)
            .groupBy("_site").agg(F.collect_list("line").alias("_boilerplate")))


def drop_boilerplate(pages: DataFrame, site: str = "source", ratio: float = 0.01, least_pages: int = 5,
                     count: str | None = "n_dropped_lines") -> DataFrame:
    """``pages`` without their site's boilerplate lines in ``text``, and their number in column ``count``, if it is named.

    Lines are compared whole, by 64-bit hash; blank ones stay.  A null text stays null, a page without
    a site is left as it is, and a page of boilerplate alone keeps an empty text.  A column of the name
    ``count`` is replaced; all others stay as they are.
    """
    found = join_small(pages.withColumn("_site", F.col(site)), site_lines(pages, site, ratio, least_pages), "_site",
                       size="sum(size(_boilerplate))")
    lines = F.split("text", "\n")
    hit = lambda x: F.array_contains("_boilerplate", F.xxhash64(x))
    kept = F.when(F.col("_boilerplate").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda x: ~hit(x)), "\n"))
    number = {count: F.coalesce(F.size(F.filter(lines, hit)), F.lit(0)).cast("long")} if count else {}
    return found.withColumns({"text": kept, **number}).drop("_site", "_boilerplate")
