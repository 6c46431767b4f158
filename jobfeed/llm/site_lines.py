"""Line dedup: boilerplate lines, found by their share of the pages of their site.

Menus, banners and notices stand on many pages of one site.  For each site the
pages that hold a line are divided by all its pages, and lines above a ratio
are dropped from that site's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.llm.text import keeps_all_columns
from jobfeed.session import Scratch

#: A line on a greater share of a site's pages than this is boilerplate.
MAX_RATIO = 0.1
#: On fewer pages than this a line is never boilerplate, whatever its share.
LEAST_PAGES = 5


@keeps_all_columns
def drop_site_boilerplate(
    pages: DataFrame,
    text: str = "text",
    site: str = "source",
    max_ratio: float = MAX_RATIO,
    least_pages: int = LEAST_PAGES,
    scratch: Scratch | None = None,
) -> DataFrame:
    """``pages`` without the boilerplate lines of their sites, and ``n_dropped``, the number of lines dropped.

    Lines are compared without the white space around them; blank lines are
    never boilerplate.  Pages of one site with the same text count as one
    page, so a much-copied text does not turn into boilerplate.  A page whose
    lines are all boilerplate keeps an empty text.

    Pages with a null site or text are left as they are; so is a site with
    fewer than ``least_pages`` pages.  Repeated rows stay.  A column of
    ``pages`` named n_dropped is replaced.
    """
    scratch = scratch or Scratch(pages.sparkSession)
    common = scratch.keep(boilerplate_lines(pages, text, site, max_ratio, least_pages))
    lines = F.split(F.col(text), "\n")
    is_common = lambda line: F.array_contains("_common", F.xxhash64(_bare(line)))
    kept = F.filter(lines, lambda line: ~is_common(line))
    marked = pages.join(common.withColumnRenamed("site", "_site"), F.col(site) == F.col("_site"), "left").withColumn(
        "_kept", F.when(F.col("_common").isNotNull(), kept)
    )
    changed = F.size("_kept") < F.size(lines)
    left = F.when(F.exists("_kept", lambda line: _bare(line) != ""), F.array_join("_kept", "\n")).otherwise("")
    out = [
        F.when(changed, left).otherwise(F.col(text)).alias(text) if c == text else F.col(f"`{c}`")
        for c in pages.columns
        if c != "n_dropped"
    ]
    dropped = F.when(changed, F.size(lines) - F.size("_kept")).otherwise(0)
    return marked.select(*out, dropped.alias("n_dropped"))


def _bare(line: Column) -> Column:
    """A line without the white space around it."""
    return F.btrim(line, F.lit(" \t\r\v\f\u00a0"))


def boilerplate_lines(pages: DataFrame, text: str, site: str, max_ratio: float, least_pages: int) -> DataFrame:
    """(site, _common): the hashes of each site's boilerplate lines.

    A site has at most its mean number of lines per page divided by
    ``max_ratio`` of them, so the arrays stay small whatever its size.
    """
    given = pages.where(F.col(site).isNotNull() & F.col(text).isNotNull()).select(
        F.col(site).alias("site"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("page")
    )
    totals = given.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("n_pages"))
    hashes = F.array_distinct(
        F.transform(F.filter(F.split("text", "\n"), lambda x: _bare(x) != ""), lambda x: F.xxhash64(_bare(x)))
    )
    counts = (
        given.select("site", "page", F.explode(hashes).alias("line"))
        .distinct()
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_pages)
    )
    return (
        counts.join(totals, "site")
        .where(F.col("n") > F.col("n_pages") * max_ratio)
        .groupBy("site")
        .agg(F.collect_list("line").alias("_common"))
    )
