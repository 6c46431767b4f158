"""URL filters: allow and block rules looked up by the hashes of host-suffix and path-prefix expressions.

A rule names a host and the start of a path.  It fits that host and all its
subdomains when the URL's path starts with the rule's path.  Each URL is
expanded into the expressions a rule could have; these meet the rules in an
equi-join on a short hash prefix, the full digest confirms the match, and of
several fitting rules the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.llm.text import ascii_lower, keeps_all_columns

#: Hexadecimal digits of a digest that the join compares first.
PREFIX_DIGITS = 8
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_ADDED = ("host", "path", "rule", "verdict")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


@keeps_all_columns
def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the host, path, deciding rule and verdict of each row's URL.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  The longest
    fitting rule decides, then the one with the longer host, then a block.
    Where none fits, ``rule`` is null and the verdict is ``default``.

    A null URL and one without ``://`` have an empty host and path, which no
    rule fits.  Repeated rows stay repeated, repeated rules count once, and
    rules with a null or an empty host are left out.  Columns of ``pages`` named host, path, rule
    or verdict are replaced.  Without rules every row gets the default.
    """
    parts = pages.withColumn("_host", url_host(F.col(url))).withColumn("_path", url_path(F.col(url)))
    listed = rules.where("host != '' and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
    )
    # Only expressions of a shape that some rule has can match, so a URL with many slashes costs no more.
    # There are at most as many shapes as label counts times path lengths.
    shapes = [tuple(r) for r in listed.select("labels", "path_length").distinct().collect()]
    decided = _decide(parts.select("_host", "_path").distinct(), listed, shapes)
    judged = parts.join(decided, ["_host", "_path"], "left")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in _ADDED]
    return judged.select(
        *kept,
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce(F.col("_best.verdict"), F.lit(default)).alias("verdict"),
    )


def _expressions(shapes: list[tuple[int, int]]) -> Column:
    """The host-suffix and path-prefix expressions of a URL, one for each shape that it is long enough for."""
    labels = F.size(F.split("_host", r"\."))
    made = [
        F.when(
            (labels >= n) & (F.length("_path") >= length),
            F.concat(F.substring_index("_host", ".", -n), F.substring("_path", 1, length)),
        )
        for n, length in shapes
    ]
    return F.array_compact(F.array(*made)) if made else F.array().cast("array<string>")


def _decide(urls: DataFrame, listed: DataFrame, shapes: list[tuple[int, int]]) -> DataFrame:
    """The best fitting rule of each host and path that has one."""
    digest = lambda c: F.sha2(F.col(c), 256)
    looked_up = urls.select("_host", "_path", F.explode(_expressions(shapes)).alias("expression")).select(
        "_host", "_path", digest("expression").alias("url_digest")
    )
    hashed = listed.withColumn("rule_digest", digest("rule"))
    short = [F.substring(c, 1, PREFIX_DIGITS) for c in ("url_digest", "rule_digest")]
    rank = F.struct(
        F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict"
    )
    return (
        looked_up.withColumn("short", short[0])
        .join(hashed.withColumn("short", short[1]), "short")
        .where("url_digest = rule_digest")
        .groupBy("_host", "_path")
        .agg(F.max(rank).alias("_best"))
    )
