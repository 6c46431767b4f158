"""Secret scans: credentials in texts, told apart by how many owners have the same value.

Patterns find candidates with their places.  The value of each candidate is
then counted over the whole corpus by distinct owners and repositories: a key
that many owners have is a copied example, one that a single owner has looks
live.  Candidates of the loose patterns, which also match harmless text, are
reported only when they look live.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from jobfeed.llm.text import keeps_all_columns, row_key
from jobfeed.session import Scratch

#: A value found with more distinct owners than this is a copied example.
MAX_LIVE_OWNERS = 2
#: One owner may use a credential in a few places; one that stands in more is an example handed around.
MAX_LIVE_REPOSITORIES = 10


@dataclass(frozen=True)
class Kind:
    """A kind of secret: its pattern, the group that holds the value and the least length of that value."""

    name: str
    pattern: str
    value: int
    least: int
    strict: bool = True


KINDS = (
    Kind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        6,
    ),
    # Runs of one character class cannot hold a longer match inside a shorter one, so these state the length themselves.
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
    Kind("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}", 0, 40, strict=False),
    Kind("service_token", r"(?:gh[pousr]_|xox[abp]-|sk_live_|glpat-)[A-Za-z0-9_-]{16,}", 0, 20, strict=False),
    Kind("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30, strict=False),
)


def _matches(text: Column, kind: Kind) -> Column:
    """Every match of a kind with the number of characters before it since the last one, leftmost first.

    ``\\G`` ties each search to the end of the match before, so the text is
    read once.  The cheaper test first keeps most texts out of it.
    """
    stepwise = rf"\G((?s:.*?))({kind.pattern})"
    found = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, F.lit(stepwise), F.lit(1)), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(stepwise), F.lit(2)).alias("match"),
        F.regexp_extract_all(text, F.lit(stepwise), F.lit(2 + kind.value)).alias("value"),
    )
    return F.when(text.rlike(kind.pattern), found)


@keeps_all_columns
def find_secrets(
    docs: DataFrame,
    text: str = "text",
    owner: str = "source",
    repository: str = "doc_id",
    max_live_owners: int = MAX_LIVE_OWNERS,
    max_live_repositories: int = MAX_LIVE_REPOSITORIES,
    scratch: Scratch | None = None,
) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind_order, kind, end, value_hash, owners, repositories, live).

    Places count code points from 0, with the end exclusive; the array is in
    the order of start and kind.  Matches of one kind do not overlap, those of
    different kinds may.  ``live`` tells values that at most
    ``max_live_owners`` owners have, in at most ``max_live_repositories`` repositories.

    A null or empty text has an empty array.  A null owner or repository counts as
    one owner or repository of its own.  Repeated rows each get the same
    secrets.  A column of ``docs`` named secrets is replaced.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    given = docs.drop("secrets").withColumn("_key", row_key(repository, owner, text))
    none = F.lit("\0")
    rows = given.select(
        "_key",
        F.coalesce(F.col(owner).cast("string"), none).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), none).alias("repository"),
        F.array(*[_matches(F.col(text), k) for k in KINDS]).alias("found"),
    ).where(F.exists("found", F.isnotnull))
    each = (
        rows.select("_key", "owner", "repository", F.posexplode("found").alias("kind_order", "matches"))
        .select("_key", "owner", "repository", "kind_order", F.posexplode("matches").alias("n", "m"))
        .select(
            "_key",
            "owner",
            "repository",
            "kind_order",
            "n",
            F.col("m.gap").alias("gap"),
            F.length("m.match").alias("length"),
            F.length("m.value").alias("value_length"),
            F.xxhash64("m.value").alias("value_hash"),
        )
    )
    each = scratch.keep(each)
    # Repeated rows share a key, so each of their matches is taken once.
    before = W.partitionBy("_key", "kind_order").orderBy("n")
    placed = each.dropDuplicates(["_key", "kind_order", "n"]).withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
    least = F.element_at(F.array(*[F.lit(k.least) for k in KINDS]), F.col("kind_order") + 1)
    placed = placed.where(F.col("value_length") >= least)
    spread = _ownership(each)
    strict = F.element_at(F.array(*[F.lit(k.strict) for k in KINDS]), F.col("kind_order") + 1)
    name = F.element_at(F.array(*[F.lit(k.name) for k in KINDS]), F.col("kind_order") + 1)
    is_live = (F.col("owners") <= max_live_owners) & (F.col("repositories") <= max_live_repositories)
    secret = F.struct(
        (F.col("end") - F.col("length")).alias("start"),
        "kind_order",
        name.alias("kind"),
        "end",
        "value_hash",
        "owners",
        "repositories",
        is_live.alias("live"),
    )
    gathered = (
        placed.join(spread, "value_hash")
        .where(strict | is_live)
        .groupBy("_key")
        .agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    )
    empty = F.array().cast(gathered.schema["secrets"].dataType)
    return given.join(gathered, "_key", "left").drop("_key").withColumn("secrets", F.coalesce("secrets", empty))


def _ownership(each: DataFrame) -> DataFrame:
    """Distinct owners and repositories of every value, counted in steps so that no value's rows meet in one task."""
    count = lambda c: (
        each.groupBy("value_hash", c).agg(F.lit(1).alias("one")).groupBy("value_hash").agg(F.count("one").alias("n"))
    )
    return (
        count("owner")
        .withColumnRenamed("n", "owners")
        .join(count("repository").withColumnRenamed("n", "repositories"), "value_hash")
    )
