"""Benchmark decontamination: which documents hold passages of test items, by a prefix-filtered join.

An item is looked for in windows of consecutive words.  A document that holds
a window must hold its two rarest words at their distance, so only those join
windows and documents.  Position and length then say where the window would
lie, and the words there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.llm.text import NOT_WORD, ascii_lower, keeps_all_columns, row_key
from jobfeed.session import Scratch

WINDOW_WORDS = 13
#: Rarest words of a window that a document must have in their places before the rest is compared.
PREFIX_WORDS = 2
#: A document is contaminated when at least this share of its words lies in windows.
LEAST_SHARE = 0.05
_ADDED = ("n_words", "n_hit", "items")


def words(text: Column) -> Column:
    """The words of a text in order, as they are written; an empty string may follow the last one."""
    return F.split(F.regexp_replace(text, f"^{NOT_WORD}", ""), NOT_WORD)


def count_words(text: Column) -> Column:
    """The number of words of a text; null for null."""
    cut = words(text)
    return (F.size(cut) - (F.element_at(cut, -1) == "").cast("int")).cast("long")


def item_windows(items: DataFrame, text: str, item: str, size: int = WINDOW_WORDS) -> DataFrame:
    """(item, window): the distinct runs of ``size`` words of each item; a shorter item is one window."""
    listed = items.select(F.col(item).alias("item"), F.filter(words(ascii_lower(F.col(text))), lambda w: w != "").alias("w")).where(
        "size(w) > 0"
    )
    length = F.least(F.size("w"), F.lit(size))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    return listed.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("window")).distinct()


@keeps_all_columns
def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item: str = "item_id",
    size: int = WINDOW_WORDS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words within a window of any item) and ``items`` (the ids found, as sorted strings).

    Both texts are compared with A to Z lower-cased.  A null or empty text has no
    words and holds nothing; an item without words is not looked for, and one
    with a null id counts for ``n_hit`` but is not listed.  Repeated rows get
    the same result.  Columns of ``docs`` with these three names are replaced.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    given = docs.drop(*_ADDED).withColumn("_key", row_key(text))
    sought = scratch.keep(item_windows(items, text, item, size))
    windows = sought.select("window").distinct()
    # Words are joined in lower case beyond A to Z too: that never loses a match, and the comparison below is exact.
    doc_words = words(_folded(F.col(text)))
    window_words = windows.select("window", F.posexplode("window").alias("at", "word")).withColumn("word", _folded(F.col("word")))
    # Kept tables have a known size: if small, the planner sends them to the documents, whose words then need no shuffle.
    sought_words = scratch.keep(window_words.select("word").distinct())
    rarity = scratch.keep(
        given.select(F.explode(doc_words).alias("word"))
        .join(sought_words, "word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A window with a word that no document has drops out here.
    ranked = (
        window_words.join(rarity, "word", "left")
        .groupBy("window")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at"))).alias("r"))
        .where(F.col("r")[0]["n"] > 0)
    )
    prefix = scratch.keep(
        ranked.select(
            F.size("window").alias("length"),
            F.xxhash64("window").alias("hash"),
            F.posexplode(F.slice("r", 1, PREFIX_WORDS)).alias("nth", "r"),
        ).select("r.word", "r.at", "length", "hash", F.expr("shiftleft(1, nth)").alias("bit"))
    )
    all_bits = F.expr(f"shiftleft(1, least(length, {PREFIX_WORDS})) - 1")
    places = (
        given.select("_key", F.posexplode(doc_words).alias("place", "word"))
        .join(prefix, "word")
        .where("place >= at")
        .groupBy("_key", (F.col("place") - F.col("at")).alias("start"), "length", "hash")
        .agg(F.bit_or("bit").alias("bits"))
        .where(F.col("bits") == all_bits)
    )
    candidates = scratch.keep(places.groupBy("_key").agg(F.collect_list(F.struct("start", "length", "hash")).alias("places")))
    # Candidates grow with the documents, so they are never worth sending to every executor.
    read = given.select("_key", F.col(text).alias("text")).join(candidates.hint("merge"), "_key").select(
        "_key", "places", words(ascii_lower(F.col("text"))).alias("w")
    )
    there = F.transform(
        "places", lambda p: F.struct(p["start"].alias("start"), p["hash"].alias("hash"), F.slice("w", p["start"] + 1, p["length"]).alias("window"))
    )
    same = F.filter(there, lambda p: F.xxhash64(p["window"]) == p["hash"])
    hits = read.select("_key", F.explode(same).alias("p")).select("_key", "p.start", "p.window").join(sought, "window")
    # Overlapping windows count each word once: a window adds what lies beyond the end of those before it.
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.size("window")).alias("end"))))
    zero = F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        "spans",
        zero,
        lambda a, s: F.struct(
            F.greatest(a["until"], s["end"]).alias("until"),
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["until"], s["start"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    found = (
        hits.groupBy("_key")
        .agg(spans.alias("spans"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
        .select("_key", covered.alias("n_hit"), "items")
    )
    return (
        given.withColumn("n_words", F.coalesce(count_words(F.col(text)), F.lit(0)))
        .join(scratch.keep(found), "_key", "left")
        .drop("_key")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    )


def _folded(text: Column) -> Column:
    """Lower case, the same for a word in a text and alone: a final sigma depends on what follows it."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def is_contaminated(least_share: float = LEAST_SHARE) -> Column:
    """Whether at least a share of a document's words lies in windows of items."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.ceil(F.col("n_words") * F.lit(least_share) - F.lit(1e-9)))
