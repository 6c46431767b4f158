"""Hand labels: matching them to posts, their agreement, and the keyword flags' accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.html import nfc
from jobfeed.functions.metrics import share
from jobfeed.functions.text import FLAG_KEYWORDS, SPACE_CLASS, WORD_CHARS, contains_any
from jobfeed.functions.time import to_datetime, week_start
from jobfeed.operators.util import with_totals

MASTODON = "mastodon"
TWITTER = "twitter"
FLAG_NAMES = ("contract", "parttime", "remote")


def landed_posts(toots: DataFrame, tweets: DataFrame) -> DataFrame:
    """The landed rows of both API feeds as (source, post_ref, text, created_at, loaded_at)."""
    columns = lambda source, text: [
        F.lit(source).alias("source"), F.col("id").cast("string").alias("post_ref"), F.col(text).alias("text"), "created_at", "loaded_at"
    ]
    return toots.select(*columns(MASTODON, "content")).unionByName(tweets.select(*columns(TWITTER, "text")))


def latest_post_texts(
    toots: DataFrame, tweets: DataFrame, require_text: bool = False, labels: DataFrame | None = None
) -> DataFrame:
    """One row per post (source, post_ref) with the text of its latest landed row.

    With ``labels`` only labelled posts are read on, so that no other text is shuffled.

    With ``require_text`` only rows with a non-null text are considered, so a
    post whose latest row lost its text keeps an earlier one.
    """
    rows = landed_posts(toots, tweets)
    if labels is not None:
        rows = rows.join(labels.select("source", "post_ref").distinct(), ["source", "post_ref"], "left_semi")
    if require_text:
        rows = rows.where(F.col("text").isNotNull())
    latest = F.max_by(F.struct("text"), "loaded_at")
    return rows.groupBy("source", "post_ref").agg(latest.alias("_t")).select("source", "post_ref", F.col("_t.text").alias("text"))


def labelled_posts(labels: DataFrame, posts: DataFrame) -> DataFrame:
    """Label rows joined to their posts; labels without a post are skipped."""
    return labels.join(posts, ["source", "post_ref"], "inner")


def label_agreement(labels: DataFrame) -> DataFrame:
    """Posts labelled more than once: labels, labellers, and whether the labels agree."""
    flags = F.struct("is_contract", "is_parttime", "is_remote")
    per_post = labels.groupBy("source", "post_ref").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_distinct("labeler").alias("n_labelers"),
        (F.min("is_job_ad") == F.max("is_job_ad")).alias("agree_job_ad"),
        (F.min(flags) == F.max(flags)).alias("agree_flags"),
    )
    return per_post.where(F.col("n_labels") >= 2)


def flag_accuracy(labels: DataFrame, posts: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of each keyword flag against the hand labels.

    One aggregate over the matched label rows computes all twelve counts; the
    result is then unpivoted to one row per flag.
    """
    matched = labelled_posts(labels, posts)
    counts = []
    for name in FLAG_NAMES:
        predicted = contains_any("text", FLAG_KEYWORDS[name])
        actual = F.col(f"is_{name}")
        for cell, cond in (("tp", predicted & actual), ("fp", predicted & ~actual), ("fn", ~predicted & actual), ("tn", ~predicted & ~actual)):
            counts.append(F.count_if(cond).alias(f"{name}_{cell}"))
    wide = matched.agg(*counts)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("flag"), *[F.col(f"{name}_{cell}").alias(cell) for cell in ("tp", "fp", "fn", "tn")])
            for name in FLAG_NAMES
        ]
    )
    out = wide.select(F.inline(rows))
    return out.select(
        "flag", "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )


def label_coverage_weekly(labels: DataFrame, toots: DataFrame, tweets: DataFrame) -> DataFrame:
    """Per week of posting: posts, posts with a label, and their share in percent."""
    latest = F.max_by(F.struct("created_at"), "loaded_at")
    posts = landed_posts(toots, tweets).groupBy("source", "post_ref").agg(latest.alias("latest"))
    known = labels.select("source", "post_ref", F.lit(1).alias("labelled")).distinct()
    weekly = (
        posts.join(known, ["source", "post_ref"], "left")
        .groupBy(week_start(to_datetime("latest.created_at")).alias("week"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count("labelled").alias("n_labelled"))
    )
    return weekly.withColumn("share_labelled", share("n_labelled", "n_posts"))


def text_parts(text):
    """The words of a text in order, and what stands between them other than white space."""
    return F.regexp_extract_all(text, F.lit(f"[{WORD_CHARS}]+|[^{WORD_CHARS}{SPACE_CLASS}]+"), 0)


def terms(text):
    """The distinct words of a text, lower-cased, and its phrases of two words with only white space between."""
    # What is neither a word nor white space stands between words and keeps them apart.
    parts = text_parts(text)
    is_word = lambda p: p.rlike(f"^[{WORD_CHARS}]")
    pairs = F.arrays_zip(parts, F.slice(parts, F.lit(2), F.greatest(F.size(parts), F.lit(1))))
    neighbours = F.filter(pairs, lambda p: is_word(p["0"]) & F.coalesce(is_word(p["1"]), F.lit(False)))
    phrases = F.transform(neighbours, lambda p: F.lower(F.concat_ws(" ", p["0"], p["1"])))
    return F.array_distinct(F.concat(F.transform(F.filter(parts, is_word), F.lower), phrases))


def known_terms(parts: str, known: list[str]):
    """Those of ``terms`` that are in a list, in the same order, from a column of lower-cased ``text_parts``.

    Only words that begin a known phrase are joined with the next one, which is much faster than making all terms.
    """
    first = sorted({t.split(" ")[0] for t in known if " " in t})
    words = F.filter(parts, lambda p: p.isin([t for t in known if " " not in t]))
    phrases = F.transform(parts, lambda p, i: F.when(p.isin(first), F.concat_ws(" ", p, F.get(parts, i + 1))))
    return F.array_distinct(F.concat(words, F.filter(phrases, lambda p: p.isin([t for t in known if " " in t]))))


def search_term_candidates(labels: DataFrame, posts: DataFrame) -> DataFrame:
    """How well each word and phrase of the labelled posts marks job announcements: its precision and recall."""
    examples = labelled_posts(labels, posts).where(F.col("text").isNotNull()).select("is_job_ad", "text")
    counts = (
        examples.select("is_job_ad", F.explode(terms(nfc("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_examples"), F.count_if("is_job_ad").alias("n_job_ads"))
    )
    return with_totals(counts, examples.agg(F.count_if("is_job_ad").alias("all_ads"))).select(
        "term",
        "n_examples",
        "n_job_ads",
        (F.col("n_job_ads") / F.col("n_examples")).alias("precision"),
        F.try_divide(F.col("n_job_ads").cast("double"), F.col("all_ads").cast("double")).alias("recall"),
    )
