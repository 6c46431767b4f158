"""Each corpus operator applied to a whole table, in the form that reports and downstream jobs read."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm import (
    decontamination,
    languages,
    licenses,
    main_text,
    near_duplicates,
    packing,
    periods,
    secrets,
    shards,
    site_lines,
    url_rules,
    vector_links,
)
from jobfeed.sources.feeds import read_table

#: The site rules of the crawl: host, start of path, verdict.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Shards that the corpus is stored in.
SHARDS = 16


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states, and the licence sentences found in it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select("doc_id", "licenses", "license_sentences")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand on many documents of its source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return site_lines.drop_site_boilerplate(docs)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the site rules allow or block, and the rule that decided."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: counts and a digest of the strict kinds, and the places of all."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    found = secrets.find_secrets(docs)
    names = [k.name for k in secrets.KINDS if k.strict]
    strict = F.filter("secrets", lambda s: s["kind"].isin(names))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == n)).cast("long").alias(f"n_{n}") for n in names]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_places(strict), 256).alias("base_sha256"),
        _places(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def _places(found: Column) -> Column:
    """kind:start:end of each secret, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    packed = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that never saw the quarter of them marked ``held_out``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    # A document without an id is not trained on either, as its quarter is unknown.
    quarter = F.crc32(F.col("doc_id").cast("string")) % 4
    model = languages.train_languages(docs.where(quarter != 2).select("text", "lang"))
    return languages.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(quarter == 2, F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and whether that makes it contaminated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many different texts its own is linked with."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(docs).select("doc_id", "group_id", "n_links")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each embedding, how many of its label are nearly equal, and which one of each connected group is kept."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_links.link_vectors(vectors).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = main_text.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document and its place there, so that all shards have nearly the same number of bytes.

    ``law`` names what is balanced.  Documents stay where they are only as long as the number of shards
    does, so there is no ``grown_shard``.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return shards.shard_records(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def periodic_passages(docs: DataFrame) -> DataFrame:
    """For each document, how many periodic runs it has, the one that repeats most often, and digests of all runs
    and of the text without their repeats.

    Exponents are compared as fractions; the first run of several with the same one is named.
    """
    found = periods.find_periodic_runs(docs.select("doc_id", "text"))
    more = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: F.when(more(a, b) != 0, F.signum(more(a, b))).otherwise(
        F.signum(F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]))
    ).cast("int")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.get(F.array_sort("runs", order), F.lit(0)).alias("most"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
