"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns documents again, but for the last,
which returns the pieces of packed sequences.  ``run`` writes what a stage returns
and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm import decontamination, languages, near_duplicates, packing, site_lines
from jobfeed.session import Scratch
from jobfeed.sources.feeds import read_table

#: What every stage but the last passes on; other columns are left behind.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the language of their text as ``lang``; those without a letter go.

    Where no document has a ``lang`` there is nothing to learn from, and it stays null.
    """
    model = languages.train_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = languages.identify_languages(docs.select(*COLUMNS), model).where(F.col("language") != languages.UNDETERMINED)
    return found.withColumn("lang", F.col("language")).select(*COLUMNS)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many documents of their source share."""
    found = site_lines.drop_site_boilerplate(docs.select(*COLUMNS))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id."""
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated with items of the benchmark."""
    items = read_table(spark, tables_dir, "benchmark")
    found = decontamination.find_contamination(docs.select(*COLUMNS), items)
    return found.where(~decontamination.is_contaminated()).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens and their places in training sequences, with the tokenizer in TOKENIZER_DIR."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_boilerplate),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    scratch, docs = Scratch(spark), read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables_dir))
    return docs
