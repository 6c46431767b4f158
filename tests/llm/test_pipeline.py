"""The stages of the corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

NAMES = "doc_id long, text string, lang string, source string, n_chars long"


def draw(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("the of and to in is that".split()) + str(pick.randint(0, 999)) + "x" for _ in range(n))


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    item = draw(500, 30)
    rows = [(i, draw(i, 60) + "\nthe common line", "en", "a", None) for i in range(30)]
    rows += [(100, rows[3][1], None, "b", 5), (101, rows[4][1] + " more", "en", "b", 5), (102, draw(1000, 20) + " " + item, "en", "b", 5)]
    rows += [(103, None, "en", "b", 5), (104, "123 --", None, None, None), (None, draw(2000, 30), None, None, None)]
    spark.createDataFrame(rows, NAMES).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    usual = {None, *range(30)}
    assert kept[0].keys() == usual | {100, 101, 102}
    assert "common line" not in kept[1][0]
    assert kept[2].keys() == usual | {102}
    assert kept[3].keys() == usual
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in sequences.select("doc_id").collect()} == usual


def test_stages_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], NAMES), str(tmp_path)).count() == 0
