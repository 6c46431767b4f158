"""Sharding: near-equal sizes, gapless places, and texts that stay together."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from jobfeed.llm import shards
from jobfeed.llm.queries import balanced_shards


def check(rows, texts, n_shards):
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert set(sizes) <= set(range(n_shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return [sizes[s] for s in range(n_shards)]


def test_hot_text_is_spread_and_others_stay_together(spark):
    texts = {i: "the same long notice " * 5 if i % 3 == 0 else f"text {i % 700} " * (i % 7) for i in range(6000)}
    texts |= {6000: None, 6001: "", 6002: "é" * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = shards.shard_records(docs, 8).collect()
    sizes = check(rows, texts, 8)
    assert max(sizes) <= 1.02 * sum(sizes) / 8
    where = defaultdict(set)
    for r in rows:
        where[texts[r.doc_id]].add(r.shard)
    hot = where.pop(texts[0])
    assert len(hot) > 1
    assert sum(len(s) > 1 for s in where.values()) == 0


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a")] * 50, [(1, "x" * 100_000), (2, "b"), (2, "b")]])
def test_small_and_repeated_rows(spark, rows):
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id long, text string, size string")
    out = shards.shard_records(docs, 4).collect()
    assert len(out) == len(rows)
    assert len({(r.shard, r.slot) for r in out}) == len(rows)


def test_query_on_odd_rows(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    rows = balanced_shards(spark, odd_dir).collect()
    sizes = check(rows, texts, 16)
    assert max(sizes) - min(sizes) <= max(r["size"] for r in rows)
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
