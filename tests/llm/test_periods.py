"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

import pytest

from jobfeed.llm import periods
from jobfeed.llm.queries import periodic_passages


def every_run(words: list) -> list[periods.Run]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((periods.Run(s, n, p) for (s, n), p in found.items()), key=lambda r: (r.start, r.period))


@pytest.mark.parametrize("seed", range(200))
def test_runs_equal_search_of_every_period(seed):
    r = random.Random(seed)
    words = []
    while len(words) < 25 * (seed % 8):
        some = [r.randrange(r.choice([1, 2, 3, 30])) for _ in range(r.randint(1, 14))]
        words += (some * 40)[: r.randint(1, 4 * len(some) + 20)]
    assert periods.periodic_runs(words) == every_run(words)


def test_long_texts():
    some = random.Random(3).choices(range(500), k=4000)
    assert periods.periodic_runs(some * 5) == [(0, 20000, 4000)]
    assert periods.periodic_runs([7] * 50_000) == [(0, 50_000, 1)]


def test_report(spark):
    docs = [(1, "intro " + "a b c " * 10 + "end"), (2, "plain words only"), (3, None), (4, " \t\n"), (5, "x " * 24), (5, "x " * 23)]
    rows = periodic_passages(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, runs int")).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [
            (1, 1, 1, 30, 3, 10_000, sha("1,30,3\n"), sha("intro a b c end")),
            (2, 0, None, None, None, None, sha(""), sha("plain words only")),
            (3, 0, None, None, None, None, sha(""), sha("")),
            (4, 0, None, None, None, None, sha(""), sha("")),
            (5, 1, 0, 24, 1, 24_000, sha("0,24,1\n"), sha("x")),
            (5, 0, None, None, None, None, sha(""), sha("x " * 22 + "x")),
        ],
        key=str,
    )


def test_strongest_run_is_named_by_exact_exponent(spark):
    text = " ".join(["a b"] * 12 + ["stop"] + ["c d"] * 12 + ["stop"] + ["e f g"] * 13)
    row = periodic_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 50, 39, 3, 13_000)
    assert periodic_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
