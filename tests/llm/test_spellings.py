"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from jobfeed.llm import spellings


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed: int, n: int, letters: str, sizes: tuple[int, int]) -> list[str]:
    r = random.Random(seed)
    return sorted({"".join(r.choice(letters) for _ in range(r.randint(*sizes))) for _ in range(n)})


@pytest.mark.parametrize("seed", range(40))
def test_walk_finds_exactly_the_near_words(seed):
    words = made_up_words(seed, 60, "abé" if seed % 2 else "ab", (0, 7))
    found = spellings.near_in_list(words)
    assert sorted(tuple(sorted(p)) for p in found) == [(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b)]


@pytest.mark.parametrize("list_words", [5, 4000])
def test_lists_together_find_every_pair_once(spark, list_words):
    words = made_up_words(1, 500, "abc", (6, 8)) + ["prefix" + w for w in made_up_words(2, 60, "abc", (2, 4))]
    near = spellings.near_words(spark.createDataFrame([(w,) for w in words], "word string"), list_words).collect()
    words.sort()
    assert sorted((r.a, r.b) for r in near) == [(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b)]


def test_forms_and_roots(spark):
    # Made-up misspellings: each rarer word is one letter from the next.
    counts = {"announcement": 200, "anouncement": 30, "anouncment": 5, "announcemend": 100, "developer": 10, "entwicklér": 6, "rarely": 4}
    texts = [(" ".join([w.capitalize()] * n),) for w, n in counts.items()] + [(None,), ("",), ("short word",)]
    rows = spellings.group_spellings(spark.createDataFrame(texts, "text string")).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == {
        "announcement": (None, "announcement", 200, 2, None),
        "anouncement": ("announcement", "announcement", 30, 2, 200),
        "anouncment": ("anouncement", "announcement", 5, 1, 30),
        "announcemend": (None, "announcemend", 100, 1, None),
        "developer": (None, "developer", 10, 0, None),
        "entwicklér": (None, "entwicklér", 6, 0, None),
    }


def test_equally_frequent_words_and_empty_table(spark):
    rows = [("zaaaaaa " * 50 + "baaaaaa " * 50 + "aaaaaa " * 10,)]
    found = {r.word: r.form for r in spellings.group_spellings(spark.createDataFrame(rows, "text string")).collect()}
    assert found["aaaaaa"] == "baaaaaa"
    assert spellings.group_spellings(spark.createDataFrame([], "text string, word string")).count() == 0
    assert Counter(found.values())[None] == 2
