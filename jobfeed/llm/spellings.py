"""Spelling variant grouping: words one edit apart, and the common word that each rare one is a form of.

Two words of at least six letters that are one edit apart agree in their first or in
their last letters, up to half of the shorter one.  So the vocabulary is dealt into lists
that share such a half, forwards and backwards.  Each list is sorted, and every word
walks down it with the rows of an edit matrix: the next entry takes over the rows of the
letters that it shares with the one before, and entries whose shared letters are already
more than one edit away are skipped together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.llm.text import ascii_lower
from jobfeed.session import Scratch

#: Words are unbroken runs of ASCII letters and the Latin-1 range of accented ones.
LETTER = r"[A-Za-zÀ-ÿ]"
#: Shorter words have too many neighbours by chance; halves of two letters or less would not narrow anything.
LEAST_LETTERS = 6
#: Rarer words are not judged.
LEAST_COUNT = 5
#: A word is a form of a near one that is at least so many times as frequent.
DOMINANCE = 5
#: A list of more words is cut into parts, and each two parts are walked together.
LIST_WORDS = 4000
#: Words of the vocabulary for each task that walks lists.
TASK_WORDS = 5000
#: What tells one list, or one pair of parts of it, from another.
LIST_KEYS = ("backwards", "letters", "half", "low", "high")
#: Beyond every letter, to find the end of a shared beginning.
LAST = "\U0010ffff"


def group_spellings(
    docs: DataFrame,
    text: str = "text",
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    dominance: int = DOMINANCE,
    scratch: Scratch | None = None,
) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of the texts.

    A word's ``form`` is the most frequent word one inserted, deleted or replaced letter away
    (the first in code-point order of several), if it occurs at least ``dominance`` times as
    often; else null.  ``root`` is where following the forms ends, the word itself if it has
    none.  ``n_near`` counts the words one edit away.

    Only A to Z are lower-cased.  Null and empty texts have no words; repeated rows count
    each time; an empty table gives an empty result.
    """
    if least_letters < 6:
        raise ValueError("words of fewer than six letters are not supported")
    scratch = scratch or Scratch(docs.sparkSession)
    long_words = F.regexp_extract_all(F.col(text), F.lit(f"{LETTER}{{{least_letters},}}+"), 0)
    words = scratch.keep(
        docs.select(F.explode(long_words).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(ascii_lower(F.col("word")).alias("word"))
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least_count)
    )
    near = near_words(words.select("word"))
    both = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # The least of (-n, word) is the most frequent near word, and the first of equally frequent ones.
    best = F.min(F.struct((-F.col("n")).alias("rank"), F.col("word")))
    found = both.join(words, F.col("b") == F.col("word")).groupBy("a").agg(best.alias("best"), F.count(F.lit(1)).alias("n_near"))
    near_n = -F.col("best.rank")
    is_form = near_n >= F.col("n") * dominance
    judged = scratch.keep(
        words.join(found, F.col("word") == F.col("a"), "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.word")).alias("form"),
            F.when(is_form, near_n).alias("form_n"),
        )
    )
    roots = _roots(judged.where("form is not null").select("word", "form"), scratch)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root): the end of each word's chain of forms.

    Every round doubles the steps taken.  Counts grow along a chain, so it has no loops and few steps.
    """
    reached = forms.withColumnRenamed("form", "root")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.keep(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if moved.where("next is not null").isEmpty():
            return moved.drop("next")
        reached = moved.drop("next")


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """(a, b), a before b: every two distinct words of the column ``word`` that are exactly one edit apart, once.

    All words must have six letters or more.
    """
    entries = words.select("word", F.explode(_halves(F.col("word"))).alias("half")).select("word", "half.*")
    sizes = entries.groupBy("backwards", "letters", "half").agg(F.count(F.lit(1)).alias("n"))
    # A word stands in four lists, so at most four in ``list_words`` of the words name a long one.
    parts = F.broadcast(sizes.where(F.col("n") > list_words).withColumn("parts", F.ceil(F.col("n") / list_words).cast("int")))
    dealt = entries.join(parts.drop("n"), ["backwards", "letters", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    # A word of a long list meets each part of it once: it goes to the pair of its own part and each other.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # The lists are few bytes but much work, so they are spread by their number and not by their size.
    tasks = words.count() // TASK_WORDS + 1
    lists = (
        dealt.select("word", "backwards", "letters", "half", part.alias("part"), other.alias("other"))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .repartition(tasks, *LIST_KEYS)
        .groupBy(*LIST_KEYS)
        .agg(F.collect_list("word").alias("words"))
        .where(F.size("words") > 1)
        .select("backwards", "words")
    )
    return lists.mapInPandas(_walk_lists, "a string, b string").distinct()


def _halves(word: Column) -> Column:
    """The lists that a word belongs to.

    A near word may be one letter shorter or longer.  Both words know the length of the
    shorter one, so they are listed under the halves for that length.
    """
    size = F.char_length(word)
    lists = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        for backwards in (False, True):
            letters = F.substring(word, F.lit(1), half) if not backwards else F.substring(word, size - half + 1, half)
            lists.append(F.struct(F.lit(backwards).alias("backwards"), shorter.alias("letters"), letters.alias("half")))
    return F.array(*lists)


def _walk_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for backwards, words in zip(batch["backwards"], batch["words"]):
            pairs = near_in_list(w[::-1] for w in words) if backwards else near_in_list(words)
            found += [(a[::-1], b[::-1]) if backwards else (a, b) for a, b in pairs]
        yield pd.DataFrame([(min(p), max(p)) for p in found], columns=["a", "b"])


def near_in_list(words) -> list[tuple[str, str]]:
    """All pairs of different words in one list that are exactly one edit apart."""
    ordered = sorted(set(words))
    shared = [0] + [_common(a, b) for a, b in zip(ordered, ordered[1:])]
    return [(word, other) for i, word in enumerate(ordered) for other in _one_edit_away(word, i + 1, ordered, shared)]


def _common(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _next_row(less: int, same: int, more: int, hits: int) -> tuple[int, int, int]:
    """The row of one more letter; bit c of ``hits`` says that the letter equals the word's in column c."""
    less = min(less + (not hits & 1), same + 1, 2)
    same = min(same + (not hits & 2), more + 1, less + 1, 2)
    return less, same, min(more + (not hits & 4), same + 1, 2)


#: Row d of the edit matrix, in a band of three columns: the edits between the first d letters of an
#: entry and the first d-1, d and d+1 letters of the word, 2 standing for more than one.
ROWS = list(product(range(3), repeat=3))
#: The row after each row, for each set of matching columns.
NEXT = [[ROWS.index(_next_row(*row, hits)) for hits in range(8)] for row in ROWS]
START, BEYOND = ROWS.index((2, 0, 1)), ROWS.index((2, 2, 2))


def _one_edit_away(word: str, start: int, ordered: list[str], shared: list[int]) -> Iterator[str]:
    """The entries from ``start`` on that are one edit from ``word``."""
    size = len(word)
    # Columns beyond the word never match, nor do they reach the ones that count.
    padded = word + "\0\0\0"
    # The row of each depth; a walk ends two letters beyond the word at the latest.
    rows = [START] * (size + 3)
    i, end, keep = start, len(ordered), 0
    while i < end:
        # The rows of the letters shared with the entry before hold for this one too.
        entry, depth, row = ordered[i], keep, rows[keep]
        for letter in entry[keep:]:
            row = NEXT[row][(padded[depth - 1] == letter) + 2 * (padded[depth] == letter) + 4 * (padded[depth + 1] == letter)]
            depth += 1
            if row == BEYOND:
                # So is every entry that begins with these letters.
                i = bisect_left(ordered, entry[:depth] + LAST, i + 1)
                break
            rows[depth] = row
        else:
            if -1 <= size - depth <= 1 and ROWS[row][size - depth + 1] == 1:
                yield entry
            i += 1
        keep = shared[i] if i < end else 0
