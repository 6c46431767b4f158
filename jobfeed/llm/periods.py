"""Periodic run detection: stretches of words that repeat with a fixed period.

The word ids of a text are compressed with Re-Pair: the pair of symbols that occurs most
often becomes a new symbol, until no pair occurs twice.  A run lies across the boundary
between the two halves of some symbol, so it is enough to look at each symbol's boundary
once.  What is found there holds wherever the symbol stands in the text.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shorter runs are ordinary text.
LEAST_WORDS = 24
#: A run repeats its period at least so many times.
LEAST_REPEATS = 3
#: Words that any run has in common with itself one period later: a run of 24 words has a period of at most 8.
REPEATED_WORDS = 16
#: Words next to a symbol's boundary that come again one period away, on the side that holds more of the run.
ANCHOR_WORDS = 4


class Run(NamedTuple):
    """Words ``start`` to ``start + length``, each of which equals the one ``period`` before it."""

    start: int
    length: int
    period: int


def find_periodic_runs(docs: DataFrame, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """``doc``, ``runs`` and ``collapsed`` of every row: the periodic runs of its text, and the text without their repeats.

    A run is a stretch of at least 24 words and three periods, as long as it can be, with its
    smallest period; words are what stands between ASCII white space, numbered from 0.
    ``runs`` are ordered by start, then period.  ``collapsed`` keeps the first period of each
    run and all words outside runs, joined by single spaces.

    A null or empty text has no words and no runs; repeated rows are each answered.
    """
    kind = dict(docs.dtypes)[doc]
    schema = f"doc {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    found = docs.select(F.col(doc).alias("doc"), F.col(text).alias("text")).mapInArrow(_judge, schema)
    return found.withColumnRenamed("doc", doc)


def _judge(batches: Iterator) -> Iterator:
    import pyarrow as pa

    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        runs, collapsed = [], []
        for text in batch.column("text"):
            # Splitting bytes cuts at ASCII white space only.
            words = (text.as_py() or "").encode().split()
            found = periodic_runs(words)
            runs.append([r._asdict() for r in found])
            collapsed.append(b" ".join(without_repeats(words, found)).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())],
            ["doc", "runs", "collapsed"],
        )


def without_repeats(words: list, runs: list[Run]) -> list:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for r in runs:
        kept[r.start + r.period : r.start + r.length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def periodic_runs(words: list) -> list[Run]:
    """All maximal periodic runs of a list of words, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    number: dict = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    found = []
    for start, end in _repetitive(ids):
        found += [Run(start + r.start, r.length, r.period) for r in _runs_of(ids[start:end])]
    return sorted(found, key=lambda r: (r.start, r.period))


def _repetitive(ids: np.ndarray) -> list[tuple[int, int]]:
    """The stretches covered by passages of ``REPEATED_WORDS`` words that occur twice; every run lies within one.

    Passages are compared by hash: a collision only adds a stretch that holds no run.
    """
    grams, width = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1), 1
    while width < REPEATED_WORDS:
        mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        grams = mixed[:-width] + (mixed[width:] ^ (mixed[width:] >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        width *= 2
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return []
    twice = np.zeros(len(grams), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(ids) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEATED_WORDS, -1)
    covered = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    bounds = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
    return [(int(a), int(b)) for a, b in bounds if b - a >= LEAST_WORDS]


class Grammar:
    """Symbols that stand for a word or for two symbols, and the one that stands for the whole text."""

    def __init__(self, ids: np.ndarray):
        self.halves: dict[int, tuple[int, int]] = {}
        self.size: dict[int, int] = {}
        self.next_symbol = int(ids.max()) + 1
        rest = self._replace_pairs(ids.tolist())
        # No pair is left that occurs twice; what remains is joined in pairs to one symbol.
        while len(rest) > 1:
            joined = [self._join(a, b) for a, b in zip(rest[::2], rest[1::2])]
            rest = joined + rest[len(joined) * 2 :]
        self.root = rest[0]

    def length(self, symbol: int) -> int:
        return self.size.get(symbol, 1)

    def _join(self, a: int, b: int) -> int:
        symbol, self.next_symbol = self.next_symbol, self.next_symbol + 1
        self.halves[symbol] = a, b
        self.size[symbol] = self.length(a) + self.length(b)
        return symbol

    def _replace_pairs(self, symbols: list[int]) -> list[int]:
        """Re-Pair: replace the most frequent pair by a new symbol while one occurs twice."""
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        places = defaultdict(list)
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            places[pair].append(i)
        queue = [(-len(at), pair) for pair, at in places.items() if len(at) > 1]
        heapq.heapify(queue)
        while queue:
            count, pair = heapq.heappop(queue)
            here, last = [], -1
            for i in places[pair]:
                # Earlier replacements may have taken a symbol away, and a pair like "x x" overlaps itself.
                j = after[i]
                if i != last and symbols[i] == pair[0] and j < end and symbols[j] == pair[1]:
                    here.append(i)
                    last = j
            if len(here) < 2:
                del places[pair]
                continue
            if queue and -len(here) > queue[0][0]:
                places[pair] = here
                heapq.heappush(queue, (-len(here), pair))
                continue
            del places[pair]
            new = self._join(*pair)
            touched = set()
            for i in here:
                j = after[i]
                k = after[j]
                symbols[i], symbols[j] = new, -1
                after[i] = k
                if k < end:
                    before[k] = i
                    places[new, symbols[k]].append(i)
                    touched.add((new, symbols[k]))
                h = before[i]
                if h >= 0:
                    places[symbols[h], new].append(h)
                    touched.add((symbols[h], new))
            for made in touched:
                at = places[made] = sorted(set(places[made]))
                if len(at) > 1:
                    heapq.heappush(queue, (-len(at), made))
        return [s for s in symbols if s >= 0]


def _runs_of(ids: np.ndarray) -> list[Run]:
    grammar = Grammar(ids)
    # A place where each symbol stands, so that its words can be read from the text.
    first, pending = {}, [(grammar.root, 0)]
    while pending:
        symbol, at = pending.pop()
        if symbol not in first and grammar.length(symbol) >= LEAST_WORDS:
            first[symbol] = at
            a, b = grammar.halves[symbol]
            pending += [(a, at), (b, at + grammar.length(a))]
    # Symbols are numbered after their halves.
    own, holds = {}, set()
    for symbol in sorted(first):
        a, b = grammar.halves[symbol]
        at = first[symbol]
        own[symbol] = _across(ids[at : at + grammar.length(symbol)], grammar.length(a))
        if own[symbol] or a in holds or b in holds:
            holds.add(symbol)
    found, pending = set(), [(grammar.root, 0)]
    while pending:
        symbol, at = pending.pop()
        if symbol in holds:
            found.update((at + r.start, r.length, r.period) for r in own[symbol])
            a, b = grammar.halves[symbol]
            pending += [(a, at), (b, at + grammar.length(a))]
    return _maximal(found, ids)


def _across(words: np.ndarray, boundary: int) -> list[Run]:
    """The periodic runs that hold the words on both sides of a boundary, as far as they reach in ``words``."""
    return _towards_end(words, boundary) + [
        Run(len(words) - r.start - r.length, r.length, r.period) for r in _towards_end(words[::-1], len(words) - boundary)
    ]


def _towards_end(words: np.ndarray, boundary: int) -> list[Run]:
    """The runs across a boundary of which at least half comes after it.

    Such a run has the first words after the boundary again one period later.
    """
    anchor = words[boundary : boundary + ANCHOR_WORDS]
    if len(anchor) < ANCHOR_WORDS:
        return []
    later = words[boundary + 1 :]
    again = np.flatnonzero(later[: len(later) - ANCHOR_WORDS + 1] == anchor[0])
    for i in range(1, ANCHOR_WORDS):
        again = again[later[again + i] == anchor[i]]
    periods, found = again + 1, []
    while len(periods):
        period = int(periods[0])
        ahead = _agreeing(words[boundary:], words[boundary + period :])
        behind = _agreeing(words[:boundary][::-1], words[: boundary + period][::-1])
        run = Run(boundary - behind, behind + period + ahead, period)
        periods = periods[1:]
        if run.length >= max(LEAST_WORDS, LEAST_REPEATS * period):
            found.append(run)
            # Multiples of the period describe the same run.
            periods = periods[(periods % period > 0) | (periods > ahead)]
    return found


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common at their beginning, compared in growing steps."""
    most, at, step = min(len(a), len(b)), 0, 32
    while at < most:
        end = min(at + step, most)
        differs = a[at:end] != b[at:end]
        if differs.any():
            return at + int(differs.argmax())
        at, step = end, step * 4
    return most


def _maximal(found: set[tuple[int, int, int]], words: np.ndarray) -> list[Run]:
    """The runs that are not part of another one with their period, and have no smaller one."""
    longest: dict[int, int] = defaultdict(lambda: -1)
    runs = []
    for start, length, period in sorted(found, key=lambda r: (r[0], -r[1])):
        if start + length > longest[period]:
            longest[period] = start + length
            if not _has_smaller_period(words[start : start + length], period):
                runs.append(Run(start, length, period))
    return runs


def _has_smaller_period(words: np.ndarray, period: int) -> bool:
    """Whether words that repeat three times with a period do so with a part of it, too."""
    rest, factor = period, 2
    while rest > 1:
        factor = factor if factor * factor <= rest else rest
        if rest % factor:
            factor += 1
            continue
        shorter = period // factor
        if _agreeing(words, words[shorter:]) == len(words) - shorter:
            return True
        while rest % factor == 0:
            rest //= factor
    return False
