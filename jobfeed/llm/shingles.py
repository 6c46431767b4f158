"""Word shingles of texts and MinHash signatures of them, computed for whole texts with numpy."""

from __future__ import annotations

import re
from functools import cache

import numpy as np

from jobfeed.llm.text import NOT_WORD

SHINGLE_WORDS = 5
#: Hash functions of a signature.  Their values make the bands, one bit of each makes the sketch.
HASHES = 256
BANDS = 24
BAND_ROWS = 4
#: Bits that tell, for each bucket of shingles, whether a set has an odd number in it.
PARITY_BITS = 1024

_SEPARATORS = re.compile(NOT_WORD)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_draw = np.random.default_rng(20240501)
_FACTORS = _draw.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, HASHES, np.uint32)
#: Shingles hashed at once, so that the table of all hash functions stays small.
_BLOCK = 1024


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    ones = np.ones(1 << bits, np.uint64)
    up, down = ones * _BASE, ones * inverse
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def shingle_hashes(text: str | None) -> np.ndarray:
    """The distinct 64-bit hashes of all runs of five words of the lower-cased text, sorted.

    A text of one to four words has one shingle, made of all its words; one without words has none.
    """
    data = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), np.uint8)
    word = _WORD_BYTES[data]
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    if not len(edges):
        return np.empty(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(16, int(len(data)).bit_length()))
    # A word's hash is a difference of running sums, moved to the start of the text; the sums wrap around.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * _BASE + words[k : len(words) - size + 1 + k]
    return np.unique(mix(runs))


_WORD_BYTES = np.array([b >= 128 or not _SEPARATORS.fullmatch(chr(b)) for b in range(256)])


def signature(shingles: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """(identity of the set, keys of its bands, bits of its sketch as 64-bit numbers) of a set that is not empty."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), _BLOCK):
        np.minimum(least, (low[at : at + _BLOCK] * _FACTORS[:, None] + _SHIFTS[:, None]).min(1), out=least)
    rows = least[: BANDS * BAND_ROWS].astype(np.uint64).reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * _BASE + rows[:, k])
    bits = np.packbits(((least ^ (least >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(31))
    sums = np.array([shingles.sum(dtype=np.uint64)]) + np.uint64(len(shingles))
    whole = mix(np.bitwise_xor.reduce(shingles, keepdims=True) + mix(sums))
    return int(whole.astype(np.int64)[0]), keys.astype(np.int64), bits.view(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether the set has an odd number of shingles in each of PARITY_BITS buckets, as 64-bit numbers.

    A shingle that only one of two sets has changes one bit, so two sets differ
    in at least as many shingles as their parities do in bits.
    """
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)
