"""Token ids of a byte-level BPE tokenizer, read from its ``tokenizer.json``."""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import tiktoken

#: How these tokenizers cut a text before merging bytes: the last space of several goes to the word after it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same cuts for a text without two white-space characters in a row, found without looking ahead.
SINGLE_SPACED = SPLIT.replace(r"|\s+(?!\S)", "")
_TWO_SPACES = re.compile(r"\s\s")


@cache
def encoder(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The tokenizer in ``path`` as an encoder that gives the same ids several times faster.

    This holds for vocabularies whose ids follow the order of their merges.
    """
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    # Token strings write every byte as a printable character: itself if it is one, else one from 256 on.
    printable = [b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = stored["model"]["vocab"].items()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a whole text; the strings of special tokens in it become those tokens."""
    used = encoder(path, SPLIT if _TWO_SPACES.search(text) else SINGLE_SPACED)
    special = {s for s in used.special_tokens_set if s in text}
    return used.encode_to_numpy(text, allowed_special=special, disallowed_special=())
