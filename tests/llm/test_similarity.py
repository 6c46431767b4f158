"""Near-duplicate grouping and vector linking against comparisons of all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from jobfeed.llm import near_duplicates, vector_links
from jobfeed.llm.shingles import parity


def components(ids, linked):
    """The least id that links reach from each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingle_set(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    pick = random.Random(11)
    draw = lambda n: [pick.choice("abcdefghijklmnopqrst") + str(pick.randint(0, 400)) for _ in range(n)]
    texts = [" ".join(draw(pick.randint(0, 80))) for _ in range(60)]
    base = draw(90)
    chain = list(base)
    for i in range(150):
        copy = list(base)
        for _ in range(pick.randint(0, 6)):
            copy[pick.randrange(90)] = "new" + str(pick.randint(0, 10**6))
        texts.append(" ".join(copy))
        if i < 30:
            chain[i * 3] = f"step{i}"
            texts.append(", ".join(chain).upper())
    return texts + texts[:3] + ["one two", "One,  two!", "one", "", None, None, " - ", "long text " * 40000]


@pytest.mark.parametrize("part", [2000, 40])
def test_groups_are_the_connected_similar_texts(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART", part)
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, group_id string")
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(df).collect()}
    sets = [shingle_set(t) for t in texts]
    linked = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9
    ]
    assert len(linked) > 1000
    assert {i: r.group_id for i, r in found.items()} == components(range(len(texts)), linked)
    similar = {i: set() for i in found}
    for i, j in linked:
        if sets[i] != sets[j]:
            similar[i].add(frozenset(sets[j]))
            similar[j].add(frozenset(sets[i]))
    assert {i: r.n_links for i, r in found.items()} == {i: len(s) for i, s in similar.items()}
    assert near_duplicates.group_near_duplicates(df.limit(0)).count() == 0


def test_identity_of_a_set_does_not_depend_on_its_batch():
    alone, beside_empty = (near_duplicates._sign(pd.Series(t))["node"][0] for t in (["one two"], ["one two", ""]))
    assert alone == beside_empty


def test_pruning_keeps_pairs_at_the_threshold():
    limits = near_duplicates.most_differing_bits(0.8, 1e-6)
    assert limits == sorted(limits)
    pick = np.random.default_rng(0)
    differing = np.cumsum(pick.binomial(64, 0.1, (100_000, 4)), axis=1)
    assert (differing <= limits).all(1).mean() > 0.9999
    unlike = np.cumsum(pick.binomial(64, 0.35, (100_000, 4)), axis=1)
    assert (unlike <= limits).all(1).mean() < 0.01


@pytest.mark.parametrize(("part", "coordinates"), [(2000, 1), (7, 2), (2000, 4)])
def test_vectors_are_linked_as_all_pairs_say(spark, monkeypatch, part, coordinates):
    monkeypatch.setattr(vector_links, "PART", part)
    monkeypatch.setattr(vector_links, "coordinates_for", lambda mates: coordinates)
    pick = np.random.default_rng(4)
    centres = pick.standard_normal((6, 12))
    near = [(c + pick.standard_normal(12) * pick.choice([0.02, 0.1, 0.2]) * np.linalg.norm(c) / 4).tolist() for c in centres for _ in range(25)]
    rows = [(i, v, i % 2) for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 12, [1.0] * 11 + [None], [1.0] * 11 + [math.inf], [1.0] * 11 + [math.nan], [1.0, 0.0], [2.0, 0.0]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, near[0], None), (301, near[0], 0), (302, [x * 3 for x in near[0]], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {i: np.array(v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: k for i, _, k in rows}
    cosine = lambda a, b: a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)
    linked = [
        (i, j)
        for i in usable
        for j in usable
        if j < i and label[i] is not None and label[i] == label[j] and len(usable[i]) == len(usable[j]) and cosine(usable[i], usable[j]) >= 0.98
    ]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(df).collect()}
    least = components(label, linked)
    assert len(linked) > 100
    assert found == {i: (sum(i in pair for pair in linked), least[i]) for i in label}
    assert vector_links.link_vectors(df.limit(0)).count() == 0


def test_parity_never_exceeds_the_number_of_differing_shingles():
    draw = np.random.default_rng(5)
    for size in (1, 30, 400, 5000):
        pool = draw.integers(0, 1 << 63, size * 2).astype(np.uint64)
        a, b = np.unique(pool[: size + size // 2]), np.unique(pool[size // 2 :])
        bits = sum(int(x).bit_count() for x in (parity(a) ^ parity(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))
        assert not (parity(a) ^ parity(a)).any()


def test_vector_with_a_null_is_linked_with_nothing(spark):
    rows = [(1, 0, [1.0, 0.0, None]), (2, 0, [1.0, 0.0]), (3, 0, [2.0, 0.0]), (4, 0, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(vectors).collect()}
    assert found == {1: (0, 1), 2: (1, 2), 3: (1, 2), 4: (0, 4)}


def test_share_of_compared_pairs_falls_as_vectors_are_added():
    """Of the pairs of one label, the part that shares a cell, for as many coordinates as the size of a label asks for."""
    units = np.random.default_rng(8).standard_normal((3000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    shares = []
    for mates in (1000, 10_000, 1_000_000):
        coordinates = vector_links.coordinates_for(mates)
        held = Counter(place for x in units for place in zip(*vector_links._cells(x, 0.98, coordinates)))
        shares.append(sum(n * (n - 1) for n in held.values()) / len(units) / (len(units) - 1))
    assert shares[1] < 0.75 * shares[0] and shares[2] < 0.4 * shares[1]


def test_one_text_of_each_group_stays(spark):
    texts = made_up_texts()
    rows = [(i if i != 3 else None, t, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, _id long")
    groups = near_duplicates.group_near_duplicates(df)
    kept = near_duplicates.drop_near_duplicates(df)
    assert groups.columns == [*df.columns, "group_id", "n_links", "group_key"] and kept.columns == df.columns
    found = groups.collect()
    want = {r.group_key: r.group_id for r in found if r.group_key is not None}
    key_of = {r._id: r.group_key for r in found}
    left = kept.collect()
    assert sorted(key_of[r._id] for r in left if key_of[r._id] is not None) == sorted(want)
    assert all(r.doc_id == want[key_of[r._id]] for r in left if key_of[r._id] is not None)
    assert sum(key_of[r._id] is None for r in left) == sum(not shingle_set(t) for t in texts + texts[:2])
    assert near_duplicates.drop_near_duplicates(df.limit(0)).count() == 0
