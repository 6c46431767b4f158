"""Near-duplicate clusters and pairs against a brute-force all-pairs computation."""

from __future__ import annotations

import itertools
import random
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobfeed.operators import duplicates
from jobfeed.plans.models import layers
from jobfeed.session import Scratch

SPACE = re.compile(r"[\s\u0085   -     　]+")


def brute_shingles(text: str) -> frozenset:
    words = [w for w in SPACE.split(text.lower()) if w]
    if len(words) < 3:
        return frozenset([" ".join(words)])
    return frozenset(" ".join(words[i : i + 3]) for i in range(len(words) - 2))


def brute_clusters(posts: dict[str, str], threshold: float = 0.8) -> dict[str, tuple[str, int]]:
    ids = sorted(posts)
    sets = {i: brute_shingles(posts[i]) for i in ids}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(ids, 2):
        sa, sb = sets[a], sets[b]
        if len(sa & sb) >= threshold * len(sa | sb) - 1e-9:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}


def test_shingles_match_word_runs(spark):
    # Made-up texts for the test, including short ones and odd white space.
    texts = ["A b  c d", "one two", "", "  x y\tz w ", "a b c a b c"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [frozenset(r[0]) for r in df.select(duplicates.shingles("text")).collect()]
    assert got == [brute_shingles(t) for t in texts]


def test_chain_links_through_a_middle_post(spark):
    # Made-up posts: a-b and b-c are similar, a-c are not, so all three form one cluster.
    base = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 w16 w17 w18 w19 w20"
    words = base.split()
    a = " ".join(words)
    b = " ".join(words[1:] + ["x1"])
    c = " ".join(words[2:] + ["x1", "x2"])
    rows = [("1", a), ("2", b), ("3", c), ("4", "something else entirely here"), ("5", a), ("6", None)]
    dim = spark.createDataFrame(rows, "job_id string, job_text string")
    got = {r.job_id: (r.cluster_id, r.cluster_size) for r in duplicates.duplicate_clusters(dim).collect()}
    assert got == brute_clusters({k: v for k, v in rows if v is not None})
    assert got["3"] == ("1", 4)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_clusters_match_brute_force(spark, small_dir, odd_dir, folder):
    tables_dir = small_dir if folder == "small" else odd_dir
    dim = layers(spark, tables_dir).dim_jobs
    posts: dict[str, str] = {}
    for r in dim.where("job_text IS NOT NULL").select("job_id", "job_text").collect():
        if r.job_id not in posts or r.job_text > posts[r.job_id]:
            posts[r.job_id] = r.job_text
    want = brute_clusters(posts)
    got = {r.job_id: (r.cluster_id, r.cluster_size) for r in duplicates.duplicate_clusters(dim).collect()}
    assert got == want


def test_near_duplicate_pairs_are_those_of_a_comparison_of_all_sets(spark, small_dir):
    dim = layers(spark, small_dir).dim_jobs
    least: dict[frozenset, str] = {}
    for r in duplicates.posts_with_text(dim).orderBy("job_id").collect():
        least.setdefault(brute_shingles(r.text), r.job_id)
    want = {
        tuple(sorted((least[a], least[b])))
        for a, b in itertools.combinations(least, 2)
        if len(a & b) >= 0.8 * len(a | b) - 1e-9
    }
    found = duplicates.near_duplicate_pairs(dim).collect()
    assert want and {(p.job_id_a, p.job_id_b) for p in found if p.jaccard < 1} == want


def test_variants_of_a_template_give_few_pairs(spark, monkeypatch):
    # Made-up posts: one text with another word in one of three places each time, and a chain that leads away from it.
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[:at] + [f"x{i}"] + words[at + 1 :]) for i in range(900) for at in (5, 20, 40)[i % 3 : i % 3 + 1]]
    texts += [" ".join(words[k:] + [f"y{j}" for j in range(k)]) for k in range(0, 40, 2)]
    rows = [(f"{i:04}", t) for i, t in enumerate(texts)]
    compared, scored = [], duplicates._scored

    def counting(candidates, *args):
        compared.append(candidates.distinct().count())
        return scored(candidates, *args)

    monkeypatch.setattr(duplicates, "_scored", counting)
    dim = spark.createDataFrame(rows, "job_id string, job_text string")
    got = {r.job_id: (r.cluster_id, r.cluster_size) for r in duplicates.duplicate_clusters(dim).collect()}
    assert got == brute_clusters(dict(rows))
    assert sum(compared) < 20 * len(rows)


@pytest.mark.parametrize("job", ["near_duplicate_pairs", "duplicate_clusters"])
def test_posts_of_the_same_phrases_are_not_compared_unless_similar(spark, monkeypatch, job):
    # Made-up posts: each is put together from a few stock phrases and ends in a link of its own.
    pick = random.Random(5)
    phrases = [[f"p{place}c{choice}w{w}" for w in range(4)] for place in range(6) for choice in range(4)]
    texts = [" ".join(w for place in range(6) for w in phrases[4 * place + pick.randrange(4)]) + f" link{i}" for i in range(500)]
    posts = {f"{i:04}": text for i, text in enumerate(texts)}
    sets = {i: brute_shingles(text) for i, text in posts.items()}
    want = {(a, b) for a, b in itertools.combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9}
    compared, scored = [], duplicates._scored

    def counting(candidates, *args):
        compared.append(candidates.distinct().count())
        return scored(candidates, *args)

    monkeypatch.setattr(duplicates, "_scored", counting)
    dim = spark.createDataFrame(list(posts.items()), "job_id string, job_text string")
    found = getattr(duplicates, job)(dim).collect()
    if job == "near_duplicate_pairs":
        assert {(p.job_id_a, p.job_id_b) for p in found} == want
    else:
        assert {p.job_id: (p.cluster_id, p.cluster_size) for p in found} == brute_clusters(posts)
    assert want and sum(compared) < 2 * len(want) + len(posts)


def test_common_shingles_are_not_shuffled_to_rank_them(spark, monkeypatch):
    # Made-up posts: three stock phrases in every order, and a word pair that only two posts have.
    phrases = [" ".join(f"{p}{w}" for w in range(9)) for p in "abc"]
    rows = [(f"{i}", " ".join(order) + f" x{i // 2} y{i // 2} z{i}") for i, order in enumerate(itertools.permutations(phrases))] * 20
    posts = spark.createDataFrame([(f"{n}-{i}", f"{t} end{n // 6 % 2}") for n, (i, t) in enumerate(rows)], "job_id string, text string")
    profiles = []
    for most in (200_000, 20, 1):
        monkeypatch.setattr(duplicates, "COMMON_SHINGLES", most)
        scratch = Scratch(spark)
        _, sets = duplicates.shingle_sets(posts, scratch)
        shared, common = duplicates.shingle_frequencies(sets, scratch)
        assert len(common) < most and not {r.shingle for r in common} & {r.shingle for r in shared.collect()}
        profiles.append(sorted(duplicates.set_profiles(sets, scratch, 0.8).collect()))
    # Which shingles count as common changes what is shuffled, not what is found.
    assert profiles[0] and profiles[0] == profiles[1] == profiles[2]


def test_stored_steps_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    held = lambda: {f for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}
    before = held()
    kept = Scratch(spark).keep(spark.range(50_000).groupBy((F.col("id") % 40_000).alias("k")).count())
    assert kept.count() == 40_000
    # The count itself shuffles one row per task; the aggregate behind the table has left nothing.
    assert sum(f.stat().st_size for f in held() - before) < 10_000


def test_unique_announcements_take_the_latest_wording_of_all_copies(spark):
    text = "we look for a data engineer in berlin who likes streams and tables and tests a lot more"
    at = lambda day: datetime(2024, 1, day)
    rows = [
        ("b", text, False, False, True, "Twitter", at(2)),
        ("a", text + " now", True, False, False, "Slack - x", at(5)),
        ("a", text + " now", False, False, False, None, None),
        ("c", text + " soon", False, False, False, "Mastodon", at(5)),
        ("d", "quite another text about tea", False, True, False, None, None),
        ("d", None, True, True, True, "Mastodon", at(9)),
        ("e", None, True, True, True, "Mastodon", at(9)),
    ]
    dim = spark.createDataFrame(
        rows, "job_id string, job_text string, is_contract boolean, is_parttime boolean, is_remote boolean, source string, timestamp timestamp_ntz"
    )
    found = sorted(map(tuple, duplicates.unique_announcements(dim).collect()))
    assert found == [
        ("a", text + " soon", 3, True, False, True, ["Mastodon", "Slack - x", "Twitter"], at(2), at(5)),
        ("d", "quite another text about tea", 1, False, True, False, [], None, None),
    ]


def test_texts_of_several_feeds_are_shuffled_once(spark):
    # Made-up posts: copies, a chat message without a workspace, a feed of another name, and texts of nothing.
    rows = [("a b", "Mastodon", 3), ("AB", "Mastodon", None), ("a\tb", None, 1), ("ab", "Slack - x", 2), ("ab", "Other", 2)]
    rows += [("only", "Twitter", 1), ("only", "Twitter", 1), ("c", "Twitter", None), ("C", "Slack - y", None)]
    rows += [(text, source, 1) for text in (None, "", " ") for source in ("Mastodon", "Twitter")]
    posts = [(text, source, day and datetime(2024, 1, day)) for text, source, day in rows]
    found = duplicates.cross_feed_duplicates(spark.createDataFrame(posts, "job_text string, source string, timestamp timestamp_ntz"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert dict(found.dtypes)["n_feeds"] == "int"
    assert sorted(map(tuple, found.collect())) == [
        ("ab", 3, 5, datetime(2024, 1, 1), datetime(2024, 1, 3)),
        ("c", 2, 2, None, None),
    ]
