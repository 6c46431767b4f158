"""Learned classifiers, measured on the held-out hand labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from jobfeed.operators import labels


def auc(scores: list[tuple[float, bool]]) -> float:
    pos = [s for s, y in scores if y]
    neg = [s for s, y in scores if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def f1(pairs: list[tuple[bool, bool]]) -> float:
    tp = sum(p and y for p, y in pairs)
    fp = sum(p and not y for p, y in pairs)
    fn = sum((not p) and y for p, y in pairs)
    return 0.0 if tp == 0 else 2 * tp / (2 * tp + fp + fn)


@pytest.fixture(scope="module")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_known_terms_are_the_terms_of_a_list(spark):
    texts = ["Work from anywhere, from Anywhere on", "on-site work  from home", "", None, "ΟΔΟΣ work", "from"]
    posts = spark.createDataFrame([(t,) for t in texts], "text string")
    parts = F.transform(labels.text_parts(F.col("text")), F.lower)
    for known in (["from", "from anywhere", "work from", "οδος work", "site"], ["home"], ["from home"], []):
        both = posts.select(labels.terms(F.col("text")).alias("all"), parts.alias("p")).select("all", labels.known_terms("p", known).alias("known"))
        for row in both.collect():
            assert row.known == (None if row["all"] is None else [t for t in row["all"] if t in known])


FLAG_CASES = [(scale, name) for scale in ("sf0.01", "sf0.1") for name in ("contract", "parttime", "remote")]
_scored: dict = {}
