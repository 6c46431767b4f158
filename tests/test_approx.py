"""Approximate reports against their exact error bounds."""

from __future__ import annotations

from collections import defaultdict

import pytest

from jobfeed.operators import authors, trends
from jobfeed.operators.util import feed_of
from jobfeed.plans.models import layers
from jobfeed.sources.feeds import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_length_quantiles_within_rank_bounds(spark, small_dir, odd_dir, folder):
    tables_dir = small_dir if folder == "small" else odd_dir
    dim = layers(spark, tables_dir).dim_jobs
    lengths = defaultdict(list)
    for r in dim.where("job_text IS NOT NULL").select(feed_of().alias("feed"), "job_text").collect():
        lengths[r.feed].append(len(r.job_text))
    got = {r.feed: r for r in trends.approx_text_length_quantiles(dim).collect()}
    assert set(got) == set(lengths)
    for feed, values in lengths.items():
        n = len(values)
        assert got[feed].n_texts == n
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[feed], column)
            assert sum(x < v for x in values) / n <= q + 0.01
            assert sum(x <= v for x in values) / n >= q - 0.01


def test_weekly_authors_within_five_percent(spark, odd_dir):
    toots = read_table(spark, odd_dir, "toots")
    got = authors.approx_weekly_authors(toots).collect()
    truth = {
        r.week: r.n
        for r in toots.where("created_at IS NOT NULL")
        .selectExpr("cast(date_sub(to_date(created_at), dayofweek(created_at) - 1) as timestamp_ntz) AS week", "acct")
        .distinct()
        .groupBy("week")
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    assert {r.week for r in got} == set(truth)
    for r in got:
        assert abs(r.approx_authors - truth[r.week]) <= 0.05 * truth[r.week]
