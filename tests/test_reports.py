"""Reports that SQL states poorly, each against a plain Python reading of the same rows."""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobfeed.functions.html import nfc
from jobfeed.operators import labels, page_stats, search, trends
from jobfeed.operators.models import Layers
from jobfeed.plans import checks, models
from jobfeed.sources.feeds import read_table

UTC = timezone.utc


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return {"small": small_dir, "odd": odd_dir}[request.param]


def plain_gaps(pages):
    """Gaps of each timeline: covered instants in seconds, swept in order."""
    covered = defaultdict(list)
    for instance, tag, fetched, status, body in pages:
        try:
            statuses = json.loads(body) if status == 200 and body else None
        except ValueError:
            continue
        times = []
        for s in statuses if isinstance(statuses, list) else []:
            try:
                times.append(datetime.fromisoformat(s["created_at"]))
            except (KeyError, TypeError, ValueError):
                pass
        times = [t for t in times if t <= fetched]
        if times:
            covered[instance, tag].append((min(times), fetched))
    out = set()
    for timeline, spans in covered.items():
        reached = None
        for start, end in sorted(spans):
            if reached and start > reached:
                out.add((*timeline, reached, start))
            reached = max(reached or end, end)
    return out


def as_pages(spark, rows):
    listed = [(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(listed, "page_id long, instance string, tag string, fetched_at timestamp, status_code int, body string")


def found_gaps(df):
    micros = lambda c: F.unix_micros(c)
    rows = df.select("instance", "tag", micros("gap_start"), micros("gap_end"), "gap_hours").collect()
    at = lambda us: datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=us)
    assert all(math.isclose(r[4], (r[3] - r[2]) / 3.6e9) for r in rows)
    return {(r[0], r[1], at(r[2]), at(r[3])) for r in rows}


def test_gaps_between_touching_nested_and_overlapping_pages(spark):
    day = datetime(2024, 3, 1, tzinfo=UTC)
    span = lambda a, b, tag="x": ("s", tag, day + timedelta(hours=b), 200, json.dumps([{"created_at": (day + timedelta(hours=a)).isoformat()}]))
    rows = [span(0, 50), span(2, 3), span(50, 52), span(51, 60), span(61, 62), span(61.5, 61.7), span(100, 101), span(5, 6, "y"), span(7, 8, "y")]
    rows += [("s", "x", day + timedelta(hours=80), 500, rows[0][4]), ("s", "x", day + timedelta(hours=80), 200, "[]"), ("s", "x", day, 200, None)]
    rows += [("s", "x", day + timedelta(hours=70), 200, '[{"created_at": "soon"}, {"created_at": "2025-01-01T00:00:00Z"}, {}]')]
    got = found_gaps(page_stats.timeline_gaps(as_pages(spark, rows)))
    assert got == plain_gaps(rows)
    assert len(got) == 3


def test_gaps_of_saved_pages(spark, folder):
    pages = read_table(spark, folder, "status_pages").select("instance", "tag", F.unix_micros("fetched_at"), "status_code", "body").collect()
    rows = [(r[0], r[1], datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=r[2]), r[3], r[4]) for r in pages]
    assert found_gaps(checks.timeline_gaps(spark, folder)) == plain_gaps(rows)


def trend_by_numpy(x, y):
    if len(x) < 3 or len(set(x)) < 2:
        return None, None, "unclear"
    slope, at = np.polyfit(x, y, 1)
    error = math.sqrt(((y - at - slope * x) ** 2).sum() / (len(x) - 2) / ((x - x.mean()) ** 2).sum())
    clear = abs(slope) > 1.96 * error + 1e-9
    return slope, error, ("rising" if slope > 0 else "falling") if clear else "unclear"


@pytest.mark.parametrize("n_weeks,n", [(1, 10), (2, 2), (9, 500), (5, 0)])
def test_trends_equal_numpy(spark, n_weeks, n):
    r = np.random.default_rng(n)
    weeks = r.integers(0, n_weeks, n)
    flags = [r.random(n) < weeks / 9, np.zeros(n, bool), r.random(n) < 0.5]
    rows = [(datetime(2024, 1, 7) + timedelta(weeks=int(w), days=int(w) % 7), *map(bool, f)) for w, *f in zip(weeks, *flags)]
    dim = spark.createDataFrame(rows + [(None, True, True, True)], "timestamp timestamp_ntz, is_contract boolean, is_parttime boolean, is_remote boolean")
    got = {r.flag: r for r in trends.flag_share_trends(dim).collect()}
    assert list(sorted(got)) == ["contract", "parttime", "remote"]
    for name, flag in zip(("contract", "parttime", "remote"), flags):
        slope, error, trend = trend_by_numpy(weeks - weeks.min(initial=99), flag * 100.0)
        assert (got[name].n_posts, got[name].trend) == (n, trend)
        assert (got[name].slope, got[name].std_error) == (slope, error) or got[name].slope == pytest.approx(slope, abs=1e-9)
        assert error is None or got[name].std_error == pytest.approx(error, abs=1e-9)


def plain_terms(text):
    parts = re.findall(r"\w+|[^\w\s]+", unicodedata.normalize("NFC", text))
    word = lambda p: re.match(r"\w", p)
    return {p.lower() for p in parts if word(p)} | {f"{a} {b}".lower() for a, b in zip(parts, parts[1:]) if word(a) and word(b)}


def test_term_counts(spark, folder):
    given, posts = checks._labelled_texts(spark, folder)
    examples = [(r.text, r.is_job_ad) for r in labels.labelled_posts(given, posts).collect() if r.text is not None]
    held, ads = Counter(), Counter()
    for text, is_ad in examples:
        held.update(plain_terms(text))
        ads.update(plain_terms(text) if is_ad else ())
    n_ads = sum(is_ad for _, is_ad in examples)
    got = {r.term: (r.n_examples, r.n_job_ads, r.precision, r.recall) for r in checks.search_term_candidates(spark, folder).collect()}
    assert got == {t: (n, ads[t], ads[t] / n, ads[t] / n_ads if n_ads else None) for t, n in held.items()}


def test_terms_of_odd_texts(spark):
    texts = ["Data  Engineer, remote_job", "Café DATA engineer", "a.b c", "one", "", "#Hiring #data now"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", labels.terms(nfc("text")).alias("terms")).collect()
    assert {r.text: set(r.terms) for r in rows} == {t: plain_terms(t) for t in texts}


def test_label_coverage(spark, folder):
    latest, given = {}, {(r.source, r.post_ref) for r in read_table(spark, folder, "post_labels").collect()}
    for source, table in (("mastodon", "toots"), ("twitter", "tweets")):
        rows = read_table(spark, folder, table).select(F.col("id").cast("string").alias("id"), F.col("created_at").cast("timestamp_ntz").alias("at"), "loaded_at")
        for r in rows.collect():
            key = (source, r.id)
            latest[key] = max(latest.get(key, (r.loaded_at, r.at)), (r.loaded_at, r.at), key=lambda x: x[0])
    week = lambda t: t and datetime(t.year, t.month, t.day) - timedelta(days=(t.weekday() + 1) % 7)
    posts, labelled = Counter(), Counter()
    for key, (_, at) in latest.items():
        posts[week(at)] += 1
        labelled[week(at)] += key in given
    got = {r.week: (r.n_posts, r.n_labelled, r.share_labelled) for r in checks.label_coverage_weekly(spark, folder).collect()}
    assert got == {w: (n, labelled[w], pytest.approx(labelled[w] / n * 100)) for w, n in posts.items()}


def test_readable_texts(spark):
    expected = {
        "*Data* eng�ineer &amp; more": "Data engineer & more",
        "see <https://a.example/x?y=1|the ad> or <http://b.example>": "see the ad (https://a.example/x?y=1) or http://b.example",
        "&amp;lt; &lt;b&gt; R&ampD": "&lt; <b> R&D",
        " two \t lines\n\nCafé ": "two lines Café",
        "<mailto:x@a.example|mail> <https://|> <#C1|jobs>": "<mailto:x@a.example|mail> <https://|> <#C1|jobs>",
        "": "",
        None: None,
    }
    at = datetime(2024, 1, 1)
    chat = [(t, f"https://chat.example/{i}", at, None, str(i), "w") for i, t in enumerate(expected)]
    src = Layers(
        spark.createDataFrame([(1, "https://s.example/1", at, "post", "a")] * 2, "id long, url string, created_at timestamp, content string, acct string"),
        spark.createDataFrame([("1", "tweet", at)], "id string, text string, created_at timestamp"),
        spark.createDataFrame(chat, "text string, url string, timestamp timestamp, thread_ts string, ts string, workspace string"),
    )
    rows = search.readable_listing(src.src_slack_jobs, src.src_twitter_jobs, src.src_mastodon_jobs).collect()
    texts = {r.url: r.readable_text for r in rows if r.source == "Slack - w"}
    assert texts == {c[1]: expected[c[0]] for c in chat}
    assert Counter((r.job_id, r.url) for r in rows if r.source != "Slack - w") == {("1", "https://s.example/1"): 2, ("1", None): 1}


def test_readable_listing_has_the_rows_of_dim_jobs(spark, folder):
    columns = ["job_id", "is_contract", "is_parttime", "is_remote", "source", "timestamp"]
    listed, dim = models.readable_listing(spark, folder), models.dim_jobs(spark, folder)
    assert Counter(map(tuple, listed.select(columns).collect())) == Counter(map(tuple, dim.select(columns).collect()))


def test_kept_tweets_per_search_string(spark):
    ad = "junior data engineer #hiring"
    tweet = lambda i, text=ad, at="2024-05-06T00:00:00Z", **more: {"id": i, "text": text, "created_at": at, **more}
    bodies = [
        ("a", [tweet("1"), tweet("2", "RT @x: " + ad), tweet("3", at="2024-01-01T00:00:00Z"), tweet(None), tweet("4", None)]),
        ("a", [tweet("1", "edited away"), tweet("3")]),
        ("b", [tweet("1")]),
    ]
    rows = [(q, datetime(2024, 5, 7), json.dumps({"data": d})) for q, d in bodies]
    rows += [("c", datetime(2024, 5, 7), '{"meta": {"result_count": 0}}'), ("d", datetime(2024, 5, 7), '{"data": [')]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, query string, fetched_at timestamp, body string")
    assert set(map(tuple, page_stats.posts_per_search_term(pages).collect())) == {
        ("a", 4, 2, 50.0), ("b", 1, 1, 100.0), ("c", 0, 0, None), ("d", 0, 0, None)
    }
