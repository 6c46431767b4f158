"""Page ingestion against a brute-force Python reading of the same pages."""

from __future__ import annotations

import html
import json
import re
from datetime import datetime, timezone

import pytest

from jobfeed.plans import ingest
from jobfeed.sources.feeds import read_table

MARKUP = re.compile(r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!][^>]*>", re.I | re.S)

def plain(content):
    return None if content is None else html.unescape(MARKUP.sub("", content))


def tags(text):
    # Word characters after '#', with no boundary needed before it.
    if text is None:
        return set()
    return {t.lower() for t in re.findall(r"#(\w+)", text)}


def brute_statuses(pages):
    best = {}
    for p in sorted(pages, key=lambda p: (p["fetched_at"], p["page_id"])):
        if p["status_code"] != 200 or p["body"] is None:
            continue
        body = p["body"].strip()
        try:
            elements = json.loads(body)
        except ValueError:
            continue
        if not isinstance(elements, list):
            continue
        for e in elements:
            text = plain(e.get("content"))
            found = tags(text)
            if "hiring" in found and "data" in found and e.get("id") is not None:
                acct = (e.get("account") or {}).get("acct")
                created = datetime.fromisoformat(e["created_at"].replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
                best[int(e["id"])] = (int(e["id"]), e.get("url"), created, text, acct)
    return set(best.values())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_status_pages_match_brute_force(spark, small_dir, odd_dir, folder):
    tables_dir = small_dir if folder == "small" else odd_dir
    pages = [r.asDict() for r in read_table(spark, tables_dir, "status_pages").collect()]
    got = {tuple(r) for r in ingest.statuses_from_pages(read_table(spark, tables_dir, "status_pages")).collect()}
    assert got == brute_statuses(pages)
