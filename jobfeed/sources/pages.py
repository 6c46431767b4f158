"""Saved response pages of the status timeline and the tweet search.

A page is one row with its JSON ``body``.  Parsing uses fixed schemas, so only
the members the jobs read are materialized; a page that does not parse is
classified, never fatal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.schemas import SEARCH_PAGE, STATUS_PAGE

HTTP_OK = 200


def _is_one_value(body: Column) -> Column:
    """True when the text is a single JSON value: put into an object, it leaves the members around it intact."""
    around = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit(',"end":0}')))
    return around.eqNullSafe(F.array(F.lit("body"), F.lit("end")))


def is_json_array(body: Column | str) -> Column:
    """True when the body is one complete JSON array (no truncation, nothing after it)."""
    b = F.col(body) if isinstance(body, str) else body
    return F.json_array_length(b).isNotNull() & _is_one_value(b)


def json_object_members(body: Column | str) -> Column:
    """Top-level member names of a JSON object body; null when it is not one complete object."""
    b = F.col(body) if isinstance(body, str) else body
    return F.when(_is_one_value(b), F.json_object_keys(b))


def status_page_reason(status_code: Column | str = "status_code", body: Column | str = "body") -> Column:
    """Why a status page cannot be ingested: 'http_error', 'malformed', or null when usable."""
    code = F.col(status_code) if isinstance(status_code, str) else status_code
    b = F.col(body) if isinstance(body, str) else body
    failed = F.coalesce(code != HTTP_OK, F.lit(True)) | b.isNull()
    return F.when(failed, F.lit("http_error")).when(~is_json_array(b), F.lit("malformed"))


def search_page_reason(body: Column | str = "body") -> Column:
    """Why a search page cannot be ingested: 'malformed', 'api_error', or null when usable.

    A page without results (no ``data`` member, no ``errors``) is usable.
    """
    b = F.col(body) if isinstance(body, str) else body
    members = json_object_members(b)
    api_error = F.array_contains(members, "errors") & ~F.array_contains(members, "data")
    return F.when(b.isNull() | members.isNull(), F.lit("malformed")).when(api_error, F.lit("api_error"))


def status_elements(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "fetched_at")) -> DataFrame:
    """One row per status on a usable page, with the page columns in ``keep``.

    Elements keep their text members; ``created_at`` is parsed with its offset,
    and is null where it is no time.
    """
    usable = pages.where(status_page_reason().isNull())
    parsed = usable.select(*keep, F.explode(F.from_json("body", STATUS_PAGE)).alias("s"))
    return parsed.select(
        *keep,
        F.col("s.id").alias("status_id"),
        F.col("s.url").alias("url"),
        F.col("s.created_at").try_cast("timestamp").alias("created_at"),
        F.col("s.content").alias("content_html"),
        F.col("s.account.acct").alias("acct"),
    )


def tweet_elements(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "fetched_at")) -> DataFrame:
    """One row per element of ``data`` on a usable search page; pages without data give none."""
    usable = pages.where(search_page_reason().isNull())
    parsed = usable.select(*keep, F.explode(F.from_json("body", SEARCH_PAGE)["data"]).alias("t"))
    return parsed.select(
        *keep,
        F.col("t.id").alias("id"),
        F.col("t.text").alias("text"),
        F.col("t.created_at").try_cast("timestamp").alias("created_at"),
        F.col("t.author_id").alias("author_id"),
        F.transform(F.col("t.referenced_tweets"), lambda r: r["type"]).alias("referenced_types"),
    )


def _rejected(pages: DataFrame, source_table: str, reason: Column) -> DataFrame:
    listed = pages.select(F.lit(source_table).alias("source_table"), "page_id", "fetched_at", reason.alias("reason"))
    return listed.where(F.col("reason").isNotNull())


def rejected_status_pages(status_pages: DataFrame) -> DataFrame:
    """Status pages that cannot be ingested, with the first reason that applies."""
    return _rejected(status_pages, "status_pages", status_page_reason())


def rejected_search_pages(search_pages: DataFrame) -> DataFrame:
    """Search pages that cannot be ingested, with the first reason that applies."""
    return _rejected(search_pages, "search_pages", search_page_reason())


def quarantine(status_pages: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Unusable pages of both feeds with the first reason that applies."""
    return rejected_status_pages(status_pages).unionByName(rejected_search_pages(search_pages))
