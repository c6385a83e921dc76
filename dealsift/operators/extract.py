"""Fetched pages: titles and texts, the latest usable fetch of a URL, dead links
and changes between fetches.

``blog_pages`` is the widest table (raw HTML) and one hub post can hold a large
share of its rows. Every job here first reduces a page to the few values it needs
and only then groups, joins or compares, so HTML stays in the task that read it.
Rows equal in ``url`` and ``fetched_at`` are copies of one fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsift.functions.text import html_text, html_title


def usable(pages: DataFrame) -> DataFrame:
    """Fetches that brought HTML, whatever their status."""
    return pages.where(F.col("html").isNotNull())


def page_titles(pages: DataFrame) -> DataFrame:
    """Title of every distinct fetch (NULL when the HTML is NULL)."""
    return pages.select("url", "fetched_at", html_title(F.col("html")).alias("title")).distinct()


def page_texts(pages: DataFrame) -> DataFrame:
    """Visible text and its length of every distinct fetch."""
    texts = pages.select("url", "fetched_at", html_text(F.col("html")).alias("content")).distinct()
    return texts.withColumn("content_length", F.length("content").cast("int"))


def latest_fetches(pages: DataFrame, **values: Column) -> DataFrame:
    """For each URL the time and status of its latest usable fetch, and the given
    ``values`` computed from that page. Each task keeps one fetch per URL before
    the shuffle, so a hub post does not weigh on any single task."""
    fetches = usable(pages).where(F.col("fetched_at").isNotNull()).select(
        "url", "fetched_at", "status", *[value.alias(name) for name, value in values.items()]
    )
    latest = F.max_by(F.struct("fetched_at", "status", *values), F.col("fetched_at"))
    return fetches.groupBy("url").agg(latest.alias("latest")).select("url", "latest.*")


def attach_latest_page(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Attach to each candidate the HTML of its URL's latest usable fetch;
    candidates with no such fetch are dropped."""
    return candidates.join(latest_fetches(pages, html=F.col("html")), "url")


def latest_text_by_url(pages: DataFrame, min_chars: int = 0) -> DataFrame:
    """Visible text of each URL's latest usable fetch (url, content)."""
    latest = latest_fetches(pages, content=html_text(F.col("html")))
    return latest.where(F.length("content") >= min_chars).select("url", "content")


def dead_links(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Candidate URLs without a usable page, with the reason:
    never_fetched, fetch_failed (all HTML NULL), error_page (latest fetch not
    status 200) or empty_page (latest fetch has empty HTML). Also counts the
    groups, runs and cities that rank the URL."""
    cand = candidates.groupBy("url").agg(
        F.countDistinct("run_id", "city_key").alias("n_candidates"),
        F.countDistinct("run_id").alias("n_runs"),
        F.countDistinct("city_key").alias("n_cities"),
    )
    usable_at = F.when(F.col("size").isNotNull(), F.col("fetched_at"))
    per_url = pages.select("url", "fetched_at", "status", F.length("html").alias("size")).groupBy("url").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", usable_at).alias("status"),
        F.max_by("size", usable_at).alias("size"),
        F.count("size").alias("n_usable"),
    )
    reason = (
        F.when(F.col("n_usable").isNull(), "never_fetched")
        .when(F.col("n_usable") == 0, "fetch_failed")
        .when(F.coalesce(F.col("status") != 200, F.lit(True)), "error_page")
        .when(F.col("size") == 0, "empty_page")
    )
    return (
        cand.join(per_url, "url", "left")
        .select("url", reason.alias("reason"), "n_candidates", "n_runs", "n_cities", "last_fetched_at")
        .where(F.col("reason").isNotNull())
    )


def refetch_changes(pages: DataFrame) -> DataFrame:
    """Consecutive usable fetches of a URL whose title or visible text differ.

    Texts are compared by digest. Fetches are put in order day by day, and the
    first of a day is compared with the last of the URL's day before, so a hub
    post's history is spread over as many tasks as it has days."""
    fetches = usable(pages).select(
        "url", F.to_date("fetched_at").alias("day"), "fetched_at",
        html_title(F.col("html")).alias("title"), F.sha2(html_text(F.col("html")), 256).alias("digest"),
    ).distinct()
    fetch = F.struct("fetched_at", "title", "digest")
    by_day = Window.partitionBy("url", "day").orderBy("fetched_at")
    ordered = fetches.withColumn("before", F.lag(fetch).over(by_day))
    day_ends = fetches.groupBy("url", "day").agg(F.max(fetch).alias("end"))
    earlier = day_ends.select(
        "url", "day", F.lag("end").over(Window.partitionBy("url").orderBy("day")).alias("day_before")
    )
    prev = F.coalesce("before", "day_before")
    return (
        ordered.join(earlier, ["url", "day"])
        .withColumn("prev", prev)
        .where(F.col("prev").isNotNull())
        .select(
            "url", "fetched_at", F.col("prev.fetched_at").alias("prev_fetched_at"),
            F.col("prev.title").alias("prev_title"), "title",
            (F.col("title") != F.col("prev.title")).alias("title_changed"),
            (F.col("digest") != F.col("prev.digest")).alias("content_changed"),
        )
        .where(F.col("title_changed") | F.col("content_changed"))
    )
