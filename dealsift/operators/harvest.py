"""Harvest selection and scoring: attach pages to candidates, keep titles with
the year token, rank per run and city up to quota, score and assemble the
article records.

Pages are read once and reduced to title and text before they meet the
candidates. Visible text, which is the costly part of a page, is extracted only
where the title holds the year token; reports that need no text extract none.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsift import vocab
from dealsift.functions import scores as S
from dealsift.functions.text import html_text, html_title
from dealsift.operators import discover, extract

GROUP = ["run_id", "city_key"]


@dataclass(frozen=True)
class HarvestParams:
    site: str = vocab.SITE
    domains: tuple[str, ...] = field(default_factory=lambda: tuple(vocab.trusted_domains()))
    token: str = vocab.TITLE_TOKEN
    source: str = vocab.SOURCE_NAME
    multiplier: int = vocab.CANDIDATE_MULTIPLIER
    max_pages: int = vocab.MAX_PAGES
    main_keyword: str | None = None
    sub_keywords: tuple[str, ...] = ()


def titled_candidates(candidates: DataFrame, pages: DataFrame, **values: Column) -> DataFrame:
    """Candidates with their latest usable fetch time, status and title, and any
    other ``values`` of that page."""
    return candidates.join(extract.latest_fetches(pages, title=html_title(F.col("html")), **values), "url")


def title_filter(attached: DataFrame, token: str = vocab.TITLE_TOKEN) -> DataFrame:
    """Keep rows whose title contains ``token`` as a substring."""
    return attached.where(F.col("title").contains(token))


def hot_rank(rows: DataFrame, max_quota: int) -> DataFrame:
    """Number rows 1, 2, ... per run and city by candidate rank and keep
    ``hot_rank <= quota``. The literal ``max_quota`` bound lets Spark cut each
    group to its top rows before the window sorts it."""
    w = Window.partitionBy(*GROUP).orderBy("candidate_rank")
    ranked = rows.withColumn("hot_rank", F.row_number().over(w).cast("long"))
    return ranked.where((F.col("hot_rank") <= max(max_quota, 1)) & (F.col("hot_rank") <= F.col("quota")))


def with_seo(rows: DataFrame, params: HarvestParams, title: str = "title") -> DataFrame:
    """Add url_score, length_score, domain_score, title_score and seo_score."""
    return (
        rows.withColumn("url_score", S.url_score(F.col("url"), params.main_keyword))
        .withColumn("length_score", S.length_score(F.col("content_length")))
        .withColumn("domain_score", S.domain_score(F.col("url"), list(params.domains)))
        .withColumn("title_score", S.title_score(F.col(title), params.main_keyword, list(params.sub_keywords)))
        .withColumn(
            "seo_score",
            S.seo_score(F.col("url_score"), F.col("length_score"), F.col("domain_score"), F.col("title_score")),
        )
    )


def kept_candidates(calls: DataFrame, cities: DataFrame, pages: DataFrame, max_quota: int,
                    params: HarvestParams = HarvestParams(), **values: Column) -> DataFrame:
    """Candidates that become articles, with rank, fetch and title, and any other
    ``values`` of their page."""
    cand = discover.discover_candidates(calls, cities, params.site, params.multiplier, params.max_pages)
    return hot_rank(title_filter(titled_candidates(cand, pages, **values), params.token), max_quota)


def harvest_ranked(calls: DataFrame, cities: DataFrame, pages: DataFrame, max_quota: int,
                   params: HarvestParams = HarvestParams()) -> DataFrame:
    """Kept articles with rank, text and SEO columns (before record assembly)."""
    html = F.col("html")
    content = F.when(html_title(html).contains(params.token), html_text(html))
    kept = kept_candidates(calls, cities, pages, max_quota, params, content=content)
    return with_seo(kept.withColumn("content_length", F.length("content").cast("int")), params)


def article_records(ranked: DataFrame, cities: DataFrame, params: HarvestParams = HarvestParams()) -> DataFrame:
    """The harvest's article record per kept row: content becomes the
    description; brand, promo_type and expire_date are NULL placeholders."""
    null = F.lit(None).cast("string")
    hot = S.hot_score(F.col("hot_rank"))
    return ranked.join(cities.select("city_key", "city_name"), "city_key").select(
        "run_id", "city_key", "hot_rank", "city_name",
        null.alias("brand"), "title", null.alias("promo_type"),
        F.col("content").alias("description"), null.alias("expire_date"),
        F.lit(params.source).alias("source"), F.col("url").alias("source_url"), "fetched_at",
        hot.alias("hot_score"), "seo_score",
        S.final_score(hot, F.col("seo_score")).alias("final_score"),
        "candidate_rank", "from_fallback",
    )


def stage_counts(calls: DataFrame, cities: DataFrame, pages: DataFrame,
                 params: HarvestParams = HarvestParams()) -> DataFrame:
    """Per run and city of the search log: candidates, candidates with a
    usable fetch, those with the year token in the title, and kept articles
    (``min(titled, quota)``). Zeros, never NULL."""
    cand = discover.discover_candidates(calls, cities, params.site, params.multiplier, params.max_pages)
    titled = titled_candidates(cand.select(*GROUP, "url"), pages)
    per_group = titled.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_fetched"),
        F.count_if(F.col("title").contains(params.token)).alias("n_titled"),
    )
    n_cand = cand.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_candidates"))
    groups = calls.select(*GROUP).distinct()
    out = (
        groups.join(cities.select("city_key", "quota"), "city_key", "left")
        .join(n_cand, GROUP, "left")
        .join(per_group, GROUP, "left")
    )
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "run_id", "city_key", "quota", z("n_candidates").alias("n_candidates"),
        z("n_fetched").alias("n_fetched"), z("n_titled").alias("n_titled"),
        F.least(z("n_titled"), F.coalesce(F.col("quota"), F.lit(0)).cast("long")).alias("n_kept"),
    )
