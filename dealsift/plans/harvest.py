"""Harvest jobs over a folder of tables (``cities``, ``search_results``,
``blog_pages``): candidate discovery, page extraction, selection, scoring,
article export and the harvest's reports. Each function takes the session and
the tables folder and returns a DataFrame; nothing is collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealsift import vocab
from dealsift.functions.text import html_text, html_title
from dealsift.functions.timefmt import iso_text, json_line
from dealsift.operators import discover, extract, harvest
from dealsift.operators.coverage import greedy_cover
from dealsift.operators.harvest import HarvestParams
from dealsift.operators.ordering import numbered
from dealsift.sources.ndjson import write_ndjson_files
from dealsift.sources.tables import Tables, city_dimension

GROUP = ["run_id", "city_key"]


def _candidates(t: Tables, params: HarvestParams = HarvestParams()) -> DataFrame:
    dim, _ = city_dimension(t.cities)
    return discover.discover_candidates(t.search_results, dim, params.site, params.multiplier, params.max_pages)


def search_query_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city's 8 queries x 3 pages with the page start offset."""
    return discover.expand_queries(Tables(spark, tables_dir).cities)


def search_hits_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every logged search call, in result order."""
    return discover.flatten_hits(Tables(spark, tables_dir).search_results)


def search_pagination_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls kept by the page cutoff: pages 1..p while each is usable."""
    calls = discover.by_run_city(Tables(spark, tables_dir).search_results)
    return discover.pagination_cutoff(calls).select("call_id", "run_id", "city_key", "query_idx", "page")


def onsite_hit_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of kept pages whose URL contains the platform's site name."""
    calls = discover.pagination_cutoff(discover.by_run_city(Tables(spark, tables_dir).search_results))
    return discover.onsite_hits(discover.flatten_hits(calls))


def _first_seen(t: Tables) -> DataFrame:
    calls = discover.pagination_cutoff(discover.by_run_city(t.search_results))
    return discover.first_seen(discover.onsite_hits(discover.flatten_hits(calls)))


def candidate_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each on-site URL's first hit per run and city, numbered in search order."""
    return _first_seen(Tables(spark, tables_dir))


def candidate_fallback_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-query candidates first, then unseen fallback candidates."""
    return discover.fallback_union(_first_seen(Tables(spark, tables_dir)))


def candidate_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 3 x quota candidates per run and city."""
    return _candidates(Tables(spark, tables_dir)).select("run_id", "city_key", "url", "candidate_rank", "quota")


def city_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate discovery in one job: raw calls to the capped candidate list."""
    return _candidates(Tables(spark, tables_dir)).select("run_id", "city_key", "candidate_rank", "url")


def page_attach_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate with the HTML of its URL's latest usable fetch."""
    t = Tables(spark, tables_dir)
    return extract.attach_latest_page(_candidates(t), t.blog_pages).select(
        "run_id", "city_key", "candidate_rank", "url", "fetched_at", "status", "html"
    )


def page_title_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title of every distinct fetch."""
    return extract.page_titles(Tables(spark, tables_dir).blog_pages)


def page_text_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every distinct fetch."""
    return extract.page_texts(Tables(spark, tables_dir).blog_pages)


def title_year_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attached candidates whose title holds the year token."""
    t = Tables(spark, tables_dir)
    attached = harvest.titled_candidates(_candidates(t), t.blog_pages)
    return harvest.title_filter(attached).select("run_id", "city_key", "candidate_rank", "url", "title")


def city_hot_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving articles numbered per run and city, up to quota."""
    t = Tables(spark, tables_dir)
    _, max_quota = city_dimension(t.cities)
    kept = harvest.hot_rank(harvest.title_filter(harvest.titled_candidates(_candidates(t), t.blog_pages)), max_quota)
    return kept.select("run_id", "city_key", "hot_rank", "candidate_rank", "url")


def _scored_fetches(pages: DataFrame, params: HarvestParams) -> DataFrame:
    html = F.col("html")
    title = html_title(html) if params.main_keyword or params.sub_keywords else F.lit(None).cast("string")
    fetches = extract.usable(pages).select(
        "url", "fetched_at", title.alias("title"), F.length(html_text(html)).cast("int").alias("content_length")
    )
    return harvest.with_seo(fetches.distinct(), params)


def page_seo_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SEO score and its parts for every distinct usable fetch."""
    scored = _scored_fetches(Tables(spark, tables_dir).blog_pages, HarvestParams())
    return scored.select("url", "fetched_at", "content_length", "url_score", "length_score", "domain_score", "seo_score")


# Keyword terms used by keyword_seo_score: a main keyword and sub-keywords.
KEYWORD_MAIN = "鍋物"
KEYWORD_SUBS = ("壽星", "生日", "免費", "2025")


def keyword_seo_score(spark: SparkSession, tables_dir: str, main_keyword: str = KEYWORD_MAIN,
                      sub_keywords: tuple[str, ...] = KEYWORD_SUBS) -> DataFrame:
    """SEO score with the keyword terms switched on."""
    params = HarvestParams(main_keyword=main_keyword, sub_keywords=tuple(sub_keywords))
    scored = _scored_fetches(Tables(spark, tables_dir).blog_pages, params)
    return scored.select("url", "fetched_at", "url_score", "title_score", "seo_score")


def _articles(t: Tables, params: HarvestParams = HarvestParams()) -> DataFrame:
    dim, max_quota = city_dimension(t.cities)
    ranked = harvest.harvest_ranked(t.search_results, dim, t.blog_pages, max_quota, params)
    return harvest.article_records(ranked, dim, params)


def _kept(t: Tables) -> DataFrame:
    """Which posts become articles, without reading their texts."""
    dim, max_quota = city_dimension(t.cities)
    return harvest.kept_candidates(t.search_results, dim, t.blog_pages, max_quota)


ARTICLE_COLUMNS = [
    "run_id", "city_key", "hot_rank", "city_name", "brand", "title", "promo_type", "description",
    "expire_date", "source", "source_url", "fetched_at", "hot_score", "seo_score", "final_score",
]


def article_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot, SEO and final score of every harvested article."""
    return _articles(Tables(spark, tables_dir)).select(
        "run_id", "city_key", "hot_rank", "hot_score", "seo_score", "final_score"
    )


def harvest_city_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole harvest: articles of every run and city, scored."""
    return _articles(Tables(spark, tables_dir)).select(*ARTICLE_COLUMNS)


def run_file_names(calls: DataFrame) -> DataFrame:
    """``harvest_YYYYMMDD_HHMMSS.ndjson`` per run, from its first call time."""
    return calls.groupBy("run_id").agg(
        F.concat(F.lit("harvest_"), F.date_format(F.min("called_at"), "yyyyMMdd_HHmmss"), F.lit(".ndjson")).alias("file_name")
    )


# Keys of an exported article line, in order.
EXPORT_KEYS = [
    "city_key", "city_name", "brand", "title", "promo_type", "description", "expire_date",
    "source", "source_url", "fetched_at", "hot_rank", "hot_score", "seo_score", "final_score",
]


def article_lines(articles: DataFrame, calls: DataFrame, cities: DataFrame) -> DataFrame:
    """One NDJSON line per article with its run's file name and city order."""
    fields = [iso_text(F.col(k)).alias(k) if k == "fetched_at" else F.col(k) for k in EXPORT_KEYS]
    return (
        articles.join(run_file_names(calls), "run_id")
        .join(cities.select("city_key", "city_order"), "city_key")
        .select("run_id", "city_key", "hot_rank", "file_name", "city_order",
                json_line(F.struct(*fields)).alias("line"))
    )


def ndjson_article_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The NDJSON line written for each harvested article."""
    t = Tables(spark, tables_dir)
    dim, _ = city_dimension(t.cities)
    return article_lines(_articles(t), t.search_results, dim).select("run_id", "city_key", "hot_rank", "file_name", "line")


def run_harvest_job(spark: SparkSession, tables_dir: str, out_dir: str,
                    params: HarvestParams = HarvestParams()) -> DataFrame:
    """Run the harvest and write one file ``harvest_YYYYMMDD_HHMMSS.ndjson`` per
    run under ``out_dir``, lines in city order then rank. Runs that began in the
    same second share a file. A rerun replaces its file. Returns the per-city
    stage counts."""
    t = Tables(spark, tables_dir)
    dim, _ = city_dimension(t.cities)
    lines = article_lines(_articles(t, params), t.search_results, dim)
    write_ndjson_files(lines, out_dir, ["run_id", "city_order", "hot_rank"])
    return harvest.stage_counts(t.search_results, dim, t.blog_pages, params)


def harvest_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates, fetched, titled and kept counts per run and city."""
    t = Tables(spark, tables_dir)
    dim, _ = city_dimension(t.cities)
    return harvest.stage_counts(t.search_results, dim, t.blog_pages)


def quota_shortfall_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run and city pairs short of quota, with the stage that lost most."""
    counts = harvest_stage_counts(spark, tables_dir).where(F.col("n_kept") < F.col("quota"))
    cause = (
        F.when(F.col("n_candidates") < F.col("quota"), "few_candidates")
        .when(F.col("n_fetched") < F.col("quota"), "dead_links")
        .otherwise("titles")
    )
    return counts.select(
        "run_id", "city_key", "quota", "n_kept",
        (F.col("quota") - F.col("n_kept")).cast("long").alias("shortfall"), cause.alias("cause"),
    )


def url_city_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts kept as articles for several cities in one run."""
    t = Tables(spark, tables_dir)
    dim, _ = city_dimension(t.cities)
    arts = _kept(t).select("run_id", F.col("url").alias("source_url"), "city_key")
    arts = arts.join(dim.select("city_key", "city_order"), "city_key")
    return (
        arts.groupBy("run_id", "source_url")
        .agg(F.count(F.lit(1)).alias("n_cities"), F.array_sort(F.collect_list(F.struct("city_order", "city_key"))).alias("c"))
        .where(F.col("n_cities") >= 2)
        .select("run_id", "source_url", "n_cities", F.col("c.city_key").alias("city_keys"))
    )


def harvest_run_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, dropped and kept articles of each run and city against the
    city's previous run (by first call time, then run_id)."""
    t = Tables(spark, tables_dir)
    calls = t.search_results
    run_time = calls.groupBy("run_id").agg(F.min("called_at").alias("run_time"))
    groups = calls.select(*GROUP).distinct().join(run_time, "run_id")
    w = Window.partitionBy("city_key").orderBy("run_time", "run_id")
    pairs = groups.withColumn("prev_run_id", F.lag("run_id").over(w)).select(*GROUP, "prev_run_id")
    arts = _kept(t).select("run_id", "city_key", F.col("url").alias("source_url")).distinct()
    cur = pairs.join(arts, GROUP).select(*GROUP, "source_url", F.lit(True).alias("in_cur"))
    prev = pairs.where(F.col("prev_run_id").isNotNull()).join(
        arts.withColumnRenamed("run_id", "prev_run_id"), ["prev_run_id", "city_key"]
    ).select(*GROUP, "source_url", F.lit(True).alias("in_prev"))
    both = cur.join(prev, [*GROUP, "source_url"], "full")
    counts = both.groupBy(*GROUP).agg(
        F.count_if(F.col("in_cur") & F.col("in_prev").isNull()).alias("n_new"),
        F.count_if(F.col("in_prev") & F.col("in_cur").isNull()).alias("n_dropped"),
        F.count_if(F.col("in_cur") & F.col("in_prev")).alias("n_both"),
    )
    out = pairs.join(counts, GROUP, "left")
    return out.select(
        "run_id", "city_key", "prev_run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_new", "n_dropped", "n_both")],
    )


def city_top_articles(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best-scored distinct posts per city over all runs."""
    arts = _articles(Tables(spark, tables_dir)).select("city_key", "source_url", "title", "final_score", "fetched_at", "run_id")
    best = arts.groupBy("city_key", "source_url").agg(
        F.max_by(F.struct("title", "final_score", "fetched_at", "run_id"), F.struct("final_score", "fetched_at", "run_id")).alias("b")
    ).select("city_key", "source_url", "b.*")
    w = Window.partitionBy("city_key").orderBy(F.col("final_score").desc(), F.col("fetched_at").desc(), F.col("source_url"))
    return (
        best.withColumn("top_rank", F.row_number().over(w))
        .where(F.col("top_rank") <= k)
        .select("city_key", "top_rank", "source_url", "title", "final_score", "run_id")
    )


def fallback_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and city, kept articles that came only from fallback queries."""
    return _kept(Tables(spark, tables_dir)).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_articles"), F.count_if("from_fallback").alias("n_from_fallback")
    ).withColumn("share", F.col("n_from_fallback") / F.col("n_articles"))


def dead_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate URLs with no usable page, and why."""
    t = Tables(spark, tables_dir)
    return extract.dead_links(_candidates(t), t.blog_pages).drop("n_runs", "n_cities")


def dead_link_recrawl_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead candidate URLs in the order to fetch them again: those that most runs,
    then most cities, still rank come first. A budget of b fetches takes the
    first b positions."""
    t = Tables(spark, tables_dir)
    order = [F.col("n_runs").desc(), F.col("n_cities").desc(), F.col("url")]
    return numbered(extract.dead_links(_candidates(t), t.blog_pages), order, "position").select(
        "position", "url", "reason", "n_runs", "n_cities", "last_fetched_at"
    )


def page_refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive fetches of a post whose title or visible text changed."""
    return extract.refetch_changes(Tables(spark, tables_dir).blog_pages)


def search_query_coverage(spark: SparkSession, tables_dir: str, site: str = vocab.SITE) -> DataFrame:
    """The search queries in the order in which each adds the most new usable posts,
    so that a budget of b queries is best spent on the first b."""
    t = Tables(spark, tables_dir)
    hits = discover.pagination_cutoff(t.search_results).select("query", F.explode("items.link").alias("url")).where(
        F.col("url").contains(site)).distinct()
    titled = extract.latest_fetches(t.blog_pages, title=html_title(F.col("html"))).where(F.col("title").contains(vocab.TITLE_TOKEN))
    posts = hits.join(titled, "url", "left_semi").select(F.col("query").alias("name"), F.col("url").alias("member"))
    found = greedy_cover(t.search_results.select(F.col("query").alias("name")), posts)
    return found.withColumnsRenamed({"name": "query", "n_members": "n_posts"})
