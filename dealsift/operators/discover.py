"""Candidate discovery: from logged search calls to the ordered, capped list of
candidate posts of every harvest run and city.

Search order is data here: a candidate's place is ``(query_idx, page, pos)``,
city queries (0-3) before generic fallback queries (4-7). Every step works
within one ``(run_id, city_key)`` group, so :func:`by_run_city` shuffles the
calls once and the page cutoff, first-seen dedup, fallback union and cap all
reuse that partitioning. A group holds at most 8 queries x 3 pages of hits, so
groups stay small however many runs the table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealsift import vocab

GROUP = ["run_id", "city_key"]


def expand_queries(
    cities: DataFrame,
    site: str = vocab.SITE,
    city_templates: list[str] = vocab.CITY_QUERY_TEMPLATES,
    fallback_templates: list[str] = vocab.FALLBACK_QUERY_TEMPLATES,
    max_pages: int = vocab.MAX_PAGES,
    page_size: int = vocab.PAGE_SIZE,
) -> DataFrame:
    """Every city's search calls: city queries (0-3) and fallback queries
    (4-7), ``max_pages`` pages each, with the page's start offset."""
    templates = [(i, t) for i, t in enumerate(city_templates + fallback_templates)]
    tpl = F.array(*[F.struct(F.lit(i).alias("query_idx"), F.lit(t).alias("template")) for i, t in templates])
    return (
        cities.select("city_key", "city_name", "quota", F.inline(tpl))
        .select(
            "city_key", "query_idx", F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page"),
            F.concat(F.replace("template", F.lit("{city}"), "city_name"), F.lit(" site:" + site)).alias("query"),
            "quota",
        )
        .select(
            "city_key", "query_idx", "page", "query",
            (F.lit(1) + (F.col("page") - 1) * page_size).cast("int").alias("start"), "quota",
        )
    )


def by_run_city(calls: DataFrame) -> DataFrame:
    """Cluster search calls by ``(run_id, city_key)``: the one shuffle of
    discovery. Result titles are dropped first; only links travel."""
    return calls.select(
        "call_id", "run_id", "city_key", "query_idx", "page", "status",
        F.transform("items", lambda i: F.coalesce(i["link"], F.lit(""))).alias("links"),
    ).repartition(*GROUP)


def flatten_hits(calls: DataFrame) -> DataFrame:
    """One row per returned item with its 1-based position; a NULL link is ''.
    Calls without items give no rows. Accepts raw calls or :func:`by_run_city`."""
    if "links" not in calls.columns:
        calls = calls.withColumn("links", F.transform("items", lambda i: F.coalesce(i["link"], F.lit(""))))
    return calls.select(
        "call_id", "run_id", "city_key", "query_idx", "page",
        F.posexplode("links").alias("pos", "url"),
    ).select("call_id", (F.col("pos") + 1).cast("int").alias("pos"), "run_id", "city_key", "query_idx", "page", "url")


def pagination_cutoff(calls: DataFrame, max_pages: int = vocab.MAX_PAGES) -> DataFrame:
    """Keep each query's pages 1..p while every page from 1 is logged and
    usable (status 200 with items), at most ``max_pages``. A page logged twice
    counts by its lowest call_id. Rows keep all input columns."""
    items = "links" if "links" in calls.columns else "items"
    w = Window.partitionBy(*GROUP, "query_idx").orderBy("page", "call_id")
    usable = (F.col("status") == 200) & (F.coalesce(F.size(items), F.lit(0)) > 0)
    first_of_page = F.coalesce(F.lag("page").over(w) != F.col("page"), F.lit(True))
    return (
        calls.withColumn("_first", first_of_page)
        .withColumn("_good", F.coalesce(usable, F.lit(False)) & F.col("_first") & (F.col("page") >= 1))
        .withColumn("_run", F.sum(F.col("_good").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_good") & (F.col("page") <= max_pages) & (F.col("_run") == F.col("page")))
        .drop("_first", "_good", "_run")
    )


def onsite_hits(hits: DataFrame, site: str = vocab.SITE) -> DataFrame:
    """Hits whose URL contains ``site``, case-sensitively, anywhere."""
    return hits.where(F.col("url").contains(site))


def first_seen(hits: DataFrame) -> DataFrame:
    """Keep each exact URL's first hit per ``(run_id, city_key)`` in search
    order and number the kept URLs 1, 2, ... as ``first_rank``."""
    first = hits.groupBy(*GROUP, "url").agg(
        F.min(F.struct("query_idx", "page", "pos")).alias("at")
    ).select(*GROUP, "url", "at.query_idx", "at.page", "at.pos")
    w = Window.partitionBy(*GROUP).orderBy("query_idx", "page", "pos", "url")
    return first.withColumn("first_rank", F.row_number().over(w).cast("long"))


def fallback_union(first: DataFrame, first_fallback_idx: int = len(vocab.CITY_QUERY_TEMPLATES)) -> DataFrame:
    """Primary candidates in order, then fallback candidates not already seen.

    First-seen order sorts city queries before fallback ones, so a URL found by
    both keeps its primary position and the ranks already form the union."""
    return first.select(
        *GROUP, "url", F.col("first_rank").alias("union_rank"),
        (F.col("query_idx") >= first_fallback_idx).alias("from_fallback"),
    )


def cap_candidates(union: DataFrame, cities: DataFrame, multiplier: int = vocab.CANDIDATE_MULTIPLIER) -> DataFrame:
    """Keep the first ``multiplier x quota`` candidates of each run and city."""
    quota = cities.select("city_key", "quota")
    return (
        union.join(quota, "city_key")
        .where(F.col("union_rank") <= F.col("quota") * multiplier)
        .select(*GROUP, "url", F.col("union_rank").alias("candidate_rank"), "quota", "from_fallback")
    )


def discover_candidates(
    calls: DataFrame, cities: DataFrame, site: str = vocab.SITE,
    multiplier: int = vocab.CANDIDATE_MULTIPLIER, max_pages: int = vocab.MAX_PAGES,
) -> DataFrame:
    """Cutoff, flatten, on-site filter, first-seen, fallback union and cap."""
    kept = pagination_cutoff(by_run_city(calls), max_pages)
    first = first_seen(onsite_hits(flatten_hits(kept), site))
    return cap_candidates(fallback_union(first), cities, multiplier)


# Reference SQL (DuckDB dialect, tables as views) stating what each discovery
# step returns, in a formulation independent of the DataFrame code above.
_TEMPLATE_ROWS = ", ".join(
    f"({i}, '{t}')" for i, t in enumerate(vocab.CITY_QUERY_TEMPLATES + vocab.FALLBACK_QUERY_TEMPLATES)
)

SEARCH_QUERY_EXPAND_SQL = f"""
WITH t(query_idx, template) AS (VALUES {_TEMPLATE_ROWS}),
     p(page) AS (SELECT unnest(range(1, {vocab.MAX_PAGES} + 1)))
SELECT c.city_key, CAST(t.query_idx AS INTEGER) AS query_idx, CAST(p.page AS INTEGER) AS page,
       replace(t.template, '{{city}}', c.city_name) || ' site:{vocab.SITE}' AS query,
       CAST(1 + (p.page - 1) * {vocab.PAGE_SIZE} AS INTEGER) AS start, c.quota
FROM cities c, t, p
"""

_HITS_CTE = """
hits AS (
  SELECT call_id, CAST(i AS INTEGER) AS pos, run_id, city_key, query_idx, page, coalesce(items[i].link, '') AS url
  FROM (SELECT *, generate_subscripts(items, 1) AS i FROM search_results)
)"""

SEARCH_HITS_FLATTEN_SQL = f"WITH {_HITS_CTE}\nSELECT * FROM hits"

_KEPT_CTE = f"""
firsts AS (
  SELECT *, coalesce(status = 200 AND len(items) > 0, false) AS usable
  FROM search_results
  QUALIFY row_number() OVER (PARTITION BY run_id, city_key, query_idx, page ORDER BY call_id) = 1
),
kept AS (
  SELECT g.* FROM firsts g
  WHERE g.usable AND g.page BETWEEN 1 AND {vocab.MAX_PAGES}
    AND (SELECT count(*) FROM firsts h
         WHERE h.run_id = g.run_id AND h.city_key = g.city_key AND h.query_idx = g.query_idx
           AND h.page BETWEEN 1 AND g.page AND h.usable) = g.page
)"""

SEARCH_PAGINATION_CUTOFF_SQL = f"WITH {_KEPT_CTE}\nSELECT call_id, run_id, city_key, query_idx, page FROM kept"

_ONSITE_CTE = f"""{_KEPT_CTE},
onsite AS (
  SELECT call_id, CAST(i AS INTEGER) AS pos, run_id, city_key, query_idx, page, coalesce(items[i].link, '') AS url
  FROM (SELECT *, generate_subscripts(items, 1) AS i FROM kept)
  WHERE contains(coalesce(items[i].link, ''), '{vocab.SITE}')
)"""

ONSITE_HIT_FILTER_SQL = f"WITH {_ONSITE_CTE}\nSELECT * FROM onsite"

_FIRST_CTE = f"""{_ONSITE_CTE},
first_hit AS (
  SELECT run_id, city_key, url, query_idx, page, pos FROM onsite
  QUALIFY row_number() OVER (PARTITION BY run_id, city_key, url ORDER BY query_idx, page, pos) = 1
)"""

CANDIDATE_FIRST_SEEN_SQL = f"""WITH {_FIRST_CTE}
SELECT *, row_number() OVER (PARTITION BY run_id, city_key ORDER BY query_idx, page, pos) AS first_rank FROM first_hit"""

_UNION_CTE = f"""{_ONSITE_CTE},
prim AS (
  SELECT run_id, city_key, url, query_idx, page, pos FROM onsite WHERE query_idx < {len(vocab.CITY_QUERY_TEMPLATES)}
  QUALIFY row_number() OVER (PARTITION BY run_id, city_key, url ORDER BY query_idx, page, pos) = 1
),
fb AS (
  SELECT o.run_id, o.city_key, o.url, o.query_idx, o.page, o.pos FROM onsite o
  WHERE o.query_idx >= {len(vocab.CITY_QUERY_TEMPLATES)}
    AND NOT EXISTS (SELECT 1 FROM prim p WHERE p.run_id = o.run_id AND p.city_key = o.city_key AND p.url = o.url)
  QUALIFY row_number() OVER (PARTITION BY o.run_id, o.city_key, o.url ORDER BY o.query_idx, o.page, o.pos) = 1
),
unioned AS (
  SELECT run_id, city_key, url,
         row_number() OVER (PARTITION BY run_id, city_key ORDER BY part, query_idx, page, pos) AS union_rank,
         part = 1 AS from_fallback
  FROM (SELECT *, 0 AS part FROM prim UNION ALL SELECT *, 1 AS part FROM fb)
)"""

CANDIDATE_FALLBACK_UNION_SQL = f"WITH {_UNION_CTE}\nSELECT * FROM unioned"

_CAP_CTE = f"""{_UNION_CTE},
capped AS (
  SELECT u.run_id, u.city_key, u.url, u.union_rank AS candidate_rank, c.quota
  FROM unioned u JOIN cities c USING (city_key)
  WHERE u.union_rank <= {vocab.CANDIDATE_MULTIPLIER} * c.quota
)"""

CANDIDATE_CAP_SQL = f"WITH {_CAP_CTE}\nSELECT * FROM capped"

CITY_CANDIDATES_SQL = f"WITH {_CAP_CTE}\nSELECT run_id, city_key, candidate_rank, url FROM capped"
