"""Article scores: hot score from discovery rank and an SEO score from URL,
content length, trusted domains and optional keywords.

All parts are integer or double Column arithmetic; inputs are coalesced before
``least`` so that a NULL never becomes the cap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_LENGTH_LIMIT = 60
# Content length buckets: (exclusive lower bound, points); shorter gets the last.
LENGTH_BUCKETS = [(2500, 30), (1500, 22), (800, 15)]
LENGTH_FLOOR_POINTS = 8
MAIN_KEYWORD_POINTS = 10
TITLE_MAIN_KEYWORD_POINTS = 20
SUB_KEYWORD_POINTS = 3.3
SUB_KEYWORD_CAP = 10.0
DOMAIN_POINTS = 20
SEO_CAP = 100
HOT_BASE = 41
HOT_WEIGHT = 0.6
SEO_WEIGHT = 0.4


def _icontains(text: Column, needle: str) -> Column:
    return F.lower(text).contains(needle.lower())


def url_score(url: Column, main_keyword: str | None = None) -> Column:
    """10 for a URL under 60 code points, plus 10 if it contains the main
    keyword (ignoring case)."""
    score = F.when(F.length(url) < URL_LENGTH_LIMIT, 10).otherwise(0)
    if main_keyword:
        score = score + F.when(_icontains(url, main_keyword), MAIN_KEYWORD_POINTS).otherwise(0)
    return score.cast("int")


def length_score(content_length: Column) -> Column:
    n = F.coalesce(content_length, F.lit(0))
    expr = None
    for bound, points in LENGTH_BUCKETS:
        expr = F.when(n > bound, points) if expr is None else expr.when(n > bound, points)
    return expr.otherwise(LENGTH_FLOOR_POINTS).cast("int")


def domain_score(url: Column, domains: list[str]) -> Column:
    """20 if any trusted domain occurs in the URL (case-sensitive)."""
    hit = F.lit(False)
    for d in domains:
        hit = hit | F.coalesce(url.contains(d), F.lit(False))
    return F.when(hit, DOMAIN_POINTS).otherwise(0).cast("int")


def title_score(title: Column, main_keyword: str | None = None, sub_keywords: list[str] | None = None) -> Column:
    """20 for the main keyword in the title plus ``min(3.3 x hits, 10)``, where
    hits counts sub-keyword entries found in the title (ignoring case)."""
    t = F.coalesce(title, F.lit(""))
    main = F.lit(0.0)
    if main_keyword:
        main = F.when(_icontains(t, main_keyword), float(TITLE_MAIN_KEYWORD_POINTS)).otherwise(0.0)
    hits = F.lit(0)
    for k in sub_keywords or []:
        hits = hits + F.when(_icontains(t, k), 1).otherwise(0)
    return (main + F.least(hits * SUB_KEYWORD_POINTS, F.lit(SUB_KEYWORD_CAP))).cast("double")


def seo_score(*parts: Column) -> Column:
    total = parts[0].cast("double")
    for p in parts[1:]:
        total = total + p.cast("double")
    return F.round(F.least(total, F.lit(float(SEO_CAP))), 2)


def hot_score(hot_rank: Column) -> Column:
    """41 - rank, not clamped at zero."""
    return (F.lit(HOT_BASE) - hot_rank).cast("long")


def final_score(hot: Column, seo: Column) -> Column:
    return F.round(hot.cast("double") * HOT_WEIGHT + seo.cast("double") * SEO_WEIGHT, 2)
