"""Deals made from posts, the catalogue, withdrawn posts and the order of queries,
each against a plain Python version over whole tables."""

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from dealsift.operators import conform, coverage, matching
from dealsift.plans import harvest, load, posts, withdrawal
from dealsift.sources.tables import Tables

TABLES = ["sf0001", "odd"]


def outer_names(text, names):
    """Names with an occurrence that is not part of a longer name's."""
    at = [(i, i + len(n), n) for n in names for i in range(len(text)) if text.startswith(n, i)]
    return {n for a, b, n in at if not any(c <= a and b <= d and d - c > b - a for c, d, _ in at)}


def test_outer_names(spark):
    names = ["ab", "abc", "bcd", "aa", "aaa", "x.y", r"q\Eq", "臺北", "cd"]
    texts = ["ab abc", "abc", "abcd", "aaaa", "aa", "baab", "x.y xzy", r"zq\Eqz", "aaab", "", "臺北ab", None, "ab"]
    found = matching.find_outer_names(
        spark.createDataFrame(list(enumerate(texts)), "doc int, text string"), spark.createDataFrame([(n,) for n in names], "name string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted((i, n) for i, t in enumerate(texts) if t for n in outer_names(t, names))


def test_brand_named_again_keeps_its_id(spark, scratch):
    place = spark.createDataFrame([("p1", "好味屋", "台北市一路1號", 1.0, 2.0, 4.0, 9, dt.datetime(2025, 1, 1))],
                                  "place_id string, name string, formatted_address string, lat double, lng double, "
                                  "rating double, user_ratings_total long, updated_at timestamp")
    post = lambda title: spark.createDataFrame(
        [{"city_key": "taipei", "source_url": "u", "city_name": "台北", "title": title, "rules": []}], conform.DEALS_RAW_SCHEMA)
    seen = []
    for title in ("好味屋買一送一", "沒有店名", "好味屋買一送一"):
        posts.store_post_deals(post(title), place, f"{scratch}/deals")
        seen += [[(r["id"], r["brand"], r["promo_type"], r["place_id"]) for r in posts.stored_post_deals(spark, f"{scratch}/deals").collect()]]
    assert seen == [[(1, "好味屋", "買幾送幾", "p1")], [(2, None, None, None)], [(1, "好味屋", "買幾送幾", "p1")]]


def expected_withdrawn(pages):
    checks = defaultdict(set)
    for p in pages:
        if p["status"] in (200, 404, 410):
            checks[p["url"]].add((p["fetched_at"], p["status"] == 200))
    out = {}
    for url, found in checks.items():
        if not max(found)[1]:
            seen = max((at for at, ok in found if ok), default=None)
            out[url] = (seen, min(at for at, _ in found if seen is None or at > seen))
    return out


@pytest.mark.parametrize("tables", [*TABLES, "sf001"])
def test_withdrawn_posts(spark, tables, request, scratch):
    tables = request.getfixturevalue(tables)
    t = Tables(spark, tables)
    stored = load.stored_feed(spark, tables)
    whole = sorted(map(repr, stored.collect()))
    path = f"{scratch}/posts"
    accepted, _ = conform.load_lines(t.feed_lines)
    load.merge_records(accepted, path)

    # Every third post is found again later, which the log's first state does not know.
    urls = stored.select(F.col("source_url").alias("url")).distinct()
    later = urls.where(F.pmod(F.xxhash64("url"), F.lit(3)) == 0).select(
        "url", F.lit(dt.datetime(2030, 1, 1)).alias("fetched_at"), F.lit(200).alias("status"))
    gone = urls.where(F.pmod(F.xxhash64("url"), F.lit(2)) == 0).select(
        "url", F.lit(dt.datetime(2029, 1, 1)).alias("fetched_at"), F.lit(410).alias("status"))
    log = t.blog_pages.select("url", "fetched_at", "status")
    for pages in (log, log.unionByName(gone), log.unionByName(gone).unionByName(later).unionByName(gone), log):
        withdrawal.withdraw_deleted(pages, path)
        aside = withdrawal.withdrawn_records(spark, path)
        expected = expected_withdrawn(pages.collect())
        wanted = {(r["city_key"], r["source_url"]): expected[r["source_url"]] for r in stored.collect() if r["source_url"] in expected}
        assert {(r["city_key"], r["source_url"]): (r["last_seen_at"], r["deleted_at"]) for r in aside.collect()} == wanted
        both = load.merged_records(spark, path).unionByName(aside.drop("last_seen_at", "deleted_at"))
        assert sorted(map(repr, both.collect())) == whole


def greedy(found, names):
    order, covered = [], set()
    left = {n: found.get(n, set()) for n in names}
    while left:
        best = min(left, key=lambda n: (-len(left[n] - covered), -len(left[n]), n.encode()))
        new = len(left[best] - covered)
        covered |= left.pop(best)
        order.append((len(order) + 1, best, len(found.get(best, ())), new, len(covered)))
    return order


@pytest.mark.parametrize("tables", [*TABLES, "sf001"])
def test_query_coverage(spark, tables, request):
    tables = request.getfixturevalue(tables)
    t = Tables(spark, tables)
    titles = {}
    for r in harvest.page_title_extract(spark, tables).where("title is not null").collect():
        titles[r["url"]] = max(titles.get(r["url"], (dt.datetime.min, "")), (r["fetched_at"], r["title"]))
    query_of = {r["call_id"]: r["query"] for r in t.search_results.select("call_id", "query").collect()}
    found = defaultdict(set)
    for hit in harvest.onsite_hit_filter(spark, tables).collect():
        if "2025" in titles.get(hit["url"], (None, ""))[1]:
            found[query_of[hit["call_id"]]].add(hit["url"])
    rows = harvest.search_query_coverage(spark, tables).orderBy("position").collect()
    assert [tuple(r) for r in rows] == greedy(found, set(query_of.values()))


def test_greedy_cover_of_odd_sets(spark):
    found = {"a": {1, 2, 3}, "b": {3, 4, 5}, "c": {1, 2, 3}, "d": {5, 6}, "e": {7}, "f": {8}, "g": {4, 5, 6, 7}}
    names = [*found, "none", "empty", "a"]
    rows = coverage.greedy_cover(
        spark.createDataFrame([(n,) for n in names], "name string"),
        spark.createDataFrame([(n, m) for n, s in found.items() for m in s] * 2, "name string, member int"))
    assert [tuple(r) for r in rows.orderBy("position").collect()] == greedy(found, set(names))
    assert coverage.greedy_cover(spark.createDataFrame([], "name string"), spark.createDataFrame([], "name string, member int")).count() == 0
