import datetime as dt
import re

from dealsift.operators import extract
from dealsift.plans import harvest

DAY = dt.datetime(2025, 3, 1, 12)


def _page(title, text):
    return f"<html><title>{title}</title><p>{text}</p></html>"


def test_changes_between_fetches(spark):
    hours = [0, 1, 2, 30, 31, 200]
    pages = [_page("a", "x"), _page("a", "x") + "<!-- new -->", _page("a", "y"), _page("b", "y"), None, _page("b", "z")]
    rows = [("u", DAY + dt.timedelta(hours=h), 200, p) for h, p in zip(hours, pages)]
    df = spark.createDataFrame(rows + rows[2:4] + [("v", DAY, 200, pages[0])], "url string, fetched_at timestamp, status int, html string")
    got = sorted((r["fetched_at"], r["prev_fetched_at"], r["title_changed"], r["content_changed"]) for r in extract.refetch_changes(df).collect())
    at = [r[1] for r in rows]
    # The visible text includes the title, so a new title changes both.
    assert got == [(at[2], at[1], False, True), (at[3], at[2], True, True), (at[5], at[3], False, True)]


def test_dead_links_and_latest_fetch(spark):
    later = DAY + dt.timedelta(days=1)
    pages = spark.createDataFrame([
        ("good", DAY, 404, "old"), ("good", later, 200, "new"), ("failed", DAY, None, None),
        ("error", DAY, 200, "x"), ("error", later, None, "x"), ("empty", DAY, 200, ""), ("empty", later, None, None),
    ], "url string, fetched_at timestamp, status int, html string")
    urls = ["good", "failed", "error", "empty", "never"]
    cand = spark.createDataFrame([(run, "taipei", u) for run in (1, 2) for u in urls], "run_id long, city_key string, url string")
    got = {r["url"]: (r["reason"], r["n_candidates"], r["n_runs"], r["n_cities"]) for r in extract.dead_links(cand, pages).collect()}
    assert got == {u: (r, 2, 2, 1) for u, r in {
        "failed": "fetch_failed", "error": "error_page", "empty": "empty_page", "never": "never_fetched"}.items()}
    assert {r["url"]: r["html"] for r in extract.attach_latest_page(cand, pages).collect()} == {"good": "new", "error": "x", "empty": ""}


def test_recrawl_positions(spark, sf0001):
    rows = harvest.dead_link_recrawl_queue(spark, sf0001).collect()
    ordered = sorted(rows, key=lambda r: (-r["n_runs"], -r["n_cities"], r["url"]))
    assert [r["position"] for r in ordered] == list(range(1, len(rows) + 1))


def test_no_html_in_shuffles(spark, sf0001):
    for query in (harvest.page_text_extract, harvest.harvest_city_articles, harvest.page_refetch_changes, harvest.dead_link_report):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        sorts = re.findall(r"(?:Sort|Exchange) .*", plan)
        assert sorts and not any(re.search(r"\bhtml#", line) for line in sorts)
