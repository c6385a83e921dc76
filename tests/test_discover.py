import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from dealsift.operators import discover, harvest
from dealsift.sources.tables import city_dimension

CALLS = "call_id long, run_id long, city_key string, query_idx int, page int, status int, items array<struct<link:string,title:string>>, called_at timestamp"
T0 = dt.datetime(2025, 5, 1, 8, 0, 0)


def _url(letter):
    return "https://x.test/o" if letter == "x" else f"https://a.feastnote.test/{letter}"


def _calls(spark):
    pages = [(0, 1, "AxBA"), (0, 2, ""), (0, 3, "Z"), (1, 1, "x"), (1, 2, "BC"), (4, 1, "CDEFG")]
    rows = []
    for i, (q, p, links) in enumerate(pages):
        items = [(_url(ch), "t") for ch in links]
        rows.append((i + 1, 7, "c1", q, p, 200, items, T0))
    return spark.createDataFrame(rows, CALLS)


def _cities(spark):
    return spark.createDataFrame([("城", "c1", 2)], "city_name string, city_key string, quota int")


def _pages(spark, titled):
    rows = []
    for ch in "BCDEFG":
        title = f"{ch} 2025" if ch in titled else f"{ch} 2024"
        rows.append((_url(ch), T0, 200, f"<title>{title}</title><p>body</p>"))
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, html string")


def test_selection_order(spark):
    dim, max_quota = city_dimension(_cities(spark))
    cand = discover.discover_candidates(_calls(spark), dim)
    got = [r["url"][-1] for r in cand.orderBy("candidate_rank").collect()]
    assert got == list("ABCDEF")
    kept = harvest.hot_rank(harvest.title_filter(harvest.titled_candidates(cand, _pages(spark, "CEFG"))), max_quota)
    assert [(r["url"][-1], r["hot_rank"]) for r in kept.orderBy("hot_rank").collect()] == [("C", 1), ("E", 2)]
    none = harvest.hot_rank(harvest.title_filter(harvest.titled_candidates(cand, _pages(spark, "G"))), max_quota)
    assert none.count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from dealsift.sources.tables import Tables

    t = Tables(spark, sf001)
    dim, _ = city_dimension(t.cities)
    base = sorted(discover.discover_candidates(t.search_results, dim).select("run_id", "city_key", "candidate_rank", "url").collect())
    shuffled = t.search_results.repartition(13, F.rand(3)).orderBy(F.rand(5))
    again = sorted(discover.discover_candidates(shuffled, dim).select("run_id", "city_key", "candidate_rank", "url").collect())
    assert base == again


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", [
    "search_query_expand", "search_hits_flatten", "search_pagination_cutoff", "onsite_hit_filter",
    "candidate_first_seen", "candidate_fallback_union", "candidate_cap", "city_candidates",
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf001, odd, name, which):
    from dealsift.plans import harvest as plans

    folder = sf001 if which == "sf" else odd
    sql = getattr(discover, name.upper() + "_SQL")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("cities", "search_results"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    res = con.execute(sql)
    expected = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    df = getattr(plans, name)(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    assert [c[0] for c in res.description] == df.columns
    assert got == expected


def test_harvest_laws(spark, sf001):
    from dealsift.plans import harvest as plans

    arts = plans.harvest_city_articles(spark, sf001)
    rows = arts.collect()
    assert rows
    by_group = {}
    for r in rows:
        by_group.setdefault((r["run_id"], r["city_key"]), []).append(r)
        assert "2025" in r["title"] and "feastnote.test" in r["source_url"]
        assert r["hot_score"] == 41 - r["hot_rank"]
        assert r["final_score"] == round(0.6 * r["hot_score"] + 0.4 * r["seo_score"], 2)
    for group in by_group.values():
        assert sorted(r["hot_rank"] for r in group) == list(range(1, len(group) + 1))
    counts = plans.harvest_stage_counts(spark, sf001).collect()
    for c in counts:
        assert c["n_kept"] <= c["n_titled"] <= c["n_fetched"] <= c["n_candidates"] <= 3 * c["quota"]
    kept = {(c["run_id"], c["city_key"]): c["n_kept"] for c in counts}
    assert all(kept[k] == len(v) for k, v in by_group.items())
