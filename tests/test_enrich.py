import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from dealsift.operators import enrich
from dealsift.plans import enrich as plans

DEALS = "id long, brand string, city_name string, title string, description string, promo_type string, source_url string, loaded_at timestamp"
T0 = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("brand,query,source", [
    ("小明火鍋", "小明火鍋 台北", "brand"),
    (None, "2025壽星優惠餐廳 台北", "title"),
    ("", "2025壽星優惠餐廳 台北", "title"),
    ("null", "2025壽星優惠餐廳 台北", "title"),
    ("NULL", "2025壽星優惠餐廳 台北", "title"),
    (" null", "null 台北", "brand"),
])
def test_lookup_key(spark, brand, query, source):
    df = spark.createDataFrame([(1, brand, "台北", "2025壽星優惠餐廳懶人包")], "id long, brand string, city_name string, title string")
    row = enrich.lookup_keys(df).first()
    assert (row["query"], row["term_source"]) == (query, source)


def test_lookup_key_without_title_or_city(spark):
    df = spark.createDataFrame([(1, None, "台北", None), (2, "店", None, None)], "id long, brand string, city_name string, title string")
    rows = {r["id"]: r for r in enrich.lookup_keys(df).collect()}
    assert rows[1]["query"] is None and rows[1]["term"] is None
    assert rows[2]["query"] == "店 None"


@pytest.mark.parametrize("address,city,match", [
    ("臺北市信義區1號", "台北", True), ("台中市西區1號", "臺中　", True), ("台北市南港區1號", "高雄", False),
    ("新北市三峽區台北大學路1號", "台北", True), (None, "台北", False), ("", "台北", False),
    ("台北市", None, False), ("台北市", "", False), ("台北市", " ", True),
])
def test_city_match(spark, address, city, match):
    df = spark.createDataFrame([(address, city)], "a string, c string")
    assert df.select(enrich.city_match(F.col("a"), F.col("c")).alias("m")).first()["m"] is match


def _deals(spark, ids):
    rows = [(i, "阿明火鍋", "台北", "阿明火鍋 壽星", "d", None, f"https://a.feastnote.test/{i}", T0) for i in ids]
    return spark.createDataFrame(rows, DEALS)


def _places(spark):
    rows = [("p1", "阿明火鍋", "台北市信義區1號", 25.0, 121.5, 4.5, 10, T0),
            ("p2", "阿明火鍋", "高雄市1號", 22.0, 120.3, 4.0, 99, T0)]
    return spark.createDataFrame(rows, "place_id string, name string, formatted_address string, lat double, lng double, rating double, user_ratings_total long, updated_at timestamp")


def test_cursor_cases(spark, scratch):
    ids = [None, 0, 1, 2, 3, 5]
    deals = _deals(spark, ids)
    places = _places(spark)
    dest = f"{scratch}/empty"
    plans.run_enrich_job(spark, deals, places, dest)
    assert sorted(r["id"] for r in plans.stored_deals(spark, dest).read().collect()) == [1, 2, 3, 5]
    dest2 = f"{scratch}/partial"
    plans.run_enrich_job(spark, _deals(spark, [1, 3]), places, dest2)
    plans.run_enrich_job(spark, deals, places, dest2)
    assert sorted(r["id"] for r in plans.stored_deals(spark, dest2).read().collect()) == [1, 3, 5]
    assert plans.run_enrich_job(spark, deals, places, dest2) == 0
    assert plans.high_water_mark(spark, f"{scratch}/missing") == 0
    row = plans.stored_deals(spark, dest).read().where("id = 1").first()
    assert row["place_id"] == "p1" and row["user_ratings_total"] == 10


def test_two_partial_runs_equal_one_full_run(spark, sf001, scratch):
    from dealsift.sources.tables import Tables

    t = Tables(spark, sf001)
    ids = sorted(r["id"] for r in t.deals.where("id > 0").select("id").distinct().collect())
    m = ids[len(ids) // 2]
    full, resumed = f"{scratch}/full", f"{scratch}/resumed"
    ts = dt.datetime(2026, 1, 1)
    plans.run_enrich_job(spark, t.deals, t.places, full, ts)
    plans.run_enrich_job(spark, t.deals.where(F.col("id") <= m), t.places, resumed, ts)
    plans.run_enrich_job(spark, t.deals, t.places, resumed, ts)
    assert plans.run_enrich_job(spark, t.deals, t.places, resumed, ts) == 0
    a = sorted(plans.stored_deals(spark, full).read().collect())
    b = sorted(plans.stored_deals(spark, resumed).read().collect())
    assert a == b
    assert len(a) == t.deals.where("id > 0").count()


PLACES = "place_id string, name string, formatted_address string, user_ratings_total long"


def _most_rows(df):
    """The most rows that one step of the plan has made, once ``df`` was collected."""
    nodes, most = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        made = node.metrics().get("numOutputRows")
        most = max(most, made.get().value() if made.isDefined() else 0)
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return most


def test_a_chain_is_not_paired_with_every_city(spark):
    """200 cities and 500 branches would make 100,000 pairs."""
    keys = spark.range(200).select(F.lit("阿明火鍋").alias("term"), F.lit("brand").alias("term_source"),
                                   F.concat(F.lit("城"), F.col("id") + 100).alias("city_name"))
    places = spark.range(500).select(F.concat(F.lit("p"), F.col("id") + 100).alias("place_id"), F.lit("阿明火鍋").alias("name"),
                                     F.concat(F.lit("城"), F.col("id") % 200 + 100, F.lit("路1號")).alias("formatted_address"),
                                     F.col("id").alias("user_ratings_total"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        best = enrich.top_places(keys, places)
        rows = {r["city_name"]: r for r in best.collect()}
        most = _most_rows(best)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(rows) == 200 and all(r["city_ok"] and r["n_candidates"] == 500 for r in rows.values())
    assert rows["城100"]["place_id"] == "p500" and rows["城299"]["place_id"] == "p499"
    assert 500 <= most <= 10_000


def test_enrich_keeps_every_row(spark, odd):
    deals = spark.read.parquet(f"{odd}/deals.parquet")
    out = plans.enrich_deals_from_replies(spark, odd)
    assert out.count() == deals.count()
    bad = out.where("place_id is not null").collect()
    for r in bad:
        assert r["formatted_address"]


def test_iso_export_round_trip(spark, sf0001):
    import json

    rows = plans.iso_timestamp_export(spark, sf0001).collect()
    assert rows
    for r in rows:
        obj = json.loads(r["line"])
        assert obj["id"] == r["id"]
        for k in ("loaded_at", "cleaned_at"):
            if obj[k] is not None:
                assert obj[k].endswith("+00:00")
                dt.datetime.fromisoformat(obj[k])


def test_city_spellings(spark, odd, scratch):
    from dealsift.plans import enrich as plans

    table = f"{scratch}/aliases"
    plans.city_alias_table(spark, odd).write.parquet(table)
    aliases = spark.read.parquet(table)
    assert aliases.count() == aliases.select("city_name").distinct().count()
    cities = {n: r["city_key"] for r in spark.read.parquet(f"{odd}/cities.parquet").collect() for n in (r["city_name"], r["city_key"])}
    for name in ("deals", "english_deals"):
        deals = spark.read.parquet(f"{odd}/{name}.parquet")
        attached = plans.attach_city_keys(deals, aliases)
        assert attached.count() == deals.count()
        for r in attached.select("city_name", "city_key").distinct().collect():
            folded = "".join((r["city_name"] or "").split()).replace("臺", "台").lower()
            folded = re.sub("[-'.]", "", folded)
            assert r["city_key"] == cities.get(re.sub("(city|county|市|縣)$", "", folded)), r
