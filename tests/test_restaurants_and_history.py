"""Stored restaurants, branches of brands and offer histories against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dealsift.functions.text import norm_text
from dealsift.operators import conform
from dealsift.plans import enrich, history, load, restaurants
from dealsift.plans.insight import chain_name
from dealsift.sources.tables import Tables

DAY = dt.datetime(2025, 3, 1)


def _low(*values):
    """A sort key in which None is lowest."""
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_restaurants_in_any_split_of_batches(spark, request, scratch, folder):
    deals = Tables(spark, request.getfixturevalue(folder)).deals
    rows = deals.withColumn("b", norm_text(F.col("brand"))).collect()
    of = {}
    for r in rows:
        if r.b != "" and r.b.lower() != "null":
            of.setdefault(r.b, []).append(r)
    first = {b: min(r.loaded_at for r in found) for b, found in of.items()}
    want = []
    for i, b in enumerate(sorted(of, key=lambda b: (first[b], b)), 1):
        n = max(of[b], key=lambda r: _low(r.loaded_at, r.id, r.title, r.description, r.promo_type))
        want.append((i, b, n.title, n.description, n.promo_type, first[b]))
    assert len(want) > 2

    times = sorted({r.loaded_at for r in rows})
    cuts = [None, times[len(times) // 3], times[2 * len(times) // 3], None]
    for low, high in zip(cuts, cuts[1:]):
        batch = deals.where((F.lit(low is None) | (F.col("loaded_at") >= F.lit(low))) & (F.lit(high is None) | (F.col("loaded_at") < F.lit(high))))
        restaurants.merge_restaurants(batch, f"{scratch}/r")
    restaurants.merge_restaurants(batch, f"{scratch}/r")
    got = restaurants.stored_restaurants(spark, f"{scratch}/r")
    assert sorted(map(tuple, got.collect())) == want
    assert sorted(map(tuple, restaurants.restaurants_from_deals(spark, request.getfixturevalue(folder)).collect())) == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_branches_equal_comparing_all_pairs(spark, request, folder):
    path = request.getfixturevalue(folder)
    t = Tables(spark, path)
    key_of = {c.city_name: c.city_key for c in t.cities.collect()}
    ids = {}
    for r in t.deals.select("id", norm_text(F.col("brand")).alias("b"), norm_text(F.col("city_name")).alias("c")).collect():
        if r.b and r.c in key_of:
            ids.setdefault((r.b, r.c), set()).add(r.id)
    places = t.places.withColumns({"n": norm_text(F.col("name")), "chain": chain_name(F.col("name")),
                                   "a": norm_text(F.col("formatted_address"))}).collect()
    want = sorted((b, key_of[c], p.place_id, len(found - {None})) for (b, c), found in ids.items() for p in places
                  if p.name is not None and p.formatted_address is not None and b in (p.n, p.chain) and c in p.a)
    got = restaurants.deal_brand_branches(spark, path).cache()
    assert sorted((r.norm_brand, r.city_key, r.place_id, r.n_deals) for r in got.collect()) == want and want
    by_brand = enrich.enrich_deals_incremental(spark, path).where("place_id is not null and lower(brand) != 'null' and brand != ''")
    assert by_brand.select(norm_text(F.col("brand")).alias("norm_brand"), "place_id").join(
        got, ["norm_brand", "place_id"], "left_anti").isEmpty()


def _versions(records):
    """Versions of made-up records by going through them in order."""
    posts = {}
    for city, url, at, file, line, title in records:
        if None not in (city, url, at):
            post = posts.setdefault((city, url), {})
            post[at] = max(post.get(at, ("", 0, None)), (file, line, title), key=lambda x: x[:2])
    out = []
    for key, post in posts.items():
        own = []
        for at in sorted(post):
            title = post[at][2]
            if own and own[-1][1] == title:
                own[-1][2] += 1
            else:
                own.append([at, title, 1])
        ends = [v[0] for v in own[1:]] + [None]
        out += [(*key, at, end, title, n) for (at, title, n), end in zip(own, ends)]
    return sorted(out, key=lambda v: v[:3])


def test_history_takes_late_and_repeated_records(spark, scratch):
    rng = random.Random(5)
    records = [(rng.choice(["a", "a", "b", None]), rng.choice(["u", "v"]), rng.choice([None, *[DAY + dt.timedelta(i) for i in range(25)]]),
                f"f{rng.randrange(3)}", i, rng.choice(["one", "two", None])) for i in range(120)]
    frame = spark.createDataFrame(records, "city_key string, source_url string, fetched_at timestamp, file_name string, line_no long, title string")
    rules = F.lit(None).cast(conform.DEALS_RAW_SCHEMA["rules"].dataType)
    frame = frame.withColumns({"description": F.lit("d"), "rules": rules})
    for file in ("f2", "f0", "f1", "f0"):
        history.merge_history(frame.where(F.col("file_name") == file), f"{scratch}/h")
    got = history.offer_history(spark, f"{scratch}/h").select(*load.UPSERT_KEYS, "valid_from", "valid_to", "title", "n_records")
    assert sorted(map(tuple, got.collect()), key=lambda v: v[:3]) == _versions(records)


def test_last_version_is_the_stored_offer(spark, sf0001):
    last = history.deals_raw_history(spark, sf0001).where("valid_to is null").select(*load.UPSERT_KEYS, *history.CONTENT)
    stored = load.stored_feed(spark, sf0001).where("fetched_at is not null").select(*last.columns)
    assert stored.count() > 0
    assert last.exceptAll(stored).isEmpty() and stored.exceptAll(last).isEmpty()
