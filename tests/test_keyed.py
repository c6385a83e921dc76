"""Stored tables whose rows are replaced by key, and the jobs that keep them."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F
from dealsift.operators import classify as C
from dealsift.plans import classify, enrich
from dealsift.sources.keyed import KeyedTable
from dealsift.sources.tables import Tables


def _newest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_merges_in_any_order_give_the_same_table(spark, scratch):
    rng = random.Random(3)
    rows = [(rng.randrange(40), rng.randrange(1000)) for _ in range(200)]
    want = {}
    for k, v in rows:
        want[k] = max(v, want.get(k, -1))
    for name in ("a", "b"):
        rng.shuffle(rows)
        table = KeyedTable(spark, f"{scratch}/{name}", ["k"], 5)
        for start in range(0, 200, 70):
            table.merge(spark.createDataFrame(rows[start:start + 70], "k int, v int"), _newest)
        assert dict(map(tuple, table.read().collect())) == want


def test_a_merge_writes_only_the_buckets_it_touches(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], 8)
    assert table.read() is None
    table.merge(spark.createDataFrame([], "k int, v int"), _newest)
    assert table.read().columns == ["k", "v"] and table.read().count() == 0
    table.merge(spark.createDataFrame([(i, 0) for i in range(100)], "k int, v int"), _newest)
    before = {(f.bucket, f.folder) for f in table._files()}
    table.merge(spark.createDataFrame([(5, 9)], "k int, v int"), _newest)
    after = {(f.bucket, f.folder) for f in table._files()}
    assert len(before - after) == 1 and len(after - before) == 1
    assert table.read().count() == 100 and table.read().where("v = 9").count() == 1


def test_label_table_equals_the_classify_jobs(spark, sf001):
    got = {r["brand_id"]: tuple(r)[1:] for r in classify.restaurant_label_table(spark, sf001).collect()}
    rules = {r["brand_id"]: (*tuple(r)[1:], "rules") for r in classify.classify_restaurants_by_rules(spark, sf001).collect()}
    model = {r["brand_id"]: (*tuple(r)[1:5], "model") for r in classify.classify_restaurants_from_replies(spark, sf001).collect()
             if not r["violations"]}
    assert model and got == rules | model


def test_backfill_fills_only_deals_without_a_place(spark, sf001, scratch):
    t = Tables(spark, sf001)
    early = t.places.where("updated_at < timestamp'2025-07-01'")
    dest, first, again = f"{scratch}/deals", dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 1)
    enrich.run_enrich_job(spark, t.deals, early, dest, first)
    key = lambda r: str(tuple(r)[:8])
    before = sorted(enrich.stored_deals(spark, dest).read().collect(), key=key)
    full = {key(r): tuple(r)[8:14] for r in enrich.enriched(t.deals, t.places, F.lit(None)).collect()}
    enrich.run_backfill_job(spark, t.places, dest, again)
    after = sorted(enrich.stored_deals(spark, dest).read().collect(), key=key)
    assert list(map(key, before)) == list(map(key, after))
    filled = 0
    for old, new in zip(before, after):
        want = tuple(old)[8:14] if old["place_id"] else full[key(old)]
        assert tuple(new)[8:14] == want
        assert new["cleaned_at"] == (again if want[0] and not old["place_id"] else first)
        filled += new["cleaned_at"] == again
    assert filled
    enrich.run_backfill_job(spark, t.places, dest, dt.datetime(2026, 2, 1))
    assert sorted(enrich.stored_deals(spark, dest).read().collect(), key=key) == after
