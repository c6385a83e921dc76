"""Repair of a table of enriched deals that lost some rows and has others twice."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealsift.plans import enrich
from dealsift.sources.tables import Tables

FIRST, AGAIN = dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_repaired_table_equals_an_undamaged_one(spark, request, scratch, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    enrich.run_enrich_job(spark, t.deals, t.places, f"{scratch}/whole", FIRST)
    whole = enrich.stored_deals(spark, f"{scratch}/whole").read()
    lost = whole.where("id % 3 = 0").count()
    left = whole.where("id % 3 != 0")
    stray = left.limit(1).withColumn("title", F.lit("made up for the test: no such deal"))
    table = enrich.stored_deals(spark, f"{scratch}/t")
    table.store(added={"rows": left.unionByName(left.where("id % 2 = 0")).unionByName(stray)})

    surplus = left.where("id % 2 = 0").count() + 1
    assert lost and surplus > 1
    assert enrich.run_repair_job(spark, t.deals, t.places, f"{scratch}/t", AGAIN) == (lost, surplus)
    got = table.read()
    assert got.where(F.col("cleaned_at") == F.lit(AGAIN)).count() == lost
    key = lambda rows: sorted(map(repr, rows.drop("cleaned_at").collect()))
    assert key(got) == key(whole)
    assert enrich.run_repair_job(spark, t.deals, t.places, f"{scratch}/t", AGAIN) == (0, 0)


def test_repair_creates_a_missing_table(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    assert enrich.run_repair_job(spark, t.deals, t.places, f"{scratch}/t", FIRST) == (t.deals.where("id > 0").count(), 0)
