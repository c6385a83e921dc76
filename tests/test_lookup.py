"""Lookups that split keys with many rows."""

import random

import pytest
from pyspark.sql import functions as F

from dealsift.operators import clusters, lookup


@pytest.mark.parametrize("how", ["inner", "left"])
def test_equals_a_plain_join(spark, how, monkeypatch):
    monkeypatch.setattr(lookup, "FEWEST_ROWS", 5)
    monkeypatch.setattr(lookup, "SPLIT_KEYS", 20)
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot"] * 5 + ["a", "b", "missing", None])) for i in range(400)] + [(0, "hot")] * 3
    rows = spark.createDataFrame(rows, "id int, key string")
    table = spark.createDataFrame([("hot", 1), ("a", 2), ("b", None), ("unused", 4), (None, 5)], "key string, value int")
    got = lookup.look_up(rows, table, "key", how).select("id", "key", "value")
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.join(table, "key", how).select("id", "key", "value").collect()))


def test_no_task_gets_all_rows_of_a_hot_key(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key"))
    table = spark.range(20_000).select(F.col("id").alias("key"), F.lit("x").alias("value"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup.look_up(rows, table, "key").withColumn("task", F.spark_partition_id())
        per_task = [r["n"] for r in joined.where("key = 7").groupBy("task").agg(F.count(F.lit(1)).alias("n")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(per_task) == 6668
    assert max(per_task) < 5000


def test_components_with_a_hot_key_equal_union_find(spark, monkeypatch):
    monkeypatch.setattr(lookup, "FEWEST_ROWS", 3)
    monkeypatch.setattr(lookup, "SPLIT_KEYS", 30)
    rng = random.Random(2)
    edges = [(i, 0) for i in range(60)] + [(rng.randrange(200), rng.randrange(1, 150)) for _ in range(180)]
    root = {n: n for n, _ in edges}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    first = {}
    for node, key in edges:
        a, b = find(node), find(first.setdefault(key, node))
        root[max(a, b)] = min(a, b)
    got = clusters.connected_components(spark.createDataFrame(edges, "node long, key long"))
    assert {r["node"]: r["component"] for r in got.collect()} == {n: find(n) for n in root}
