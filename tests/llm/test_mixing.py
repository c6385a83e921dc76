"""Repetition counts against the Poisson distribution and the target weights."""

import math

from pyspark.sql import functions as F

from dealsift.llm import mixing


def documents(spark, sizes):
    """Made-up documents: ``sizes`` of each source."""
    df = None
    for i, (source, n) in enumerate(sizes.items()):
        part = spark.range(i * 10**6, i * 10**6 + n).select(
            F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.lit(source).cast("string").alias("source"), F.lit(i).alias("rate"))
        df = part if df is None else df.unionByName(part)
    return df


def test_cumulative_probabilities(spark):
    for rate in (0.3, 4.0, 900.0):
        sums = spark.range(1).select(mixing.cumulative_poisson(F.lit(rate)).alias("s")).first()["s"]
        exact, term = [], 0.0
        for k in range(len(sums)):
            term += math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1))
            exact.append(term)
        assert all(abs(a - b) < 1e-9 for a, b in zip(sums, exact))
        assert abs(sums[-1] - 1) < 1e-9


def check_weights(spark):
    docs = documents(spark, {"big": 20000, "small": 2000, None: 2000})
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1, None: 2})
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, target in (("big", 6000), ("small", 6000), (None, 12000)):
        assert abs(counts[source] - target) < 6 * math.sqrt(target * 6)
    copies = [r["count"] for r in mixed.where("source = 'big'").groupBy("doc_id").count().collect()]
    once = sum(c == 1 for c in copies) / 20000
    assert abs(once - 0.3 * math.exp(-0.3)) < 0.02


def test_reaches_target_weights(spark):
    check_weights(spark)


def test_many_sources_are_joined_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 1)
    check_weights(spark)


def test_same_seed_same_copies_and_empty_table(spark):
    docs = documents(spark, {"a": 300, "b": 30})
    first, second = (sorted(map(tuple, mixing.mix_sources(docs, seed=4).collect())) for _ in range(2))
    assert first == second
    assert mixing.mix_sources(docs.limit(0)).collect() == []
    assert mixing.mix_sources(docs, {"elsewhere": 1}).collect() == []


def test_columns_of_any_name_and_documents_without_ids(spark):
    docs = spark.range(6000).select(
        F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.when(F.col("id") < 5000, "a").otherwise("b").alias("source"),
        F.lit(1).alias("_source"), F.lit(2).alias("copy"), F.lit(3).alias("a.b"), F.lit(4).alias("row"), F.lit(5).alias("sums"))
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 1})
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(counts[x] - 3000) < 6 * math.sqrt(3000 * 3) for x in "ab")
    assert mixed.select("`a.b`", "row").distinct().collect() == [(3, 4)]
