"""Top-k search against scoring every pair."""

import math

from pyspark.sql import functions as F

from dealsift.llm import nearest


def brute_force(rows, queries, k):
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def test_matches_brute_force(spark, sf, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 3)
    monkeypatch.setattr(nearest, "STEP", 16)
    table = spark.read.parquet(f"{sf}/embeddings.parquet").select("vec_id", "embedding")
    rows = [(r[0], list(r[1])) for r in table.collect()]
    # Copies of one vector, made up to force ties.
    extra = [(10**6 + i, rows[0][1]) for i in range(30)]
    bad = [(10**7, None), (10**7 + 100, [float("nan")] * 64), (None, rows[1][1]), (10**7 + 200, [None] * 64), (10**7 + 300, [float("inf")] * 64)]
    everything = table.unionByName(spark.createDataFrame(extra + bad + extra, table.schema))
    vectors = everything.select("vec_id", nearest.quantised(F.col("embedding")).alias("vector"))
    got = sorted(map(tuple, nearest.top_k(vectors.where("vec_id % 100 = 0"), vectors).collect()))
    queries = [i for i, _ in rows + extra if i % 100 == 0]
    assert got == brute_force(rows + extra, queries, 10)


def test_few_and_no_candidates(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [5, -6])], "vec_id long, vector array<long>")
    got = [tuple(r) for r in nearest.top_k(vectors.where("vec_id = 0"), vectors).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 11), (0, 2, 2, -7)]
    assert nearest.top_k(vectors.limit(0), vectors.limit(0)).collect() == []


def test_vectors_of_other_lengths_and_scores_beyond_double_precision(spark):
    big = 2**30 - 1
    rows = [(100, [big, big - 1]), (1, [big, big - 2]), (2, [big, big - 3]), (3, [1]), (200, [5]), (4, [2**40, 2**40]), (5, [0, 1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [tuple(r) for r in nearest.top_k(df.where("vec_id % 100 = 0"), df).orderBy("rank").collect()]
    score = lambda v: big * v[0] + (big - 1) * v[1]
    assert got == [(100, i, n, score(dict(rows)[n])) for i, n in enumerate((1, 2, 5), 1)]
