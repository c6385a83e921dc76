"""Exact top-k search by inner product with pivot-table elimination.

Every vector's distances to a set of pivots are computed once. By the triangle
inequality, the largest difference between a query's and a candidate's distances
to the same pivot is a lower bound of their distance, and with the vectors'
lengths an upper bound of their inner product. Candidates are evaluated in the
order of that bound, until the k-th best score found exceeds the next bound.

Queries and candidates are cut into blocks of bounded size; every pair of blocks
is searched in a task of its own, and the best k of all blocks are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
CANDIDATE_BLOCK = 20_000
QUERY_BLOCK = 2_000
# Candidates evaluated at a time, per query.
STEP = 256


def quantised(vector, scale: int = 1024):
    """``floor(scale * x)`` for every component, null if the vector is null,
    empty, or has a null or non-finite component."""
    values = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(values) > 0) & ~bad, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    column = table[name].combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def search_block(pivots: np.ndarray, k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """The k best candidates of a block for each query of a block."""
    names, out = ("query_id", "vec_id", "score"), ([], [], [])
    if queries.num_rows and candidates.num_rows:
        wanted, vectors = _matrix(queries, "query"), _matrix(candidates, "vector")
        ids = candidates["vec_id"].to_numpy()
        table, lengths = _distances(vectors, pivots), (vectors**2).sum(1)
        for query_id, query, own in zip(queries["query_id"].to_pylist(), wanted, _distances(wanted, pivots)):
            apart = np.abs(table - own).max(axis=1)
            # Half a unit covers rounding; scores are whole numbers.
            bound = (lengths + query @ query - apart**2) / 2 + 0.5 + 1e-12 * (lengths + query @ query)
            order = np.argsort(-bound, kind="stable")
            order = order[ids[order] != query_id]
            # Beyond 2 ** 53 only numbers of more digits hold every whole score.
            exact = np.float64 if (query @ query) * lengths.max() < 2.0**105 else np.longdouble
            scores, found = np.empty(0, exact), np.empty(0, np.int64)
            for start in range(0, len(order), STEP):
                if len(found) == k and bound[order[start]] < scores[-1]:
                    break
                now = order[start:start + STEP]
                scores, found = np.append(scores, vectors[now].astype(exact) @ query.astype(exact)), np.append(found, ids[now])
                best = np.lexsort((found, -scores))[:k]
                scores, found = scores[best], found[best]
            for column, values in zip(out, ([query_id] * len(found), found.tolist(), scores.astype(np.int64).tolist())):
                column += values
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, out)})


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, n_pivots: int = PIVOTS) -> DataFrame:
    """``queries(vec_id, vector)`` and ``vectors(vec_id, vector)``, with whole
    numbers and one length -> ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Ties go to the smaller ``vec_id``. A query's own id is no candidate. An id
    on several rows counts once, with the smallest of its vectors. Null ids and
    vectors take no part, nor do vectors of another length than most have or so
    long that their product with themselves has no place in a long. A query with
    fewer than ``k`` candidates gets all."""
    def once(rows: DataFrame) -> DataFrame:
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (square < 2.0**62)).groupBy("vec_id").agg(
            F.min("vector").alias("vector"))

    queries, vectors = once(queries), once(vectors)
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    same = F.size("vector") == (usual["size"] if usual else 0)
    queries, vectors = queries.where(same), vectors.where(same)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(n_pivots).collect()
    pivots = np.array([r["vector"] for r in sample], np.float64)
    blocks = lambda rows, size: F.lit(max(1, -(-rows.count() // size)))
    query_blocks, candidate_blocks = blocks(queries, QUERY_BLOCK), blocks(vectors, CANDIDATE_BLOCK)
    place = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    asked = queries.select(place(query_blocks).alias("q"), every(candidate_blocks).alias("c"),
                           F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    offered = vectors.select(every(query_blocks).alias("cq"), place(candidate_blocks).alias("cc"), "vec_id", "vector")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return search_block(pivots, k, left, right)

    found = asked.groupBy("q", "c").cogroup(offered.groupBy("cq", "cc")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
