"""Greedy coverage: an order of sets in which each adds the most new members.

Taking one set after the other would need one job per set. But a set's count only
falls when a set that shares a new member with it is taken first. So every set that
is ahead of all those it shares new members with can be taken at once: nothing taken
before its turn changes its count. Counts never rise, so sorting all sets by the
count they were taken with gives the greedy order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.operators.ordering import numbered
from dealsift.session import ensure_checkpoint_dir


def greedy_cover(sets: DataFrame, members: DataFrame) -> DataFrame:
    """``sets(name)`` and ``members(name, member)`` -> ``position``, ``name``,
    ``n_members``, ``n_new`` (members in no earlier set) and ``n_covered`` (members up
    to here). Ties go to the larger set, then to the lower name. Sets without members
    come last; repeated rows count once."""
    spark = sets.sparkSession
    ensure_checkpoint_dir(spark)
    members = members.distinct().checkpoint()
    sizes = sets.distinct().join(members.groupBy("name").agg(F.count(F.lit(1)).alias("n_members")), "name", "left").select(
        "name", F.coalesce("n_members", F.lit(0)).alias("n_members")).checkpoint()

    # Members of exactly the same sets stay together, so one row stands for all of them.
    alike = members.groupBy("member").agg(
        F.bit_xor(F.xxhash64("name")).alias("a"), F.bit_xor(F.xxhash64("name", F.lit("second"))).alias("b"), F.count(F.lit(1)).alias("c"))
    groups = alike.groupBy("a", "b", "c").agg(F.min("member").alias("member"), F.count(F.lit(1)).alias("weight"))
    left = members.join(groups, "member").join(sizes, "name").select("name", "n_members", "member", "weight").checkpoint()

    taken = []
    while not left.isEmpty():
        counts = left.groupBy("name").agg(F.sum("weight").alias("n_new"))
        # The least rank comes first.
        ranked = left.join(counts, "name").withColumn("rank", F.struct(-F.col("n_new"), -F.col("n_members"), "name"))
        first = ranked.groupBy("member").agg(F.min("rank").alias("first"))
        ahead = ranked.join(first, "member").groupBy("name", "n_new").agg(
            F.bool_and(F.col("rank") == F.col("first")).alias("ahead")).where("ahead").select("name", "n_new").checkpoint()
        taken.append(ahead)
        covered = left.join(ahead, "name", "left_semi").select("member").distinct()
        left = left.join(covered, "member", "left_anti").checkpoint()

    found = spark.createDataFrame([], "name string, n_new long")
    for ahead in taken:
        found = found.unionByName(ahead)
    rows = sizes.join(found, "name", "left").withColumn("n_new", F.coalesce("n_new", F.lit(0)))
    order = [F.desc("n_new"), F.desc("n_members"), F.col("name")]
    return numbered(rows, order, "position", {"n_covered": "n_new"}).select("position", "name", "n_members", "n_new", "n_covered")
