"""Near-duplicate texts with MinHash locality-sensitive hashing.

A text becomes the set of its k-character shingles, each hashed once to 64 bits.
Identical texts share one representative. The hashes of a representative are dealt
into ``bands * rows`` bins, and the smallest hash of each bin forms its signature;
two texts agree on a bin about as often as their sets overlap. Texts that agree on
all bins of some band are compared exactly on their sets, so the reported
similarity has no sketch error and no pair below the threshold is returned.

With ``bands=10`` and ``rows=8`` a pair at Jaccard 0.9 is compared with
probability 0.996, at 0.5 with probability 0.04.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsift.functions.text import bind
from dealsift.session import ensure_checkpoint_dir
from dealsift.sources.tables import spread

# Members of a group that one task compares with the whole group.
BLOCK = 1000


def shingle_hashes(text: Column, k: int) -> Column:
    """Distinct hashes of the k-code-point substrings; a shorter text is one shingle."""

    def hashes(chars: Column) -> Column:
        last = F.greatest(F.size(chars) - k + 1, F.lit(1))
        return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(chars, i, k))))

    return bind(F.split(text, ""), hashes)


def pairs_within(members: DataFrame, group: str, item: str) -> DataFrame:
    """All pairs ``a < b`` of items in the same group. A large group is cut into
    blocks, each compared with the whole group as a task of its own."""
    blocks = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    sized = members.join(blocks, group)
    left = sized.select(group, F.col(item).alias("a"), F.pmod(F.xxhash64(item), F.col("blocks")).cast("int").alias("block"))
    right = sized.select(group, F.col(item).alias("b"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return left.join(right, [group, "block"]).where(F.col("a") < F.col("b")).select(group, "a", "b")


def near_duplicates(docs: DataFrame, k: int = 5, threshold: float = 0.8, bands: int = 10, rows: int = 8) -> DataFrame:
    """Pairs (doc_a < doc_b) of ``docs(doc, text)`` with exact shingle
    Jaccard >= threshold, found through MinHash banding."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = spread(docs.select("doc", "text").checkpoint())
    hashed = texts.select("doc", F.sha2("text", 256).alias("digest"), shingle_hashes(F.col("text"), k).alias("shingles")).checkpoint()
    members = hashed.select("digest", "doc")
    reps = members.groupBy("digest").agg(F.min("doc").alias("doc")).select("doc")
    sets = hashed.join(reps, "doc", "left_semi").select(F.col("doc").alias("rep"), "shingles")

    bins = sets.select("rep", F.explode("shingles").alias("hash")).groupBy(
        "rep", F.pmod("hash", F.lit(bands * rows)).alias("bin")
    ).agg(F.min("hash").alias("least"))
    banded = bins.groupBy("rep", F.floor(F.col("bin") / rows).alias("band")).agg(
        F.array_sort(F.collect_list(F.struct("bin", "least"))).alias("signature")
    ).select("rep", F.xxhash64("band", "signature").alias("bucket"))
    candidates = pairs_within(banded.checkpoint(), "bucket", "rep").select("a", "b").distinct()
    shared = F.size(F.array_intersect("sa", "sb"))
    similar = (
        candidates.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
        .select("a", "b", (shared / (F.size("sa") + F.size("sb") - shared)).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    of_rep = members.join(members.groupBy("digest").agg(F.min("doc").alias("rep")), "digest").select("rep", "doc")
    across = (
        similar.join(of_rep.toDF("a", "doc_of_a"), "a").join(of_rep.toDF("b", "doc_of_b"), "b")
        .select(F.least("doc_of_a", "doc_of_b").alias("doc_a"), F.greatest("doc_of_a", "doc_of_b").alias("doc_b"), "jaccard")
    )
    within = pairs_within(members, "digest", "doc").select(F.col("a").alias("doc_a"), F.col("b").alias("doc_b"), F.lit(1.0).alias("jaccard"))
    return across.unionByName(within)
