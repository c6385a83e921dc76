"""Mixing the sources of a corpus to target weights by repeating documents.

Each source has a target repetition rate: its target share of the corpus over
its present share. A document is repeated a Poisson-distributed number of times
with that mean. The number comes from a uniform value hashed from the document
and a seed, so runs agree, and a rate above 1 needs no second pass. Copies are
then dealt to partitions at random and ordered at random within them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Without given weights, sources weigh as their size to this power, which raises
# small sources above their share.
EVENNESS = 0.7
# Sources whose rates are sent to every task; more of them are joined by shuffle.
BROADCAST_SOURCES = 100_000
# Parts over which the documents of one source are spread in that join.
SALTS = 64


def cumulative_poisson(rate: Column) -> Column:
    """P(count <= 0), P(count <= 1), ... up to where the rest is below double
    precision. Terms are built from logarithms, so large rates are exact too."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    term = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(
            F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), term, add)["sums"]).otherwise(F.array(F.lit(1.0)))


def uniform(*seeds: Column) -> Column:
    """A number in [0, 1) hashed from the seeds."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / F.lit(float(1 << 53))


def source_rates(documents: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """``(source, rate, sums)`` for every source present. Weights are relative;
    sources that the weights do not name get none. The mean size of the mixed
    corpus is that of the given one."""
    sizes = documents.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(EVENNESS))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(value))).otherwise(weight)
    everything = sizes.withColumn("weight", weight).agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    rates = sizes.withColumn("weight", weight).crossJoin(F.broadcast(everything)).select(
        "source", F.coalesce(F.col("weight") / F.nullif("all_weight", F.lit(0.0)) * F.col("all_n") / F.col("n"), F.lit(0.0))
        .alias("rate"))
    return rates.withColumn("sums", cumulative_poisson(F.col("rate")))


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 1) -> DataFrame:
    """Repeat and shuffle ``documents(doc_id, text, source, ...)``; the columns
    stay as they are.

    A null source is a source of its own. The copies of a document depend on its
    doc_id, or on its text where it has none, so equal rows get equal numbers of
    copies. Documents whose number is 0 are left out, which is how a source with a
    rate below 1 shrinks. An empty table stays empty."""
    spark = documents.sparkSession
    whole = F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in documents.columns])
    packed = documents.select(whole.alias("row"), "source", "doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text"))
    rates = source_rates(documents.select("source"), weights).select(F.col("source").alias("of"), "sums").persist()
    try:
        few = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
        rows = rates.collect() if few else None
    finally:
        rates.unpersist()
    if few:
        rates = F.broadcast(spark.createDataFrame(rows, rates.schema))
        joined = packed.join(rates, F.col("source").eqNullSafe(F.col("of")))
    else:
        salted = rates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = packed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(SALTS)).cast("int")).join(
            salted, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("salt")))
    at = uniform(F.lit(seed), F.col("doc_id"), F.col("text"))
    copies = F.size(F.filter("sums", lambda p: p <= at))
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("copy"), F.lit("place"), F.col("text"))
    return (
        joined.withColumn("copies", copies).where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row", place.alias("place")).repartition("place").sortWithinPartitions("place").select("row.*")
    )
