"""Dictionary matching: which names occur as exact substrings of which texts.

A join on ``contains`` would compare every name with every text. Instead each name
is found by its first 2, 4, 8, ... characters (the longest such start that fits),
hashed. The texts' substrings of those lengths are hashed the same way, and an
equal join gives the few names worth looking for in a text, which ``contains``
then confirms. Names and texts both stay distributed, so either may grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsift.functions.text import bind
from dealsift.session import ensure_checkpoint_dir
from dealsift.sources.tables import spread

# Parts over which the texts that share one frequent substring are spread.
SPREAD = 16


def find_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``(doc, name)`` for every distinct name (from ``names.name``) of at least
    two characters that occurs in a document's text (``texts.doc``,
    ``texts.text``), exact and case-sensitive. ``doc`` is unique; texts that are
    NULL match nothing."""
    ensure_checkpoint_dir(texts.sparkSession)
    texts = spread(texts.select("doc", "text").where(F.col("text").isNotNull()).checkpoint())
    width = F.pow(F.lit(2), F.floor(F.log2(F.length("name")))).cast("int")
    starts = names.where(F.length("name") >= 2).select("name").distinct().withColumn("width", width)
    # Powers of two up to the longest name: a handful of numbers.
    widths = sorted(row["width"] for row in starts.select("width").distinct().collect())
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    starts = starts.select("name", F.xxhash64(F.slice(F.split("name", ""), 1, F.col("width"))).alias("start"), parts.alias("part"))

    def substrings(chars: Column, size: int) -> Column:
        last = F.size(chars) - size + 1
        places = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.xxhash64(F.slice(chars, at, size)))

    none = F.array().cast("array<bigint>")
    hashes = bind(F.split("text", ""), lambda chars: F.array_distinct(F.concat(none, *[substrings(chars, size) for size in widths])))
    found = (
        texts.select("doc", F.pmod(F.xxhash64("doc"), F.lit(SPREAD)).cast("int").alias("part"), F.explode(hashes).alias("start"))
        .join(starts, ["start", "part"])
        .select("doc", "name")
    )
    return found.join(texts, "doc").where(F.col("text").contains(F.col("name"))).select("doc", "name")


def find_outer_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """As :func:`find_names`, but a name only counts where it is not part of a longer
    one: a text with 'Sun Cafe' holds 'Sun' only if that also stands elsewhere."""
    found = find_names(texts, names).join(texts.select("doc", "text"), "doc")
    # A cut before every occurrence, overlapping ones included.
    quoted = F.concat(F.lit(r"(?=\Q"), F.replace("name", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E)"))
    pieces = found.select(
        "doc", "name", F.startswith("text", "name").alias("at_start"),
        F.posexplode(F.transform(F.split("text", quoted), F.length)).alias("piece", "size"))
    before = Window.partitionBy("doc", "name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    places = pieces.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))).where(
        (F.col("piece") > 0) | F.col("at_start")).withColumn("end", F.col("start") + F.length("name"))
    # In this order, everything that a name may be part of comes before it.
    around = Window.partitionBy("doc").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    outer = places.withColumn("reach", F.coalesce(F.max("end").over(around), F.lit(0))).where(F.col("end") > F.col("reach"))
    return outer.select("doc", "name").distinct()
