"""Connected components of records linked through shared keys.

Records and keys form a bipartite graph (a record links to each of its keys),
so a key shared by many records adds one edge per record rather than an edge
per pair. Every round, each key takes the smallest label of its records, each
record the smallest label of its keys, and then each label is replaced by the
label of the record it names. The last step doubles the distance a label
travels, so even a long chain of records needs few rounds. Aggregations combine
on the map side, and lookups split the rows of a hot key or label over many
tasks. Every round is
written as a table under the session's checkpoint folder and read again: a lost
executor repeats one round, not the whole loop, and the planner knows the true
size of what it joins.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.operators.lookup import look_up
from dealsift.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(node, key)`` -> ``(node, component)`` where component is the
    smallest node id reachable through shared keys. Nodes with only NULL keys
    should be passed with a NULL key; they form their own component. The loop
    runs until no label changes."""
    spark = edges.sparkSession
    folder = f"{checkpoint_root(spark)}/components-{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = stored(edges.select("node", "key").distinct(), "edges")
    links = stored(edges.where(F.col("key").isNotNull()), "links")
    labels = edges.select("node").distinct().select("node", F.col("node").alias("label"))
    for number in count():
        key_label = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        via_keys = look_up(links, key_label, "key").groupBy("node").agg(F.min("klabel").alias("klabel"))
        hooked = stored(labels.join(via_keys, "node", "left").select(
            "node", F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("klabel"), F.col("label"))).alias("label"),
        ), f"round-{number}")
        if hooked.where(F.col("label") != F.col("old")).isEmpty():
            return hooked.select("node", F.col("label").alias("component"))
        named = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = look_up(hooked.select("node", "label"), named, "label").select("node", F.col("next").alias("label"))


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """``pairs(a, b)`` -> ``(node, component)`` for every node in a pair."""
    return connected_components(
        pairs.select(F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("key"))
    )
