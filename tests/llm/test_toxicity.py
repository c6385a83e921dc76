"""Held-out accuracy and odd rows of the toxicity model."""

import numpy as np
from pyspark.sql import functions as F

from dealsift.llm import queries, toxicity
from dealsift.llm.wordstream import word_blocks


def test_features_are_words_pairs_and_skips():
    def sets(text):
        found, _ = toxicity.features(next(word_blocks(iter([text]))))
        return set(found.tolist())

    assert len(sets("one two three four")) == 4 + 3 + 2
    assert sets("One, two -- three") == sets("one two three")
    assert sets("one two") - sets("two one")


def test_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = queries.document_toxicity(spark, tables).join(labels, "doc_id").where("held_out").select("toxic", "predicted").toPandas()
    assert (found.toxic == found.predicted).mean() > 0.95
    assert found.predicted[found.toxic == 1].mean() > 0.7
    assert found.predicted[found.toxic == 0].mean() < 0.01


def test_odd_rows(spark):
    # Insults made up for the test.
    docs = spark.createDataFrame([(i, "you blorp" if i % 2 else "nice day") for i in range(200)] + [(500, None), (501, ""), (None, "x")],
                                 "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels.unionByName(labels))
    got = {r[0]: r[1] for r in docs.select("text", toxicity.toxicity_of(F.col("text"), model)).collect()}
    assert got["you blorp"] > 0.5 > got["nice day"]
    assert 0 <= got[None] == got[""] <= 1
    empty = toxicity.learn_toxicity(docs, labels.limit(0))
    assert np.allclose(toxicity.scores(empty, ["a", None]), 0.5)
