"""From raw documents to token ids: language, toxicity, near-duplicates, source
mix and encoding. Every stage is written as Parquet and read again, so a lost
executor never repeats more than one stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsift.llm import encode, language, mixing, neardup, toxicity
from dealsift.session import checkpoint_root
from dealsift.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, no letters, no
    language likelier than all others together, or a text unlike all languages that
    the documents' labels name."""
    model = language.learn_languages(docs)
    found = language.language_of(F.col("text"), model)
    return docs.where((found["lang_pred"] != language.UNDETERMINED) & (found["score"] >= 0.5) & found["likely"])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Documents without a
    doc_id are told apart by their texts, and any other of their group is kept
    before them."""
    row = F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in docs.columns]).alias("row")
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.select(row, F.coalesce(F.col("doc_id").cast("long"), by_text).alias("key"))
    groups = neardup.near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("key")).distinct()
    kept = keyed.join(dropped, "key", "left_anti")
    named, nameless = kept.where("row.doc_id is not null"), kept.where("row.doc_id is null")
    return named.select("row").unionByName(nameless.groupBy("key").agg(F.any_value("row").alias("row")).select("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode.encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``. Intermediate tables go to a
    new folder under the session's checkpoint folder."""
    out = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
