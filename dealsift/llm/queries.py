"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsift.llm import (
    encode, language, mixing, nearest, neardup, parity, phrases, quality, spelling, toxicity, urlfilter, webtext,
)
from dealsift.sources.tables import read_table


# Which parts of which domains a crawl keeps or leaves out whatever else is known.
URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
    "com/fr/": "allow", "com/de/": "block",
}


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold number for each document, by its id; null ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones
    so that the rest (``held_out``) measures it."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.learn_languages(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(documents, labels.where(fold(F.col("doc_id"), 5) != 0))
    return documents.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        toxicity.toxicity_of(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one kept of each."""
    return neardup.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with the length and MD5 digest of
    the text decoded from them, which show that nothing was lost."""
    encoded = encode.encode_documents(read_table(spark, tables_dir, "documents"), decode=True)
    return encoded.select(
        "doc_id", "n_tokens", "tokens", F.length("decoded").alias("decoded_chars"), F.md5("decoded").alias("decoded_md5"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with small sources raised and large ones lowered."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and comments."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", webtext.main_text_of(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long"), nearest.quantised(F.col("embedding")).alias("vector"))
    return nearest.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return urlfilter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of the documents with the word it is a variant of."""
    return spelling.spelling_variants(read_table(spark, tables_dir, "documents"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are the same but for a few words."""
    return parity.similar_documents(read_table(spark, tables_dir, "documents"))
