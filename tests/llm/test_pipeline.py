"""The corpus pipeline's stages on made-up rows, and whole on the given tables."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_unknown_languages_are_dropped_and_known_ones_stay(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").where("length(text) > 100")
    made_up = [(-1, "Det var en gång en liten flicka som bodde i ett hus vid skogen och varje morgon gick hon till skolan."),
               (-2, "Вчера вечером мы пошли в кино, но фильм был такой скучный, что мы ушли домой."), (-3, "½ 12 --"), (-4, None)]
    more = spark.createDataFrame([(i, t, None, "web", 0) for i, t in made_up], "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars").unionByName(more)
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf)
    assert kept.columns == docs.columns
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.998 * (docs.count() - len(made_up))


def test_one_document_of_each_group_stays(spark, sf):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen"
    rows = [(5, text), (3, text), (None, text), (None, "alone here"), (None, "alone here"), (7, None), (8, ""), (9, text + " x")]
    docs = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, `a.b` string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf)
    assert kept.columns == docs.columns
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted(
        [(3, text, "z"), (None, "alone here", "z"), (7, None, "z"), (8, "", "z")], key=str)


def test_pipeline_encodes_documents_of_the_input(spark, sf):
    tokens = corpus_pipeline.run(spark, sf)
    ids = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id")
    assert tokens.count() > 0.5 * ids.count()
    assert tokens.join(ids, "doc_id", "left_anti").count() == 0
    assert tokens.where(F.size("tokens") != F.col("n_tokens")).count() == 0
