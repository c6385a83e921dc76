"""The forward pass against all segmentations, and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from dealsift.llm import language, queries
from dealsift.llm.pieces import SPACE, default_model, read_model, vocabulary

MODEL = read_model(default_model())


def all_segmentations(word, known):
    if not word:
        return 1.0
    total = language.OTHER_LETTER * all_segmentations(word[1:], known)
    return total + sum(known[word[:n]] * all_segmentations(word[n:], known)
                       for n in range(1, len(word) + 1) if word[:n] in known)


def test_forward_sums_all_segmentations():
    vocab = vocabulary(MODEL)
    probability = np.exp(vocab.logprob)[:, None]
    known = {vocab.pieces[i]: probability[i, 0] for i in vocab.key_ids}
    words = ["there", "Übung,", "a", "naïveté", "漢字"]
    got = language.word_log_likelihoods(vocab, words, probability)[:, 0]
    want = [np.log(all_segmentations(SPACE + language.letters(w), known)) for w in words]
    assert np.allclose(got, want)


def test_expected_counts_cover_each_word_once():
    vocab = vocabulary(MODEL)
    probability = np.exp(vocab.logprob)
    counts = language.expected_counts(vocab, ["▁there", "▁house"], np.array([2, 3]), probability)
    letters_covered = sum(counts[i] * len(vocab.pieces[i]) for i in vocab.key_ids)
    assert np.isclose(letters_covered, 6 * 2 + 6 * 3, rtol=1e-3)


def test_held_out_accuracy(spark, sf):
    documents = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf).join(documents, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_texts(spark):
    model = language.learn_languages(spark.createDataFrame(
        [("der und die das nicht", "de"), ("the and of that with", "en"), (None, "fr"), ("x", None)], "text string, lang string"))
    df = spark.createDataFrame([(None,), ("",), ("12 % --",), ("THE and",), ("nicht " * 50_000,), ("a" * 100_000,)], "text string")
    got = [r[0] for r in df.select(language.language_of(F.col("text"), model)).collect()]
    assert [r["lang_pred"] for r in got[:5]] == ["und", "und", "und", "en", "de"]
    assert got[5]["lang_pred"] in ("de", "en", "fr") and all(0 <= r["score"] <= 1 for r in got)
    nothing = language.learn_languages(df.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r[0]["lang_pred"] for r in df.select(language.language_of(F.col("text"), nothing)).collect()} == {"und"}


def test_texts_without_spaces_are_learned(spark):
    # Made-up stand-ins for languages written without spaces.
    german, english = "derunddiedasnichtistauchnureinwennman" * 3, "theandofthatwithfromhavethisnotbutwhen" * 3
    model = language.learn_languages(spark.createDataFrame([(german, "a"), (english, "b")], "text string, lang string"))
    names, scores, _ = language.classify(model, [german[5:90], english[5:90]])
    assert names == ["a", "b"] and min(scores) > 0.9


def test_signs_are_no_letters():
    assert [language.letters(w) for w in ("½", "²", "①x²", "d'Été", "_a1")] == ["", "", "x", "dété", "a"]
