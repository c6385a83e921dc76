"""Encoding against an exhaustive search, and exact round trips."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealsift.llm import encode, queries
from dealsift.llm.pieces import SPACE, default_model, read_model, vocabulary

MODEL = read_model(default_model())
ODD = ["", " ", "  two  spaces ", "line\nbreak\ttab", "▁marker ▁▁", "\0 nul", "emoji 🦉 Ωmega 漢字", "x" * 1000, "é" * 300 + " end", "a"]


def ids(texts):
    return [x for block in encode.encode_texts(MODEL, iter(texts)) for x in block.to_pylist()]


def back(texts):
    return encode.decode_texts(MODEL, pa.array(ids(texts), pa.list_(pa.int32()))).to_pylist()


def best_score(vocab, word):
    known = {vocab.pieces[i]: vocab.logprob[i] for i in vocab.key_ids}
    best = [0.0]
    for end in range(1, len(word) + 1):
        choices = [best[end - 1] + encode.SPELLED]
        choices += [best[s] + known[word[s:end]] for s in range(max(0, end - vocab.longest), end) if word[s:end] in known]
        best.append(max(choices))
    return best[-1]


def test_segmentation_is_the_best():
    vocab = vocabulary(MODEL)
    rng = random.Random(3)
    words = ["".join(rng.choice("thereandé") for _ in range(rng.randrange(1, 12))) for _ in range(200)]
    for word, tokens in zip(words, ids(words)):
        assert "".join(vocab.pieces[i] for i in tokens) == SPACE + word
        assert np.isclose(sum(vocab.logprob[i] for i in tokens), best_score(vocab, SPACE + word))


def test_odd_texts_round_trip():
    assert back(ODD) == ODD


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=40), max_size=5))
def test_any_text_round_trips(texts):
    assert back(texts) == texts


def test_ids_that_are_no_text_and_missing_lists():
    vocab = vocabulary(MODEL)
    space, half = vocab.pieces.index(SPACE), int(vocab.byte_ids[0xC3])
    tokens = pa.array([[space, half], None, [], [space]], pa.list_(pa.int32()))
    assert encode.decode_texts(MODEL, tokens).to_pylist() == ["\ufffd", "", "", ""]


def test_documents_round_trip(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (3, None, "x"), (0, "again", None), (0, "again", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    encoded = encode.encode_documents(df)
    back = [tuple(r) for r in encode.decode_documents(encoded).collect()]
    assert sorted(back, key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    assert encode.encode_documents(df.limit(0)).collect() == []


def test_encoded_documents_decode_to_their_texts(spark, sf):
    text = F.coalesce("text", F.lit(""))
    want = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", F.length(text), F.md5(text))
    got = queries.encoded_documents(spark, sf).select("doc_id", "decoded_chars", "decoded_md5")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_long_words_have_the_best_segmentation(monkeypatch):
    monkeypatch.setattr(encode, "WINDOW", 100)
    vocab = vocabulary(MODEL)
    rng = random.Random(5)
    words = ["".join(rng.choice("thereand") for _ in range(n)) for n in (255, 256, 257, 700, 1500)]
    for word, tokens in zip(words, ids(words)):
        assert "".join(vocab.pieces[i] for i in tokens) == SPACE + word
        assert np.isclose(sum(vocab.logprob[i] for i in tokens), best_score(vocab, SPACE + word), rtol=1e-9)
