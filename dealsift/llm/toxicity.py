"""Toxicity of whole texts by logistic regression over hashed word n-grams.

Features are words, pairs of neighbouring words and pairs with one word between
them, each hashed to one of ``2**BITS`` coordinates and counted once a text.
The model is trained online with FTRL-proximal: every coordinate has its own
learning rate, and the L1 term keeps all but a few weights at zero, so the
weights sent to the tasks stay small.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsift.llm.wordstream import WordBlock, hash_words, mix, word_blocks

BITS = 24
# Labelled texts to train on, chosen by a hash of their ids.
TRAINING_ROWS = 10_000
PASSES = 5
# FTRL-proximal: learning rate, its smoothing, and the L1 and L2 terms.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 8.0, 1.0

_NOT_WORD = re.compile(r"[\W_]+")
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the coordinates that have one, and the bias."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float


def features(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all features in a block of texts, and the text of each.
    A feature that a text repeats comes up repeatedly."""
    plain = [_NOT_WORD.sub("", w).lower() for w in block.words]
    hashes = np.where(np.fromiter(map(len, plain), np.int64, len(plain)) > 0, hash_words(plain), 0).astype(np.uint64)
    text = np.repeat(np.arange(len(block)), np.diff(block.starts))
    words = hashes[block.ids]
    text, words = text[words > 0], words[words > 0]
    found, owners = [words], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap] if len(text) > gap else np.empty(0, bool)
        pairs = words[:-gap] * _STEPS[0] + words[gap:] * _STEPS[gap]
        found.append(pairs[:len(same)][same])
        owners.append(text[gap:][:len(same)][same])
    return (mix(np.concatenate(found)) >> np.uint64(64 - BITS)).astype(np.int32), np.concatenate(owners)


def scores(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Probability that each text is toxic."""
    order = np.argsort(model.coordinates)
    coordinates, weights = model.coordinates[order], model.weights[order]
    out = []
    for block in word_blocks(iter(texts)):
        found, owner = features(block)
        at = np.searchsorted(coordinates, found)
        heavy = np.flatnonzero(np.append(coordinates, -1)[at] == found)
        once = np.unique(owner[heavy].astype(np.int64) << BITS | at[heavy])
        total = np.bincount(once >> BITS, weights[once & ((1 << BITS) - 1)], minlength=len(block))
        out.append(1 / (1 + np.exp(-np.clip(total + model.bias, -500, 500))))
    return np.concatenate(out) if out else np.empty(0)


def train(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> ToxicityModel:
    """FTRL-proximal over (distinct coordinates, label 0 or 1), in the given
    order. Without examples every text scores 0.5."""
    # One more coordinate is the bias, which has no L1 term.
    z, n = np.zeros((1 << BITS) + 1, np.float32), np.zeros((1 << BITS) + 1, np.float32)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.where(at == 1 << BITS, 0, L1).astype(np.float32)
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - pull, 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(passes):
        for coordinates, label in examples:
            at = np.append(coordinates, 1 << BITS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(float(w.sum()), -500, 500))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    at = np.flatnonzero(np.abs(z[:-1]) > L1)
    return ToxicityModel(at.astype(np.int32), weights(at).astype(np.float32), float(weights(np.array([1 << BITS]))[0]))


def learn_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``training_rows`` labelled ids are used, so one task can train and
    the list of ids is small enough to broadcast. An id labelled both ways
    counts as toxic; null ids, labels and texts are left out."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in word_blocks(iter(batch["text"].to_pylist())):
                found, owner = features(block)
                once = np.unique(owner.astype(np.int64) << BITS | found)
                ends = np.searchsorted(once >> BITS, np.arange(len(block) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), (once & ((1 << BITS) - 1)).astype(np.int32))
                part = batch.slice(done, len(block))
                yield pa.record_batch({"doc_id": part["doc_id"], "toxic": part["toxic"], "features": lists})
                done += len(block)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (doc_id, lists.values.to_numpy(), label)
            for batch in batches
            for doc_id, label, lists in zip(batch["doc_id"].to_pylist(), batch["toxic"].to_pylist(), batch["features"])
        ]
        order = np.argsort(mix(np.array([r[0] for r in rows], np.int64).view(np.uint64)), kind="stable")
        model = train([rows[i][1:] for i in order])
        yield pa.record_batch({"coordinate": np.append(model.coordinates, np.int32(-1)),
                               "weight": np.append(model.weights, np.float32(model.bias)).astype(np.float64)})

    texts = documents.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    rows = (
        texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
        .mapInArrow(extract, "doc_id long, toxic int, features array<int>")
        .repartition(1).mapInArrow(fit, "coordinate int, weight double").collect()
    )
    table = {r["coordinate"]: r["weight"] for r in rows}
    bias = table.pop(-1, 0.0)
    return ToxicityModel(np.array(list(table), np.int32), np.array(list(table.values()), np.float32), bias)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Probability that each text is toxic; null and empty texts get that of
    a text without features."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(scores(model, batch.to_pylist()), pa.float64())

    return score(text)
