"""Language of whole texts, by piece probabilities of each language.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass; a text's is the product over its words. Probabilities are
learned from labelled texts by expectation-maximisation: the forward-backward
pass counts how often each piece is expected, in tasks, and only these counts
per piece and language reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsift.llm.pieces import SPACE, Vocabulary, default_model, equal_lengths, prefix_hashes, read_model, vocabulary
from dealsift.llm.wordstream import word_blocks
from dealsift.session import ensure_checkpoint_dir

UNDETERMINED = "und"
# Labelled texts per language from which probabilities are learned.
TRAINING_TEXTS = 1000
ITERATIONS = 2
# Expected count that every piece starts with in every language.
PRIOR_COUNT = 0.1
# Probability of a letter that is in no piece, the same for every language.
OTHER_LETTER = 1e-9
# Words of more letters are learned and scored in parts of this length, which keeps
# the probability of any part above the smallest number.
LONGEST_PART = 32
# A text is in none of the languages if its letters are on average this many times as
# surprising as those of the labelled texts. Fewer letters do not tell.
SURPRISE = 2.2
LEAST_LETTERS = 50

_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """``piece_probability[id, k]`` for language number ``k``, and the mean log
    probability of a letter in its labelled texts."""

    languages: tuple[str, ...]
    piece_probability: np.ndarray
    vocabulary_file: bytes
    letter: np.ndarray | None = None


def letters(word: str) -> str:
    """The word's letters, in lower case."""
    if not word.isalpha():
        word = _NOT_LETTERS.sub("", word)
        # Signs such as fractions and raised digits count as word characters, too.
        word = word if word.isalpha() else "".join(filter(str.isalpha, word))
    return word.lower()


def marked_parts(word: str) -> list[str]:
    """The word with a space before it, in parts of ``LONGEST_PART``."""
    word = SPACE + word
    return [word[s:s + LONGEST_PART] for s in range(0, len(word), LONGEST_PART)]


def _forward(vocab: Vocabulary, codes: np.ndarray, probability: np.ndarray):
    """Summed probability of every prefix [end, word, language], and the pieces
    found: (start, end, words, ids)."""
    length, n = codes.shape
    prefixes = prefix_hashes(codes)
    total = np.zeros((length + 1, n, probability.shape[1]))
    total[0] = 1
    found = []
    for end in range(1, length + 1):
        now = total[end]
        np.multiply(total[end - 1], OTHER_LETTER, out=now)
        for start in range(end - 1, max(-1, end - 1 - vocab.longest), -1):
            words, ids = vocab.find(prefixes, start, end)
            if len(words):
                now[words] += total[start][words] * probability[ids]
                found.append((start, end, words, ids))
    return total, found


def word_log_likelihoods(vocab: Vocabulary, words: list[str], probability: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language; words without letters
    count as certain (0)."""
    parts, owner = [], []
    for i, word in enumerate(map(letters, words)):
        if word:
            parts += marked_parts(word)
            owner += [i] * (len(parts) - len(owner))
    out = np.zeros((len(words), probability.shape[1]))
    owner = np.array(owner, np.int64)
    for rows, codes in equal_lengths(parts):
        np.add.at(out, owner[rows], np.log(np.maximum(_forward(vocab, codes, probability)[0][-1], 1e-300)))
    return out


def expected_counts(vocab: Vocabulary, words: list[str], times: np.ndarray, probability: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words (already in lower-case
    letters), given one language's probabilities."""
    counts = np.zeros(len(probability))
    for rows, codes in equal_lengths(words):
        total, found = _forward(vocab, codes, probability[:, None])
        after = np.zeros_like(total[:, :, 0])
        after[-1] = times[rows] / np.maximum(total[-1, :, 0], 1e-300)
        end_seen = len(codes)
        for start, end, hits, ids in reversed(found):
            while end_seen > end:
                after[end_seen - 1] += after[end_seen] * OTHER_LETTER
                end_seen -= 1
            share = probability[ids] * after[end][hits]
            np.add.at(counts, ids, total[start][hits, 0] * share)
            np.add.at(after[start], hits, share)
    return counts


def learn_languages(labelled: DataFrame, model_path: str | None = None,
                    training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from ``labelled(text, lang)``: about ``training_texts`` texts of
    each language, chosen by a hash of the text; rows without either are left
    out. ``model_path`` defaults to the 32k vocabulary in TOKENIZER_DIR."""
    ensure_checkpoint_dir(labelled.sparkSession)
    file = read_model(model_path or default_model())
    labelled = labelled.select(F.col("lang").cast("string"), "text").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((1, 0)), file)
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, training_texts / n)])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: defaultdict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                counts[lang].update(text.split())
            rows = [(lang, part, n) for lang, c in counts.items() for w, n in c.items()
                    if (word := letters(w)) for part in marked_parts(word)]
            yield pa.record_batch(list(map(pa.array, zip(*rows))) if rows else [pa.array([], t) for t in (
                pa.string(), pa.string(), pa.int64())], ["lang", "word", "n"])

    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))
    words = sample.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")).checkpoint()

    languages = tuple(sorted(sizes))
    vocab = vocabulary(file)
    start = np.exp(vocab.logprob)
    probability = np.repeat((start / start.sum())[:, None], len(languages), axis=1)
    for _ in range(ITERATIONS):
        counts = np.full(probability.shape, PRIOR_COUNT)
        expected = words.mapInArrow(_expectation(LanguageModel(languages, probability, file)),
                                    "lang int, piece int, n double")
        for row in expected.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[row["piece"], row["lang"]] += row["n"]
        probability = counts / counts.sum(axis=0)
    sums = {r["lang"]: r["log"] / r["letters"] for r in words.mapInArrow(
        _letter_sums(LanguageModel(languages, probability, file)), "lang int, log double, letters long"
    ).groupBy("lang").agg(F.sum("log").alias("log"), F.sum("letters").alias("letters")).collect()}
    return LanguageModel(languages, probability, file, np.array([sums.get(k, -np.inf) for k in range(len(languages))]))


def _letter_sums(model: LanguageModel):
    """Log probability of each language's own words, and their letters."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: k for k, lang in enumerate(model.languages)}
        for batch in batches:
            words, times = batch["word"].to_pylist(), batch["n"].to_numpy()
            langs = np.array([number[x] for x in batch["lang"].to_pylist()], np.int32)
            log = word_log_likelihoods(vocabulary(model.vocabulary_file), words, model.piece_probability)
            yield pa.record_batch({"lang": langs, "log": log[np.arange(len(words)), langs] * times,
                                   "letters": np.fromiter(map(len, words), np.int64, len(words)) * times})

    return add_up


def _expectation(model: LanguageModel):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model.vocabulary_file)
        totals = np.zeros_like(model.piece_probability)
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist())
            words, times = np.array(batch["word"].to_pylist(), object), batch["n"].to_numpy()
            for k, lang in enumerate(model.languages):
                own = np.flatnonzero(langs == lang)
                if len(own):
                    totals[:, k] += expected_counts(vocab, list(words[own]), times[own], model.piece_probability[:, k])
        piece, lang = np.nonzero(totals)
        yield pa.record_batch({"lang": lang.astype(np.int32), "piece": piece.astype(np.int32), "n": totals[piece, lang]})

    return count


def classify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The likeliest language of each text, its probability among those known, and
    whether the text is as likely as texts in that language are. Of equal languages
    the first in alphabetical order wins."""
    vocab = vocabulary(model.vocabulary_file)
    names, scores, likely = [], [np.empty(0)], [np.empty(0, bool)]
    for block in word_blocks(iter(texts)):
        if not model.languages:
            names += [UNDETERMINED] * len(block)
            scores.append(np.zeros(len(block)))
            likely.append(np.zeros(len(block), bool))
            continue
        by_word = word_log_likelihoods(vocab, block.words, model.piece_probability)
        sizes = np.fromiter((len(letters(w)) for w in block.words), np.int64, len(block.words))
        sizes += sizes > 0
        summed = np.concatenate((np.zeros((1, by_word.shape[1])), np.cumsum(by_word[block.ids], axis=0)))
        seen = np.concatenate(([0], np.cumsum(sizes[block.ids])))
        total = summed[block.starts[1:]] - summed[block.starts[:-1]]
        size = seen[block.starts[1:]] - seen[block.starts[:-1]]
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names += [model.languages[k] if n else UNDETERMINED for k, n in zip(best, size)]
        scores.append(np.where(size > 0, share, 0.0))
        least = -np.inf if model.letter is None else SURPRISE * model.letter[best]
        likely.append((size > 0) & ((size < LEAST_LETTERS) | (total.max(axis=1) >= least * np.maximum(size, 1))))
    return names, np.concatenate(scores), np.concatenate(likely)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``likely`` for each text;
    ``likely`` is false for texts in none of the model's languages. A null text or
    one without letters is ``und`` with score 0."""

    @F.arrow_udf("lang_pred string, score double, likely boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores, likely = classify(model, batch.to_pylist())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores), pa.array(likely)], ["lang_pred", "score", "likely"])

    return predict(text)
