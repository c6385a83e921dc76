"""Groups of spelling variants: words of a corpus that differ in one letter.

The vocabulary is searched with bitsets. For each position and letter one bitset
tells which words have that letter there. A query walks through its letters and
keeps two bitsets: words that equal it so far, and words with exactly one error so
far. One step is a few AND and OR operations for 64 words at a time; a letter more
in the other word is followed by looking one position further.

Two words with one error between them agree in their first or in their last half.
The vocabulary is dealt to shards by these halves, so that each search covers few
words and work grows with the vocabulary, not with its square. Shards that are too
large are cut into blocks, and every pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.operators.lookup import look_up
from dealsift.session import ensure_checkpoint_dir

SHORTEST = 6
FEWEST = 5
# A word is taken for a variant of one that is at least this many times as frequent.
TIMES = 5
# One in so many words of a document loses a letter, as typing errors do.
ERROR_EVERY = 199
# Words in a shard, on average, and the most that a task holds of one shard's block.
SHARD_WORDS = 4096
BLOCK_WORDS = 8192
# Different words counted in a task before they are handed on.
COUNTED_WORDS = 500_000

_RUNS = re.compile("[a-z\xc0-\xff]+")


def with_errors(doc_id: int | None, text: str) -> Counter:
    """Runs of letters in a text and how often each occurs, A-Z in lower case.
    The checksum of the document's id and the run decides whether the run loses a
    letter there, and which."""
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    found = Counter()
    for run, n in Counter(_RUNS.findall(text.encode().lower().decode())).items():
        h = zlib.crc32(run.encode(), start)
        if h % ERROR_EVERY == 0:
            at = h % len(run)
            run = run[:at] + run[at + 1:]
        found[run] += n
    return found


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all words long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        hand_on = lambda: pa.record_batch({"word": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for word, n in with_errors(doc_id, text.as_py() or "").items():
                    if len(word) >= SHORTEST:
                        total[word] += n
                if len(total) >= COUNTED_WORDS:
                    yield hand_on()
                    total.clear()
        yield hand_on()

    return documents.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


class Shelf:
    """Equally long words as letter numbers [position, word]."""

    def __init__(self, words: list[str], rows: np.ndarray, length: int):
        self.rows = rows[np.fromiter((len(words[i]) == length for i in rows), bool, len(rows))]
        codes = np.frombuffer("".join(words[i] for i in self.rows).encode("utf-32-le"), np.uint32)
        self.codes = codes.reshape(-1, length).T

    def bitsets(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at this position."""
        has = self.codes[position] == letters[:, None]
        packed = np.zeros((len(letters), -(-has.shape[1] // 64) * 8), np.uint8)
        packed[:, :-(-has.shape[1] // 8)] = np.packbits(has, axis=1)
        return packed.view(np.uint64)


def one_error(queries: Shelf, others: Shelf) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, other) with exactly one error. The others are as long as
    the queries (one letter replaced) or one letter longer (one letter inserted)."""
    n, m = len(queries.rows), len(others.rows)
    if not n or not m:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    length = len(queries.codes)
    longer = len(others.codes) > length
    letters, number = np.unique(queries.codes, return_inverse=True)
    number = number.reshape(queries.codes.shape)
    everything = np.packbits(np.arange(-(-m // 64) * 64) < m).view(np.uint64)
    equal = np.repeat(everything[None, :], n, axis=0)
    error = equal.copy() if longer else np.zeros_like(equal)
    here = others.bitsets(0, letters)
    for position in range(length):
        same = here[number[position]]
        if longer:
            here = others.bitsets(position + 1, letters)
            error &= here[number[position]]
            equal &= same
            error |= equal
        else:
            error = error & same | equal & ~same
            equal &= same
            if position + 1 < length:
                here = others.bitsets(position + 1, letters)
    query, byte = np.nonzero(error.view(np.uint8))
    bits = np.unpackbits(error.view(np.uint8)[query, byte][:, None], axis=1)
    hit, bit = np.nonzero(bits)
    return queries.rows[query[hit]], others.rows[byte[hit] * 8 + bit]


def search_shard(shard: pa.Table) -> pa.Table:
    """For each word of a pair of blocks: its number of near words there, and the
    most frequent of them (of equal ones the first in code-point order)."""
    words, counts = shard["word"].to_pylist(), shard["n"].to_numpy()
    block, first_half = shard["block"].to_numpy(), shard["first_half"].to_numpy()
    length, by_last_half = shard["length"][0].as_py(), shard["by_last_half"][0].as_py()
    low, high = (np.flatnonzero(block == b) for b in (block.min(), block.max()))
    shelf = {(side, size): Shelf(words, rows, size) for side, rows in (("low", low), ("high", high)) for size in (length, length + 1)}
    found = [one_error(shelf["low", length], shelf["high", length]), one_error(shelf["low", length], shelf["high", length + 1])]
    if block.min() < block.max():
        found.append(one_error(shelf["high", length], shelf["low", length + 1]))
    elif shard["i"][0].as_py() == shard["j"][0].as_py():
        a, b = found[0]
        found[0] = a[a < b], b[a < b]
    else:
        # Only one of the two blocks has words; it is searched by itself elsewhere.
        found = []
    a, b = (np.concatenate([x[k] for x in found]) if found else np.empty(0, np.int64) for k in (0, 1))
    if by_last_half:
        # Pairs that agree in both halves were found by the first.
        other = first_half[a] != first_half[b]
        a, b = a[other], b[other]
    own, near = np.concatenate((a, b)), np.concatenate((b, a))
    by_rank = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])), np.int64)
    rank = np.empty(len(words), np.int64)
    rank[by_rank] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, own, rank[near])
    n_near = np.bincount(own, minlength=len(words))
    rows = np.flatnonzero(n_near)
    best = by_rank[best[rows]]
    return pa.table({"word": pa.array([words[i] for i in rows], pa.string()), "n_near": pa.array(n_near[rows], pa.int64()),
                     "near": pa.array([words[i] for i in best], pa.string()), "near_n": pa.array(counts[best], pa.int64())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Stored ``vocabulary(word, n)`` -> ``word``, ``n_near``, ``near`` (the most
    frequent near word) and ``near_n``, for words that have a near one."""
    shards = max(1, vocabulary.count() // (4 * SHARD_WORDS))
    length = F.length("word")
    spot = lambda half: F.pmod(F.xxhash64(half), F.lit(shards))

    def places(shorter):
        """Shards of a word in pairs whose shorter word has this length."""
        half = F.floor(shorter / 2).cast("int")
        first, last = spot(F.substring("word", F.lit(1), half)), spot(F.substring("word", length - half + 1, half))
        return [F.struct(shorter.cast("int").alias("length"), F.lit(by_last).alias("by_last_half"), place.alias("spot"),
                         first.alias("first_half")) for by_last, place in ((False, first), (True, last))]

    members = vocabulary.select("word", "n", F.explode(F.array(*places(length), *places(length - 1))).alias("p")).select(
        F.xxhash64("p.length", "p.by_last_half", "p.spot").alias("shard"), "word", "n", "p.*")
    sizes = members.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    blocks = sizes.select("shard", F.ceil(F.col("n") / BLOCK_WORDS).cast("int").alias("blocks"))
    members = look_up(members, blocks, "shard", sizes=sizes).withColumn(
        "block", F.pmod(F.xxhash64("word", F.lit("block")), F.col("blocks")).cast("int"))
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "shard", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "word", "n", "length", "by_last_half", "first_half", "block")
    found = pairs.groupBy("shard", "i", "j").applyInArrow(search_shard, "word string, n_near long, near string, near_n long")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    ).select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``forms(word, form)`` -> ``word`` and ``root``, the last word reached from
    form to form. Each round doubles the steps taken. A form has few variants, as
    few words differ from it in one letter, so no join key is hot."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        steps = longer.select("word", "root")
        if longer.where("next is not null").isEmpty():
            return steps


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text, ...)`` -> one row per frequent word: ``word``,
    ``form`` (its much more frequent near word, or null), ``root`` (the last form
    reached from form to form, or the word itself), ``n`` (occurrences), ``n_near``
    (near words) and ``form_n`` (occurrences of the form).

    Words are near if one letter is inserted, deleted or replaced. Null texts have
    no words, and a null doc_id counts as empty. Repeated rows count each; other
    columns are ignored."""
    ensure_checkpoint_dir(documents.sparkSession)
    vocabulary = word_counts(documents).checkpoint()
    is_form = F.col("near_n") >= TIMES * F.col("n")
    found = vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")).checkpoint()
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
