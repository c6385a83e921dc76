"""Encoding texts as SentencePiece ids, and decoding ids back to texts.

The best segmentation of a word is the one with the highest sum of piece log
probabilities (Viterbi). Distinct words of equal length advance together, one
character at a time: every substring ending there is looked up by its hash, and
array maxima keep the best score and the length of the last piece. Characters
outside the vocabulary are spelled in bytes, so decoding returns the exact text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.llm.pieces import (
    SPACE, Vocabulary, code_points, default_model, equal_lengths, prefix_hashes, read_model, substring_hashes, vocabulary,
)
from dealsift.llm.wordstream import word_blocks

# Log probability of a character that must be spelled in bytes.
SPELLED = -30.0
# Stands for the id of a character to spell, and for a character in no piece.
SPELL = -1
NO_CHARACTER = 0x110000
# Words of more characters are segmented one by one, in windows.
LONG_WORD = 256
WINDOW = 1 << 16
# Texts decoded together.
DECODED_AT_ONCE = 200


def best_pieces(vocab: Vocabulary, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For equal-length words, the length and id of the last piece of the best
    segmentation of every prefix. Ids are ``SPELL`` for characters to spell.
    Of equal scores the shorter last piece wins."""
    length, n = codes.shape
    prefixes = prefix_hashes(codes)
    score = np.zeros((length + 1, n))
    steps = np.ones((length + 1, n), np.int16)
    ids = np.full((length + 1, n), SPELL, np.int32)
    for end in range(1, length + 1):
        best = score[end]
        np.add(score[end - 1], SPELLED, out=best)
        for size in range(1, min(vocab.longest, end) + 1):
            rows, found = vocab.find(prefixes, end - size, end)
            total = score[end - size][rows] + vocab.logprob[found]
            better = total > best[rows]
            rows = rows[better]
            best[rows] = total[better]
            steps[end][rows] = size
            ids[end][rows] = found[better]
    return steps, ids


def best_pieces_of_long(vocab: Vocabulary, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For one long word, the ends and ids of the pieces of its best segmentation,
    last to first; the same as by ``best_pieces``. Only one window of the word is
    searched at a time, with the scores before it carried on."""
    steps = np.ones(len(codes) + 1, np.int16)
    ids = np.full(len(codes) + 1, SPELL, np.int32)
    scores = [0.0]  # of the prefixes that end from ``first`` on
    first = 0
    for low in range(0, len(codes), WINDOW):
        high = min(low + WINDOW, len(codes))
        scores, first = scores[max(0, low - vocab.longest) - first:], max(0, low - vocab.longest)
        ends, sizes, pieces = [], [], []
        for size, hashes in enumerate(substring_hashes(codes[first:high], vocab.longest), 1):
            starts, found = vocab.lookup(hashes)
            ends.append(starts + size + first)
            sizes.append(np.full(len(starts), size))
            pieces.append(found)
        ends, sizes, pieces = map(np.concatenate, (ends, sizes, pieces))
        order = np.lexsort((sizes, ends))
        order = order[np.searchsorted(ends[order], low, "right"):]
        at = np.searchsorted(ends[order], np.arange(low + 1, high + 2)).tolist()
        sizes, pieces = sizes[order], pieces[order]
        size_of, gain = sizes.tolist(), vocab.logprob[pieces].tolist()
        for end, start, stop in zip(range(low + 1, high + 1), at, at[1:]):
            best, chosen = scores[-1] + SPELLED, -1
            for k in range(start, stop):
                total = scores[-size_of[k]] + gain[k]
                if total > best:
                    best, chosen = total, k
            scores.append(best)
            if chosen >= 0:
                steps[end], ids[end] = size_of[chosen], pieces[chosen]
    ends, end = [], len(codes)
    while end:
        ends.append(end)
        end -= int(steps[end])
    return np.array(ends), ids[ends]


def encode_words(vocab: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after another, and where each word starts. A word
    stands for itself with a space before it."""
    marked = [SPACE + word for word in words]
    owners, places, found = [], [], []

    def keep(rows: np.ndarray, ends: np.ndarray, last: np.ndarray) -> None:
        """Add the pieces of these words that end there."""
        plain = last != SPELL
        owners.append(rows[plain])
        places.append(ends[plain] * 4)
        found.append(last[plain])
        for row, end in zip(rows[~plain].tolist(), ends[~plain].tolist()):
            data = marked[row][end - 1].encode()
            owners.append(np.full(len(data), row))
            places.append(end * 4 - len(data) + 1 + np.arange(len(data)))
            found.append(vocab.byte_ids[list(data)])

    def spelled_markers(codes: np.ndarray) -> np.ndarray:
        """A space marker that is part of the text is no space: it is spelled."""
        own = codes == ord(SPACE)
        own[0] = False
        return np.where(own, np.uint32(NO_CHARACTER), codes)

    for row in [i for i, word in enumerate(marked) if len(word) > LONG_WORD]:
        codes = spelled_markers(code_points([marked[row]], len(marked[row]))[:, 0])
        ends, last = best_pieces_of_long(vocab, codes)
        keep(np.full(len(ends), row), ends, last)
    short = np.array([i for i, word in enumerate(marked) if len(word) <= LONG_WORD], np.int64)
    for rows, codes in equal_lengths([marked[i] for i in short]):
        rows = short[rows]
        steps, ids = best_pieces(vocab, spelled_markers(codes))
        at = np.full(len(rows), len(codes))
        active = np.arange(len(rows))
        while len(active):
            end = at[active]
            keep(rows[active], end, ids[end, active])
            at[active] -= steps[end, active]
            active = active[at[active] > 0]
    if not owners:
        return np.empty(0, np.int32), np.zeros(len(words) + 1, np.int64)
    owners, places, found = map(np.concatenate, (owners, places, found))
    counts = np.bincount(owners, minlength=len(words))
    return found[np.lexsort((places, owners))].astype(np.int32), np.concatenate(([0], np.cumsum(counts)))


def encode_texts(model: bytes, texts: Iterator[str | None]) -> Iterator[pa.ListArray]:
    """Ids of whole texts, in blocks. Null and empty texts have none."""
    vocab = vocabulary(model)
    for block in word_blocks(texts, lambda text: text.split(" ")):
        pieces, starts = encode_words(vocab, block.words)
        counts = np.diff(starts)[block.ids]
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = pieces[np.arange(ends[-1]) + np.repeat(starts[block.ids] - ends[:-1], counts)]
        yield pa.ListArray.from_arrays(pa.array(ends[block.starts], pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=2)
def piece_bytes(model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What the ids stand for: all bytes one after another, and where each id
    starts."""
    vocab = vocabulary(model)
    out = [piece.replace(SPACE, " ").encode() for piece in vocab.pieces]
    for byte, i in enumerate(vocab.byte_ids.tolist()):
        if i >= 0:
            out[i] = bytes([byte])
    return np.frombuffer(b"".join(out), np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in out])))


def decode_texts(model: bytes, tokens: pa.ListArray) -> pa.Array:
    """The text of each list of ids; no or null ids give an empty text. Bytes
    that are no UTF-8 become replacement characters."""
    parts = [_decode_few(model, tokens.slice(start, DECODED_AT_ONCE)) for start in range(0, len(tokens), DECODED_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def _decode_few(model: bytes, tokens: pa.ListArray) -> pa.Array:
    data, starts = piece_bytes(model)
    ids = tokens.flatten().to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))))
    sizes = starts[ids + 1] - starts[ids]
    at = np.concatenate(([0], np.cumsum(sizes)))
    text = data[np.arange(at[-1]) + np.repeat(starts[ids] - at[:-1], sizes)]
    # The space before a text's first word is not part of the text.
    first = at[ends[:-1][np.diff(ends) > 0]]
    text = np.delete(text, first)
    edges = at[ends] - np.searchsorted(first, at[ends], "left")
    found = pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(text)])
    try:
        return found.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.as_py().decode("utf-8", "replace") for x in found], pa.string())


def encode_documents(documents: DataFrame, model_path: str | None = None, decode: bool = False) -> DataFrame:
    """``documents(doc_id, text, ...)`` -> ``doc_id``, ``n_tokens`` and
    ``tokens``, one row per input row. ``model_path`` defaults to the 32k
    vocabulary in TOKENIZER_DIR. With ``decode`` each row also has the text
    ``decoded`` from its tokens, by the same task.

    Null and empty texts have no tokens. Repeated rows are encoded each; other
    columns are ignored."""
    model = read_model(model_path or default_model())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for tokens in encode_texts(model, (x.as_py() for x in batch["text"])):
                columns = {"doc_id": batch["doc_id"].slice(done, len(tokens)), "tokens": tokens}
                if decode:
                    columns["decoded"] = decode_texts(model, tokens)
                yield pa.record_batch(columns)
                done += len(tokens)

    more = ["decoded"] if decode else []
    encoded = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, tokens array<int>" + ", decoded string" * decode)
    return encoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", *more)


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded(doc_id, tokens, ...)`` -> ``doc_id`` and ``text``. No or null
    tokens give an empty text."""
    model = read_model(model_path or default_model())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield decode_texts(model, batch)

    return encoded.select(F.col("doc_id").cast("long"), decode(F.col("tokens").cast("array<int>")).alias("text"))
