"""A public SentencePiece vocabulary as arrays, and lookups of all substrings
of many equal-length words at once.

The vocabulary is read from a ``.model`` file and is never trained here. Pieces
are keyed by a polynomial hash of their code points, so the hash of any
substring follows from prefix hashes by one multiplication and subtraction.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import sentencepiece

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
# Bits of a hash that index the table telling which hashes can be pieces at all.
_FILTER_BITS = 20
SPACE = "▁"


def default_model() -> str:
    """The model file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str) -> bytes:
    """The file's bytes, which travel to the tasks with the function that uses
    them, so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def _piece_logprobs(processor) -> np.ndarray:
    """Log probabilities of pieces. Unigram models store them. Merge-based models
    store the order in which pieces were added, most frequent first, which
    Zipf's law turns into log probabilities."""
    n = processor.get_piece_size()
    scores = np.array([processor.get_score(i) for i in range(n)])
    if np.all(scores == np.round(scores)):
        scores = -np.log(2 - scores) - np.log(np.log(n))
    return scores


class Vocabulary:
    """``keys`` (sorted piece hashes) with ``key_ids``; ``logprob`` by id;
    ``byte_ids`` of the 256 single bytes, which spell anything else."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = processor.get_piece_size()
        self.logprob = _piece_logprobs(processor)
        self.pieces = [processor.id_to_piece(i) for i in range(n)]
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) for i in range(n)]
        self.byte_ids = np.full(256, -1, np.int32)
        plain = []
        for i, piece in enumerate(self.pieces):
            if processor.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
            elif not special[i]:
                plain.append(i)
        self.longest = max(len(self.pieces[i]) for i in plain)
        hashes = np.empty(len(plain), np.uint64)
        for length in range(1, self.longest + 1):
            at = [k for k, i in enumerate(plain) if len(self.pieces[i]) == length]
            if at:
                hashes[at] = prefix_hashes(code_points([self.pieces[plain[k]] for k in at], length))[-1]
        order = np.argsort(hashes)
        self.keys, self.key_ids = hashes[order], np.array(plain, np.int32)[order]
        self.powers = np.array([pow(int(_BASE), k, 1 << 64) for k in range(self.longest + 1)], np.uint64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self._spot(self.keys)] = True

    @staticmethod
    def _spot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, prefixes: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The words (column numbers) whose characters ``start:end`` are a piece,
        and the ids of those pieces."""
        return self.lookup(prefixes[end] - prefixes[start] * self.powers[end - start])

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are those of pieces, and the ids of these."""
        rows = np.flatnonzero(self.filter[self._spot(hashes)])
        at = np.minimum(np.searchsorted(self.keys, hashes[rows]), len(self.keys) - 1)
        hit = self.keys[at] == hashes[rows]
        return rows[hit], self.key_ids[at[hit]]


def substring_hashes(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of all substrings of one text, by length from 1 to ``longest``."""
    values = codes.astype(np.uint64) + np.uint64(1)
    hashes = values
    for size in range(1, min(longest, len(codes)) + 1):
        if size > 1:
            hashes = hashes[:-1] * _BASE + values[size - 1:]
        yield hashes


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary per worker process and model."""
    return Vocabulary(model)


def code_points(words: list[str], length: int) -> np.ndarray:
    """Code points of equal-length words, one word a column."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.ascontiguousarray(codes.reshape(-1, length).T)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of each column's first 0, 1, 2, ... characters."""
    out = np.zeros((codes.shape[0] + 1, codes.shape[1]), np.uint64)
    for j, row in enumerate(codes):
        out[j + 1] = out[j] * _BASE + row + np.uint64(1)
    return out


def equal_lengths(words: list[str], at_most: int = 10_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of equally long non-empty words: their numbers and code points."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    for start, end in zip(edges, [*edges[1:], len(order)]):
        length = int(lengths[order[start]])
        for low in range(start, end if length else start, at_most):
            rows = order[low:min(low + at_most, end)]
            yield rows, code_points([words[i] for i in rows], length)
