"""Fast word-level passes over whole texts inside Arrow batches.

Texts are split at white space and every distinct word gets a small number, so
per-word work (hashing, scoring, encoding) runs once per distinct word of a
block and the rest is array arithmetic over word numbers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import xxhash

# Words gathered before a block is handed on; bounds the memory of a task.
BLOCK_WORDS = 1_000_000


# White space beyond space, tab and line ends, at which str.split() splits too.
_OTHER_SPACES = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_ASCII_WORD = re.compile(r"[^ \t-\r]+")


def ascii_words(text: str) -> list[str]:
    """The words of a text between ASCII white space (space, tab to return)."""
    return _ASCII_WORD.findall(text) if _OTHER_SPACES.search(text) else text.split()


class WordBlock:
    """Word numbers of consecutive texts.

    ``ids`` holds the numbers of all words in order, ``starts`` where each text
    begins (one more entry than texts), ``words`` the distinct words by number.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, words: list[str]):
        self.ids, self.starts, self.words = ids, starts, words

    def __len__(self) -> int:
        return len(self.starts) - 1


def word_blocks(
    texts: Iterable[str | None],
    split: Callable[[str], list[str]] = str.split,
    limit: int = BLOCK_WORDS,
) -> Iterator[WordBlock]:
    """Group texts into blocks of about ``limit`` words; a longer text forms a
    block of its own. A null text has no words."""
    parts: list[np.ndarray] = []
    sizes: list[int] = []
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    total = 0

    def block() -> WordBlock:
        ids = np.concatenate(parts) if parts else np.empty(0, np.int32)
        return WordBlock(ids, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), list(numbers))

    for text in texts:
        words = split(text) if text else []
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        sizes.append(len(words))
        total += len(words)
        if total >= limit:
            done = block()
            parts, sizes, total = [], [], 0
            numbers = defaultdict(count().__next__)
            yield done
            del done
    if sizes:
        yield block()


def hash_words(words: Iterable[str]) -> np.ndarray:
    """A 64-bit hash of every word with A-Z in lower case, the same on every
    machine."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w.encode("utf-8", "surrogatepass").lower()) for w in words), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums of word hashes spread evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
