"""Phrases whose words stand together more often than chance would have it.

A frequent phrase consists of two frequent phrases that are one word shorter. One pass
over the texts for each length finds out which phrases may be frequent: it only looks at
those whose two shorter parts may be. The last pass counts the phrases that are left.
It has one task for each slot of the cluster, which adds up its counts over all its
texts. So what leaves the tasks grows with the number of different frequent phrases, and
not with that number times the number of blocks of text.

Which phrases may be frequent is told to the tasks by a bitmap of a fixed size, made from
counters that phrases share by their hash. A rare phrase may be taken for a frequent one,
which costs some work but changes no result; none is missed.

Words are compared by 64-bit hashes. The chance that any two of 100 million
different words share one is about three in ten thousand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsift.llm.wordstream import hash_words, mix
from dealsift.session import ensure_checkpoint_dir

LONGEST = 5
FEWEST = 100
TOP = 2000
UNDETERMINED = "und"
# The bitmap has 2 ** BITMAP_BITS bits, 16 MiB.
BITMAP_BITS = 27
# Parts of a language ranked by tasks of their own before the last ranking.
RANKED_PARTS = 64

# Bytes of text gathered before their words are counted; a longer text stands alone.
BLOCK_BYTES = 4 << 20
# Bytes of counts that a task holds to add them up.
HELD_BYTES = 64 << 20

# Counters that are summed together; a place among them fits 16 bits.
_PART_BITS = 16
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


# For the hash of a word: a number for each byte, and what each further place multiplies it by.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _STEPS[1])
_PLACE = 0x9E3779B97F4A7C15
_BREAKS, _SPACES = (np.isin(np.arange(256), list(x)) for x in (b".,;:!?\n\x0b\x0c\r", b" \t"))


def first_of_each(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each distinct key stands, and how often the key occurs. Keys are
    sorted by their leading bits, with the place in the others; the few that differ
    only there may come in several parts, which add up."""
    bits = np.uint64(len(keys).bit_length())
    place = np.arange(len(keys), dtype=np.uint64)
    order = (np.sort(keys >> bits << bits | place) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    ordered = keys[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(keys)])
    return order[starts], np.diff(np.append(starts, len(keys)))


class Words:
    """The words of some texts, A-Z in lower case: ``word`` (hash), ``lang`` (number in
    ``langs``), ``spot``, which stands for the word in its language, and ``joined``,
    whether the next word belongs to the same piece of text."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.text = b"\n".join(texts).lower() + b"\n"
        data = np.frombuffer(self.text, np.uint8)
        breaks = _BREAKS[data]
        inside = np.concatenate(([False], ~(breaks | _SPACES[data])))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.word = self._hashes(data)
        piece = np.cumsum(breaks, dtype=np.int64)[self.start]
        self.joined = piece[1:] == piece[:-1]
        self.langs = sorted(set(langs))
        number = {name: i for i, name in enumerate(self.langs)}
        text_ends = np.cumsum([len(x) + 1 for x in texts])
        self.lang = np.array([number[x] for x in langs])[np.searchsorted(text_ends, self.start, "right")]
        self.lang_hash = hash_words(self.langs)[self.lang]
        self.spot = mix(self.word + self.lang_hash * _STEPS[2])

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Each word's sum of its bytes' numbers times powers of ``_PLACE``: taken from
        running sums over the whole text, and divided by the power at its start."""
        sums = np.full(len(data), _PLACE, np.uint64)
        np.multiply.accumulate(sums, out=sums)
        sums *= _BYTES[data]
        np.add.accumulate(sums, out=sums)
        own = sums[self.end - 1] - np.where(self.start > 0, sums[self.start - 1], np.uint64(0))
        back = np.full(len(data), pow(_PLACE, -1, 1 << 64), np.uint64)
        np.multiply.accumulate(back, out=back)
        return mix(own * back[self.start]) | np.uint64(1)

    def phrases(self, frequent: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length up to ``longest``, where the phrases start whose two shorter
        parts are marked in the bitmap ``frequent``, and what stands for each phrase in its
        language."""
        start, key = np.arange(len(self.word)), self.spot
        for size in range(1, longest + 1):
            if size > 1:
                good = marked(frequent, key)
                start, key = start[good], key[good]
                follows = np.zeros(len(self.word) + 1, bool)
                follows[start] = True
                follows[1:-1] &= self.joined
                whole = follows[start + 1]
                start, key = start[whole], key[whole]
                key = mix(key * _STEPS[0] + self.word[start + size - 1])
            yield start, key


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a bitmap marks by their leading ``BITMAP_BITS`` bits."""
    spots = (keys >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
    return bitmap[spots >> 3] >> (spots & 7).astype(np.uint8) & 1 > 0


def added_up(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, with the ``n`` of those that are equal otherwise added up.
    About ``most`` bytes are held; different rows that fill half of them are passed on,
    and may come again."""

    def sums(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        keys = [c for c in held[0].schema.names if c != "n"]
        table = pa.Table.from_batches(held).group_by(keys, use_threads=False).aggregate([("n", "sum")])
        return table.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches(max_chunksize=100_000)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > most:
            held = sums(held)
            size = sum(x.nbytes for x in held)
            if size > most // 2:
                yield from held
                held, size = [], 0
    if held:
        yield from sums(held)


def _over_words(documents: DataFrame, rows: Callable[[Words], dict], schema: str, add_up: bool = False) -> DataFrame:
    """The rows that a function makes of each block of texts; with ``add_up``, those of a
    task are added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added_up(blocks(batches), HELD_BYTES) if add_up else blocks(batches)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs, size = [], [], 0
            for text, lang in zip(batch["text"].cast(pa.binary()), batch["lang"]):
                texts.append(text.as_py())
                langs.append(lang.as_py())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield pa.record_batch(rows(Words(texts, langs)))
                    texts, langs, size = [], [], 0
            if texts:
                yield pa.record_batch(rows(Words(texts, langs)))

    return documents.mapInArrow(run, schema)


def _counters(frequent: np.ndarray, size: int, enough: int) -> Callable[[Words], dict]:
    """The counters of a block's phrases of ``size`` words, up to ``enough``: a row for
    each part of the bitmap, with places and counts as 16-bit numbers."""

    def rows(t: Words) -> dict:
        *_, (_, key) = t.phrases(frequent, size)
        spot, n = np.unique((key >> np.uint64(64 - BITMAP_BITS)).astype(np.uint32), return_counts=True)
        part, first = np.unique(spot >> _PART_BITS, return_index=True)
        edges = pa.py_buffer((2 * np.append(first, len(spot))).astype(np.int32))
        packed = lambda x: pa.Array.from_buffers(pa.binary(), len(part), [None, edges, pa.py_buffer(x.astype(np.uint16))])
        return {"part": part.astype(np.int32), "places": packed(spot & ((1 << _PART_BITS) - 1)), "counts": packed(np.minimum(n, enough))}

    return rows


def maybe_frequent(texts: DataFrame, enough: int) -> np.ndarray:
    """A bitmap that marks every phrase with at least ``enough`` occurrences in
    ``texts(lang, text)``, and few others. Tasks sum the counters and make its parts;
    the driver joins 2,048 of them at most for each length."""

    def bits(part: pa.Table) -> pa.Table:
        places, counts = (np.frombuffer(b"".join(part[c].to_pylist()), np.uint16) for c in ("places", "counts"))
        full = np.bincount(places, counts, 1 << _PART_BITS) >= enough
        return pa.table({"part": part["part"][:1], "bits": [np.packbits(full, bitorder="little").tobytes()]}).slice(0, int(full.any()))

    out = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    width = 1 << (_PART_BITS - 3)
    for size in range(1, LONGEST + 1):
        counters = _over_words(texts, _counters(out, size, enough), "part int, places binary, counts binary")
        for row in counters.groupBy("part").applyInArrow(bits, "part int, bits binary").collect():
            out[row["part"] * width:(row["part"] + 1) * width] |= np.frombuffer(row["bits"], np.uint8)
    return out


def _phrase_counts(frequent: np.ndarray) -> Callable[[Words], dict]:
    """A block's phrases that the bitmap marks, with 0 after the last word, and how often
    they occur. A single word is spelled out; no word at all stands for every word."""

    def rows(t: Words) -> dict:
        _, at, n = np.unique(t.lang, return_index=True, return_counts=True)
        found = [(at, np.zeros(len(at), np.int64), n)]
        for size, (start, key) in enumerate(t.phrases(frequent, LONGEST), 1):
            good = marked(frequent, key)
            at, n = first_of_each(key[good])
            found.append((start[good][at], np.full(len(at), size), n))
        at, size, n = map(np.concatenate, zip(*found))
        word = np.append(t.word, np.zeros(LONGEST, np.uint64))
        spelled = [t.text[i:j] if k == 1 else None for i, j, k in zip(t.start[at].tolist(), t.end[at].tolist(), size.tolist())]
        return {"lang": pa.array([t.langs[i] for i in t.lang[at]], pa.string()),
                "word": pa.array(spelled, pa.binary()).cast(pa.string()),
                **{f"w{k + 1}": np.where(size > k, word[at + k], np.uint64(0)).view(np.int64) for k in range(LONGEST)}, "n": n}

    return rows


def _wide(x: Column | str, digits: int) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast(f"decimal({digits},0)")


def weakest_cuts(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """The lowest-scoring cut of every phrase: ``lang``, ``words``, ``a``, ``l``,
    ``r``, ``n`` and ``score``. ``words(lang, words, n)`` are the single ones."""
    counts = phrases.unionByName(words)
    part = lambda name: counts.select("lang", F.col("words").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = phrases.withColumnRenamed("n", "a").withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("l_part"),
        F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("r_part"))
    scored = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(F.broadcast(totals), "lang")
    score = F.call_function("div", _wide("a", 17) * _wide(F.col("n") * 1000, 20), _wide("l", 18) * _wide("r", 18))
    return scored.withColumn("score", score).groupBy("lang", "words").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "words", "cut.*").drop("k")


def collocations(documents: DataFrame, top: int = TOP) -> DataFrame:
    """``documents(text, lang, ...)`` -> the ``top`` phrases of each language:
    ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (those of
    its two parts at the weakest cut), ``n`` (words of the language) and ``score``.

    Letters A-Z count as lower case. Phrases never cross ``.,;:!?`` or the end of a
    line. A phrase is left out if a longer one holds it at every occurrence. A null
    text is empty and a null language ``und``. Repeated rows count each; other
    columns are ignored."""
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"), "text").where(
        "text is not null")
    columns = [f"w{k}" for k in range(1, LONGEST + 1)]
    schema = f"lang string, word string, {', '.join(f'{c} long' for c in columns)}, n long"
    frequent = maybe_frequent(texts, FEWEST)
    slots = documents.sparkSession.sparkContext.defaultParallelism
    counts = _over_words(texts.coalesce(slots), _phrase_counts(frequent), schema, True).groupBy("lang", "word", *columns).agg(
        F.sum("n").alias("n")).where((F.col("n") >= FEWEST) | (F.col("w1") == 0)).checkpoint()
    totals = counts.where("w1 = 0").select("lang", "n")
    words = counts.where("w1 != 0 and w2 = 0").select("lang", "word", F.col("w1").alias("hash"), "n")
    phrases = counts.where("w2 != 0").select("lang", F.array_remove(F.array(*columns), 0).alias("words"), "n")

    # A longer phrase always at hand makes one a single word shorter so, too.
    size = F.size("words")
    held = phrases.where(size > 2).select("lang", F.explode(F.array(
        F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "n").distinct()
    cuts = weakest_cuts(phrases, words.select("lang", F.array("hash").alias("words"), "n"), totals)
    kept = cuts.join(held.withColumnRenamed("n", "a"), ["lang", "words", "a"], "left_anti")

    best = [F.desc("score"), F.desc("a")]
    part = F.pmod(F.xxhash64("words"), F.lit(RANKED_PARTS))
    first = kept.withColumn("place", F.rank().over(Window.partitionBy("lang", part).orderBy(*best))).where(
        F.col("place") <= top).drop("place").checkpoint()
    spelled = first.select("lang", "words", F.posexplode("words").alias("at", "hash")).join(
        words.select("lang", "hash", "word"), ["lang", "hash"]).groupBy("lang", "words").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    ranked = first.join(spelled, ["lang", "words"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
