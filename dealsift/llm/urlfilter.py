"""URL filters: path rules per domain, and exact set membership by a cascade
of Bloom filters.

A single Bloom filter of the listed keys also accepts some keys that are not
listed. Since every key of the corpus is known, these can be found and put into
a second filter, whose own mistakes go into a third, and so on until none are
left. A key is listed if the first level that rejects it is an even one. The
cascade answers exactly for all keys it was built over, takes a few bits per
listed key, and needs no join with the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsift.session import ensure_checkpoint_dir

BITS_PER_KEY = 8
HASHES = 5
# Bytes of the first level that one cascade may have. Keys of a longer list are dealt
# to several cascades, and no task gets more than one.
MOST_BYTES = 128 << 20

# Words in host names of sites that corpora leave out, by kind of site. Only
# whole words count, so names that happen to contain one are not affected.
UNWANTED_WORDS = {
    "adult": "adult adults erotic erotica erotico erotik erotique escorts fetish hentai milf nsfw nude nudes porn porno "
             "pornos sex sexcam sexcams sexe sexo sexy xxx",
    "gambling": "apuestas baccarat bet bets betting blackjack bookie bookies casino casinos gamble gambling jackpot "
                "jackpots poker roulette slots sportsbook sportwetten",
    "drugs": "cialis kamagra levitra phentermine pill pills sildenafil steroids tadalafil tramadol viagra xanax",
    "adverts": "adclick adnetwork ads adserv adserver adservers adtech advert adverts advertising clicktrack popads popunder "
               "track tracker trackers",
    "spam": "clickbait linkfarm scam scams spam spammer spammers spamming spammy",
}


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; '' for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``domain/path``) that fits, null if none does. A rule
    fits its domain and all subdomains, for paths that start with its own."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@dataclass(frozen=True)
class Cascade:
    """Bit arrays of the levels, first to last."""

    levels: tuple[np.ndarray, ...]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether keys with these hashes are listed."""
        listed = np.full(len(hashes), len(self.levels) % 2 == 1)
        open_ = np.arange(len(hashes))
        for number, bits in enumerate(self.levels):
            at = positions(hashes[open_], number, len(bits) * 8)
            passed = np.all((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1, axis=0)
            listed[open_[~passed]] = number % 2 == 1
            open_ = open_[passed]
        return listed


def positions(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bits of each key in a level, one row per hash function."""
    hashes = hashes.astype(np.int64).view(np.uint64) * np.uint64(2 * level + 0x9E3779B97F4A7C15)
    first, second = hashes >> np.uint64(32), (hashes & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return np.stack([(first + np.uint64(i) * second) % np.uint64(size) for i in range(HASHES)]).astype(np.int64)


def _bits_of(keys: DataFrame, level: int, n: int) -> np.ndarray:
    """One level's bit array over ``keys(hash)``, combined from the tasks."""
    size = max(64, -(-n * BITS_PER_KEY // 64) * 64)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size // 8, np.uint8)
        for batch in batches:
            at = positions(batch["hash"].to_numpy(), level, size).ravel()
            np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
        packed = bits.view(np.int64)
        used = np.flatnonzero(packed)
        yield pa.record_batch({"word": used, "bits": packed[used]})

    out = np.zeros(size // 64, np.int64)
    for row in keys.mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toLocalIterator():
        out[row["word"]] = row["bits"]
    return out.view(np.uint8)


def build_cascade(keys: DataFrame) -> Cascade:
    """From ``keys(key, listed)``, all keys of the corpus. A key counts as listed if
    any of its rows says so; null keys are left out."""
    ensure_checkpoint_dir(keys.sparkSession)
    keys = keys.where("key is not null").groupBy(F.xxhash64("key").alias("hash")).agg(F.bool_or("listed").alias("listed")).checkpoint()
    levels: list[np.ndarray] = []
    inside, outside = keys.where("listed").select("hash"), keys.where("not listed").select("hash")
    while n := inside.count():
        levels.append(_bits_of(inside, len(levels), n))
        wrong = outside.where(_passes(F.col("hash"), levels[-1], len(levels) - 1)).checkpoint()
        inside, outside = wrong, inside
    return Cascade(tuple(levels))


def _passes(hash_: Column, bits: np.ndarray, level: int) -> Column:
    @F.arrow_udf("boolean")
    def passes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            at = positions(batch.to_numpy(zero_copy_only=False), level, len(bits) * 8)
            yield pa.array(np.all((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1, axis=0))

    return passes(hash_)


def is_listed(key: Column, cascade: Cascade) -> Column:
    """Whether each key is listed; exact for keys the cascade was built over."""

    @F.arrow_udf("boolean")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(cascade.contains(batch.to_numpy(zero_copy_only=False)), pa.bool_())

    return listed(F.xxhash64(key))


def with_membership(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with a column ``listed``: whether their key is listed in
    ``keys(key, listed)``, which holds all keys of the rows."""
    ensure_checkpoint_dir(keys.sparkSession)
    keys = keys.checkpoint()
    parts = -(-keys.where("listed").count() * BITS_PER_KEY // 8 // MOST_BYTES) or 1
    if parts == 1:
        return rows.withColumn("listed", is_listed(F.col(key), build_cascade(keys)))
    of = lambda name: F.pmod(F.xxhash64(name, F.lit("part")), F.lit(parts))
    done = [rows.where(of(key) == i).withColumn("listed", is_listed(F.col(key), build_cascade(keys.where(of("key") == i))))
            for i in range(parts)]
    return reduce(DataFrame.unionByName, done)


def unwanted_host(host: Column, words: dict[str, str] = UNWANTED_WORDS) -> Column:
    """Whether a part of the host name, between dots and hyphens, is unwanted."""
    return F.arrays_overlap(F.split(host, r"[.\-]"), F.array(*[F.lit(w) for kind in words.values() for w in kind.split()]))


def judge_urls(pages: DataFrame, rules: dict[str, str], listed_hosts: DataFrame | None = None) -> DataFrame:
    """``pages(page_id, url, ...)`` -> ``page_id``, ``host``, ``path``, ``rule``
    and ``verdict``, one row per page.

    ``rules`` maps ``domain/path`` to ``allow`` or ``block``. Where no rule fits,
    hosts on the list ``listed_hosts(host)`` are blocked, by default those with
    an unwanted word in their name; everything else, the empty host included, is
    allowed. Other columns are ignored."""
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = parts.select("host").distinct()
    if listed_hosts is None:
        keys = hosts.select(F.col("host").alias("key"), unwanted_host(F.col("host")).alias("listed"))
    else:
        known = listed_hosts.select("host").distinct().withColumn("listed", F.lit(True))
        keys = hosts.join(known, "host", "left").select(F.col("host").alias("key"), F.coalesce("listed", F.lit(False)).alias("listed"))
    verdicts = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        verdicts = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(verdicts)
    by_list = F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))
    return with_membership(parts, "host", keys).withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "rule", F.coalesce(verdicts, by_list).alias("verdict"))
