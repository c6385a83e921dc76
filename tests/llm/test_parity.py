"""Similarity join by parity sketches against a comparison of all pairs."""

import random
import re

import numpy as np

from dealsift.llm import parity


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def groups(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in parity.similar_documents(df).collect()}


def made_up_rows(copies, seed):
    """Texts made up for the test: chains of near copies of many lengths, texts
    around a common passage, exact copies and odd rows."""
    rng = random.Random(seed)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = []
    for length in (6, 9, 10, 14, 40, 120, 400, 1500):
        words = fresh(length)
        for _ in range(copies):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randrange(1, 2 + length // 60)):
                words[rng.choice([0, -1, rng.randrange(length)])] = f"w{rng.randrange(10**6)}"
    passage = fresh(60)
    texts += [" ".join(passage + fresh(rng.randrange(2, 30))) for _ in range(copies)]
    texts += ["same words here"] * 5 + ["Same\tWORDS  here", "same words", None, "", " \n", "É é", "é é", "a b c", "a b c"]
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_matches_brute_force(spark):
    rows = made_up_rows(12, 5)
    assert groups(spark, rows) == brute_force(rows)


def test_long_lists_split_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(parity, "SHORT_LIST", 3)
    rows = made_up_rows(15, 6)
    assert groups(spark, rows) == brute_force(rows)


def test_similar_sets_share_a_key():
    """Sets just above the threshold, with differences placed at random."""
    rng = np.random.default_rng(7)
    for size in [6, 7, 8, 10, 13, 20, 33, 50, 80, 150, 400, 1000, 5000]:
        for _ in range(40):
            common = rng.integers(-2**62, 2**62, size)
            extra = rng.integers(-2**62, 2**62, (100 * size // 85) - size)
            cut = rng.integers(0, len(extra) + 1)
            a, b = (np.unique(np.append(common, x)) for x in (extra[:cut], extra[cut:]))
            keys = parity.part_keys([a, b])
            assert len(np.intersect1d(*keys)), (size, cut)


def test_sketches_never_differ_in_more_bits_than_sets_in_members():
    rng = np.random.default_rng(8)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 300, rng.integers(1, 200)) * 0x9E3779B97F4A7C1) for _ in range(2))
        one, two = parity.whole_sketches([a, b]).view(np.uint64)
        assert np.bitwise_count(one ^ two).sum() <= len(np.setxor1d(a, b))


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, id string, key string, n int")
    assert parity.similar_documents(df).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    rows = [(7, "one two three four five six")] * 3 + [(None, "one two three four five six"), (None, "alone here"), (9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in parity.similar_documents(df).collect()), key=str)
    assert got == sorted([(7, 3, 7)] * 3 + [(None, 3, 7), (None, 1, None), (9, 0, 9)], key=str)
