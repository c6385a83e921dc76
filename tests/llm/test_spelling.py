"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from dealsift.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, n_near = {}, {}
    for w, n in words.items():
        others = [x for x in words if near(w, x)]
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w], n_near[w] = best if best and words[best] >= 5 * n else None, len(others)

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, str(form[w]), root(w), n, n_near[w], words.get(form[w])) for w, n in words.items())


def made_up_rows(seed, n=60):
    """Texts made up for the test, full of misspelt words."""
    rng = random.Random(seed)
    base = ["station", "stations", "élevée", "ÉLEVÉE", "banana", "bananas", "aaaaaa", "aaaaaaa", "Street", "x" * 70, "short"]
    rows = []
    for i in range(n):
        words = []
        for _ in range(rng.randrange(120)):
            w = list(rng.choice(base[:1 + int(len(base) * rng.random() ** 2)]))
            for _ in range(rng.choice([0, 0, 0, 0, 0, 1, 1, 2])):
                at = rng.randrange(len(w))
                w[at:at + rng.randrange(2)] = rng.choice(["", "e", "s", "ü"])
            words.append("".join(w))
        rows.append((i, rng.choice([" ", ", ", "1"]).join(words)))
    return rows + [(n, None), (n + 1, ""), (n + 2, "12 ½ 漢字"), (0, "station"),
                   *[(n + 3 + i, "wonderful " * 20 + "wonderfull " * 3 + "wonderfulll " * (i % 2)) for i in range(10)]]


def found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted((r.word, str(r.form), r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(df).collect())


def test_matches_brute_force(spark):
    rows = made_up_rows(1)
    want = brute_force(rows)
    assert sum(x[1] != "None" for x in want) > 10 and any(x[1] != x[2] != x[0] for x in want)
    assert found(spark, rows) == want


@pytest.mark.parametrize("block", [3, 40])
def test_large_shards_are_cut_into_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "SHARD_WORDS", 10)
    rows = made_up_rows(2, 30)
    assert found(spark, rows) == brute_force(rows)


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, word string, n int, shard int")
    assert spelling.spelling_variants(df).collect() == []
