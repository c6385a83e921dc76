"""Phrase mining against counting every n-gram by itself."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from dealsift.llm import phrases


def brute_force(rows, fewest, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                own.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n, found = totals[lang], []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        for p, a in frequent.items():
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items())
            if not inside:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows(seed):
    """Texts made up for the test from few words and some fixed phrases."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "É", "é", "gamma\xa0x", "d'", "(eta", "the", "of"]
    fixed = ["the end of the story", "of the", "New York City", "one,two three", "la la la la la la", "single"]
    rows = []
    for _ in range(150):
        text = "".join(rng.choice(words + fixed) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\r\n", "!?"])
                       for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return rows + [("en", None), (None, ""), ("fr", " \n"), ("en", "x" * 3000), *[("de", "the end of the story")] * 9]


@pytest.mark.parametrize("top", [2000, 7])
def test_matches_counting_every_ngram(spark, monkeypatch, top):
    monkeypatch.setattr(phrases, "FEWEST", 8)
    rows = made_up_rows(top)
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), top)
    want = brute_force(rows, 8, top)
    assert len(want) > 10
    assert sorted(map(tuple, got.collect())) == want


def test_scores_beyond_64_bits(spark):
    """Counts made up to show that products of them stay exact."""
    big = 3 * 10**13
    pair = spark.createDataFrame([("en", [1, 2], big - 1)], "lang string, words array<long>, n long")
    single = spark.createDataFrame([("en", [1], big), ("en", [2], big + 7)], "lang string, words array<long>, n long")
    totals = spark.createDataFrame([("en", 10**15)], "lang string, n long")
    assert phrases.weakest_cuts(pair, single, totals).first()["score"] == 1000 * (big - 1) * 10**15 // (big * (big + 7))


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], "lang string, text string, words int, n int, rank int")
    assert phrases.collocations(df).collect() == []


def test_only_frequent_phrases_leave_the_tasks(spark, monkeypatch):
    """Text made up for the test: every pair of its 30 words is frequent, but next to no
    longer phrase is."""
    monkeypatch.setattr(phrases, "FEWEST", 8)
    passes, over_words = [], phrases._over_words
    monkeypatch.setattr(phrases, "_over_words", lambda *args: passes.append(over_words(*args)) or passes[-1])
    rng = random.Random(5)
    text = " ".join(f"w{rng.randrange(30)}" for _ in range(20_000))
    found = phrases.collocations(spark.createDataFrame([("en", text)], "lang string, text string"))
    assert found.count() > 800
    assert passes[-1].count() < 1_500


def test_a_task_passes_on_each_phrase_once(spark, monkeypatch):
    """Text made up for the test: the same few phrases in every one of many blocks."""
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 100)
    passes, over_words = [], phrases._over_words
    monkeypatch.setattr(phrases, "_over_words", lambda *args: passes.append(over_words(*args)) or passes[-1])
    rows = [("en", "one two three four. five six. " * 4)] * 2_000
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(40)
    found = phrases.collocations(documents)
    assert sorted((r["phrase"], r["a"]) for r in found.collect()) == [("five six", 8_000), ("one two three four", 8_000)]
    different = 1 + 6 + 4 + 2 + 1
    assert passes[-1].count() <= different * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("most", [0, 300, 1 << 20])
def test_adding_up_in_little_memory(most):
    rows = [{"word": w, "w1": k, "n": n} for n in range(1, 30) for k, w in enumerate(["a", None, "b"])]
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 4]) for i in range(0, len(rows), 4)]
    totals, passed_on = Counter(), 0
    for batch in phrases.added_up(iter(batches), most):
        assert batch.schema == batches[0].schema
        for row in batch.to_pylist():
            totals[row["word"], row["w1"]] += row["n"]
            passed_on += 1
    assert totals == {("a", 0): 435, (None, 1): 435, ("b", 2): 435}
    assert most == 0 or passed_on == 3
