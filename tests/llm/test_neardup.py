"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

from dealsift.llm import neardup


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def groups(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicate_groups(df).collect()}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_rows(copies=40, seed=5):
    """Texts made up for the test: near copies with few to many changed words,
    short texts around a common passage, exact copies and odd rows."""
    rng = random.Random(seed)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    base, passage = fresh(120), fresh(50)
    texts = [edited(rng, base, rng.randrange(9)) for _ in range(copies)]
    texts += [" ".join(passage + fresh(rng.randrange(4, 30))) for _ in range(copies)]
    texts += [edited(rng, fresh(n), 1) for n in (1, 4, 5, 6, 30)]
    texts += ["same words here"] * 5 + ["Same\tWORDS  here", "same words", None, "", " \n", "É é", "é é", "a b c", "a b c"]
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    assert groups(spark, rows) == brute_force(rows)


def test_long_lists_split_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "SHORT_LIST", 4)
    monkeypatch.setattr(neardup, "LIST_BLOCK", 16)
    rows = made_up_rows(copies=70, seed=6)
    assert groups(spark, rows) == brute_force(rows)


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, id string, n_shingles string, sketch int")
    assert neardup.near_duplicate_groups(df).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    rows = [(7, "one two three four five six")] * 3 + [(None, "one two three four five six"), (None, "alone here"), (9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in neardup.near_duplicate_groups(df).collect()), key=str)
    assert got == sorted([(7, 2, 7, True)] * 3 + [(None, 2, 7, False), (None, 1, None, True), (9, 0, 9, True)], key=str)
