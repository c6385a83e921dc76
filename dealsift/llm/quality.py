"""Quality of documents by rules that vote, weighed by weak supervision.

Rules over counts of the whole text vote for good or bad text or abstain. How
far each vote can be trusted is estimated without labels by expectation-
maximisation, in which each rule's votes, abstaining included, depend only on
the hidden quality. The
documents' vote patterns are counted in Spark; the estimate needs just these
counts, at most three to the power of the number of rules. Each document gets
the posterior probability of being good.

Counting uses SQL functions only and runs once; its narrow result is
checkpointed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsift.session import ensure_checkpoint_dir

WINDOW = 5
GOOD, ABSTAIN, BAD = 1, 0, -1
WORD = r"[^\x20\x09-\x0D]"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!\"()+/:;=?@[\\]^_{}~"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A text fails outright with fewer words, or a greater percentage of repeats.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
ROUNDS = 50


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of ``WINDOW`` words found more than once."""

    def covered(windows: Column) -> Column:
        def runs(ordered: Column) -> Column:
            again = F.filter(ordered, lambda w, i: (w["hash"] == F.get(ordered, i - 1)["hash"])
                             | F.coalesce(w["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)))
            start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
            return F.aggregate(
                F.array_sort(F.transform(again, lambda w: w["at"])), start,
                lambda sum_, at: F.struct((sum_["n"] + F.least(F.lit(WINDOW), at - sum_["last"])).alias("n"), at.alias("last")),
            )["n"]

        placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            bind(F.sort_array(placed), runs))

    def windows_of(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    enough = lambda hashes: F.when(F.size(hashes) > WINDOW, bind(windows_of(hashes), covered)).otherwise(F.lit(0).cast("long"))
    return bind(F.transform(words, lambda w: F.xxhash64(w)), enough)


def _without(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def counts(text: Column) -> Column:
    """Struct of the counts that rules look at."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    words = F.filter(F.split(text, SPACES, -1), lambda w: w != "")
    noted = F.regexp_replace(text, f"[^{re.escape(MARKS)}A-Z]+", "")
    return bind(words, lambda words: bind(noted, lambda noted: bind(lines, lambda lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _without(noted, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        _without(noted, MARKS).cast("long").alias("n_marks"),
        _without(noted, CAPITALS).cast("long").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
    ))))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, F.lit(BAD)).when(good, F.lit(GOOD)).otherwise(F.lit(ABSTAIN))


def rules() -> dict[str, Column]:
    """Votes by rule name, over the columns of ``counts``."""
    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    never = F.lit(False)
    return {
        "marks": _vote(per_word("n_marks") < 0.1, per_word("n_marks") > 0.3),
        "symbols": _vote(per_word("n_symbols") < 0.02, per_word("n_symbols") > 0.2),
        "word_length": _vote(per_word("word_chars").between(3, 8), ~per_word("word_chars").between(2, 12)),
        "capitals": _vote(never, F.col("n_capitals") > 0.3 * F.col("word_chars")),
        "repeated_lines": _vote(never, F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "repeated_words": _vote(never, per_word("n_repeat_words") > 0.15),
    }


def estimate(patterns: dict[tuple[int, ...], int], prior_good: float = 0.8) -> dict[tuple[int, ...], float]:
    """Posterior probability of good text for each pattern of votes.

    The estimate starts from rules that are right more often than wrong and
    repeats ``ROUNDS`` times."""
    if not patterns:
        return {}
    n_rules = len(next(iter(patterns)))
    chance = {(q, r, v): 0.7 if v == q else 0.15 for q in (GOOD, BAD) for r in range(n_rules) for v in (GOOD, ABSTAIN, BAD)}
    good = prior_good
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for votes in patterns:
            gap = math.log(1 - good) - math.log(good) + sum(
                math.log(chance[BAD, r, v]) - math.log(chance[GOOD, r, v]) for r, v in enumerate(votes))
            posterior[votes] = 1 / (1 + math.exp(min(gap, 700)))
        total = sum(patterns.values())
        weight = {GOOD: sum(n * posterior[p] for p, n in patterns.items())}
        weight[BAD] = total - weight[GOOD]
        good = (weight[GOOD] + 1) / (total + 2)
        for q, r, v in chance:
            seen = sum(n * (posterior[p] if q == GOOD else 1 - posterior[p]) for p, n in patterns.items() if p[r] == v)
            # Smoothing keeps every rule right more often than wrong at first.
            chance[q, r, v] = (seen + (2 if v == q else 1)) / (weight[q] + 4)
    return posterior


def judge_quality(documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text, ...)`` -> one row per document: ``doc_id``, the
    counts, ``base_failed``, ``p_good`` and ``kept``.

    A null text counts as empty, and an empty one fails. Repeated rows get equal
    results; other columns are ignored."""
    ensure_checkpoint_dir(documents.sparkSession)
    counted = documents.select("doc_id", counts(F.coalesce("text", F.lit(""))).alias("c")).checkpoint()
    voted = counted.select("doc_id", "c.*").withColumn("votes", F.array(*rules().values()))
    patterns = {tuple(r["votes"]): r["count"] for r in voted.groupBy("votes").count().collect()}
    posterior = estimate(patterns)
    p_good = F.lit(0.0)
    if posterior:
        literal = lambda votes: F.concat_ws(",", F.transform(votes, lambda v: v.cast("string")))
        table = F.create_map(*[F.lit(x) for votes, p in posterior.items() for x in (",".join(map(str, votes)), p)])
        p_good = table[literal(F.col("votes"))]
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return voted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), p_good.alias("p_good"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
