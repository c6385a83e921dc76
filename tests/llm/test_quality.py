"""Counts against plain Python, and verdicts against labels never learned from."""

import re
from collections import Counter

from pyspark.sql import functions as F

from dealsift.llm import quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0d]", x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_plain_python(spark, sf):
    documents = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "a b c d e"), (-4, "a b c d e a b c d e"), (-5, "x " * 9000), (-6, "  é　é \v\f|"),
           (-7, "a\na\n\n \n \na"), (-8, "a a a a a a")]
    documents = documents.unionByName(spark.createDataFrame(odd, documents.schema))
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    rows = quality.judge_quality(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[n] for n in NAMES) == plain_counts(texts[r["doc_id"]]), r["doc_id"]
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_verdicts_agree_with_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    found = quality.judge_quality(spark.read.parquet(f"{tables}/documents.parquet"))
    found = found.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("not base_failed")
    share = {r["quality"]: r["kept"] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.95 and share[0] < 0.5


def test_empty_table(spark):
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string, votes int")).collect() == []
