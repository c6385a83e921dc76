import html
import re

import pytest
from pyspark.sql import functions as F

from dealsift.functions.text import clean_description, decode_entities, html_text, html_title, norm_text


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("page,title,content", [
    ("<title> 2025 壽星 </title><p>a  b</p><p>c</p>", "2025 壽星", "2025 壽星 a  b c"),
    ("<p>a<b>b</b></p>", "", "a b"),
    ('<script>var t="</p>";</script><!-- ad --><p>x &amp; y</p>', "", "x & y"),
    ("<title>cut&amp</title>", "cut&", "cut&"),
    ("<TITLE>\n  Up &quot;q&quot; &middot; &copy;\n</TITLE><style>p{}</style>", 'Up "q" · ©', 'Up "q" · ©'),
    ("<!DOCTYPE html><p>&#20013;&#x6587;</p>", "", "中文"),
])
def test_title_and_text_cases(spark, page, title, content):
    assert one(spark, html_title, page) == title
    assert one(spark, html_text, page) == content


def test_null_page(spark):
    assert one(spark, html_title, None) is None


@pytest.mark.parametrize("raw,expected", [
    ("臺北", "台北"), (" 台北 ", "台北"), ("台北　", "台北"), (None, ""), ("", ""), (" a b ", "a b"),
])
def test_norm_text(spark, raw, expected):
    assert one(spark, norm_text, raw) == expected
    assert one(spark, norm_text, expected) == expected


def test_decode_entities(spark):
    assert one(spark, decode_entities, "a&amp;b&ampc&lt;&#39;&#x27;&nbsp;&bogus;") == "a&b&c<'' &bogus;"


def test_clean_description(spark):
    # made-up description with markup remnants and a mis-decoded character
    raw = "<p>壽星\t送蛋糕</p><br>&nbsp; 好吃�\x07  " + "長" * 200
    out = one(spark, clean_description, raw)
    assert out.startswith("壽星 送蛋糕 好吃 長")
    assert len(out) == 100
    assert one(spark, clean_description, out) == out
    assert one(spark, clean_description, None) is None


def test_character_references_match_python(spark):
    texts = ["&eacute; &amp;amp; &ampx &notit; &#233;&#xe9; &#150; &#9999999; &#99999999999999999999; &#xFFFFFFFFFF; &#0; &#xD800;x",
             "AT&T &unknown; & &; &#; &hearts;", "&NotEqualTilde; &fjlig;"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(decode_entities(F.col("t"))).collect()]
    assert got == [html.unescape(t) for t in texts]


def test_clean_description_keeps_its_laws(spark):
    # Corrupted texts made up for the test.
    texts = ["&lt;b&gt;x", "a <b", "&amp;lt;i&amp;gt;y", "&amp;amp;amp;amp;lt;b", "<<b>c", "x " * 80, "<\x01b>z", "a&#1;b", "店 &nbsp; 5 < 6", None, ""]
    once = clean_description(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", once.alias("a")).select("t", "a", clean_description(F.col("a")).alias("b")).collect()
    for r in rows:
        assert r["a"] == r["b"] and (r["a"] is None) == (r["t"] is None)
        assert r["a"] is None or len(r["a"]) <= 100 and not re.search("<[A-Za-z]", r["a"])
    assert rows[0]["a"] == "x"
