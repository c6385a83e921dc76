"""URL parts and rules against plain Python, and the cascade against the list."""

import re

from pyspark.sql import functions as F

from dealsift.llm import urlfilter

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow"}


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme.org/", "http://A.Example.ORG/es/x?y#z", "http://example.org/en/12", "http://example.org/en/2",
            "https://notexample.org/es/", "x://org", "x://org/", "http://a.com/fr", "http://a.com/fr/", "http://casino.com?u=http://b.org/",
            "http://É.com/\n/é#", "a://b://c/d", "http://my-casino.org/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: r for r in urlfilter.judge_urls(pages, RULES).collect()}
    for i, url in enumerate(urls):
        host, path, rule = plain(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        assert got[i]["verdict"] == (RULES[rule] if rule else "block" if "casino" in host else "allow")


def test_cascade_is_exact(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = urlfilter.build_cascade(keys.unionByName(keys).unionByName(spark.createDataFrame([(None, True)], "key string, listed boolean")))
    assert len(cascade.levels) > 2
    assert keys.where(urlfilter.is_listed(F.col("key"), cascade) != F.col("listed")).count() == 0


def test_nothing_or_everything_listed(spark):
    keys = spark.range(50).select(F.col("id").cast("string").alias("key"))
    for listed in (True, False):
        cascade = urlfilter.build_cascade(keys.withColumn("listed", F.lit(listed)))
        assert {r[0] for r in keys.select(urlfilter.is_listed(F.col("key"), cascade)).collect()} == {listed}
    assert urlfilter.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []


def test_given_list(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, "http://b.net/"), (2, "http://b.net/")], "page_id long, url string")
    listed = spark.createDataFrame([("b.net",), ("elsewhere.net",), ("b.net",)], "host string")
    got = sorted((r["page_id"], r["verdict"]) for r in urlfilter.judge_urls(pages, {}, listed).collect())
    assert got == [(1, "allow"), (2, "block"), (2, "block")]


def test_every_kind_of_unwanted_host_is_listed(spark):
    unwanted = ["blog.adult-x.net", "www.spam-farm.com", "free-bets.com", "m.casino-win.com", "cheap-pills.com", "ads-track.com", "live.sex"]
    wanted = ["essex.org", "blog.alphabet.com", "pillow-shop.com", "heads.net", "", "tracks.fm"]
    pages = spark.createDataFrame([(i, f"http://{h}/en/") for i, h in enumerate(unwanted + wanted)], "page_id long, url string")
    got = {r["host"]: r["verdict"] for r in urlfilter.judge_urls(pages, {}).collect()}
    assert got == dict.fromkeys(unwanted, "block") | dict.fromkeys(wanted, "allow")


def test_keys_both_listed_and_not_are_listed(spark):
    keys = spark.createDataFrame([("a", True), ("a", False), ("b", False)], "key string, listed boolean")
    found = urlfilter.with_membership(spark.createDataFrame([("a",), ("b",)], "host string"), "host", keys)
    assert dict(map(tuple, found.collect())) == {"a": True, "b": False}


def test_long_lists_take_several_cascades(spark, monkeypatch):
    monkeypatch.setattr(urlfilter, "MOST_BYTES", 1000)
    keys = spark.range(6000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 3 == 0).alias("listed"))
    found = urlfilter.with_membership(keys.select(F.col("key").alias("host")), "host", keys)
    assert found.count() == 6000 and found.where(F.col("listed") != (F.col("host").cast("int") % 3 == 0)).count() == 0
