"""The load and classify jobs with their reject outputs, and reports on the feed,
against plain Python."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from dealsift.functions.jsontext import as_written
from dealsift.operators import conform
from dealsift.plans import classify, load
from dealsift.sources import sinks
from dealsift.streaming import jobs

GOOD = {"city_key": "taipei", "source_url": "https://feastnote.test/1", "title": "t", "hot_rank": 3, "hot_score": "2.5",
        "fetched_at": "2025-03-01T00:00:00Z", "extra": 1, "rules": [{"brand": "b", "need_member": "TRUE"}, 7]}


def feed(spark, lines):
    """Feed lines made up for the test."""
    return spark.createDataFrame([("harvest_1.ndjson", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no long, line string")


def test_load_job_appends_and_quarantines(spark, scratch):
    lines = [json.dumps(GOOD), "", "{cut", "[1]", json.dumps(GOOD | {"hot_rank": 1.5}), json.dumps({"title": None})]
    load.run_load_job(feed(spark, lines), f"{scratch}/table", f"{scratch}/rejects")
    load.run_load_job(feed(spark, lines[:1]), f"{scratch}/table", f"{scratch}/rejects")
    table = spark.read.parquet(f"{scratch}/table")
    assert table.schema == conform.DEALS_RAW_SCHEMA
    rows = sorted(table.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == [1, 1, 6]
    assert rows[0]["hot_rank"] == 3 and rows[0]["hot_score"] == 2.5 and rows[0]["fetched_at"] == dt.datetime(2025, 3, 1)
    assert [r.asDict() for r in rows[0]["rules"]] == [dict.fromkeys(conform.RULE_FIELDS) | {"brand": "b", "need_member": True}]
    assert rows[2]["rules"] == [] and rows[2]["title"] is None
    rejects = {r["line_no"]: (r["line"], r["reason"]) for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {2: ("", "blank"), 3: ("{cut", "malformed"), 4: ("[1]", "not_object"), 5: (lines[4], "bad_type:hot_rank")}


def test_load_job_without_quarantine_writes_nothing_if_a_line_is_bad(spark, scratch):
    with pytest.raises(load.FeedRejected):
        load.run_load_job(feed(spark, [json.dumps(GOOD), "{cut"]), f"{scratch}/table")
    assert sinks.read_table_or_none(spark, f"{scratch}/table") is None


def test_reply_classify_job_appends_labels_and_rejects(spark, scratch, sf001):
    restaurants, replies = (spark.read.parquet(f"{sf001}/{x}.parquet") for x in ("restaurants", "model_replies"))
    for _ in range(2):
        classify.run_reply_classify_job(restaurants, replies, f"{scratch}/labels", f"{scratch}/rejects")
    final = defaultdict(lambda: (0, None, None))
    tried = set()
    for r in replies.collect():
        tried.add(r["brand_id"])
        if r["error"] is None:
            final[r["brand_id"]] = max(final[r["brand_id"]], (r["attempt"], r["replied_at"], r["reply"]), key=lambda x: x[:1] + (x[1] or dt.datetime.min,))
    labelled, reasons = {}, {}
    for brand in {r["brand_id"] for r in restaurants.collect()}:
        reason = "all_errors" if brand in tried else "no_reply"
        if brand in final:
            try:
                value = json.loads(final[brand][2])
            except ValueError:
                value = None
            reason = None if isinstance(value, dict) else "unparsable"
        if reason:
            reasons[brand] = reason
        else:
            labelled[brand] = tuple(value.get(k) if isinstance(value.get(k), str) else None for k in ("cuisine_category", "promo_type", "description"))
    rows = spark.read.parquet(f"{scratch}/labels").collect()
    assert len(rows) == 2 * len(labelled)
    assert {r["brand_id"]: (r["cuisine_category"], r["promo_type"], r["description"]) for r in rows} == labelled
    rows = spark.read.parquet(f"{scratch}/rejects").collect()
    assert len(rows) == 2 * len(reasons) and {r["brand_id"]: r["reason"] for r in rows} == reasons


def test_feed_schema_project_equals_plain_python(spark, sf001):
    want = {}
    for r in spark.read.parquet(f"{sf001}/feed_lines.parquet").collect():
        try:
            value = json.loads(r["line"])
        except ValueError:
            continue
        if isinstance(value, dict):
            want[r["file_name"], r["line_no"]] = (
                [f for f in conform.SCALAR_FIELDS if value.get(f) is not None],
                sorted(set(value) - {*conform.SCALAR_FIELDS, "rules"}))
    got = {(r["file_name"], r["line_no"]): (r["present"], r["dropped"]) for r in load.feed_schema_project(spark, sf001).collect()}
    assert got == want


def test_rejected_values_come_as_written(spark):
    line = ('{"hot_rank": 3.50, "title" : [1,  2], "seo_score":"x\\u0041", "title": {"a": [ ]}, "city_key":true,'
            ' "rules": [7, {"brand": 1e2, "brand": 1E3}, "s", {"need_member" :  "ja" , "category":"ok"}]}')
    got = {r["field"]: r["raw"] for r in conform.type_rejects(conform.scan_status(feed(spark, [line, json.dumps(GOOD)]))).collect()}
    assert got == {"hot_rank": "3.50", "title": '{"a": [ ]}', "seo_score": '"x\\u0041"', "city_key": "true",
                   "rules[0].brand": "1E3", "rules[1].need_member": '"ja"'}
    assert as_written('{"a":' + "9" * 5000 + "}", "a") == "9" * 5000


def test_streamed_labels_equal_the_batch_job(spark, sf001, scratch):
    replies = spark.read.parquet(f"{sf001}/model_replies.parquet")
    folder, dest = f"{scratch}/replies", f"{scratch}/labels"
    for part in (2, 0, 1):
        replies.where(f"pmod(hash(*), 3) = {part}").coalesce(1).write.mode("append").parquet(folder)
        jobs.reply_stream_latest_label_job(spark, folder, dest, f"{scratch}/checkpoint")
    known = spark.read.parquet(f"{sf001}/restaurants.parquet")
    want = {r["brand_id"]: tuple(r)[1:] for r in classify.C.labels_from_replies(known, replies)[0].collect()}
    got = {r["brand_id"]: tuple(r)[2:] for r in classify.stored_replies(spark, dest).collect()}
    assert got == want
