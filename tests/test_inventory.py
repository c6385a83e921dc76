"""Fields and JSON types found in feed lines."""

import json

from dealsift.operators.conform import scan_status
from dealsift.operators.inventory import field_inventory
from dealsift.plans.load import feed_field_inventory, ndjson_record_scan


def test_paths_types_and_files(spark):
    """The lines are made up for the test, one of them deliberately broken."""
    lines = [
        ("b", 1, '{"title": "x", "rules": [{"brand": "y"}, {"brand": null}, 3, [true]], "n": 3}'),
        ("a", 1, '{"title": null, "n": 1e3, "n": 3.0, "rules": [], "deep": {"a.b": {}}}'),
        ("c", 1, '{"\\u0074itle": "3", "n": "3"}'), ("c", 1, '{"title": "3"}'),
        ("d", 1, '{"title": '), ("d", 2, "[1]"), ("d", 3, ""), ("d", 4, "{}"), ("d", 5, None),
    ]
    frame = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {(r.path, r.json_type): (r.n_lines, r.first_file, r.last_file) for r in field_inventory(scan_status(frame)).collect()}
    assert got == {
        ("title", "string"): (3, "b", "c"), ("title", "null"): (1, "a", "a"), ("n", "number"): (2, "a", "b"),
        ("n", "string"): (1, "c", "c"), ("rules", "array"): (2, "a", "b"), ("rules[]", "object"): (1, "b", "b"),
        ("rules[]", "number"): (1, "b", "b"), ("rules[]", "array"): (1, "b", "b"), ("rules[][]", "boolean"): (1, "b", "b"),
        ("rules[].brand", "string"): (1, "b", "b"), ("rules[].brand", "null"): (1, "b", "b"),
        ("deep", "object"): (1, "a", "a"), ("deep.a.b", "object"): (1, "a", "a"),
    }


def test_top_level_counts_equal_the_scan(spark, odd):
    fields = feed_field_inventory(spark, odd).where("not contains(path, '.') and not contains(path, '[]')")
    keys = ndjson_record_scan(spark, odd).where("status = 'ok'").selectExpr("sum(n_keys)").first()[0]
    assert fields.selectExpr("sum(n_lines)").first()[0] == keys > 0
