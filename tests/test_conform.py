import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from dealsift.operators import conform


def _lines(spark, texts):
    return spark.createDataFrame([("f.ndjson", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")


@pytest.mark.parametrize("rules,expected,dropped", [
    (None, [], 0), ("null", [], 0), ("[]", [], 0), ('""', [], 0), ("0", [], 0), ("false", [], 0),
    ('{"brand":"x"}', [], 0), ('"text"', [], 0),
    ('[{"brand":"x","junk":1}]', [("x",) + (None,) * 6], 0),
    ('[{"brand":"x"},7,null,"s",[1],{}]', [("x",) + (None,) * 6, (None,) * 7], 4),
])
def test_rules_cases(spark, rules, expected, dropped):
    body = '{"city_key":"k"' + ("" if rules is None else f',"rules":{rules}') + "}"
    out = conform.rules_frame(conform.scan_status(_lines(spark, [body]))).first()
    assert [tuple(r) for r in out["rules"]] == expected
    assert out["n_dropped"] == dropped
    assert out["bad_types"] is False


def test_rule_booleans(spark):
    body = '{"rules":[{"need_member":"TRUE","only_birthday_month":false},{"need_member":3}]}'
    out = conform.rules_frame(conform.scan_status(_lines(spark, [body]))).first()
    assert out["rules"][0]["need_member"] is True and out["rules"][0]["only_birthday_month"] is False
    assert out["bad_types"] is True


@pytest.mark.parametrize("line,status,n_keys", [
    ("", "blank", None), (" \t", "blank", None), ('{"a":', "malformed", None), ('{"a":1} x', "malformed", None),
    ('{"a":1}{"b":2}', "malformed", None), ("```json\n{}\n```", "malformed", None), ("[1]", "not_object", None),
    ("null", "not_object", None), ('"s"', "not_object", None), ('{"a":1,"a":2,"\\u0062":3}', "ok", 2),
])
def test_line_status(spark, line, status, n_keys):
    out = conform.scan_status(_lines(spark, [line])).first()
    assert (out["status"], out["n_keys"]) == (status, n_keys)


def _py_time(v):
    if v is None:
        return None, True
    if not isinstance(v, str):
        return None, False
    for fmt in ("%Y-%m-%d %H:%M:%S",):
        try:
            return dt.datetime.strptime(v, fmt), True
        except ValueError:
            pass
    if "T" not in v:
        return None, False
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None, False
    if t.tzinfo is None:
        return None, False
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None), True


def _py_load(line):
    """Independent loader used as the oracle: json.loads plus the type rules."""
    if line.strip(" \t\r\n") == "":
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in conform.TEXT_FIELDS:
        v = obj.get(f)
        if v is not None and not isinstance(v, str):
            return None
        out[f] = v
    out["fetched_at"], ok = _py_time(obj.get("fetched_at"))
    if not ok:
        return None
    v = obj.get("hot_rank")
    if v is None or isinstance(v, bool):
        if isinstance(v, bool):
            return None
        out["hot_rank"] = None
    else:
        try:
            x = float(v)
        except (TypeError, ValueError):
            return None
        if not math.isfinite(x) or x != int(x):
            return None
        out["hot_rank"] = int(x)
    for f in conform.SCORE_FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
            continue
        if isinstance(v, bool):
            return None
        try:
            out[f] = float(v)
        except (TypeError, ValueError):
            return None
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_load_matches_python_loader(spark, sf001, odd, which):
    folder = sf001 if which == "sf" else odd
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet")
    accepted, rejected = conform.load_lines(lines)
    got = {(r["file_name"], r["line_no"]): r for r in accepted.collect()}
    n_rej = rejected.count()
    src = lines.collect()
    assert len(got) + n_rej == len(src)
    for r in src:
        exp = _py_load(r["line"])
        key = (r["file_name"], r["line_no"])
        if exp is None:
            assert key not in got, r["line"][:120]
            continue
        assert key in got, r["line"][:200]
        g = got[key]
        for f, v in exp.items():
            assert g[f] == v or (isinstance(v, float) and abs(g[f] - v) < 1e-9), (f, g[f], v)
        assert g["rules"] is not None


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), ('{"a":1} ]', False), ('{"a":1}}', False), ('{"a":1},{"a":2}', False), ("[" * 40 + "]" * 40, True),
    ("[" * 40 + "]" * 41, False), (' "x" ', True), ('"x" "y"', False), ("1,2", False), ('{"a":"] }"}', True), ("", False),
])
def test_only_one_whole_json_value_counts(spark, text, whole):
    from dealsift.functions.jsonv import single_json_text

    assert spark.createDataFrame([(text,)], "t string").select(single_json_text(F.col("t"))).first()[0] is whole


@pytest.mark.parametrize("json, rank, score", [
    ("3", 3, 3.0), ("3.0", 3, 3.0), ('" 7 "', 7, 7.0), ("1e2", 100, 100.0), ("3.5", None, 3.5), ("3.00000000001", None, 3.00000000001),
    ("1e20", None, 1e20), ("99999999999999999999", None, 1e20), ('"5f"', None, None), ('"NaN"', None, None), ("true", None, None),
])
def test_numbers_never_stop_a_load(spark, json, rank, score):
    from dealsift.functions.jsonv import number_field

    v = F.try_parse_json("t")
    whole, ok = number_field(v, integral=True)
    number, fits = number_field(v)
    row = spark.createDataFrame([(json,)], "t string").select(whole, ok, number, fits).first()
    assert tuple(row) == (rank, rank is not None, score, score is not None)


def test_fractions_of_a_second(spark):
    rows = [("f", 1, '{"fetched_at":"2025-03-01T10:00:00.1234567Z"}'), ("f", 2, '{"fetched_at":"2025-03-01T10:00:00.5+08:00"}')]
    accepted, rejected = conform.load_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert rejected.count() == 0
    assert [r[0] for r in accepted.orderBy("line_no").select(F.col("fetched_at").cast("string")).collect()] == [
        "2025-03-01 10:00:00.123456", "2025-03-01 02:00:00.5"]
