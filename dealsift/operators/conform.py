"""Feed conformance: classify NDJSON lines, project objects onto the declared
``deals_raw`` schema, conform the loose nested ``rules`` value, type-check
every field and split lines into accepted rows and rejects.

Every step is per line (a narrow map), so loading needs no shuffle and its
result does not depend on how lines are split into files or batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealsift.functions import jsonv as J
from dealsift.functions.jsontext import texts_as_written
from dealsift.session import configure
from dealsift.sources.tables import spread

# Top-level scalar fields of deals_raw, in schema order.
SCALAR_FIELDS = [
    "city_key", "city_name", "title", "description", "source_url",
    "fetched_at", "hot_rank", "hot_score", "seo_score", "final_score",
]
TEXT_FIELDS = ["city_key", "city_name", "title", "description", "source_url"]
SCORE_FIELDS = ["hot_score", "seo_score", "final_score"]

# Fields of one rule record, in order.
RULE_FIELDS = ["brand", "category", "promo_type", "need_member", "only_birthday_month", "expire_date", "rule_text"]
RULE_BOOL_FIELDS = {"need_member", "only_birthday_month"}

RULE_TYPE = T.StructType(
    [T.StructField(f, T.BooleanType() if f in RULE_BOOL_FIELDS else T.StringType()) for f in RULE_FIELDS]
)

DEALS_RAW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *[T.StructField(f, T.StringType()) for f in TEXT_FIELDS],
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("hot_rank", T.LongType()),
        *[T.StructField(f, T.DoubleType()) for f in SCORE_FIELDS],
        T.StructField("rules", T.ArrayType(RULE_TYPE)),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Accepted time formats: ISO-8601 with offset or Z (fraction of up to nine digits optional), or a
# plain 'YYYY-MM-DD HH:MM:SS' read as UTC.
TIME_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX", "yyyy-MM-dd HH:mm:ss"]


def scan_status(lines: DataFrame) -> DataFrame:
    """Add ``v`` (parsed VARIANT), ``status`` (ok, blank, malformed,
    not_object) and ``n_keys`` (distinct top-level keys of ok lines)."""
    configure(lines.sparkSession)
    lines = spread(lines)
    v = J.parse(F.col("line"))
    status = (
        F.when(J.is_blank(F.col("line")), "blank")
        .when(v.isNull() | ~J.single_json_text(F.col("line")), "malformed")
        .when(F.schema_of_variant(v).startswith("OBJECT"), "ok")
        .otherwise("not_object")
    )
    return (
        lines.withColumn("v", v)
        .withColumn("status", status)
        .withColumn("n_keys", F.when(F.col("status") == "ok", F.size(F.json_object_keys(F.to_json("v")))))
    )


def _keys(v: Column) -> Column:
    return F.json_object_keys(F.to_json(v))


def project(scanned: DataFrame) -> DataFrame:
    """For ok lines: whitelisted fields present with a non-null value, and the
    other top-level keys (except rules) that the projection drops."""
    ok = scanned.where(F.col("status") == "ok")
    present = F.array_compact(F.array(*[
        F.when(J.vtype(J.field(F.col("v"), f)).isin("null") | J.field(F.col("v"), f).isNull(), F.lit(None))
        .otherwise(F.lit(f))
        for f in SCALAR_FIELDS
    ]))
    keep = F.array(*[F.lit(f) for f in SCALAR_FIELDS + ["rules"]])
    dropped = F.array_sort(F.array_distinct(F.array_except(_keys(F.col("v")), keep)))
    return ok.select("file_name", "line_no", present.alias("present"), dropped.alias("dropped"))


def _rule(e: Column) -> tuple[Column, Column]:
    """(struct, ok) for one rule object."""
    values, oks = [], []
    for f in RULE_FIELDS:
        fv = J.field(e, f)
        value, ok = J.bool_field(fv) if f in RULE_BOOL_FIELDS else J.string_field(fv)
        values.append(value.alias(f))
        oks.append(ok)
    all_ok = oks[0]
    for o in oks[1:]:
        all_ok = all_ok & o
    return F.struct(*values), all_ok


def conform_rules(v: Column) -> tuple[Column, Column, Column]:
    """(rules, n_dropped, bad_types) from the object's ``rules`` value: a list
    keeps its object elements in order, cut to the seven rule fields; any
    other value gives []."""
    items = F.try_variant_get(v, "$.rules", "array<variant>")
    is_list = J.vtype(J.field(v, "rules")) == "array"
    objects = F.filter(items, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    rules = F.when(is_list, F.transform(objects, lambda e: _rule(e)[0])).otherwise(
        F.array().cast(T.ArrayType(RULE_TYPE))
    )
    n_dropped = F.when(is_list, F.size(items) - F.size(objects)).otherwise(0).cast("int")
    bad = F.when(is_list, F.exists(objects, lambda e: ~_rule(e)[1])).otherwise(False)
    return rules, n_dropped, bad


def rules_frame(scanned: DataFrame) -> DataFrame:
    ok = scanned.where(F.col("status") == "ok")
    rules, n_dropped, bad = conform_rules(F.col("v"))
    return ok.select("file_name", "line_no", rules.alias("rules"), n_dropped.alias("n_dropped"), bad.alias("bad_types"))


def _time_field(v: Column) -> tuple[Column, Column]:
    t = J.vtype(v)
    text = F.when(t == "string", J.as_string(v))
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in TIME_FORMATS])
    ok = t.isNull() | (t == "null") | parsed.isNotNull()
    return parsed, ok


def typed_fields(v: Column) -> dict[str, tuple[Column, Column]]:
    """(value, ok) per scalar field, with the declared type."""
    out: dict[str, tuple[Column, Column]] = {}
    for f in SCALAR_FIELDS:
        fv = J.field(v, f)
        if f in TEXT_FIELDS:
            out[f] = J.string_field(fv)
        elif f == "fetched_at":
            out[f] = _time_field(fv)
        elif f == "hot_rank":
            out[f] = J.number_field(fv, integral=True)
        else:
            out[f] = J.number_field(fv)
    return out


def type_rejects(scanned: DataFrame) -> DataFrame:
    """One row per value of an ok line that cannot take its declared type:
    the field name (``rules[i].name`` for rule fields, i among kept rule
    objects) and the value's text as it stands in the line."""
    ok = scanned.where(F.col("status") == "ok")
    v = F.col("v")
    entries = []
    for f, (_, good) in typed_fields(v).items():
        entries.append(F.when(~good, F.lit(f)))
    top = F.array_compact(F.array(*entries))
    items = F.try_variant_get(v, "$.rules", "array<variant>")
    objects = F.filter(items, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    is_list = J.vtype(J.field(v, "rules")) == "array"

    def rule_bad(e: Column, i: Column) -> Column:
        parts = []
        for f in RULE_FIELDS:
            fv = J.field(e, f)
            _, good = J.bool_field(fv) if f in RULE_BOOL_FIELDS else J.string_field(fv)
            name = F.concat(F.lit("rules["), i.cast("string"), F.lit(f"].{f}"))
            parts.append(F.when(~good, name))
        return F.array_compact(F.array(*parts))

    nested = F.when(is_list, F.flatten(F.transform(objects, rule_bad))).otherwise(
        F.array().cast("array<string>")
    )
    bad = ok.select("file_name", "line_no", "line", F.concat(top, nested).alias("field")).where(F.size("field") > 0)
    return bad.withColumn("raw", texts_as_written(F.col("line"), F.col("field"))).select(
        "file_name", "line_no", F.explode(F.arrays_zip("field", "raw")).alias("bad")).select("file_name", "line_no", "bad.*")


def load_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into (accepted, rejected).

    Accepted rows follow :data:`DEALS_RAW_SCHEMA`; rules is never NULL.
    Rejected rows keep the line and a reason: blank, malformed, not_object or
    ``bad_type:<field>``. Accepted plus rejected equals the input."""
    scanned = scan_status(lines)
    v = F.col("v")
    typed = typed_fields(v)
    rules, _, bad_rules = conform_rules(v)
    first_bad = F.coalesce(
        *[F.when(~ok, F.lit(f"bad_type:{f}")) for f, (_, ok) in typed.items()],
        F.when(bad_rules, F.lit("bad_type:rules")),
    )
    reason = F.when(F.col("status") != "ok", F.col("status")).otherwise(first_bad)
    staged = scanned.withColumn("reason", reason)
    accepted = staged.where(F.col("reason").isNull()).select(
        "file_name", "line_no",
        *[typed[f][0].cast(DEALS_RAW_SCHEMA[f].dataType).alias(f) for f in SCALAR_FIELDS],
        rules.alias("rules"),
    )
    rejected = staged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return accepted, rejected


# Reference SQL (DuckDB dialect) for the line status check.
NDJSON_RECORD_SCAN_SQL = """
SELECT file_name, line_no,
  CASE WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank'
       WHEN NOT json_valid(line) THEN 'malformed'
       WHEN json_type(line) = 'OBJECT' THEN 'ok'
       ELSE 'not_object' END AS status,
  CASE WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
       THEN CAST(len(list_distinct(json_keys(line))) AS INTEGER) END AS n_keys
FROM feed_lines
"""
