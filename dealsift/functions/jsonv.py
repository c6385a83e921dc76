"""JSON helpers over Spark's VARIANT type.

``try_parse_json`` accepts a valid JSON value followed by trailing text.
:func:`single_json_text` therefore parses the text inside an array and inside an
object: only one whole JSON value is valid in both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's own white space: space, tab, CR, LF.
JSON_WS = " \t\r\n"

# A number as JSON or plain text writes it, and one without a fraction.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WHOLE = r"^([+-]?[0-9]+)(\.0*)?$"
# Whole numbers up to here are exact as doubles.
_EXACT_DOUBLE = float(1 << 53)


def parse(text: Column) -> Column:
    """VARIANT of the text, or NULL when it does not start with valid JSON."""
    return F.try_parse_json(text)


def single_json_text(text: Column) -> Column:
    """True when the text is exactly one JSON value (no trailing content)."""
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return in_array.isNotNull() & in_object.isNotNull()


def is_blank(text: Column) -> Column:
    return F.coalesce(F.btrim(text, F.lit(JSON_WS)) == "", F.lit(True))


def vtype(v: Column) -> Column:
    """Coarse JSON type of a VARIANT: object, array, string, number, boolean,
    null; NULL when the value is absent (SQL NULL). One schema lookup."""
    prefix = F.substring(F.schema_of_variant(v), 1, 4)
    kinds = F.create_map(
        F.lit("OBJE"), F.lit("object"), F.lit("ARRA"), F.lit("array"), F.lit("STRI"), F.lit("string"),
        F.lit("BOOL"), F.lit("boolean"), F.lit("VOID"), F.lit("null"),
    )
    return F.when(v.isNotNull(), F.coalesce(F.try_element_at(kinds, prefix), F.lit("number")))


def field(v: Column, name: str) -> Column:
    """The VARIANT value of a top-level field (SQL NULL when absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def as_string(v: Column) -> Column:
    return F.variant_get(v, "$", "string")


def string_field(v: Column) -> tuple[Column, Column]:
    """(value, ok): strings pass, null/absent give NULL, others fail."""
    t = vtype(v)
    ok = F.coalesce(t.isNull() | t.isin("string", "null"), F.lit(False))
    return F.when(t == "string", as_string(v)), ok


def bool_field(v: Column) -> tuple[Column, Column]:
    """(value, ok): JSON booleans or the texts true/false in any case."""
    t = vtype(v)
    text = F.lower(F.when(t == "string", as_string(v)))
    value = (
        F.when(t == "boolean", F.variant_get(v, "$", "boolean"))
        .when(text == "true", F.lit(True))
        .when(text == "false", F.lit(False))
    )
    ok = F.coalesce(t.isNull() | (t == "null") | (t == "boolean") | F.coalesce(text.isin("true", "false"), F.lit(False)),
                    F.lit(False))
    return value, ok


def number_field(v: Column, integral: bool = False) -> tuple[Column, Column]:
    """(value, ok) for numbers or numeric text; ``integral`` also requires a
    whole value that fits a long (3 and 3.0 pass, 3.5 and 1e20 fail)."""
    t = vtype(v)
    text = F.when(t == "number", F.to_json(v)).when(t == "string", F.trim(as_string(v)))
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    if integral:
        plain = text.rlike(_WHOLE)
        exact = (value == F.floor(value)) & (F.abs(value) <= _EXACT_DOUBLE)
        value = F.when(plain, F.regexp_extract(text, _WHOLE, 1).try_cast("bigint")).when(exact, value.try_cast("bigint"))
    return value, F.coalesce(t.isNull() | (t == "null") | value.isNotNull(), F.lit(False))
