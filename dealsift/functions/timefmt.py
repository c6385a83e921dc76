"""ISO-8601 text for timestamps and JSON export lines.

Exported timestamps read ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` with the fraction
omitted when it is zero (Python's ``isoformat`` of an aware UTC datetime).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def iso_text(ts: Column) -> Column:
    """UTC ISO text of a timestamp; the session time zone must be UTC."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    text = F.when(F.unix_micros(ts) % 1_000_000 == 0, whole).otherwise(frac)
    return F.concat(text, F.lit("+00:00"))


def _render(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return iso_text(col)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, T.StructType):
        fields = [_render(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    return col


def iso_rendered(df: DataFrame) -> Column:
    """A struct of all columns with dates and timestamps as ISO text,
    recursing into structs but not into arrays."""
    return F.struct(*[_render(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def json_line(value: Column) -> Column:
    """One JSON object per row, writing NULL fields as ``null`` and
    non-ASCII characters as themselves."""
    return F.to_json(value, {"ignoreNullFields": "false"})
