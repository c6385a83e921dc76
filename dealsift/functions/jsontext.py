"""The exact text of values inside JSON lines, for reports that quote them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, strict=False)
_SPACE = re.compile(r"[ \t\r\n]*")
_NESTED = re.compile(r"(\w+)\[(\d+)\]\.(\w+)")


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def values(text: str, at: int) -> Iterator[tuple[str | None, int, int]]:
    """Key (None in a list), start and end of every value in the JSON object or list
    that starts at ``at``."""
    close = "}" if text[at] == "{" else "]"
    at = _skip(text, at + 1)
    while text[at] != close:
        key = None
        if close == "}":
            key, at = _DECODER.raw_decode(text, at)
            at = _skip(text, _skip(text, at) + 1)
        end = _DECODER.raw_decode(text, at)[1]
        yield key, at, end
        at = _skip(text, end)
        if text[at] == ",":
            at = _skip(text, at + 1)


def as_written(line: str, field: str) -> str:
    """The text of a field of a JSON object; of repeated keys the last counts.
    ``list[i].name`` is a field of the i-th object in a list."""
    spans = {key: (start, end) for key, start, end in values(line, _skip(line, 0))}
    if nested := _NESTED.fullmatch(field):
        name, i, field = nested.groups()
        objects = [start for _, start, _ in values(line, spans[name][0]) if line[start] == "{"]
        spans = {key: (start, end) for key, start, end in values(line, objects[int(i)])}
    start, end = spans[field]
    return line[start:end]


def texts_as_written(line: Column, fields: Column) -> Column:
    """The text of each of the named fields of a line."""

    @F.arrow_udf("array<string>")
    def cut(lines: pa.Array, fields: pa.Array) -> pa.Array:
        return pa.array([[as_written(x, f) for f in names] for x, names in zip(lines.to_pylist(), fields.to_pylist())],
                        pa.list_(pa.string()))

    return cut(line, fields)
