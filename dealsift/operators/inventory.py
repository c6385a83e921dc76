"""Which fields and JSON types a feed holds, and in which files they first and last occur."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
_FOUND = "path string, json_type string, n_lines long, first_file string, last_file string"


def fields_of(record: dict[str, Any]) -> set[tuple[str, str]]:
    """``(path, type)`` of every value inside a JSON object. Keys are joined by dots,
    and ``[]`` stands for the elements of a list: ``rules[].brand``."""
    found, open_ = set(), [(key, value) for key, value in record.items()]
    while open_:
        path, value = open_.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            open_ += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", inner) for inner in value]
    return found


def field_inventory(scanned: DataFrame) -> DataFrame:
    """Lines with their scan status -> one row per path and JSON type in the objects
    among them: ``n_lines`` that hold such a value, and the first and last file.

    Tasks count each batch by themselves, so the shuffle carries fields, not lines."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for file, record in zip(batch["file_name"].to_pylist(), batch["record"]):
                for field in fields_of(json.loads(record.as_py())):
                    entry = seen.setdefault(field, [0, file, file])
                    entry[:] = entry[0] + 1, min(entry[1], file), max(entry[2], file)
            rows = [(*field, *entry) for field, entry in seen.items()]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [()] * 5, (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()))],
                ["path", "json_type", "n_lines", "first_file", "last_file"])

    records = scanned.where(F.col("status") == "ok").select("file_name", F.to_json("v").alias("record"))
    return records.mapInArrow(count, _FOUND).groupBy("path", "json_type").agg(
        F.sum("n_lines").alias("n_lines"), F.min("first_file").alias("first_file"), F.max("last_file").alias("last_file"))
