"""Tables that change by whole versions.

A version is a folder of Parquet parts (``name/``). It counts once its last part is
complete, so a job that dies half-way leaves the table as it was. Nothing is ever
overwritten or removed; old versions may be archived when no reader needs them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def finished(spark: SparkSession, path: str, last_part: str) -> list[str]:
    """Folders of the complete versions under ``path``, oldest first."""
    fs = spark._jvm.org.apache.hadoop.fs
    marks = fs.Path(f"{path}/version-*/{last_part}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().getParent().toString() for status in found or [])


def add_version(path: str, number: int, parts: dict[str, DataFrame]) -> None:
    """Write the parts of version ``number`` in order; the last completes it."""
    folder = f"{path}/version-{number:08}-{uuid.uuid4().hex[:8]}"
    for name, rows in parts.items():
        rows.write.parquet(f"{folder}/{name}")
