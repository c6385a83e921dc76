"""Stored tables whose rows can be replaced by key.

Rows are dealt to a fixed number of buckets by a hash of their key. A change writes
new files for the buckets it touches and then a new list of files; all other buckets
stay as they are. The list is complete or does not count, so a job that dies half-way
leaves the table as it was, and readers never see half a change. Nothing is ever
overwritten or removed; files that no list names any more may be archived.

One job may change a table at a time."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealsift.session import ensure_checkpoint_dir
from dealsift.sources.versions import add_version, finished

_BUCKET = "keyed_bucket"
_LIST = "part string, schema string, buckets int, bucket int, folder string"


class _File(NamedTuple):
    """Where the rows of one bucket lie. Each part also has one entry without a
    bucket, which tells its schema while it is empty."""

    part: str
    schema: str
    buckets: int
    bucket: int | None
    folder: str | None


class KeyedTable:
    """The table at ``path``, keyed by ``keys``. It may hold several parts, sets of
    rows with their own columns, which change together. ``buckets`` only counts when
    the table is created; it defaults to the session's number of shuffle partitions."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int | None = None):
        self.spark, self.path, self.keys = spark, path, keys
        self._new_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _files(self) -> list[_File]:
        lists = finished(self.spark, self.path, "files")
        return [_File(*row) for row in self.spark.read.parquet(f"{lists[-1]}/files").collect()] if lists else []

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def read(self, part: str = "rows", buckets: Collection[int] | None = None) -> DataFrame | None:
        """All rows of a part, or those in some buckets; None before the first write."""
        files = [f for f in self._files() if f.part == part]
        if not files:
            return None
        folders = [f"{f.folder}/{_BUCKET}={f.bucket}" for f in files
                   if f.bucket is not None and (buckets is None or f.bucket in buckets)]
        schema = T.StructType.fromJson(json.loads(files[0].schema))
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that hold the keys of these rows."""
        files = self._files()
        bucket = self._bucket(files[0].buckets if files else self._new_buckets)
        return {r[0] for r in rows.select(bucket).distinct().collect()}

    def store(self, added: dict[str, DataFrame] | None = None, replaced: dict[str, DataFrame] | None = None,
              buckets: Collection[int] | None = None) -> None:
        """Add rows to some parts and replace those of others, in one step.
        ``buckets`` names the buckets to replace; None stands for all."""
        files = self._files()
        number = files[0].buckets if files else self._new_buckets
        kept = [f for f in files if f.part not in (replaced or {}) or f.bucket is None
                or (buckets is not None and f.bucket not in buckets)]
        for part, rows in [*(added or {}).items(), *(replaced or {}).items()]:
            folder = f"{self.path}/{part}-{uuid.uuid4().hex}"
            rows.withColumn(_BUCKET, self._bucket(number)).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(folder)
            if all(f.part != part for f in kept):
                kept.append(_File(part, rows.schema.json(), number, None, None))
            kept += [_File(part, rows.schema.json(), number, b, folder) for b in self._written(folder)]
        listed = self.spark.createDataFrame(kept, _LIST).coalesce(1)
        add_version(self.path, len(finished(self.spark, self.path, "files")) + 1, {"files": listed})

    def _written(self, folder: str) -> list[int]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{_BUCKET}=*")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return [int(status.getPath().getName().split("=")[1]) for status in found or []]

    def merge(self, batch: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> None:
        """Merge rows into the table. ``resolve`` gets the batch's rows (``fresh``
        true) with the stored ones of the same buckets (``fresh`` false), and
        returns one row per key without that column."""
        ensure_checkpoint_dir(self.spark)
        batch = batch.checkpoint()
        touched = self.buckets_of(batch)
        stored = self.read(buckets=touched)
        if stored is not None and not touched:
            return
        rows = batch.withColumn("fresh", F.lit(True))
        if stored is not None:
            rows = rows.unionByName(stored.withColumn("fresh", F.lit(False)))
        self.store(replaced={"rows": resolve(rows)}, buckets=touched)
