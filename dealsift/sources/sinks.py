"""Writers: schema-conformed table appends and an idempotent per-batch layout for
streaming jobs.

Appends never deduplicate. A write error raises and fails the job. Streaming
micro-batches are written to ``batch_id=N`` folders with overwrite, so a batch
replayed after a restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their types; columns the
    frame lacks become typed NULLs."""
    have = set(df.columns)
    cols = [
        (F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def write_table(df: DataFrame, path: str, mode: str = "append", schema: T.StructType | None = None) -> None:
    """Append to (or overwrite) a Parquet table, creating it if missing. With a
    schema, rows are conformed to it first."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    out = conform(df, schema) if schema is not None else df
    out.write.mode(mode).parquet(path)


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing was ever written there.
    Any other read error propagates."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent micro-batch write: replaying a batch overwrites its folder."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs written by :func:`write_batch` (with ``batch_id``)."""
    found = read_table_or_none(spark, path)
    if found is None:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    return found


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert view of an update log: each key's row from the highest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return batches.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "batch_id")
