"""Running Structured Streaming jobs to completion over file sources.

Sources are Parquet folders (or one table file inside a folder, selected with
``pathGlobFilter``). Jobs run with ``trigger(availableNow=True)``: they process
everything present, checkpoint their progress and stop; a later run with the
same checkpoint resumes where the last one stopped. Sinks are written per
micro-batch into ``batch_id=N`` folders with overwrite, so a batch replayed
after a crash replaces its own output and nothing is appended twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dealsift.session import configure


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder in whichever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet data. ``path`` is a folder of Parquet
    files, or a single ``name.parquet`` table file, which is read from its
    folder with a file-name filter. The schema is taken from the data."""
    configure(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available_now(df: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append", name: str | None = None) -> None:
    """Run a streaming query over all available input, then stop."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
