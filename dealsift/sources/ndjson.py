"""NDJSON files: one file per harvest run, written under its exact name and read
back as numbered lines. Files are written and read by Spark tasks, line by line."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_ndjson_files(lines: DataFrame, path: str, order: list[str]) -> None:
    """Write the ``line`` values of each ``file_name`` to the UTF-8 file of that
    name under ``path``, in the given order. A file that exists is replaced as a
    whole; other files stay.

    Tasks write into a new folder beside the files. Each finished file is then
    moved to its name, so readers never see half a file."""
    spark = lines.sparkSession
    staged = f"{path.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    (
        lines.repartition("file_name").sortWithinPartitions("file_name", *order)
        .select("line", "file_name").write.partitionBy("file_name").text(staged, lineSep="\n")
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    folder = hadoop.Path(staged)
    files = folder.getFileSystem(conf)
    context = hadoop.FileContext.getFileContext(files.getUri(), conf)
    rename = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    for part in files.globStatus(hadoop.Path(f"{staged}/file_name=*/part-*")):
        source = part.getPath()
        name = unquote(source.getParent().getName().removeprefix("file_name="))
        context.rename(source, hadoop.Path(path, name), replace)
    files.delete(folder, True)


def read_ndjson_lines(spark: SparkSession, path: str, glob: str = "*.ndjson") -> DataFrame:
    """Every line of every NDJSON file under ``path`` as ``file_name``,
    ``line_no`` (from 1) and ``line``. A final newline makes no extra line.

    A large file is read in blocks by several tasks. Lines are counted per block
    first; a line's number is its place in its block plus the lines before it."""
    rows = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    blocks = rows.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "block", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return rows.join(starts, ["file_name", "block"]).select(
        "file_name", (F.col("start") + F.col("at") - F.col("first") + 1).alias("line_no"), "line"
    )
