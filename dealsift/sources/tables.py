"""Reading the job's input tables from a folder of Parquet tables, and sizing
small dimensions before they are broadcast."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsift.session import configure

# Input tables of the jobs, by name.
TABLES = (
    "cities", "search_results", "blog_pages", "feed_lines", "deals",
    "english_deals", "places", "place_replies", "restaurants", "model_replies",
)

# Largest dimension the jobs broadcast; larger ones fall back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir`` (a ``name.parquet`` file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; all rows and columns, schema from Parquet."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables in one folder: ``Tables(spark, d).deals``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def city_dimension(cities: DataFrame) -> tuple[DataFrame, int]:
    """The city dimension (key, name, quota, order) ready to join, and the
    largest quota, which bounds every per-city top-N.

    ``city_order`` is the position in the dimension's fixed order, taken from
    the row order of the table, which is a single small file."""
    dim = cities.select(
        "city_key", "city_name", "quota",
        F.monotonically_increasing_id().alias("city_order"),
    )
    stats = dim.agg(F.count(F.lit(1)).alias("n"), F.max("quota").alias("max_quota")).first()
    max_quota = int(stats["max_quota"] or 0)
    dim = F.broadcast(dim) if stats["n"] <= BROADCAST_ROW_LIMIT else dim
    return dim, max_quota


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame over the cluster before CPU-heavy per-row work when it
    arrives in fewer partitions than there are task slots (a small table in
    one file or row group). Large inputs already have enough splits and are
    returned unchanged, so no shuffle is added for them."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
