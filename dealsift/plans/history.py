"""The history of every post's offer: which text and rules it had at what time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealsift.operators import conform
from dealsift.plans.load import UPSERT_KEYS
from dealsift.session import ensure_checkpoint_dir, fresh_dir
from dealsift.sources.keyed import KeyedTable
from dealsift.sources.tables import Tables

CONTENT = ["title", "description", "rules"]
_RECORD = [*UPSERT_KEYS, "fetched_at"]


def offer_versions(records: DataFrame) -> DataFrame:
    """``records`` with one row per post and fetch -> one row per version: a run of
    fetches with equal content, valid until the next version begins."""
    in_time = Window.partitionBy(*UPSERT_KEYS).orderBy("fetched_at")
    content = F.struct(*CONTENT)
    begins = (~content.eqNullSafe(F.lag(content).over(in_time))).cast("int")
    numbered = records.withColumn("begins", begins).withColumn("version", F.sum("begins").over(in_time))
    versions = numbered.groupBy(*UPSERT_KEYS, "version").agg(
        F.min("fetched_at").alias("valid_from"), F.max(F.when(F.col("begins") == 1, content)).alias("content"),
        F.count(F.lit(1)).alias("n_records"))
    next_from = F.lead("valid_from").over(Window.partitionBy(*UPSERT_KEYS).orderBy("version"))
    return versions.select(*UPSERT_KEYS, "valid_from", next_from.alias("valid_to"), "content.*", "n_records")


def merge_history(batch: DataFrame, path: str) -> None:
    """Merge loaded records into the history at ``path``. Records without a full key
    or a fetch time are left out; of several for one fetch the one with the greatest
    file_name, then line_no, counts.

    The table keeps the records beside the versions made of them. A late record may
    split, shorten or extend a version, so the versions of all posts in the touched
    buckets are made anew. Files may be merged in any order, and again."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    table = KeyedTable(spark, path, UPSERT_KEYS)
    columns = [*_RECORD, "file_name", "line_no", *CONTENT]
    fresh = batch.select(*columns).dropna(subset=_RECORD).checkpoint()
    touched = table.buckets_of(fresh)
    known = table.read("records", touched)
    if known is not None:
        if not touched:
            return
        fresh = fresh.unionByName(known)
    records = fresh.groupBy(*_RECORD).agg(
        F.max_by(F.struct("file_name", "line_no", *CONTENT), F.struct("file_name", "line_no")).alias("last")
    ).select(*_RECORD, "last.*").checkpoint()
    table.store(replaced={"records": records, "rows": offer_versions(records)}, buckets=touched)


def offer_history(spark: SparkSession, path: str) -> DataFrame:
    """The versions that :func:`merge_history` keeps at ``path``."""
    return KeyedTable(spark, path, UPSERT_KEYS).read()


def deals_raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each post's offer in the feed, merged into a new history."""
    accepted, _ = conform.load_lines(Tables(spark, tables_dir).feed_lines)
    path = fresh_dir(spark, "offer_history")
    merge_history(accepted, path)
    return offer_history(spark, path)
