"""Posts that their authors deleted: taken out of the stored table of posts, kept
aside whole, and put back if they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsift.operators import conform
from dealsift.operators.lookup import look_up
from dealsift.plans.load import UPSERT_KEYS, merge_records, newest_records
from dealsift.session import ensure_checkpoint_dir, fresh_dir
from dealsift.sources.keyed import KeyedTable
from dealsift.sources.tables import Tables

FOUND, GONE = [200], [404, 410]
_TIMES = ["last_seen_at", "deleted_at"]


def deleted_posts(pages: DataFrame) -> DataFrame:
    """The URLs whose latest telling fetch found no post, with the time of the latest
    that did (NULL if none) and of the first after it. Only statuses 200, 404 and 410
    tell; others may be a passing fault."""
    ensure_checkpoint_dir(pages.sparkSession)
    checks = pages.where(F.col("status").isin(*FOUND, *GONE)).select(
        F.col("url").alias("source_url"), "fetched_at", F.col("status").isin(*FOUND).alias("found"))
    last = checks.groupBy("source_url").agg(
        F.max(F.when(F.col("found"), F.col("fetched_at"))).alias("last_seen_at"), F.max("fetched_at").alias("last_at"))
    deleted = last.where(F.col("last_seen_at").isNull() | (F.col("last_at") > F.col("last_seen_at"))).drop("last_at").checkpoint()
    misses = checks.where(~F.col("found")).select("source_url", "fetched_at").distinct().checkpoint()
    after = F.col("last_seen_at").isNull() | (F.col("fetched_at") > F.col("last_seen_at"))
    return look_up(misses, deleted, "source_url").where(after).groupBy("source_url", "last_seen_at").agg(
        F.min("fetched_at").alias("deleted_at"))


def withdraw_deleted(pages: DataFrame, path: str) -> None:
    """Bring the table that ``merge_records`` keeps at ``path`` in line with ``pages``,
    the log of all fetches: records of deleted posts move to its part ``withdrawn``, and
    those of posts that returned move back. Both happen in one step, and only buckets
    with a change are written.

    If a withdrawn post was loaded again meanwhile, its records are merged as usual."""
    spark = pages.sparkSession
    table = KeyedTable(spark, path, UPSERT_KEYS)
    deleted = deleted_posts(pages).checkpoint()
    rows, aside = table.read(), table.read("withdrawn")
    changed = rows.join(deleted, "source_url", "left_semi").select(*UPSERT_KEYS)
    if aside is not None:
        same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ["source_url", *_TIMES]]
        changed = changed.unionByName(aside.alias("old").join(deleted.alias("new"), same, "left_anti").select(*UPSERT_KEYS))
    touched = table.buckets_of(changed)
    if aside is not None and not touched:
        return
    records = table.read(buckets=touched)
    if aside is not None:
        records = newest_records(records.unionByName(table.read("withdrawn", touched).drop(*_TIMES)))
    table.store(buckets=touched, replaced={
        "rows": records.join(deleted, "source_url", "left_anti").select(*rows.columns),
        "withdrawn": records.join(deleted, "source_url").select(*rows.columns, *_TIMES)})


def withdrawn_records(spark: SparkSession, path: str) -> DataFrame:
    """The whole records that :func:`withdraw_deleted` took out of the table at ``path``."""
    return KeyedTable(spark, path, UPSERT_KEYS).read("withdrawn")


def withdraw_deleted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's posts that are deleted by now, withdrawn from a new stored table."""
    t = Tables(spark, tables_dir)
    path = fresh_dir(spark, "deals_raw")
    accepted, _ = conform.load_lines(t.feed_lines)
    merge_records(accepted, path)
    withdraw_deleted(t.blog_pages, path)
    return withdrawn_records(spark, path).select(*UPSERT_KEYS, "title", *_TIMES)
