"""Streaming jobs: feed loading, search health windows, latest page state,
current labels from model replies, daily brand counts and stream enrichment.

Each ``*_job`` function runs one restartable pass (``availableNow``) from a
source to a destination folder with a checkpoint; running it again with the
same checkpoint continues without reprocessing. Stateful jobs keep their state
in Spark's state store and emit updated rows per batch; the destination is an
update log read back as the latest row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealsift.functions.text import norm_text
from dealsift.operators import conform
from dealsift.plans import classify as classify_plans
from dealsift.plans import enrich as enrich_plans
from dealsift.session import fresh_dir
from dealsift.sources import sinks
from dealsift.sources.tables import table_path
from dealsift.streaming.runner import file_stream, run_available_now


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return sinks.read_batches(spark, path, schema)


# ---- feed loading -----------------------------------------------------------

def feed_stream_load_job(spark: SparkSession, source: str, dest: str, rejects: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Load arriving feed-line files into deals_raw: accepted rows to
    ``dest``, rejected lines with a reason to ``rejects``, each micro-batch
    written exactly once."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = conform.load_lines(batch)
        sinks.write_batch(sinks.conform(accepted, conform.DEALS_RAW_SCHEMA), dest, batch_id)
        sinks.write_batch(sinks.conform(rejected, conform.REJECT_SCHEMA), rejects, batch_id)

    run_available_now(file_stream(spark, source, max_files_per_trigger), on_batch, checkpoint)


def feed_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed streamed into deals_raw; returns the loaded rows."""
    work = fresh_dir(spark, "feed_stream")
    dest, rejects = os.path.join(work, "deals_raw"), os.path.join(work, "rejects")
    feed_stream_load_job(spark, table_path(tables_dir, "feed_lines"), dest, rejects, os.path.join(work, "checkpoint"))
    return _read(spark, dest, conform.DEALS_RAW_SCHEMA).drop("batch_id")


# ---- search health ----------------------------------------------------------

WINDOW_KEYS = ["window_start"]


def search_error_windows_job(spark: SparkSession, source: str, dest: str, checkpoint: str,
                             window: str = "1 hour", max_files_per_trigger: int | None = None) -> None:
    """Hourly counts of calls, failures, empty pages and items; late calls
    update their window (no watermark drops them)."""
    calls = file_stream(spark, source, max_files_per_trigger)
    counts = calls.groupBy(F.window("called_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.coalesce(F.col("status") != 200, F.lit(True))).alias("n_failed"),
        F.count_if((F.col("status") == 200) & (F.coalesce(F.size("items"), F.lit(0)) == 0)).alias("n_empty"),
        F.sum(F.coalesce(F.size("items"), F.lit(0))).cast("long").alias("n_items"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "n_calls", "n_failed", "n_empty", "n_items")
    run_available_now(counts, lambda b, i: sinks.write_batch(b, dest, i), checkpoint, output_mode="update")


SEARCH_WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("n_calls", T.LongType()), T.StructField("n_failed", T.LongType()),
    T.StructField("n_empty", T.LongType()), T.StructField("n_items", T.LongType()),
])


def search_error_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly search-service health over the streamed call log."""
    work = fresh_dir(spark, "search_windows")
    dest = os.path.join(work, "windows")
    search_error_windows_job(spark, table_path(tables_dir, "search_results"), dest, os.path.join(work, "checkpoint"))
    return sinks.latest_per_key(_read(spark, dest, SEARCH_WINDOW_SCHEMA), WINDOW_KEYS)


# ---- latest page state ------------------------------------------------------

PAGE_STATE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("latest_fetched_at", T.TimestampType()),
    T.StructField("latest_status", T.IntegerType()), T.StructField("n_fetches", T.LongType()),
    T.StructField("n_failed", T.LongType()),
])


def latest_page_state_job(spark: SparkSession, source: str, dest: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Per URL: distinct fetches, failed ones, and the latest usable fetch.
    Repeated fetches are dropped by streaming deduplication on (url,
    fetched_at); a late older fetch never replaces a newer one because the
    latest is a max over all fetches seen."""
    fetches = file_stream(spark, source, max_files_per_trigger).select(
        "url", "fetched_at", "status", F.col("html").isNotNull().alias("usable")
    )
    state = fetches.dropDuplicates(["url", "fetched_at"]).groupBy("url").agg(
        F.max_by(F.struct("fetched_at", "status"), F.when(F.col("usable"), F.col("fetched_at"))).alias("latest"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(~F.col("usable")).alias("n_failed"),
    ).select(
        "url", F.col("latest.fetched_at").alias("latest_fetched_at"), F.col("latest.status").alias("latest_status"),
        "n_fetches", "n_failed",
    )
    run_available_now(state, lambda b, i: sinks.write_batch(b, dest, i), checkpoint, output_mode="update")


def latest_page_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's latest successful fetch and fetch counts, streamed."""
    work = fresh_dir(spark, "page_state")
    dest = os.path.join(work, "state")
    latest_page_state_job(spark, table_path(tables_dir, "blog_pages"), dest, os.path.join(work, "checkpoint"))
    return sinks.latest_per_key(_read(spark, dest, PAGE_STATE_SCHEMA), ["url"])


# ---- current labels from replies ------------------------------------------

def reply_stream_latest_label_job(spark: SparkSession, source: str, dest: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None) -> None:
    """Merge arriving replies into the label table at ``dest``, one row per brand.
    A batch repeated after a restart changes nothing."""
    replies = file_stream(spark, source, max_files_per_trigger)
    run_available_now(replies, lambda batch, _: classify_plans.merge_reply_labels(batch, dest), checkpoint)


def reply_stream_latest_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current labels per brand from the streamed model replies."""
    work = fresh_dir(spark, "reply_labels")
    dest = os.path.join(work, "labels")
    reply_stream_latest_label_job(spark, table_path(tables_dir, "model_replies"), dest, os.path.join(work, "checkpoint"))
    return classify_plans.stored_replies(spark, dest)


# ---- daily brand counts -----------------------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("norm_brand", T.StringType()),
    T.StructField("id", T.LongType()), T.StructField("n", T.LongType()),
])


def deal_brand_daily_counts_job(spark: SparkSession, source: str, dest: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> None:
    """Rows of every deal id per UTC day of loading and brand, kept in windowed
    state; late rows update their day instead of being dropped. The state holds one
    number per id, so a day with many deals of one brand is spread over all tasks."""
    deals = file_stream(spark, source, max_files_per_trigger)
    counts = deals.groupBy(F.window("loaded_at", "1 day").alias("w"), norm_text(F.col("brand")).alias("norm_brand"), "id").agg(
        F.count(F.lit(1)).alias("n")).select(F.to_date(F.col("w.start")).alias("day"), "norm_brand", "id", "n")
    run_available_now(counts, lambda b, i: sinks.write_batch(b, dest, i), checkpoint, output_mode="update")


def daily_brand_counts(spark: SparkSession, dest: str) -> DataFrame:
    """Rows and distinct ids per day and brand, from the counts at ``dest``. Counts
    only grow, so the greatest of an id is its latest."""
    ids = _read(spark, dest, DAILY_SCHEMA).groupBy("day", "norm_brand", "id").agg(F.max("n").alias("n"))
    return ids.groupBy("day", "norm_brand").agg(F.sum("n").alias("n_rows"), F.count("id").alias("n_ids"))


def deal_brand_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals per UTC day and brand, counted by a streaming job."""
    work = fresh_dir(spark, "brand_daily")
    dest = os.path.join(work, "counts")
    deal_brand_daily_counts_job(spark, table_path(tables_dir, "deals"), dest, os.path.join(work, "checkpoint"))
    return daily_brand_counts(spark, dest)


# ---- stream enrichment ------------------------------------------------------

def enrich_stream_job(spark: SparkSession, source: str, places: DataFrame, dest: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Enrich every positive-id deal once as deals arrive, late lower ids
    included; each micro-batch is written exactly once."""
    deals = file_stream(spark, source, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = enrich_plans.enriched(batch.where(F.col("id") > 0), places, F.current_timestamp())
        sinks.write_batch(sinks.conform(rows, enrich_plans.ENRICHED_SCHEMA), dest, batch_id)

    run_available_now(deals, on_batch, checkpoint)


def enrich_stream_available_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals enriched by the restartable stream job."""
    work = fresh_dir(spark, "enrich_stream")
    dest = os.path.join(work, "enriched")
    places = spark.read.parquet(table_path(tables_dir, "places"))
    enrich_stream_job(spark, table_path(tables_dir, "deals"), places, dest, os.path.join(work, "checkpoint"))
    return _read(spark, dest, enrich_plans.ENRICHED_SCHEMA).drop("batch_id")
