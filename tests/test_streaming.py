import os

from pyspark.sql import functions as F

from dealsift.operators import conform
from dealsift.sources import sinks
from dealsift.streaming import jobs


def _stage(spark, df, folder, key, parts):
    """Write the table as several flat Parquet files, one per slice of ``key``."""
    keys = sorted(r[0] for r in df.select(key).distinct().collect())
    chunk = max(1, -(-len(keys) // parts))
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(keys), chunk):
        out = f"{folder}.tmp{i:05d}"
        df.where(F.col(key).isin(keys[i:i + chunk])).coalesce(1).write.parquet(out)
        part = next(f for f in os.listdir(out) if f.startswith("part-") and f.endswith(".parquet"))
        os.rename(f"{out}/{part}", f"{folder}/part{i:05d}.parquet")


def test_feed_stream_restart_equals_batch_load(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    staged = f"{scratch}/feed"
    _stage(spark, lines, staged, "file_name", 4)
    parts = sorted(os.listdir(staged))
    arriving = f"{scratch}/arriving"
    os.makedirs(arriving)
    dest, rej, ck = f"{scratch}/dest", f"{scratch}/rej", f"{scratch}/ck"
    for p in parts[:2]:
        os.rename(f"{staged}/{p}", f"{arriving}/{p}")
    jobs.feed_stream_load_job(spark, arriving, dest, rej, ck, max_files_per_trigger=1)
    for p in parts[2:]:
        os.rename(f"{staged}/{p}", f"{arriving}/{p}")
    jobs.feed_stream_load_job(spark, arriving, dest, rej, ck, max_files_per_trigger=1)
    jobs.feed_stream_load_job(spark, arriving, dest, rej, ck)
    got = sorted(sinks.read_batches(spark, dest, conform.DEALS_RAW_SCHEMA).drop("batch_id").collect())
    accepted, rejected = conform.load_lines(lines)
    assert got == sorted(accepted.collect())
    assert sinks.read_batches(spark, rej, conform.REJECT_SCHEMA).count() == rejected.count()


def test_search_windows_equal_batch_counts(spark, sf001, scratch):
    calls = spark.read.parquet(f"{sf001}/search_results.parquet")
    staged = f"{scratch}/calls"
    _stage(spark, calls, staged, "call_id", 3)
    dest, ck = f"{scratch}/w", f"{scratch}/ck"
    jobs.search_error_windows_job(spark, staged, dest, ck, max_files_per_trigger=1)
    got = sinks.latest_per_key(sinks.read_batches(spark, dest, jobs.SEARCH_WINDOW_SCHEMA), ["window_start"])
    exp = calls.groupBy(F.date_trunc("hour", "called_at").alias("window_start")).agg(F.count(F.lit(1)).alias("n"))
    assert sorted((r["window_start"], r["n_calls"]) for r in got.collect()) == sorted(tuple(r) for r in exp.collect())


def test_page_state_ignores_copies_and_late_fetches(spark, odd, scratch):
    pages = spark.read.parquet(f"{odd}/blog_pages.parquet")
    staged = f"{scratch}/pages"
    _stage(spark, pages, staged, "url", 3)
    dest, ck = f"{scratch}/s", f"{scratch}/ck"
    jobs.latest_page_state_job(spark, staged, dest, ck, max_files_per_trigger=1)
    got = {r["url"]: r for r in sinks.latest_per_key(sinks.read_batches(spark, dest, jobs.PAGE_STATE_SCHEMA), ["url"]).collect()}
    distinct = pages.dropDuplicates(["url", "fetched_at"])
    exp = distinct.groupBy("url").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("html").isNull()).alias("nf"),
        F.max(F.when(F.col("html").isNotNull(), F.col("fetched_at"))).alias("latest"),
    ).collect()
    assert len(got) == len(exp)
    for r in exp:
        g = got[r["url"]]
        assert (g["n_fetches"], g["n_failed"], g["latest_fetched_at"]) == (r["n"], r["nf"], r["latest"])


def test_table_folder_by_uri(spark, sf001, scratch):
    from dealsift.streaming.runner import file_stream, run_available_now

    folder = f"{scratch}/deals.parquet"
    spark.read.parquet(f"{sf001}/deals.parquet").repartition(3).write.parquet(folder)
    counts = []
    for n, path in enumerate((folder, f"file://{folder}", f"file://{sf001}/deals.parquet")):
        seen = []
        run_available_now(file_stream(spark, path), lambda df, _: seen.append(df.count()), f"{scratch}/progress-{n}")
        counts.append(sum(seen))
    assert len(set(counts)) == 1 and counts[0] > 0
