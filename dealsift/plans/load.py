"""Load jobs over the harvest feed (``feed_lines``: file name, line number
and text of every harvested NDJSON line): line checks, schema projection,
nested rules, type rejects, the load into ``deals_raw``, keyed upsert and
score audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsift import vocab
from dealsift.functions import scores as S
from dealsift.functions.text import norm_text
from dealsift.operators import conform
from dealsift.operators.inventory import field_inventory
from dealsift.plans.harvest import run_harvest_job
from dealsift.session import ensure_checkpoint_dir, fresh_dir
from dealsift.sources import sinks
from dealsift.sources.keyed import KeyedTable
from dealsift.sources.ndjson import read_ndjson_lines
from dealsift.sources.tables import Tables


class FeedRejected(Exception):
    """Raised by a load in fail mode when some lines are not loadable."""


def ndjson_record_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every feed line: ok, blank, malformed or not_object."""
    return conform.scan_status(Tables(spark, tables_dir).feed_lines).select("file_name", "line_no", "status", "n_keys")


def feed_schema_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which declared fields each object has, and which keys are dropped."""
    return conform.project(conform.scan_status(Tables(spark, tables_dir).feed_lines))


def rules_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed rules list of every object line."""
    return conform.rules_frame(conform.scan_status(Tables(spark, tables_dir).feed_lines))


def feed_type_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that cannot take its declared type."""
    return conform.type_rejects(conform.scan_status(Tables(spark, tables_dir).feed_lines))


def feed_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and JSON type in the feed, to notice new, vanished or retyped ones."""
    return field_inventory(conform.scan_status(Tables(spark, tables_dir).feed_lines))


def load_deal_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows of the feed, conformed to the deals_raw schema."""
    accepted, _ = conform.load_lines(Tables(spark, tables_dir).feed_lines)
    return accepted


def run_load_job(lines: DataFrame, table_path: str, reject_path: str | None = None,
                 mode: str = "append") -> tuple[DataFrame, DataFrame]:
    """Load feed lines into the deals_raw table at ``table_path``.

    Without ``reject_path`` the load fails before writing anything if any line
    is not loadable; with it, such lines are quarantined there with a reason.
    Returns (accepted, rejected) as written."""
    accepted, rejected = conform.load_lines(lines)
    if reject_path is None:
        bad = rejected.select("file_name", "line_no", "reason").limit(5).collect()
        if bad:
            raise FeedRejected(f"{len(bad)}+ feed lines are not loadable, e.g. {[tuple(r) for r in bad]}")
    else:
        sinks.write_table(rejected, reject_path, "append", conform.REJECT_SCHEMA)
    sinks.write_table(accepted, table_path, mode, conform.DEALS_RAW_SCHEMA)
    return accepted, rejected


UPSERT_KEYS = ["city_key", "source_url"]
UPSERT_COLUMNS = [
    "city_key", "source_url", "file_name", "line_no", "city_name", "title", "description",
    "fetched_at", "hot_rank", "hot_score", "seo_score", "final_score",
]


def newest_records(rows: DataFrame) -> DataFrame:
    """One row per key: its newest record, with the sum of ``n_versions``."""
    order = F.struct(F.col("fetched_at").isNotNull(), "fetched_at", "file_name", "line_no")
    rest = [c for c in [*UPSERT_COLUMNS, "rules"] if c not in UPSERT_KEYS]
    return rows.groupBy(*UPSERT_KEYS).agg(
        F.max_by(F.struct(*rest), order).alias("newest"), F.sum("n_versions").alias("n_versions")
    ).select(*UPSERT_KEYS, "newest.*", "n_versions")


def merge_records(batch: DataFrame, path: str) -> None:
    """Merge loaded records into the table at ``path``, keyed by (city_key,
    source_url). The newest fetch of a key wins (NULL oldest; ties: greater
    file_name, then line_no). Records without a full key are left out.

    The ids of merged records (file and line) are kept beside the rows. Known
    records are skipped, so merging a batch again changes nothing, and batches may
    come in any split and order. Only the buckets of the batch's keys are read and
    written."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    table = KeyedTable(spark, path, UPSERT_KEYS)
    ids = [*UPSERT_KEYS, "file_name", "line_no"]
    columns = [*UPSERT_COLUMNS, "rules"]
    fresh = batch.where(F.col("city_key").isNotNull() & F.col("source_url").isNotNull()).select(*columns).dropDuplicates(
        ids).checkpoint()
    touched = table.buckets_of(fresh)
    known = table.read("records", touched)
    if known is not None:
        fresh = fresh.join(known, ids, "left_anti").select(*columns).checkpoint()
        touched = table.buckets_of(fresh)
        if not touched:
            return
    rows = fresh.withColumn("n_versions", F.lit(1).cast("long"))
    if known is not None:
        rows = rows.unionByName(table.read("rows", touched))
    table.store(added={"records": fresh.select(*ids)}, replaced={"rows": newest_records(rows)}, buckets=touched)


def merged_records(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`merge_records` keeps at ``path``."""
    return KeyedTable(spark, path, UPSERT_KEYS).read()


def stored_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed merged into a new stored table."""
    accepted, _ = conform.load_lines(Tables(spark, tables_dir).feed_lines)
    table = fresh_dir(spark, "deals_raw")
    merge_records(accepted, table)
    return merged_records(spark, table)


def deals_raw_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed merged into a stored table by city and source URL."""
    return stored_feed(spark, tables_dir).drop("rules")


def promotion_terms(posts: DataFrame) -> DataFrame:
    """``posts`` as kept by :func:`merge_records` -> one row per brand and offer
    text, with the terms that the newest post stating it gives (NULL fetch times
    oldest; ties: greater source_url, city_key, then the later rule of a post).
    ``valid_until`` is the end date where it is a real date."""
    rule = posts.select("source_url", "city_key", "fetched_at", F.posexplode("rules").alias("at", "rule")).select(
        "source_url", "city_key", "fetched_at", "at", norm_text(F.col("rule.brand")).alias("norm_brand"), "rule.*")
    order = F.struct(F.col("fetched_at").isNotNull(), "fetched_at", "source_url", "city_key", "at")
    terms = F.struct("promo_type", "need_member", "only_birthday_month", "expire_date")
    offers = rule.where((F.col("norm_brand") != "") & (F.col("rule_text") != "")).groupBy("norm_brand", "rule_text").agg(
        F.max_by(terms, order).alias("terms"), F.countDistinct("source_url").alias("n_posts"))
    day = F.when(F.col("terms.expire_date").rlike(r"^\d{4}(-\d\d-|/\d\d/)\d\d$"), F.translate("terms.expire_date", "/", "-"))
    return offers.select("norm_brand", "rule_text", "terms.*", F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).cast("date").alias(
        "valid_until"), "n_posts")


def brand_promotion_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's birthday offers as the newest versions of its posts state them."""
    return promotion_terms(stored_feed(spark, tables_dir))


def load_harvest_files(spark: SparkSession, files: str, table: str, rejects: str) -> None:
    """Load the NDJSON files under ``files`` and merge their records into
    ``table``; lines that do not load are appended to ``rejects`` with a reason."""
    ensure_checkpoint_dir(spark)
    accepted, rejected = conform.load_lines(read_ndjson_lines(spark, files).checkpoint())
    sinks.write_table(rejected, rejects, "append", conform.REJECT_SCHEMA)
    merge_records(accepted, table)


def harvest_to_deals_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole way of a deal: harvest every run, write its file, load the files
    and merge them into the stored table. ``n_versions`` counts the runs that kept
    a post for a city."""
    work = fresh_dir(spark, "harvest")
    run_harvest_job(spark, tables_dir, f"{work}/files")
    load_harvest_files(spark, f"{work}/files", f"{work}/deals_raw", f"{work}/rejects")
    return merged_records(spark, f"{work}/deals_raw").drop("line_no", "rules")


def _close(a, b):
    return F.abs(a - b) <= F.lit(1e-9)


def feed_score_audit(spark: SparkSession, tables_dir: str, site: str = vocab.SITE) -> DataFrame:
    """Recompute hot, SEO and final scores of loaded records and flag matches."""
    accepted, _ = conform.load_lines(Tables(spark, tables_dir).feed_lines)
    hot, seo, rank = F.col("hot_score"), F.col("seo_score"), F.col("hot_rank")
    url, desc = F.col("source_url"), F.col("description")
    expected_seo = S.seo_score(
        S.url_score(url), S.length_score(F.length(desc)), S.domain_score(url, vocab.trusted_domains(site))
    )

    def null_if(cond, value):
        return F.when(cond, F.lit(None).cast("boolean")).otherwise(value)

    return accepted.select(
        "file_name", "line_no",
        null_if(hot.isNull() | rank.isNull(), _close(hot, (F.lit(S.HOT_BASE) - rank).cast("double"))).alias("hot_ok"),
        null_if(seo.isNull() | url.isNull() | desc.isNull(), _close(seo, expected_seo)).alias("seo_ok"),
        null_if(hot.isNull() | seo.isNull() | F.col("final_score").isNull(),
                _close(F.col("final_score"), S.final_score(hot, seo))).alias("final_ok"),
    )


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of final scores per city, with
    one-pass mergeable quantile sketches (no per-city sort)."""
    accepted, _ = conform.load_lines(Tables(spark, tables_dir).feed_lines)
    return accepted.where(F.col("final_score").isNotNull()).groupBy("city_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("final_score", 0.5, accuracy).alias("p50"),
        F.percentile_approx("final_score", 0.9, accuracy).alias("p90"),
    )
