"""From loaded posts to deals and to the published catalogue: which restaurants a
post names, the deals stored under lasting ids, and each place's best post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsift import vocab
from dealsift.functions.text import norm_text
from dealsift.operators import classify, enrich, matching
from dealsift.operators.lookup import look_up
from dealsift.operators.ordering import numbered
from dealsift.plans.enrich import catalog_rows
from dealsift.plans.harvest import run_harvest_job
from dealsift.plans.insight import chain_name
from dealsift.plans.load import UPSERT_KEYS, load_harvest_files, merged_records, stored_feed
from dealsift.session import ensure_checkpoint_dir, fresh_dir
from dealsift.sources.keyed import KeyedTable
from dealsift.sources.tables import Tables

DEAL_COLUMNS = ["id", *UPSERT_KEYS, "brand", "city_name", "title", "description", "promo_type", "final_score",
                "place_id", "formatted_address"]


def named_brands(posts: DataFrame, places: DataFrame) -> DataFrame:
    """The brands each post names, one row each: those of its rules, and chains of the
    directory whose name stands in its title or description, not just as a part of a
    longer chain name.

    A text is searched once, however many cities a post was loaded for."""
    ensure_checkpoint_dir(posts.sparkSession)
    chains = places.select(chain_name(F.col("name")).alias("name")).where(F.length("name") >= 2).distinct()
    parts = posts.select(*UPSERT_KEYS, F.explode(F.array("title", "description")).alias("text")).where(
        F.col("text").isNotNull()).withColumn("text", F.translate("text", "臺", "台")).withColumn("doc", F.sha2("text", 256))
    found = matching.find_outer_names(parts.select("doc", "text").dropDuplicates(["doc"]).checkpoint(), chains)
    mentioned = look_up(parts.drop("text").checkpoint(), found.checkpoint(), "doc").select(*UPSERT_KEYS, F.col("name").alias("brand"))
    ruled = posts.select(*UPSERT_KEYS, F.explode("rules").alias("rule")).select(*UPSERT_KEYS, norm_text(F.col("rule.brand")).alias("brand"))
    return ruled.where(F.col("brand") != "").unionByName(mentioned).distinct()


def post_deals(posts: DataFrame, places: DataFrame) -> DataFrame:
    """``posts`` as kept by ``merge_records`` -> one deal per post and brand it names,
    or one without a brand, with promotion type and verified place.

    The promotion type is that of the brand's first rule with a valid one, or else
    follows from the longest known phrase in the post."""
    said = classify.promo_match(F.concat_ws("\n", "title", "description"), F.lit(None).cast("string"))["promo_type"]
    deals = posts.withColumn("said", said).join(named_brands(posts, places), UPSERT_KEYS, "left")
    ruled = F.filter("rules", lambda rule: (norm_text(rule["brand"]) == F.col("brand")) & rule["promo_type"].isin(*vocab.PROMOTIONS))
    deals = deals.withColumn("promo_type", F.coalesce(F.get(ruled, 0)["promo_type"], "said"))
    return enrich.enrich_from_directory(deals, places).select(*DEAL_COLUMNS[1:])


def store_post_deals(posts: DataFrame, places: DataFrame, path: str) -> None:
    """Store the deals of ``posts`` at ``path``, in place of earlier ones of these posts.

    New deals get the next free ids. The ids given so far are kept beside the deals, so
    a deal has the same id for ever, even if its post stops naming the brand for a time."""
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)
    table = KeyedTable(spark, path, UPSERT_KEYS)
    key = [*UPSERT_KEYS, "named"]
    deals = post_deals(posts, places).withColumn("named", F.coalesce("brand", F.lit(""))).checkpoint()
    touched, given, last = table.buckets_of(deals), table.read("ids"), 0
    new, others = deals.select(*key), None
    if given is not None:
        if not touched:
            return
        last = given.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        given = table.read("ids", touched)
        new = new.join(given, key, "left_anti")
        others = table.read(buckets=touched).join(posts.select(*UPSERT_KEYS), UPSERT_KEYS, "left_anti")
    new = numbered(new, [F.col(c) for c in key], "id").withColumn("id", (F.col("id") + last).cast("long")).select(*key, "id").checkpoint()
    rows = deals.join(new if given is None else given.unionByName(new), key).select(*DEAL_COLUMNS)
    table.store(added={"ids": new}, replaced={"rows": rows if others is None else rows.unionByName(others)}, buckets=touched)


def stored_post_deals(spark: SparkSession, path: str) -> DataFrame:
    """The deals that :func:`store_post_deals` keeps at ``path``."""
    return KeyedTable(spark, path, UPSERT_KEYS).read()


def deals_from_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deals of all posts in the feed, stored under new ids."""
    path = fresh_dir(spark, "post_deals")
    store_post_deals(stored_feed(spark, tables_dir), Tables(spark, tables_dir).places, path)
    return stored_post_deals(spark, path)


def run_harvest_catalog_job(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """The whole way from search calls and crawled pages to the catalogue of verified
    restaurants with deals and their best post. Keeps under ``work`` the harvest files,
    the loaded posts, rejected lines, deals and the catalogue; a rerun brings each of
    them up to date. Returns the catalogue."""
    places = Tables(spark, tables_dir).places
    run_harvest_job(spark, tables_dir, f"{work}/files")
    load_harvest_files(spark, f"{work}/files", f"{work}/deals_raw", f"{work}/rejects")
    store_post_deals(merged_records(spark, f"{work}/deals_raw"), places, f"{work}/deals")
    best = F.min(F.struct(F.col("final_score").isNull(), -F.col("final_score"), "source_url", "final_score")).alias("best")
    rows = catalog_rows(stored_post_deals(spark, f"{work}/deals"), places, F.countDistinct("source_url").alias("n_posts"), best)
    table = KeyedTable(spark, f"{work}/catalog", ["place_id"])
    table.store(replaced={"rows": rows.select("*", F.col("best.source_url").alias("top_url"), F.col("best.final_score").alias("top_score")).drop("best")})
    return table.read()


def harvest_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published catalogue of one run over all tables."""
    return run_harvest_catalog_job(spark, tables_dir, fresh_dir(spark, "harvest_catalog"))
