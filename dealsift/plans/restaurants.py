"""Restaurants behind the deals: a stored table of all brands under lasting ids,
which the classify job reads, and the branches where each brand's deals hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsift.functions.text import norm_text
from dealsift.operators.lookup import look_up
from dealsift.operators.ordering import numbered
from dealsift.plans.enrich import attach_city
from dealsift.plans.insight import chain_name
from dealsift.session import ensure_checkpoint_dir, fresh_dir
from dealsift.sources.keyed import KeyedTable
from dealsift.sources.tables import Tables, city_dimension


def _brand_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["brand"])


def merge_restaurants(deals: DataFrame, path: str) -> None:
    """Merge a batch of deals into the restaurant table at ``path``: one row per brand
    with the text of its newest deal.

    New brands get the next free ids in the order in which they first appear, so
    batches should come in the order of ``loaded_at``. A brand keeps its id for ever,
    and merging a batch again changes nothing."""
    spark = deals.sparkSession
    ensure_checkpoint_dir(spark)
    brands = deals.select(
        norm_text(F.col("brand")).alias("brand"), "loaded_at",
        F.struct("loaded_at", "id", "title", "description", "promo_type").alias("newest"),
    ).where((F.col("brand") != "") & (F.lower("brand") != "null")).groupBy("brand").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("newest").alias("newest")).checkpoint()
    table = _brand_table(spark, path)
    stored, last = table.read(), 0
    known, unknown = brands.limit(0), brands
    if stored is not None:
        last = stored.agg(F.coalesce(F.max("brand_id"), F.lit(0))).first()[0]
        names = table.read(buckets=table.buckets_of(brands)).select("brand")
        known, unknown = brands.join(names, "brand", "left_semi"), brands.join(names, "brand", "left_anti")
    new = numbered(unknown, [F.col("first_loaded_at"), F.col("brand")], "place")
    batch = new.withColumn("brand_id", (F.col("place") + last).cast("long")).drop("place").unionByName(
        known.withColumn("brand_id", F.lit(None).cast("long")))
    table.merge(batch, lambda rows: rows.groupBy("brand").agg(
        F.min("first_loaded_at").alias("first_loaded_at"), F.max("newest").alias("newest"), F.max("brand_id").alias("brand_id")))


def stored_restaurants(spark: SparkSession, path: str) -> DataFrame:
    """The restaurant table that :func:`merge_restaurants` keeps at ``path``."""
    return _brand_table(spark, path).read().select(
        "brand_id", "brand", "newest.title", "newest.description", "newest.promo_type", "first_loaded_at")


def restaurants_from_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The restaurant table of all deals, merged into a new stored table."""
    path = fresh_dir(spark, "restaurants")
    merge_restaurants(Tables(spark, tables_dir).deals, path)
    return stored_restaurants(spark, path)


def brand_branches(deals: DataFrame, places: DataFrame, cities: DataFrame) -> DataFrame:
    """Every directory place in a city where a brand has deals and that bears the
    brand's name, with or without a branch part. ``n_deals`` counts the brand's
    distinct deals in the city.

    Each brand brings the list of its cities, which is never longer than the city
    dimension; places of a brand with very many branches are joined by many tasks."""
    ensure_checkpoint_dir(deals.sparkSession)
    dim, _ = city_dimension(cities)
    names = dim.select("city_key", F.col("city_name").alias("in_address"))
    in_city = attach_city(deals, dim).select(norm_text(F.col("brand")).alias("norm_brand"), "city_key", "id")
    pairs = in_city.where((F.col("norm_brand") != "") & F.col("city_key").isNotNull()).groupBy("norm_brand", "city_key").agg(
        F.countDistinct("id").alias("n_deals"))
    wanted = pairs.join(names, "city_key").groupBy("norm_brand").agg(
        F.collect_list(F.struct("city_key", "in_address", "n_deals")).alias("cities")).checkpoint()

    name = F.col("name")
    named = places.where(name.isNotNull() & F.col("formatted_address").isNotNull()).select(
        "place_id", "name", "formatted_address", "lat", "lng",
        F.explode(F.array_distinct(F.array(norm_text(name), chain_name(name)))).alias("norm_brand"))
    found = look_up(named.join(wanted, "norm_brand", "left_semi").checkpoint(), wanted, "norm_brand")
    address = norm_text(F.col("formatted_address"))
    here = F.filter("cities", lambda city: address.contains(city["in_address"]))
    return found.withColumn("city", F.explode(here)).select(
        "norm_brand", "city.city_key", "place_id", "name", "formatted_address", "lat", "lng", "city.n_deals")


def deal_brand_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every branch in the city where a brand's birthday deals can be used."""
    t = Tables(spark, tables_dir)
    return brand_branches(t.deals, t.places, t.cities)
