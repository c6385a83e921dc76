"""Enrich jobs over ``deals``, ``places``, ``place_replies`` and ``cities``:
text normalisation, city attachment, lookup keys, directory matching, the
incremental enrich job with its id cursor, reply-based enrichment and the
enrichment reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealsift import vocab
from dealsift.functions.text import norm_text
from dealsift.functions.timefmt import iso_rendered, json_line
from dealsift.operators import classify, enrich, extract, matching
from dealsift.operators.nearby import nearest_places
from dealsift.session import ensure_checkpoint_dir, fresh_dir
from dealsift.sources import sinks
from dealsift.sources.keyed import KeyedTable
from dealsift.sources.tables import Tables, city_dimension
from dealsift.vocab import WHITESPACE

DEAL_COLUMNS = ["id", "brand", "city_name", "title", "description", "promo_type", "source_url", "loaded_at"]
ENRICHED_COLUMNS = DEAL_COLUMNS + enrich.PLACE_COLUMNS + ["cleaned_at"]


def deal_text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching forms of each deal's city and brand."""
    d = Tables(spark, tables_dir).deals
    return d.select("id", "city_name", "brand", norm_text(F.col("city_name")).alias("norm_city"),
                    norm_text(F.col("brand")).alias("norm_brand"))


def attach_city(deals: DataFrame, cities: DataFrame) -> DataFrame:
    """Add city_key and quota by the normalised city name (NULL if unknown)."""
    dim = cities.select(F.col("city_name").alias("_norm_city"), "city_key", "quota")
    return deals.withColumn("_norm_city", norm_text(F.col("city_name"))).join(dim, "_norm_city", "left").drop("_norm_city")


def city_dimension_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal row with its city key and quota."""
    t = Tables(spark, tables_dir)
    dim, _ = city_dimension(t.cities)
    return attach_city(t.deals, dim).select("id", "city_name", "city_key", "quota")


def place_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal's lookup term, its source and the query text."""
    return enrich.lookup_keys(Tables(spark, tables_dir).deals).select(
        "id", "brand", "city_name", "title", "term", "term_source", "query"
    )


def place_top_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best directory place per distinct lookup key, before the city check."""
    t = Tables(spark, tables_dir)
    return enrich.top_places(enrich.lookup_keys(t.deals), t.places)


def address_city_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose name each directory address contains, in city order."""
    t = Tables(spark, tables_dir)
    dim, _ = city_dimension(t.cities)
    city_list = dim.agg(
        F.array_sort(F.collect_list(F.struct("city_order", "city_key", "city_name"))).alias("cities")
    )
    addr = F.col("formatted_address")
    matched = F.transform(
        F.filter("cities", lambda c: enrich.city_match(addr, c["city_name"])), lambda c: c["city_key"]
    )
    return t.places.crossJoin(F.broadcast(city_list)).select(
        "place_id", "formatted_address", matched.alias("matched"), F.size(matched).cast("int").alias("n_matches")
    )


def place_reply_first_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded place replies flattened to their first hit."""
    return enrich.first_hits(Tables(spark, tables_dir).place_replies)


def enrich_deals_from_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals enriched from recorded place-service replies."""
    t = Tables(spark, tables_dir)
    return enrich.enrich_from_replies(t.deals, t.place_replies).select(
        "id", "brand", "city_name", "title", "query", *enrich.PLACE_COLUMNS
    )


def stored_deals(spark: SparkSession, path: str) -> KeyedTable:
    """The table of enriched deals at ``path``."""
    return KeyedTable(spark, path, ["id"])


def high_water_mark(spark: SparkSession, dest_path: str) -> int:
    """Highest non-NULL id in the destination; 0 when it is missing, empty or
    has only NULL ids. An unreadable destination raises."""
    dest = stored_deals(spark, dest_path).read()
    if dest is None:
        return 0
    mark = dest.agg(F.max("id")).first()[0]
    return int(mark) if mark is not None else 0


def incremental_scan(deals: DataFrame, mark: int) -> DataFrame:
    """Deals with ``id > mark``; the literal bound reaches the Parquet scan,
    so row groups below the mark are skipped. NULL and non-positive ids are
    never returned."""
    return deals.where((F.col("id") > F.lit(mark)) & (F.col("id") > 0))


def enriched(deals: DataFrame, places: DataFrame, cleaned_at: Column) -> DataFrame:
    return enrich.enrich_from_directory(deals.select(*DEAL_COLUMNS), places, cleaned_at).select(*ENRICHED_COLUMNS)


ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()), T.StructField("brand", T.StringType()),
        T.StructField("city_name", T.StringType()), T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()), T.StructField("promo_type", T.StringType()),
        T.StructField("source_url", T.StringType()), T.StructField("loaded_at", T.TimestampType()),
        T.StructField("place_id", T.StringType()), T.StructField("rating", T.DoubleType()),
        T.StructField("user_ratings_total", T.LongType()), T.StructField("formatted_address", T.StringType()),
        T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType()),
        T.StructField("cleaned_at", T.TimestampType()),
    ]
)


def run_enrich_job(spark: SparkSession, deals: DataFrame, places: DataFrame, dest_path: str,
                   run_ts: dt.datetime | None = None) -> int:
    """One run of the incremental enrich job: read the destination's highest
    id, enrich the deals above it and append them (creating the table).
    Returns the number of rows appended; a run with no new deals appends
    nothing. Write errors propagate."""
    mark = high_water_mark(spark, dest_path)
    ts = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    new_rows = enriched(incremental_scan(deals, mark), places, ts)
    if new_rows.isEmpty():
        return 0
    new_rows = new_rows.cache()
    try:
        stored_deals(spark, dest_path).store(added={"rows": sinks.conform(new_rows, ENRICHED_SCHEMA)})
        return new_rows.count()
    finally:
        new_rows.unpersist()


def enrich_deals_incremental(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The enrich job on an empty destination; returns what it appended."""
    t = Tables(spark, tables_dir)
    dest = fresh_dir(spark, "enriched_deals")
    run_enrich_job(spark, t.deals, t.places, dest, run_ts)
    return stored_deals(spark, dest).read() or spark.createDataFrame([], ENRICHED_SCHEMA)


def run_backfill_job(spark: SparkSession, places: DataFrame, dest_path: str, run_ts: dt.datetime) -> None:
    """Look up again the stored deals without a place, after the directory has
    grown, and fill in their place columns where one now matches. Their
    ``cleaned_at`` becomes ``run_ts``. All other rows stay as they are, and only
    buckets with a new match are written."""
    ensure_checkpoint_dir(spark)
    table = stored_deals(spark, dest_path)
    rows = table.read()
    if rows is None:
        return
    found = enriched(rows.where(F.col("place_id").isNull()), places, F.lit(run_ts).cast("timestamp")).where(
        F.col("place_id").isNotNull()).checkpoint()
    touched = table.buckets_of(found)
    if not touched:
        return
    # All copies of a deal match alike, so the filled ones replace all of them.
    old, same = table.read(buckets=touched), [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in DEAL_COLUMNS]
    others = old.where(F.col("place_id").isNotNull()).unionByName(
        old.where(F.col("place_id").isNull()).alias("old").join(found.alias("new"), same, "left_anti"))
    table.store(replaced={"rows": others.unionByName(sinks.conform(found, ENRICHED_SCHEMA))}, buckets=touched)


def run_repair_job(spark: SparkSession, deals: DataFrame, places: DataFrame, dest_path: str,
                   run_ts: dt.datetime) -> tuple[int, int]:
    """Make the stored table hold every deal with a positive id as often as ``deals``
    does, after batches were lost or stored twice. Returns the numbers of rows added
    and deleted; a second repair adds and deletes nothing.

    Only missing deals are looked up, with ``run_ts`` as ``cleaned_at``, and only
    buckets with a difference are written. Of surplus copies the latest go. Copies
    are counted before the shuffle, so a deal repeated very often is one row there."""
    ensure_checkpoint_dir(spark)
    table = stored_deals(spark, dest_path)
    stored = table.read()
    if stored is None:
        return run_enrich_job(spark, deals, places, dest_path, run_ts), 0
    counted = incremental_scan(deals, 0).select(*DEAL_COLUMNS, F.lit(1).alias("one")).unionByName(
        stored.select(*DEAL_COLUMNS, F.lit(-1).alias("one")))
    balance = counted.groupBy(*DEAL_COLUMNS).agg(F.sum("one").alias("missing")).where("missing != 0").checkpoint()
    added, deleted = balance.agg(F.coalesce(F.sum(F.greatest("missing", F.lit(0))), F.lit(0)),
                                 F.coalesce(F.sum(F.greatest(-F.col("missing"), F.lit(0))), F.lit(0))).first()
    touched = table.buckets_of(balance)
    if not touched:
        return 0, 0
    times = lambda rows, n: rows.where(n > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), n)))
    found = enriched(times(balance, F.col("missing")), places, F.lit(run_ts).cast("timestamp"))

    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in DEAL_COLUMNS]
    old = table.read(buckets=touched).groupBy(*ENRICHED_COLUMNS).agg(F.count(F.lit(1)).alias("n")).alias("old").join(
        balance.where("missing < 0").alias("new"), same, "left").select("old.*", F.coalesce(-F.col("missing"), F.lit(0)).alias("surplus"))
    latest = Window.partitionBy(*DEAL_COLUMNS).orderBy(F.desc("cleaned_at"), *enrich.PLACE_COLUMNS)
    up_to_here = F.sum("n").over(latest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = times(old.withColumn("left", F.least("n", up_to_here - F.col("surplus"))), F.col("left"))
    table.store(replaced={"rows": kept.select(*ENRICHED_COLUMNS).unionByName(sinks.conform(found, ENRICHED_SCHEMA))}, buckets=touched)
    return added, deleted


def catalog_rows(deals: DataFrame, places: DataFrame, *facts: Column) -> DataFrame:
    """One row per place that has any of ``deals``: the directory's data of the place,
    the cities (``city_key``), labels and promotion types of its deals, and the given
    ``facts``, aggregates over them.

    Labels of a set travel as bits of one number, so that tasks combine them before
    the shuffle; lists keep the order of the taxonomies."""
    def bits(labels: Column, names: list[str]) -> Column:
        number = F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, 1 << i)])
        return F.aggregate(labels, F.lit(0).cast("long"), lambda n, x: n.bitwiseOR(F.element_at(number, x).cast("long")))

    def names_of(bits: Column, names: list[str]) -> Column:
        return F.array_compact(F.array(*[F.when(bits.bitwiseAND(F.lit(1 << i)) != 0, F.lit(name)) for i, name in enumerate(names)]))

    text = classify.restaurant_text()
    cuisines = [c for c in vocab.CUISINES if c != vocab.CUISINE_FALLBACK]
    labelled = deals.where(F.col("place_id").isNotNull()).withColumns({
        "cuisine": bits(F.array_remove(F.array(classify.cuisine_label(text)), vocab.CUISINE_FALLBACK), cuisines),
        "venues": bits(classify.venue_labels(text), vocab.VENUES),
        "promos": bits(F.array_compact(F.array("promo_type")), vocab.PROMOTIONS)})
    per_place = labelled.groupBy("place_id").agg(
        F.array_sort(F.collect_set("city_key")).alias("city_keys"), F.bit_or("cuisine").alias("cuisine"),
        F.bit_or("venues").alias("venues"), F.bit_or("promos").alias("promos"), *facts)
    labels = ("place_id", "city_keys", "cuisine", "venues", "promos")
    return per_place.join(places, "place_id").select(
        "place_id", "name", "formatted_address", "lat", "lng", "rating", "user_ratings_total", "city_keys",
        F.coalesce(F.get(names_of(F.col("cuisine"), cuisines), 0), F.lit(vocab.CUISINE_FALLBACK)).alias("cuisine_category"),
        names_of(F.col("venues"), vocab.VENUES).alias("restaurant_category"),
        names_of(F.col("promos"), vocab.PROMOTIONS).alias("promo_types"), *[c for c in per_place.columns if c not in labels])


def deal_catalog(deals: DataFrame, places: DataFrame, cities: DataFrame) -> DataFrame:
    """The catalogue of places with enriched ``deals``, with counts of their deals and
    posts and the time of the last."""
    dim, _ = city_dimension(cities)
    promo = classify.promo_match(F.col("description"), F.col("promo_type"))["promo_type"]
    return catalog_rows(
        attach_city(deals, dim).withColumn("promo_type", promo), places, F.countDistinct("id").alias("n_deals"),
        F.countDistinct("source_url").alias("n_posts"), F.max("loaded_at").alias("last_deal_at"))


def run_catalog_job(deals: DataFrame, places: DataFrame, cities: DataFrame, path: str) -> DataFrame:
    """Publish the catalogue of restaurants with deals at ``path``, in place of an
    earlier one, and return it."""
    table = KeyedTable(deals.sparkSession, path, ["place_id"])
    table.store(replaced={"rows": deal_catalog(deals, places, cities)})
    return table.read()


def restaurant_deal_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From deals to the published catalogue of verified restaurants."""
    t = Tables(spark, tables_dir)
    return run_catalog_job(enrich_deals_incremental(spark, tables_dir), t.places, t.cities, fresh_dir(spark, "catalog"))


def nearby_deal_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nearest other restaurants with deals, for each that has one."""
    return nearest_places(restaurant_deal_catalog(spark, tables_dir).select("place_id", "lat", "lng"), 3)


def _all_enriched(t: Tables) -> DataFrame:
    return enriched(incremental_scan(t.deals, 0), t.places, F.current_timestamp())


def enrich_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of deals with a verified place per city and term source."""
    t = Tables(spark, tables_dir)
    dim, _ = city_dimension(t.cities)
    rows = attach_city(enrich.lookup_keys(_all_enriched(t)), dim)
    return rows.groupBy("city_key", "term_source").agg(
        F.count(F.lit(1)).alias("n_deals"), F.count("place_id").alias("n_matched")
    ).withColumn("match_rate", F.col("n_matched") / F.col("n_deals"))


def enriched_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches found, their mean rating and total ratings per brand and city."""
    t = Tables(spark, tables_dir)
    dim, _ = city_dimension(t.cities)
    rows = attach_city(_all_enriched(t).where(F.col("place_id").isNotNull()), dim).withColumn(
        "norm_brand", norm_text(F.col("brand"))
    )
    per_place = rows.groupBy("norm_brand", "city_key", "place_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("rating").alias("rating"), F.first("user_ratings_total").alias("urt")
    )
    return per_place.groupBy("norm_brand", "city_key").agg(
        F.sum("n").cast("long").alias("n_deals"),
        F.count(F.lit(1)).alias("n_places"),
        F.avg("rating").alias("avg_rating"),
        F.sum(F.coalesce(F.col("urt"), F.lit(0))).cast("long").alias("total_ratings"),
    )


def iso_timestamp_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched deal rows as JSON export lines with ISO timestamps."""
    rows = enrich_deals_incremental(spark, tables_dir)
    return rows.select("id", json_line(iso_rendered(rows)).alias("line"))


def deal_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals recorded more than once for the same brand, city and post."""
    d = Tables(spark, tables_dir).deals
    keyed = d.withColumn("norm_brand", norm_text(F.col("brand"))).withColumn("norm_city", norm_text(F.col("city_name")))
    per_row = keyed.groupBy("norm_brand", "norm_city", *d.columns).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        per_row.groupBy("norm_brand", "norm_city", "source_url")
        .agg(
            F.sum("copies").cast("long").alias("n_rows"),
            F.array_sort(F.array_distinct(F.collect_list("id"))).alias("ids"),
            F.count(F.lit(1)).alias("n_distinct"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "norm_brand", "norm_city", "source_url", "n_rows",
            F.size("ids").cast("long").alias("n_ids"), "ids",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_exact"),
        )
    )


def brand_page_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many crawled posts mention each deal brand in their visible text."""
    t = Tables(spark, tables_dir)
    names = (
        t.deals.select(norm_text(F.col("brand")).alias("name")).distinct()
        .where((F.length("name") >= 2) & (F.lower("name") != "null"))
    )
    texts = extract.latest_text_by_url(t.blog_pages)
    found = matching.find_names(texts.select(F.col("url").alias("doc"), F.col("content").alias("text")), names)
    counts = found.groupBy("name").agg(F.countDistinct("doc").alias("n_pages"))
    return names.join(counts, "name", "left").select("name", F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"))


def job_progress(deals: DataFrame, enrich_dest: DataFrame, restaurants: DataFrame, labelled: DataFrame) -> DataFrame:
    """Progress of the incremental jobs: rows in input, done and pending for
    enrichment (pending = deals above the destination's highest id) and for
    classification (distinct brand_ids not yet labelled)."""
    mark = enrich_dest.agg(F.coalesce(F.max("id"), F.lit(0)).alias("mark"))
    enrich_row = deals.crossJoin(F.broadcast(mark)).agg(
        F.count_if(F.col("id") > 0).alias("n_input"),
        F.count_if(F.col("id") > F.col("mark")).alias("n_pending"),
    ).crossJoin(enrich_dest.agg(F.count(F.lit(1)).alias("n_done"))).select(
        F.lit("enrich").alias("job"), "n_input", "n_done", "n_pending"
    )
    classify_row = restaurants.agg(F.countDistinct("brand_id").alias("n_input")).crossJoin(
        labelled.agg(F.countDistinct("brand_id").alias("n_done"))
    ).select(F.lit("classify").alias("job"), "n_input", "n_done",
             (F.col("n_input") - F.col("n_done")).alias("n_pending"))
    return enrich_row.unionByName(classify_row)


def fold_city(name: Column) -> Column:
    """A city name without what spellings differ in: letter case, 臺 or 台, white
    space, hyphens, apostrophes, full stops and one word for city or county."""
    plain = F.translate(name, "臺ABCDEFGHIJKLMNOPQRSTUVWXYZ" + WHITESPACE + "-'.", "台abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(plain, "(city|county|市|縣)$", "")


def city_alias_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a city in the deals, Chinese or English, with the key of
    the city it names (NULL if none) and the number of deals that use it."""
    t = Tables(spark, tables_dir)
    spellings = t.deals.select("city_name").unionByName(t.english_deals.select("city_name"))
    spellings = spellings.where(F.col("city_name").isNotNull()).groupBy("city_name").agg(F.count(F.lit(1)).alias("n_deals"))
    names = t.cities.select("city_key", F.explode(F.array("city_name", "city_key")).alias("folded")).distinct()
    return spellings.withColumn("folded", fold_city(F.col("city_name"))).join(names, "folded", "left").select(
        "city_name", "city_key", "n_deals")


def attach_city_keys(deals: DataFrame, aliases: DataFrame) -> DataFrame:
    """``deals`` with the ``city_key`` of their exact ``city_name`` in a table
    made by :func:`city_alias_table`."""
    return deals.join(aliases.select("city_name", "city_key"), "city_name", "left").select(*deals.columns, "city_key")
