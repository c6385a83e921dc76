"""Classify jobs over ``restaurants`` and recorded ``model_replies``: prompt
rendering, the phrase-rule backend, batch inference, reply parsing and
validation, the labelled-table jobs and the label reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsift.functions.text import clean_description
from dealsift.operators import classify as C
from dealsift.session import fresh_dir
from dealsift.sources import sinks
from dealsift.sources.keyed import KeyedTable
from dealsift.sources.tables import Tables


def prompt_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classification prompt of every restaurant row."""
    r = Tables(spark, tables_dir).restaurants
    return r.select("brand_id", C.render_prompt(r).alias("prompt"))


def batch_inference(spark: SparkSession, tables_dir: str, scorer_factory: C.ScorerFactory | None = None) -> DataFrame:
    """Every restaurant prompt with the model's response or error. Without a
    caller-supplied model, the phrase-rule backend answers in the model's JSON
    format (computed in the JVM)."""
    r = Tables(spark, tables_dir).restaurants
    if scorer_factory is not None:
        return C.batch_inference(r, scorer_factory)
    return r.select(
        "brand_id", C.render_prompt(r).alias("prompt"), C.rule_response(r).alias("response"),
        F.lit(None).cast("string").alias("error"),
    )


def cuisine_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule backend: cuisine label of every restaurant row."""
    r = Tables(spark, tables_dir).restaurants
    return r.select("brand_id", C.cuisine_label(C.restaurant_text()).alias("cuisine_category"))


def venue_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule backend: venue formats of every restaurant row."""
    r = Tables(spark, tables_dir).restaurants
    return r.select("brand_id", C.venue_labels(C.restaurant_text()).alias("restaurant_category"))


def promo_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule backend: promotion type and the phrase that decided it."""
    r = Tables(spark, tables_dir).restaurants
    m = C.promo_match(F.col("description"), F.col("promo_type"))
    return r.select("brand_id", m["promo_type"].alias("promo_type"), m["matched_phrase"].alias("matched_phrase"))


def description_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule backend: cleaned description (markup and garbage removed, 100 chars)."""
    r = Tables(spark, tables_dir).restaurants
    return r.select("brand_id", clean_description(F.col("description")).alias("description"))


def reply_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four label fields of every successful model reply."""
    return C.parsed_replies(Tables(spark, tables_dir).model_replies)


def label_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxonomy violations of every parsed reply."""
    rows = C.with_violations(C.parsed_replies(Tables(spark, tables_dir).model_replies).where("parsed"))
    return rows.select("brand_id", "attempt", "replied_at", "violations",
                       (F.size("violations") == 0).alias("valid"))


def reply_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each restaurant's model calls, so failures can be retried."""
    t = Tables(spark, tables_dir)
    return C.reply_outcomes(t.restaurants, t.model_replies).select("brand_id", "outcome", "n_attempts", "last_error")


def classify_restaurants_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole classify job with the phrase-rule backend."""
    return C.label_by_rules(Tables(spark, tables_dir).restaurants)


def run_classify_job(labelled: DataFrame, table_path: str, mode: str = "append") -> None:
    """Write labelled rows with the declared schema; append by default or
    overwrite on request. Write errors fail the job."""
    sinks.write_table(labelled, table_path, mode, C.LABELLED_SCHEMA)


def run_reply_classify_job(restaurants: DataFrame, replies: DataFrame, table_path: str,
                           reject_path: str, mode: str = "append") -> tuple[DataFrame, DataFrame]:
    """Label restaurants from recorded replies: accepted rows go to the
    labelled table, rejected brand_ids with a reason to ``reject_path``."""
    accepted, rejected = C.labels_from_replies(restaurants, replies)
    sinks.write_table(rejected, reject_path, "append")
    run_classify_job(accepted, table_path, mode)
    return accepted, rejected


def classify_restaurants_from_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of each restaurant's final successful reply, with violations."""
    t = Tables(spark, tables_dir)
    accepted, _ = C.labels_from_replies(t.restaurants, t.model_replies)
    return accepted


def valid_model_labels(t: Tables) -> DataFrame:
    accepted, _ = C.labels_from_replies(t.restaurants, t.model_replies)
    return accepted.where(F.size("violations") == 0)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants per label among valid model labels, with shares."""
    valid = valid_model_labels(Tables(spark, tables_dir)).cache()
    n = valid.select("brand_id").distinct().count()
    longs = valid.select(
        "brand_id",
        F.explode(F.array_union(
            F.array(
                F.struct(F.lit("cuisine").alias("dimension"), F.col("cuisine_category").alias("label")),
                F.struct(F.lit("promo").alias("dimension"), F.col("promo_type").alias("label")),
            ),
            F.transform(F.array_distinct("restaurant_category"),
                        lambda v: F.struct(F.lit("venue").alias("dimension"), v.alias("label"))),
        )).alias("d"),
    ).select("brand_id", "d.dimension", "d.label")
    out = longs.groupBy("dimension", "label").agg(F.countDistinct("brand_id").alias("n_brands"))
    return out.withColumn("share", F.col("n_brands") / F.lit(float(n) if n else None))


def rule_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the rule backend with valid model labels per restaurant."""
    t = Tables(spark, tables_dir)
    rules = C.label_by_rules(t.restaurants).dropDuplicates(["brand_id"]).select(
        "brand_id", F.col("cuisine_category").alias("r_cuisine"), F.col("promo_type").alias("r_promo"),
        F.array_distinct("restaurant_category").alias("r_venues"),
    )
    model = valid_model_labels(t).select(
        "brand_id", F.col("cuisine_category").alias("m_cuisine"), F.col("promo_type").alias("m_promo"),
        F.array_distinct("restaurant_category").alias("m_venues"),
    )
    inter = F.size(F.array_intersect("r_venues", "m_venues"))
    union = F.size(F.array_union("r_venues", "m_venues"))
    return rules.join(model, "brand_id").select(
        "brand_id",
        (F.col("r_cuisine") == F.col("m_cuisine")).alias("cuisine_agree"),
        F.coalesce(F.col("r_promo") == F.col("m_promo"), F.lit(False)).alias("promo_agree"),
        F.when(union == 0, F.lit(1.0)).otherwise(inter / union).alias("venue_jaccard"),
    )



def _label_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["brand_id"])


def _newest_labels(rows: DataFrame) -> DataFrame:
    """One row per brand: the rule labels stored last, and the final reply."""
    return rows.groupBy("brand_id").agg(
        F.max_by("rules", F.when(F.col("rules").isNotNull(), F.col("fresh"))).alias("rules"), F.max("reply").alias("reply"))


def store_rule_labels(restaurants: DataFrame, path: str) -> None:
    """Store the rule labels of restaurants in the label table at ``path``; model
    labels already there stay."""
    labels = C.label_by_rules(restaurants).dropDuplicates(["brand_id"])
    rows = labels.select("brand_id", F.struct(*labels.columns[1:]).alias("rules"), F.lit(None).cast(C.FINAL_REPLY).alias("reply"))
    _label_table(restaurants.sparkSession, path).merge(rows, _newest_labels)


def merge_reply_labels(replies: DataFrame, path: str) -> None:
    """Merge model replies into the label table at ``path``. Of each restaurant the
    successful reply with the highest attempt counts, however replies are split into
    batches and in whatever order they come; merging one again changes nothing."""
    rows = C.final_replies(replies).select("brand_id", F.lit(None).cast(C.RULE_LABELS).alias("rules"), "reply")
    _label_table(replies.sparkSession, path).merge(rows, _newest_labels)


def stored_labels(spark: SparkSession, path: str) -> DataFrame:
    """Every restaurant of the label table: its model labels if they are valid, else
    its rule labels. Replies for unknown restaurants wait until these are stored."""
    rows = _label_table(spark, path).read().where(F.col("rules").isNotNull())
    valid = F.coalesce(F.col("reply.parsed") & (F.size("reply.violations") == 0), F.lit(False))
    return rows.select("brand_id", *[F.when(valid, F.col(f"reply.{c}")).otherwise(F.col(f"rules.{c}")).alias(c) for c in (
        "cuisine_category", "restaurant_category", "promo_type", "description")],
        F.when(valid, "model").otherwise("rules").alias("label_source"))


def stored_replies(spark: SparkSession, path: str) -> DataFrame:
    """The labels of every final reply in the label table that could be parsed."""
    return _label_table(spark, path).read().where("reply.parsed").select("brand_id", "reply.*").drop("replied_at", "parsed")


def restaurant_label_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored label row per restaurant, by rules until a valid model label comes."""
    t = Tables(spark, tables_dir)
    path = fresh_dir(spark, "labels")
    store_rule_labels(t.restaurants, path)
    merge_reply_labels(t.model_replies, path)
    return stored_labels(spark, path)
