"""Analytics over the harvest, deals and labels: approximate distinct posts,
heavy-hitter brands, near-duplicate posts, chain clusters of the place
directory, and text classifiers trained on model labels."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsift import vocab
from dealsift.functions.text import norm_text
from dealsift.operators import clusters, discover, extract, learn, similarity
from dealsift.plans.classify import valid_model_labels
from dealsift.session import fresh_dir
from dealsift.sources.tables import Tables

log = logging.getLogger(__name__)


def approx_distinct_urls_per_city(spark: SparkSession, tables_dir: str, site: str = vocab.SITE,
                                  rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct on-site posts returned per city."""
    hits = discover.onsite_hits(discover.flatten_hits(Tables(spark, tables_dir).search_results), site)
    return hits.groupBy("city_key").agg(F.approx_count_distinct("url", rsd).cast("long").alias("n_urls"))


def heavy_hitter_brands(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Brands holding at least ``share`` of all deals. Counts are exact: a
    grouped count with map-side combining is as cheap as a sketch here and
    absorbs the hot chain brand before the shuffle."""
    names = Tables(spark, tables_dir).deals.select(norm_text(F.col("brand")).alias("name")).where(F.col("name") != "")
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("est_count"))
    total = names.agg(F.count(F.lit(1)).alias("n"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("est_count") >= F.col("n") * share).select("name", "est_count")


def near_duplicate_pages(spark: SparkSession, tables_dir: str, min_chars: int = 200, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct post URLs whose latest visible text is nearly the same."""
    texts = extract.latest_text_by_url(Tables(spark, tables_dir).blog_pages, min_chars)
    pairs = similarity.near_duplicates(texts.select(F.col("url").alias("doc"), F.col("content").alias("text")),
                                       k=5, threshold=threshold)
    return pairs.select(F.col("doc_a").alias("url_a"), F.col("doc_b").alias("url_b"), "jaccard")


def chain_name(name_col) -> F.Column:
    """norm(name) without one trailing branch part: a space then characters
    ending in 店, or a part in brackets that ends in 店."""
    return F.regexp_replace(norm_text(name_col), r"( +[^ ]*店|\([^()]*店\))$", "")


def brand_chain_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory places grouped into chains: connected through a shared chain
    name or a shared normalised address."""
    places = Tables(spark, tables_dir).places.select(
        "place_id", chain_name(F.col("name")).alias("chain"), norm_text(F.col("formatted_address")).alias("addr")
    )
    edges = places.select(
        F.col("place_id").alias("node"),
        F.explode(F.array(
            F.when(F.col("chain") != "", F.concat(F.lit("c:"), "chain")),
            F.when(F.col("addr") != "", F.concat(F.lit("a:"), "addr")),
        )).alias("key"),
    )
    comp = clusters.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        places.join(comp.withColumnRenamed("node", "place_id"), "place_id")
        .join(sizes, "component")
        .select("place_id", "chain", F.col("component").alias("cluster_id"), "cluster_size")
    )


def _training_rows(t: Tables, label_expr, label_name: str) -> DataFrame:
    labels = valid_model_labels(t).select("brand_id", label_expr.alias(label_name))
    rest = t.restaurants.dropDuplicates(["brand_id"]).select("brand_id", "brand", "title", "description")
    return rest.join(labels, "brand_id", "left")


def _save(spark: SparkSession, name: str, model, metric_name: str, metric) -> str:
    out = fresh_dir(spark, name)
    model.write().overwrite().save(os.path.join(out, "model"))
    spark.createDataFrame([(metric_name, float(metric) if metric is not None else None)], "metric string, value double") \
        .write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    log.info("%s: %s = %s (model and metrics in %s)", name, metric_name, metric, out)
    return out


def promo_classifier_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion type learned from restaurant text; predicted for every restaurant."""
    t = Tables(spark, tables_dir)
    rows = _training_rows(t, F.col("promo_type"), "label_value")
    preds, model, acc = learn.train_single_label(rows, "label_value", vocab.PROMOTIONS)
    _save(spark, "promo_classifier", model, "test_accuracy", acc)
    return preds


def cuisine_classifier_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuisine learned from restaurant text; predicted for every restaurant."""
    t = Tables(spark, tables_dir)
    rows = _training_rows(t, F.col("cuisine_category"), "label_value")
    preds, model, acc = learn.train_single_label(rows, "label_value", vocab.CUISINES, fallback=vocab.CUISINE_FALLBACK)
    _save(spark, "cuisine_classifier", model, "test_accuracy", acc)
    return preds


def venue_multilabel_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue formats learned from restaurant text; predicted for every restaurant."""
    t = Tables(spark, tables_dir)
    rows = _training_rows(t, F.array_distinct("restaurant_category"), "label_value")
    preds, model, f1 = learn.train_multi_label(rows, "label_value", vocab.VENUES)
    _save(spark, "venue_classifier", model, "test_micro_f1", f1)
    return preds
