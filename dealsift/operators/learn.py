"""Text classifiers trained on model labels with Spark ML.

Restaurant text (brand, title, description) has no word boundaries, so
features are binary character unigrams and bigrams (hashed), plus one
indicator per taxonomy keyword (label names and example phrases) found in the
text. A single label (cuisine, promotion) uses one multinomial logistic
regression; a set of labels (venue formats) uses one binary logistic
regression per label. Training and prediction are Spark ML stages; nothing is
collected except the metrics row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.feature import HashingTF, NGram, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealsift import vocab
from dealsift.operators.classify import restaurant_text

NUM_FEATURES = 1 << 14
REG_PARAM = 0.01
MAX_ITER = 30

# Keywords whose presence is a feature: every label name and example phrase.
KEYWORDS = list(dict.fromkeys(
    [c for c in vocab.CUISINES if c != vocab.CUISINE_FALLBACK]
    + vocab.VENUES
    + [p for v in vocab.VENUES for p in vocab.VENUE_EXAMPLES.get(v, [])]
    + [p for lab in vocab.PROMOTIONS for p in vocab.PROMO_PHRASES[lab]]
))
TEST_MODULUS = 5


def split_column(brand_id: Column, label: Column) -> Column:
    """'test' when brand_id % 5 = 0, else 'train'; 'unlabelled' without a label."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(brand_id % TEST_MODULUS == 0, "test")
        .otherwise("train")
    )


def featurize(rows: DataFrame) -> DataFrame:
    """Add ``chars``: the characters of the restaurant text (bigrams follow in the pipeline)."""
    text = restaurant_text()
    chars = F.filter(F.split(text, ""), lambda c: c != " ")
    keywords = F.array(*[F.when(text.contains(k), 1.0).otherwise(0.0) for k in KEYWORDS])
    return rows.withColumn("chars", chars).withColumn("kw", vector_from(keywords))


def vector_from(values: Column) -> Column:
    return array_to_vector(values)


def _features_pipeline() -> Pipeline:
    return Pipeline(stages=[
        NGram(n=2, inputCol="chars", outputCol="bigrams"),
        HashingTF(inputCol="chars", outputCol="tf1", numFeatures=NUM_FEATURES, binary=True),
        HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=NUM_FEATURES, binary=True),
        VectorAssembler(inputCols=["kw", "tf1", "tf2"], outputCol="features"),
    ])


def train_single_label(rows: DataFrame, label_col: str, allowed: list[str], fallback: str | None = None) -> tuple[DataFrame, PipelineModel, float | None]:
    """Train on labelled train rows and predict every row.

    ``rows`` holds brand_id, brand, title, description and ``label_col``
    (NULL when unlabelled). Returns (predictions with brand_id, split,
    predicted), the fitted model, and accuracy over labelled test rows."""
    data = featurize(rows).withColumn("split", split_column(F.col("brand_id"), F.col(label_col))).cache()
    train = data.where(F.col("split") == "train")
    stages = [
        _features_pipeline(),
        StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=REG_PARAM, maxIter=MAX_ITER,
                           family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[1].labels
    scored = model.stages[0].transform(data)
    scored = model.stages[2].transform(scored)
    idx_to_label = F.array(*[F.lit(x) for x in labels])
    predicted = F.get(idx_to_label, F.col("prediction").cast("int"))
    default = fallback if fallback is not None else (allowed[0] if allowed else None)
    predicted = F.when(predicted.isin(*allowed), predicted).otherwise(F.lit(default))
    out = scored.select("brand_id", "split", predicted.alias("predicted"), F.col(label_col).alias("label"))
    acc_row = out.where(F.col("split") == "test").agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("acc")
    ).first()
    return out.select("brand_id", "split", "predicted"), model, acc_row["acc"] if acc_row else None


def train_multi_label(rows: DataFrame, label_col: str, allowed: list[str],
                      threshold: float = 0.3) -> tuple[DataFrame, PipelineModel, float | None]:
    """Learn a set of labels with one multinomial model over (row, label)
    pairs; a row is predicted every label whose probability reaches
    ``threshold``, in ``allowed`` order. Returns predictions, the model and the
    micro-averaged F1 over labelled test rows."""
    data = featurize(rows).withColumn("split", split_column(F.col("brand_id"), F.col(label_col))).cache()
    train = data.where(F.col("split") == "train").withColumn("one_label", F.explode(label_col))
    stages = [
        _features_pipeline(),
        StringIndexer(inputCol="one_label", outputCol="label", handleInvalid="skip"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=REG_PARAM, maxIter=MAX_ITER,
                           family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[1].labels
    scored = model.stages[2].transform(model.stages[0].transform(data))
    probs = vector_to_array(F.col("probability"))
    picked = F.array_compact(F.array(*[
        F.when((F.get(probs, labels.index(v)) >= threshold), F.lit(v)) for v in allowed if v in labels
    ])) if labels else F.array().cast("array<string>")
    out = scored.select("brand_id", "split", picked.alias("predicted"), F.col(label_col).alias("label"))
    truth = F.array_distinct(F.col("label"))
    stats = out.where(F.col("split") == "test").agg(
        F.sum(F.size(F.array_intersect("predicted", truth))).alias("tp"),
        F.sum(F.size(F.array_except("predicted", truth))).alias("fp"),
        F.sum(F.size(F.array_except(truth, "predicted"))).alias("fn"),
    ).first()
    tp, fp, fn = (stats["tp"] or 0), (stats["fp"] or 0), (stats["fn"] or 0)
    f1 = (2 * tp / (2 * tp + fp + fn)) if (2 * tp + fp + fn) else None
    return out.select("brand_id", "split", "predicted"), model, f1
