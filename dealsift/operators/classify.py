"""Restaurant classification: prompt rendering, a phrase-rule backend for the
four label fields, batch inference with a caller-supplied model, parsing and
validation of model replies, and the split into labelled and failed rows.

The rule backend is plain Column expressions over literal phrase arrays, so it
runs in the JVM with no Python worker. Only a caller's Python model goes
through ``mapInPandas``; it is created once per task, not once per row.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealsift import vocab
from dealsift.functions import jsonv as J
from dealsift.functions.text import clean_description, strip_ws
from dealsift.session import configure

LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("brand_id", T.LongType()),
        T.StructField("cuisine_category", T.StringType()),
        T.StructField("restaurant_category", T.ArrayType(T.StringType())),
        T.StructField("promo_type", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


def _none(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("None"))


def render_prompt(rows: DataFrame) -> Column:
    """The prompt sent for one restaurant; NULL values print as ``None``."""
    indent = "    "
    return F.concat(
        F.lit("\n" + indent + "【待處理資料】\n" + indent + "- Brand: "), _none("brand"),
        F.lit("\n" + indent + "- Title: "), _none("title"),
        F.lit("\n" + indent + "- Original Description: "), _none("description"),
        F.lit("\n" + indent + "- Original Promo Type Hint: "), _none("promo_type"),
        F.lit("\n" + indent),
    )


def restaurant_text(brand: str = "brand", title: str = "title", description: str = "description") -> Column:
    """Brand, title and description joined by single spaces, NULL as ''."""
    e = F.lit("")
    return F.concat(F.coalesce(F.col(brand), e), F.lit(" "), F.coalesce(F.col(title), e), F.lit(" "),
                    F.coalesce(F.col(description), e))


def _labels(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def cuisine_label(text: Column) -> Column:
    """The first cuisine (in taxonomy order, fallback excluded) whose name
    occurs in the text; the fallback label when none does."""
    named = [c for c in vocab.CUISINES if c != vocab.CUISINE_FALLBACK]
    found = F.filter(_labels(named), lambda c: text.contains(c))
    return F.coalesce(F.get(found, 0), F.lit(vocab.CUISINE_FALLBACK))


def venue_labels(text: Column) -> Column:
    """Every venue label whose name or defining example occurs in the text,
    once each, in taxonomy order."""
    rules = F.array(*[
        F.struct(F.lit(v).alias("label"), _labels([v, *vocab.VENUE_EXAMPLES.get(v, [])]).alias("phrases"))
        for v in vocab.VENUES
    ])
    chosen = F.filter(rules, lambda r: F.exists(r["phrases"], lambda p: text.contains(p)))
    return F.transform(chosen, lambda r: r["label"])


def _promo_phrases() -> Column:
    entries = []
    for li, label in enumerate(vocab.PROMOTIONS):
        for pi, phrase in enumerate(vocab.PROMO_PHRASES[label]):
            entries.append(F.struct(
                F.lit(-len(phrase)).alias("neg_len"), F.lit(li).alias("label_idx"), F.lit(pi).alias("phrase_idx"),
                F.lit(label).alias("label"), F.lit(phrase).alias("phrase"),
            ))
    return F.array(*entries)


def promo_match(description: Column, hint: Column) -> Column:
    """struct(promo_type, matched_phrase): the label of the longest example
    phrase found in the description (ties: label order, phrase order); else
    the hint when it is exactly a label; else NULL."""
    d = F.coalesce(description, F.lit(""))
    best = F.array_min(F.filter(_promo_phrases(), lambda p: d.contains(p["phrase"])))
    valid_hint = F.when(hint.isin(*vocab.PROMOTIONS), hint)
    return F.struct(
        F.coalesce(best["label"], valid_hint).alias("promo_type"), best["phrase"].alias("matched_phrase")
    )


def label_by_rules(rows: DataFrame) -> DataFrame:
    """The phrase-rule backend: the labelled table's columns per input row."""
    text = restaurant_text()
    return rows.select(
        "brand_id",
        cuisine_label(text).alias("cuisine_category"),
        venue_labels(text).alias("restaurant_category"),
        promo_match(F.col("description"), F.col("promo_type"))["promo_type"].alias("promo_type"),
        clean_description(F.col("description")).alias("description"),
    )


def rule_response(rows: DataFrame) -> Column:
    """The rule backend's labels as a model-style JSON reply."""
    text = restaurant_text()
    return F.to_json(F.struct(
        cuisine_label(text).alias("cuisine_category"),
        venue_labels(text).alias("restaurant_category"),
        promo_match(F.col("description"), F.col("promo_type"))["promo_type"].alias("promo_type"),
        clean_description(F.col("description")).alias("description"),
    ), {"ignoreNullFields": "false"})


# A scorer factory returns a function mapping a list of prompts to a list of
# (response, error) pairs; it is called once per task.
ScorerFactory = Callable[[str, dict, float], Callable[[list[str]], list[tuple[str | None, str | None]]]]


def batch_inference(rows: DataFrame, scorer_factory: ScorerFactory,
                    instruction: str = vocab.MODEL_INSTRUCTION,
                    response_schema: dict = vocab.RESPONSE_SCHEMA,
                    temperature: float = vocab.MODEL_TEMPERATURE,
                    concurrency: int | None = None) -> DataFrame:
    """Apply a caller-supplied model to every restaurant prompt.

    ``scorer_factory(instruction, response_schema, temperature)`` is called
    once per task on the executor and returns a function over a batch of
    prompts. Each row gets the response text or the error text. ``concurrency``
    bounds how many tasks call the model at once (via repartition)."""
    prompts = rows.select(F.col("brand_id").cast("long").alias("brand_id"), render_prompt(rows).alias("prompt"))
    if concurrency:
        prompts = prompts.repartition(concurrency)
    schema_json = json.dumps(response_schema, ensure_ascii=False)

    def run(batches):
        import json as _json

        import pandas as pd

        score = scorer_factory(instruction, _json.loads(schema_json), temperature)
        for pdf in batches:
            out = score(list(pdf["prompt"]))
            yield pd.DataFrame({
                "brand_id": pdf["brand_id"], "prompt": pdf["prompt"],
                "response": [r for r, _ in out], "error": [e for _, e in out],
            })

    return prompts.mapInPandas(run, "brand_id long, prompt string, response string, error string")


def parse_reply(reply: Column) -> tuple[Column, Column]:
    """(parsed, fields): parsed is true when the reply, without outer white
    space, is exactly one JSON object; fields is a struct of the four labels
    with wrong-typed values as NULL (list elements that are not strings too)."""
    text = strip_ws(reply)
    v = J.parse(text)
    parsed = F.coalesce(v.isNotNull() & J.single_json_text(text) & (J.vtype(v) == "object"), F.lit(False))

    def s(name: str) -> Column:
        fv = J.field(v, name)
        return F.when(parsed & (J.vtype(fv) == "string"), J.as_string(fv))

    cats = J.field(v, "restaurant_category")
    items = F.try_variant_get(v, "$.restaurant_category", "array<variant>")
    cat_list = F.when(parsed & (J.vtype(cats) == "array"), F.transform(
        items, lambda e: F.when(J.vtype(e) == "string", J.as_string(e))
    ))
    fields = F.struct(
        s("cuisine_category").alias("cuisine_category"), cat_list.alias("restaurant_category"),
        s("promo_type").alias("promo_type"), s("description").alias("description"),
    )
    return parsed, fields


def violations(cuisine: Column, venues: Column, promo: Column, description: Column) -> Column:
    """Names of the label fields that break the taxonomy or are missing, in
    field order; empty when the labels are valid."""
    bad_cuisine = cuisine.isNull() | ~cuisine.isin(*vocab.CUISINES)
    bad_venues = venues.isNull() | F.exists(venues, lambda x: x.isNull() | ~x.isin(*vocab.VENUES))
    bad_promo = promo.isNull() | ~promo.isin(*vocab.PROMOTIONS)
    return F.array_compact(F.array(
        F.when(bad_cuisine, F.lit("cuisine_category")),
        F.when(bad_venues, F.lit("restaurant_category")),
        F.when(bad_promo, F.lit("promo_type")),
        F.when(description.isNull(), F.lit("description")),
    ))


def parsed_replies(replies: DataFrame) -> DataFrame:
    """Successful replies (error NULL) with ``parsed`` and the four fields."""
    configure(replies.sparkSession)
    ok = replies.where(F.col("error").isNull())
    parsed, fields = parse_reply(F.col("reply"))
    return ok.select("brand_id", "attempt", "replied_at", parsed.alias("parsed"), fields.alias("f")).select(
        "brand_id", "attempt", "replied_at", "parsed", "f.*"
    )


def with_violations(rows: DataFrame) -> DataFrame:
    return rows.withColumn("violations", violations(
        F.col("cuisine_category"), F.col("restaurant_category"), F.col("promo_type"), F.col("description")
    ))


def reply_outcomes(restaurants: DataFrame, replies: DataFrame) -> DataFrame:
    """Per distinct restaurant: attempts, the final success (highest attempt,
    then latest reply) parsed, the last error, and the outcome:
    no_reply, all_errors, unparsable or ok."""
    configure(replies.sparkSession)
    ids = restaurants.select("brand_id").distinct()
    success_order = F.when(F.col("error").isNull(), F.struct("attempt", "replied_at"))
    per = replies.groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max_by(F.struct(F.col("reply")), success_order).alias("final"),
        F.max_by(F.col("error"), F.when(F.col("error").isNotNull(), F.struct("replied_at", "attempt"))).alias("last_error"),
        F.max(success_order).alias("final_key"),
    )
    final_parsed, final_fields = parse_reply(F.col("final.reply"))
    out = ids.join(per, "brand_id", "left").select(
        "brand_id", F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"), "last_error",
        F.col("final_key.attempt").alias("attempt"),
        F.when(F.col("final_key").isNotNull(), final_parsed).alias("parsed"),
        final_fields.alias("f"),
    )
    outcome = (
        F.when(F.col("n_attempts") == 0, "no_reply")
        .when(F.col("attempt").isNull(), "all_errors")
        .when(~F.col("parsed"), "unparsable")
        .otherwise("ok")
    )
    return out.withColumn("outcome", outcome)


RULE_LABELS = T.StructType(LABELLED_SCHEMA.fields[1:])
FINAL_REPLY = T.StructType([
    T.StructField("attempt", T.IntegerType()), T.StructField("replied_at", T.TimestampType()),
    T.StructField("parsed", T.BooleanType()), *RULE_LABELS.fields,
    T.StructField("violations", T.ArrayType(T.StringType())),
])


def final_replies(replies: DataFrame) -> DataFrame:
    """``brand_id`` and its final successful reply (highest attempt, then latest),
    parsed and checked, as a struct that orders by attempt and time."""
    configure(replies.sparkSession)
    final = replies.where(F.col("error").isNull()).groupBy("brand_id").agg(
        F.max(F.struct("attempt", "replied_at", "reply")).alias("f"))
    parsed, fields = parse_reply(F.col("f.reply"))
    rows = with_violations(final.select("brand_id", "f.attempt", "f.replied_at", parsed.alias("parsed"), fields.alias("x")).select(
        "brand_id", "attempt", "replied_at", "parsed", "x.*"))
    return rows.select("brand_id", F.struct(*FINAL_REPLY.names).cast(FINAL_REPLY).alias("reply"))


def labels_from_replies(restaurants: DataFrame, replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): accepted rows carry the four labels of the final
    successful reply and their violations; rejected rows carry the brand_id and
    the reason (no_reply, all_errors, unparsable). Together they cover every
    distinct restaurant brand_id once."""
    outcomes = reply_outcomes(restaurants, replies)
    accepted = with_violations(
        outcomes.where(F.col("outcome") == "ok").select("brand_id", "f.*")
    )
    rejected = outcomes.where(F.col("outcome") != "ok").select("brand_id", F.col("outcome").alias("reason"), "last_error")
    return accepted, rejected
