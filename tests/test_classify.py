import pytest
from pyspark.sql import functions as F
from dealsift.operators import classify as C
from dealsift.plans import classify as plans

REST = "brand_id long, brand string, title string, description string, promo_type string"


@pytest.mark.parametrize("text,label", [
    ("壽星送蛋糕", "免費贈送"), ("四人同行一人免費", "同行優惠"), ("壽星本人免費", "帳單折扣"), ("免費停車", "服務優惠"),
    ("打卡送禮", "活動優惠"), ("點數兩倍送", "贈送點數"), ("買一送一", "買幾送幾"),
])
def test_promo_phrases(spark, text, label):
    df = spark.createDataFrame([(1, None, None, text, None)], REST)
    row = df.select(C.promo_match(F.col("description"), F.col("promo_type")).alias("m")).first()["m"]
    assert row["promo_type"] == label


def test_rule_labels(spark):
    # made-up restaurant rows
    rows = [(1, "阿明", "好店", "沒有線索", "同行優惠"), (2, "日式拉麵", "泰式料理 定食", "整單 85 折", "x"), (3, None, None, None, None)]
    out = {r["brand_id"]: r for r in C.label_by_rules(spark.createDataFrame(rows, REST)).collect()}
    assert out[1]["cuisine_category"] == "不限制" and out[1]["promo_type"] == "同行優惠" and out[1]["restaurant_category"] == []
    assert out[2]["cuisine_category"] == "日式"
    assert out[2]["restaurant_category"] == ["簡餐", "合菜"]
    assert out[2]["promo_type"] == "帳單折扣"
    assert out[3]["promo_type"] is None and out[3]["description"] is None


def test_prompt_text(spark):
    df = spark.createDataFrame([(1, "b", None, "<p>d</p>", None)], REST)
    p = df.select(C.render_prompt(df).alias("p")).first()["p"]
    assert p == ("\n    【待處理資料】\n    - Brand: b\n    - Title: None\n    - Original Description: <p>d</p>"
                 "\n    - Original Promo Type Hint: None\n    ")


REPLIES = "brand_id long, attempt int, replied_at timestamp, error string, reply string"


def test_reply_parse_and_validate(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    # made-up model replies: valid, fenced, array, missing key, bad enum, null venue
    rows = [
        (1, 1, t, None, '{"cuisine_category":"日式","restaurant_category":[],"promo_type":"買幾送幾","description":"x"}'),
        (2, 1, t, None, '```json\n{"cuisine_category":"日式"}\n```'),
        (3, 1, t, None, "[1, 2]"),
        (4, 1, t, None, ' {"cuisine_category":"日式","restaurant_category":["火鍋"],"promo_type":"買幾送幾"} '),
        (5, 1, t, None, '{"cuisine_category":"日本料理","restaurant_category":["鍋物",null,3],"promo_type":"買幾送幾","description":"d"}'),
        (6, 1, t, "503 Service Unavailable", None),
    ]
    parsed = {r["brand_id"]: r for r in C.with_violations(C.parsed_replies(spark.createDataFrame(rows, REPLIES))).collect()}
    assert 6 not in parsed
    assert parsed[1]["parsed"] and parsed[1]["violations"] == []
    assert not parsed[2]["parsed"] and not parsed[3]["parsed"]
    assert parsed[4]["parsed"] and parsed[4]["violations"] == ["description"]
    assert parsed[5]["restaurant_category"] == ["鍋物", None, None]
    assert parsed[5]["violations"] == ["cuisine_category", "restaurant_category"]


def test_accepted_plus_rejected_cover_restaurants(spark, odd):
    r = spark.read.parquet(f"{odd}/restaurants.parquet")
    m = spark.read.parquet(f"{odd}/model_replies.parquet")
    accepted, rejected = C.labels_from_replies(r, m)
    a = {x["brand_id"] for x in accepted.collect()}
    b = {x["brand_id"] for x in rejected.collect()}
    ids = {x["brand_id"] for x in r.select("brand_id").distinct().collect()}
    assert not (a & b) and a | b == ids
    ok = {x["brand_id"] for x in plans.reply_failures(spark, odd).where("outcome = 'ok'").collect()}
    assert ok == a


def test_batch_inference_with_a_caller_model(spark, sf0001):
    # a made-up scorer standing in for a hosted model
    def factory(instruction, schema, temperature):
        assert "cuisine_category" in instruction and schema["required"] and temperature == 0.1

        def score(prompts):
            return [('{"cuisine_category":"不限制"}', None) if "Brand: None" not in p else (None, "no brand") for p in prompts]

        return score

    out = plans.batch_inference(spark, sf0001, factory)
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/restaurants.parquet").count()
    assert all((r["response"] is None) != (r["error"] is None) for r in rows)
