import itertools
import random

from pyspark.sql import functions as F

from dealsift.operators import clusters, matching, similarity


def _jaccard(a, b, k=5):
    sa = {a[i:i + k] for i in range(len(a) - k + 1)}
    sb = {b[i:i + k] for i in range(len(b) - k + 1)}
    return len(sa & sb) / len(sa | sb)


def test_near_duplicates_against_all_pairs(spark):
    rnd = random.Random(11)
    alphabet = "壽星優惠生日免費火鍋燒肉咖啡甜點套餐蛋糕折扣"
    base = ["".join(rnd.choice(alphabet) for _ in range(400)) for _ in range(6)]
    docs = []
    for i, b in enumerate(base):
        docs.append((f"u{i}a", b))
        docs.append((f"u{i}b", b))
        docs.append((f"u{i}c", b[:380] + "".join(rnd.choice(alphabet) for _ in range(20))))
        docs.append((f"u{i}d", b[:200] + "".join(rnd.choice(alphabet) for _ in range(200))))
    df = spark.createDataFrame(docs, "doc string, text string")
    got = {(r["doc_a"], r["doc_b"]): r["jaccard"] for r in similarity.near_duplicates(df, threshold=0.8).collect()}
    exact = {}
    for (a, ta), (b, tb) in itertools.combinations(sorted(docs), 2):
        exact[(a, b)] = _jaccard(ta, tb)
    high = [p for p, j in exact.items() if j >= 0.9]
    assert high and sum(p in got for p in high) >= 0.95 * len(high)
    for p, j in got.items():
        assert exact[p] >= 0.7 and abs(exact[p] - j) <= 0.05


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 3)
    members = spark.createDataFrame([("g", f"u{i:02}") for i in range(20)] + [("h", "x"), ("h", "y"), ("i", "z")], "g string, item string")
    got = sorted(tuple(r) for r in similarity.pairs_within(members, "g", "item").collect())
    items = [f"u{i:02}" for i in range(20)]
    assert got == [("g", a, b) for a, b in itertools.combinations(items, 2)] + [("h", "x", "y")]


def test_connected_components_against_union_find(spark):
    edges = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("d", "k3"), ("e", None), ("f", "k4"), ("g", "k4"), ("c", "k5"), ("h", "k5")]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r["node"]: r["component"] for r in clusters.connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "h": "a", "d": "d", "e": "e", "f": "f", "g": "f"}


def test_dictionary_scan_against_substring_search(spark):
    texts = [("p1", "阿明火鍋好吃，阿明火鍋"), ("p2", "小華咖啡與阿明"), ("p3", None), ("p4", ""), ("p5", "火"), ("p6", "a😀bcd😀")]
    names = ["阿明火鍋", "明火鍋好吃", "😀b", "bcd😀", "cd😀x", "阿明", "小華咖啡", "不存在", "火鍋"]
    got = sorted(tuple(r) for r in matching.find_names(
        spark.createDataFrame(texts, "doc string, text string"),
        spark.createDataFrame([(n,) for n in names], "name string")).collect())
    exp = sorted((d, n) for d, t in texts if t for n in names if n in t)
    assert got == exp


def test_chain_clusters_laws(spark, sf001):
    from dealsift.plans import insight

    rows = insight.brand_chain_clusters(spark, sf001).collect()
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r["cluster_id"], []).append(r["place_id"])
    for cid, members in by_cluster.items():
        assert cid == min(members)
        assert all(r["cluster_size"] == len(by_cluster[r["cluster_id"]]) for r in rows if r["cluster_id"] == cid)


def test_long_chain_is_one_component(spark):
    from dealsift.operators.clusters import connected_components

    edges = spark.range(150).selectExpr("concat('n', lpad(string((id * 37) % 150), 3, '0')) as node", "explode(array(id, id + 1)) as key")
    assert connected_components(edges).select("component").distinct().collect() == [("n000",)]


def test_one_branch_part_is_removed(spark):
    from dealsift.plans.insight import chain_name

    names = {"小明(信義店) 台北店": "小明(信義店)", "小明 (信義店)": "小明 ", "小明(信義店)": "小明", "小明（信義店）": "小明（信義店）", "小店": "小店"}
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r[0]: r[1] for r in df.select("n", chain_name(F.col("n"))).collect()} == names
