import os

from dealsift.operators import conform
from dealsift.plans import harvest, load
from dealsift.sources.ndjson import read_ndjson_lines, write_ndjson_files
from dealsift.sources.tables import Tables


def _rows(df):
    return sorted(str(r) for r in df.select(*sorted(df.columns)).collect())


def test_files_have_exact_names_and_are_replaced(spark, scratch):
    def write(rows):
        write_ndjson_files(spark.createDataFrame(rows, "file_name string, n int, line string"), scratch, ["n"])

    write([("a.ndjson", 2, "二"), ("a.ndjson", 1, "one"), ("b.ndjson", 1, "x")])
    write([("b.ndjson", i, f"y{i}") for i in range(3)])
    assert sorted(n for n in os.listdir(scratch) if not n.startswith(".")) == ["a.ndjson", "b.ndjson"]
    with open(os.path.join(scratch, "a.ndjson"), encoding="utf-8") as file:
        assert file.read() == "one\n二\n"
    got = sorted(tuple(r) for r in read_ndjson_lines(spark, scratch).collect())
    assert got == [("a.ndjson", 1, "one"), ("a.ndjson", 2, "二")] + [("b.ndjson", i + 1, f"y{i}") for i in range(3)]


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark, scratch):
    with open(os.path.join(scratch, "big.ndjson"), "w", encoding="utf-8") as file:
        file.writelines(f"line {i} {'x' * (i % 50)}\n" for i in range(1, 2001))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_ndjson_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 2000 and all(r["line"].split()[1] == str(r["line_no"]) for r in rows)


def test_merging_in_any_split_and_order(spark, sf0001, scratch):
    accepted, _ = conform.load_lines(Tables(spark, sf0001).feed_lines)
    accepted = accepted.checkpoint()
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    load.merge_records(accepted, whole)
    for part in (accepted.where("line_no % 2 = 1"), accepted.where("line_no % 2 = 0"), accepted):
        load.merge_records(part, parts)
    assert _rows(load.merged_records(spark, parts)) == _rows(load.merged_records(spark, whole))


def test_harvest_comes_back_from_its_files(spark, sf0001):
    table = {(r["city_key"], r["source_url"]): r for r in load.harvest_to_deals_raw(spark, sf0001).collect()}
    articles = harvest.harvest_city_articles(spark, sf0001).collect()
    assert articles and {(a["city_key"], a["source_url"]) for a in articles} == set(table)
    assert sum(r["n_versions"] for r in table.values()) == len(articles)
    for a in articles:
        assert table[a["city_key"], a["source_url"]]["description"] == a["description"]
