"""Run partitions, row validation, keywords of symbols, and ties among frequent titles."""

import datetime as dt

from marktspur.operators import approx, deals
from marktspur.operators.maintenance import validate_tables, without_violations
from marktspur.schemas import CATEGORIES, LISTINGS, TABLES
from marktspur.sources.tables import read_runs, write_runs


def test_run_partitions_keep_types_and_forget_withdrawn_rows(spark, tmp_path):
    path = str(tmp_path / "alerts")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "run_id long, title string")
    assert read_runs(spark, path, rows.schema).count() == 0
    write_runs(rows, path)
    write_runs(rows.where("run_id = 1"), path, spark.createDataFrame([(1,), (2,)], "run_id long"))
    got = read_runs(spark, path, rows.schema)
    assert got.dtypes == rows.dtypes and sorted(map(tuple, got.collect())) == [(1, "a"), (3, "c")]
    nothing = str(tmp_path / "nothing")
    write_runs(rows.limit(0), nothing)
    assert read_runs(spark, nothing, rows.schema).count() == 0


def test_rows_of_runs_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(40).selectExpr("id % 3 AS run_id", "id").mapInArrow(count, "run_id long, id long")
    write_runs(rows, str(tmp_path / "rows"), spark.range(5).toDF("run_id"))
    assert computed.value == 40 and read_runs(spark, str(tmp_path / "rows"), rows.schema).count() == 40


def test_exactly_the_violating_rows_go(spark):
    loose = lambda schema: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    categories = spark.createDataFrame(
        [(1, "142", "A", "u", 2), (2, "142", "B", "u", 2), (142, "7", "C", "u", 2), (None, "8", "D", "u", 2), (5, "9", "E", "u", 2)],
        loose(CATEGORIES))
    now = dt.datetime(2026, 3, 1)

    def listing(name, category):
        known = {"listing_id": name, "category_id": category, "title": "t", "first_seen_at": now, "last_seen_at": now,
                 "status": "active", "is_topad": False}
        return tuple(known.get(f.name, None if f.nullable else "x") for f in LISTINGS)

    listings = spark.createDataFrame([listing("a", 5), listing("b", 99), listing("c", 142)], loose(LISTINGS))
    tables = {"categories": categories, "listings": listings}
    clean = without_violations(tables, validate_tables(tables))
    assert sorted(r.id for r in clean["categories"].collect()) == [5, 142]
    assert sorted(r.listing_id for r in clean["listings"].collect()) == ["a", "c"]


def test_each_rule_reports_its_row_once(spark):
    # Made-up rows: one for each rule and table, beside a sound one.
    now, values = dt.datetime(2026, 3, 1), {"run_id": 1, "category_id": 1, "keyword_id": 1, "id": 1, "listing_id": "a"}
    sample = {"bigint": 1, "int": 1, "timestamp": now, "boolean": True, "array<string>": [], "string": "x"}

    def rows(name, *changes):
        schema = TABLES[name]
        sound = {f.name: values.get(f.name, None if f.nullable else sample[f.dataType.simpleString()]) for f in schema}
        loose = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        return spark.createDataFrame([tuple({**sound, **change}[f.name] for f in schema) for change in ({}, *changes)], loose)

    keyed = lambda n, **more: {"id": n, **more}
    tables = {
        "categories": rows("categories", keyed(2, category_code="ü" * 51), keyed(3, category_code="y", category_name="n" * 101),
                           keyed(4, category_code="ü" * 50, category_name="n" * 100)),
        "search_keywords": rows("search_keywords", keyed(2, keyword="k" * 101), keyed(3, keyword="X"), keyed(3, keyword="X ")),
        "scrape_runs": rows("scrape_runs", keyed(2, run_type="t" * 51)),
        "listings": rows("listings", {"listing_id": "b", "status": "s" * 21}, {"listing_id": "c", "reposted_as_id": "gone"},
                         {"listing_id": "d", "seller_rating": "r" * 51}, {"listing_id": "e", "title": None}),
        "target_outcomes": rows("target_outcomes", {"run_id": 9, "target_type": "keyword"}),
        "raw_pages": rows("raw_pages", {"url": None, "page_num": 7}),
        "page_items": rows("page_items", {"category_id": 9}),
        "keyword_items": rows("keyword_items", {"keyword_id": 9}, {"item_idx": 5, "run_id": 8}, {"item_idx": 6, "observed_at": None}, {}),
    }
    assert sorted(map(tuple, validate_tables(tables).collect())) == sorted([
        ("categories", "too_long", "category_code", "2"), ("categories", "too_long", "category_name", "3"),
        ("search_keywords", "too_long", "keyword", "2"), ("search_keywords", "duplicate_key", "id", "3"),
        ("scrape_runs", "too_long", "run_type", "2"), ("listings", "too_long", "status", "b"),
        ("listings", "orphan", "reposted_as_id", "c"), ("listings", "too_long", "seller_rating", "d"),
        ("listings", "not_null", "title", "e"), ("target_outcomes", "orphan", "run_id", "9/keyword/1"),
        ("raw_pages", "not_null", "url", "1/x/1/7"), ("page_items", "orphan", "category_id", "1/9/1/1"),
        ("keyword_items", "orphan", "keyword_id", "1/9/1"), ("keyword_items", "orphan", "run_id", "8/1/5"),
        ("keyword_items", "not_null", "observed_at", "1/1/6")])


def test_keywords_without_word_characters(spark):
    titles = spark.createDataFrame([("1", "Tisch&Stuhl"), ("2", "Tisch & Stuhl"), ("3", "&"), ("4", "a&b &c"), ("5", "C++ Buch")],
                                   "listing_id string, title string")
    keywords = spark.createDataFrame([(7, "&"), (8, " & "), (9, "stuhl")], "keyword_id long, keyword_lc string")
    got = {tuple(r) for r in deals.title_keyword_matches(titles, keywords).collect()}
    assert got == {("1", 7), ("4", 7), ("2", 8), ("1", 9), ("2", 9)}


def test_ties_among_frequent_titles_go_by_title(spark):
    names = [f"title {i:02d}" for i in range(40)]
    listings = spark.createDataFrame([(str(i), 1, n) for i, n in enumerate(names * 2 + ["often"] * 5)],
                                     "listing_id string, category_id long, title string")
    categories = spark.createDataFrame([(1, "A")], "id long, category_name string")
    got = approx.approx_title_heavy_hitters(listings, categories, k=6).collect()
    assert [(r.clean_title, r.est_count) for r in got] == [("often", 5), *((n, 2) for n in names[:5])]
