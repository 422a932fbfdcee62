"""Streaming jobs over landing folders built by the tests: restarts, repeats and replays."""

from __future__ import annotations

import datetime as dt

from row_compare import assert_same_rows
from tidemark.operators.scd1 import merge_scd1
from tidemark.plans.products import ATTRIBUTES, KEY, PRODUCT_COLUMNS
from tidemark.streaming import  product_merge

LINE_SCHEMA = "line_id bigint, file_name string, landed_at timestamp, line_no int, line string"
HEADER = "employee_id,first_name,last_name,department,salary,hire_date,location"


def _file(spark, name, day, body_lines):
    """A made-up landed employee file: header plus the given lines."""
    rows = [(day * 100 + i, name, dt.datetime(2024, 1, day), i + 1, text)
            for i, text in enumerate([HEADER, *body_lines])]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _merge_all(spark, landing, schema, target, checkpoint, **options):
    product_merge.start_product_merge(spark, landing, schema, target, checkpoint, trigger={"availableNow": True},
                                      **options).awaitTermination()


def test_product_merge_resumes_and_survives_replay(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/product_feed.parquet")
    landing, target, checkpoint = str(tmp_path / "landing"), str(tmp_path / "target"), str(tmp_path / "cp")
    cut = dt.datetime(2023, 9, 1)
    for part in (feed.where(feed.loaded_at <= cut), feed.where(feed.loaded_at > cut)):
        part.write.parquet(landing, mode="append")
        _merge_all(spark, landing, feed.schema, target, checkpoint)
    expected = merge_scd1(None, feed, KEY, ATTRIBUTES).collect()
    assert_same_rows(product_merge.read_dimension(spark, target), expected)
    # The second merge run again, as after a failure, writes the same dimension.
    before = product_merge._stored(spark, target, 1)
    again = product_merge.merge_arrived(before, feed.where(feed.loaded_at > cut), feed)
    assert_same_rows(again.select(*PRODUCT_COLUMNS), expected)


def _product_load(spark, at, rows):
    """Made-up product rows of one load: (row id, product id, price)."""
    return spark.createDataFrame(
        [(i, f"load{at}.csv", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, at), i, p, "n", "c", price, 1.0, "s", 1.0)
         for i, p, price in rows],
        "row_id bigint, file_name string, extract_date date, loaded_at timestamp, line_no int, productid string, "
        "productname string, category string, price double, stockquantity double, supplier string, rating double")


def test_load_in_parts_and_late_load_merge_as_if_whole_and_in_order(spark, tmp_path):
    landing, target, checkpoint = str(tmp_path / "landing"), str(tmp_path / "target"), str(tmp_path / "cp")
    part_one = _product_load(spark, 5, [(10, "a", 1.0), (11, None, 7.0)])
    part_two = _product_load(spark, 5, [(12, "a", 2.0)])
    later = _product_load(spark, 8, [(20, "a", None), (21, "b", 3.0), (22, "d", 1.0)])
    late = _product_load(spark, 3, [(1, "c", 5.0), (2, "b", 4.0), (3, "a", 9.0)])
    everything = part_one
    for n, part in enumerate((part_one, later, part_two, late)):
        part.coalesce(1).write.parquet(landing, mode="append")
        _merge_all(spark, landing, part.schema, target, checkpoint, max_files_per_trigger=1)
        everything = everything.unionByName(part) if n else part
        assert_same_rows(product_merge.read_dimension(spark, target),
                         merge_scd1(None, everything, KEY, ATTRIBUTES).collect())


def test_split_loads_merge_as_if_whole_and_old_dimensions_go(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/product_feed.parquet")
    landing, target, checkpoint = str(tmp_path / "landing"), str(tmp_path / "target"), str(tmp_path / "cp")
    feed.repartition(5).write.parquet(landing)
    _merge_all(spark, landing, feed.schema, target, checkpoint, max_files_per_trigger=1)
    assert len(list((tmp_path / "target").glob("batch_id=*"))) == 3
    assert_same_rows(product_merge.read_dimension(spark, target), merge_scd1(None, feed, KEY, ATTRIBUTES).collect())


def test_loads_of_one_minute_merge_as_one(spark, tmp_path):
    landing, target, checkpoint = str(tmp_path / "landing"), str(tmp_path / "target"), str(tmp_path / "cp")
    first = _product_load(spark, 5, [(1, "a", 1.0)])
    second = first.selectExpr("row_id + 1 AS row_id", "'other.csv' AS file_name", "extract_date",
                              "loaded_at + INTERVAL 30 SECONDS AS loaded_at", "line_no", "productid", "productname",
                              "category", "2D AS price", "stockquantity", "supplier", "rating")
    first.unionByName(second).write.parquet(landing)
    _merge_all(spark, landing, first.schema, target, checkpoint, per_minute=True)
    assert [r.price for r in product_merge.read_dimension(spark, target).collect()] == [2.0]
