"""Ranking, multiset and ordering operators on small made-up inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.multiset import expand_counts, multiset_difference
from tidemark.operators.ordered_prefix import first_rows_in_order, with_global_row_number
from tidemark.operators.ranking import bottom_k, rank_order, rows_at_extreme, top_k


def test_nulls_rank_above_numbers(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0), (None, 3.0)], "k string, v double")
    assert [r.k for r in top_k(df, "v", 3, ["k"]).collect()] == ["b", "c", None]
    assert [r.k for r in bottom_k(df, "v", 4, ["k"]).collect()] == ["a", "c", None, "b"]


def test_extreme_keeps_ties_and_skips_null(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", None), ("c", 3.0), ("c", 3.0), ("d", 1.0)], "k string, v double")
    assert sorted(r.k for r in rows_at_extreme(df, "v", largest=True).collect()) == ["a", "c", "c"]
    assert [r.k for r in rows_at_extreme(df, "v", largest=False).collect()] == ["d"]


def test_expand_counts_spreads_hot_tuples(spark):
    df = spark.createDataFrame([("x", 25), ("y", 3), (None, 2)], "k string, _copies long")
    got = expand_counts(df, chunk=4).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"x": 25, "y": 3, None: 2}


def test_multiset_difference_with_nulls_and_repeats(spark):
    added = spark.createDataFrame([("a", 1), ("a", 1), (None, None), ("b", 2)], "k string, v int")
    removed = spark.createDataFrame([("a", 1), (None, None), ("c", 3)], "k string, v int")
    got = sorted(map(tuple, multiset_difference(added, removed, ["k", "v"]).collect()), key=repr)
    assert got == [("a", 1), ("b", 2)]


def test_first_rows_equal_sorted_limit(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("v"), F.col("id").alias("id")).repartition(7)
    order = rank_order("v", True, ["id"])
    expected = [tuple(r) for r in df.orderBy(*order).limit(123).collect()]
    got = [tuple(r) for r in first_rows_in_order(df, order, 123).orderBy(*order).collect()]
    assert got == expected
    numbered = with_global_row_number(df, order, "n").orderBy("n").collect()
    assert [r.n for r in numbered] == list(range(1, 501))
    assert [(r.v, r.id) for r in numbered] == [tuple(r) for r in df.orderBy(*order).collect()]


def test_missing_rows_counts_null_keys_as_missing(spark):
    from tidemark.operators.joins import missing_rows
    source = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    target = spark.createDataFrame([("a",), (None,)], "k string")
    assert sorted(map(tuple, missing_rows(source, target, ["k"]).collect()), key=repr) == [("b", 2), (None, 3)]


def test_conform_schema_by_position_and_by_name(spark):
    import datetime as dt

    import pytest

    from tidemark.sources.tables import conform_schema
    df = spark.createDataFrame([("E1", "75000.50", "2020-01-15")], "a string, b string, c string")
    typed = conform_schema(df, "id string, salary double, hire date").first()
    assert typed == ("E1", 75000.5, dt.date(2020, 1, 15))
    named = conform_schema(df.select("c", "a"), "id string, salary double, hire date", ["hire", "id"]).first()
    assert named == ("E1", None, dt.date(2020, 1, 15))
    with pytest.raises(Exception):
        conform_schema(df, "id string, salary double, hire int").collect()


def test_row_changed_blind_and_null_safe(spark):
    from tidemark.functions.columns import row_changed
    df = spark.createDataFrame([(1, 1, None, 2), (1, 2, 3, 3), (None, None, 1, 1)], "a int, b int, c int, d int")
    old, new = [F.col("a"), F.col("c")], [F.col("b"), F.col("d")]
    got = df.select(row_changed(old, new).alias("x"), row_changed(old, new, null_safe=True).alias("y")).collect()
    assert [(r.x, r.y) for r in got] == [(False, True), (True, True), (False, False)]


def test_generic_flattens(spark):
    from tidemark.operators.flatten import extract_fields, flatten_array, flatten_nested
    # A made-up nested sales document and a made-up purchase array.
    doc = ('{"companies": {"Acme": {"regions": {"north": {"products": {"laptop": {"revenue": 500}, '
           '"phone": {"revenue": 200}}}, "west": {"products": {}}}}, "Bolt": {"regions": {"south": '
           '{"products": {"laptop": {"revenue": 900}}}}}}}')
    df = spark.createDataFrame([(doc,)], "body string").select(F.parse_json("body").alias("v"))
    leaves = flatten_nested(df, "v", [("companies", "c"), ("regions", "r"), ("products", "p")])
    got = sorted((r.c_key, r.r_key, r.p_key, r.revenue) for r in
                 leaves.select("c_key", "r_key", "p_key", *extract_fields("p_value", {"revenue": "double"})).collect())
    assert got == [("Acme", "north", "laptop", 500.0), ("Acme", "north", "phone", 200.0),
                   ("Bolt", "south", "laptop", 900.0)]
    arr = spark.createDataFrame([('[{"a": 1}, {"a": "2"}]',), ('{"a": 3}',)], "body string").select(
        F.parse_json("body").alias("v"))
    rows = flatten_array(arr, "v").select("pos", *extract_fields("value", {"a": "bigint"})).collect()
    assert sorted(map(tuple, rows)) == [(0, 1), (1, 2)]


def test_exact_sum_of_tiny_large_and_missing_values(spark):
    from tidemark.functions.columns import exact_sum
    rows = [("tiny", 1e-13), ("tiny", 2e-13), ("large", 1e20), ("large", 1e20), ("money", 0.1), ("money", 0.2),
            ("none", None), ("part", None), ("part", 5.0), ("infinite", float("inf")), ("infinite", 1.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.total for r in df.groupBy("k").agg(exact_sum("v").alias("total")).collect()}
    assert abs(got["tiny"] - 3e-13) < 1e-25
    assert (got["large"], got["money"], got["none"], got["part"]) == (2e20, 0.3, None, 5.0)
    assert got["infinite"] == float("inf")
