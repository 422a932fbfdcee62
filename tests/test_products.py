"""Type 1 merges of the product feed: fold rules, laws and a worked example."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb
import pytest

from row_compare import assert_same_rows
from tidemark.operators.scd1 import merge_actions, merge_scd1
from tidemark.plans import products
from tidemark.plans.products import ATTRIBUTES, KEY

FEED_SCHEMA = ("row_id bigint, file_name string, extract_date date, loaded_at timestamp, line_no int, "
               "productid string, productname string, category string, price double, "
               "stockquantity double, supplier string, rating double")


def replay(rows, null_safe=False):
    """Load-by-load merge, one row at a time, as a plain loop."""
    loads = collections.defaultdict(list)
    for r in rows:
        loads[(r[3], r[1])].append(r)
    target, null_rows = {}, []
    for load in sorted(loads):
        last = {}
        for r in sorted(loads[load], key=lambda r: r[0]):
            if r[5] is None:
                null_rows.append(tuple(r[5:]))
            else:
                last[r[5]] = tuple(r[5:])
        for key, new in last.items():
            old = target.get(key)
            if old is None:
                target[key] = new
            elif null_safe and old[1:] != new[1:]:
                target[key] = new
            elif not null_safe and any(a is not None and b is not None and a != b
                                       for a, b in zip(old[1:], new[1:])):
                target[key] = new
    return list(target.values()) + null_rows


@pytest.mark.parametrize("where", ["small", "odd"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_fold_matches_replay(spark, request, where, null_safe):
    root = request.getfixturevalue(where)
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{root}/product_feed.parquet')").fetchall()
    assert_same_rows(products.product_scd1_final(spark, root, null_safe), replay(rows, null_safe))


def _feed(spark, files):
    rows, row_id = [], 0
    for n, (name, lines) in enumerate(files):
        for line_no, values in enumerate(lines, start=2):
            row_id += 1
            rows.append((row_id, name, dt.date(2024, 1, 1 + n), dt.datetime(2024, 1, 1 + n), line_no, *values))
    return spark.createDataFrame(rows, FEED_SCHEMA)


# Made-up full and change extracts of four and five products.
FULL = ("product_fulldata.csv", [("P1", "Desk", "Office", 100.0, 5.0, "S1", 4.0),
                                 ("P2", "Lamp", "Home", 20.0, 9.0, "S2", 3.5),
                                 ("P3", "Mug", "Home", 5.0, 50.0, None, 4.5),
                                 ("P4", "Pen", "Office", 1.0, 99.0, "S1", 3.0)])
CHANGE = ("product_changedata.csv", [("P1", "Desk", "Office", 110.0, 5.0, None, 4.0),
                                     ("P2", "Lamp", "Home", 20.0, 9.0, "S2", 3.5),
                                     ("P3", "Mug", "Home", 5.0, 50.0, "S3", 4.5),
                                     ("P5", "Rug", "Home", 60.0, 2.0, "S2", 5.0)])


def test_worked_example_load_by_load(spark):
    first = merge_scd1(None, _feed(spark, [FULL]), KEY, ATTRIBUTES)
    both = _feed(spark, [FULL, CHANGE])
    second = merge_scd1(first, both.where("file_name = 'product_changedata.csv'"), KEY, ATTRIBUTES)
    target = {r.productid: r for r in second.collect()}
    assert sorted(target) == ["P1", "P2", "P3", "P4", "P5"]
    assert target["P1"].price == 110.0 and target["P1"].supplier is None
    assert target["P3"].supplier is None
    safe = {r.productid: r for r in merge_scd1(None, both, KEY, ATTRIBUTES, null_safe=True).collect()}
    assert safe["P3"].supplier == "S3"
    one_batch = {r.productid: tuple(r) for r in merge_scd1(None, both, KEY, ATTRIBUTES).collect()}
    assert one_batch == {k: tuple(v) for k, v in target.items()}


def test_merge_is_idempotent(spark):
    feed = _feed(spark, [FULL, CHANGE])
    once = merge_scd1(None, feed, KEY, ATTRIBUTES)
    twice = merge_scd1(once, feed, KEY, ATTRIBUTES)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_actions_label_every_row(spark):
    lines = CHANGE[1] + [("P1", "Desk", "Office", 120.0, 5.0, None, 4.0), (None, "X", "Y", 1.0, 1.0, None, 1.0)]
    feed = _feed(spark, [FULL, ("product_changedata.csv", lines)])
    actions = {r.row_id: r.action for r in merge_actions(feed, KEY, ATTRIBUTES).collect()}
    assert [actions[i] for i in range(1, 5)] == ["insert"] * 4
    assert actions[5] == "superseded" and actions[9] == "update" and actions[10] == "insert"
    assert actions[6] == "unchanged" and actions[7] == "unchanged" and actions[8] == "insert"


def test_change_feed_pushes_the_window_into_the_scan(spark, small):
    plan = products.product_change_feed(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "loaded_at" in plan.split("PushedFilters")[1][:300]


def test_actions_across_many_batches_match_replay(spark):
    import random

    rng = random.Random(7)
    files = []
    for n in range(20):
        # Made-up loads of two products whose values flip between a few states, NULLs included.
        lines = [(k, "N", "C", rng.choice([1.0, 2.0, None]), 1.0, rng.choice(["S1", None]), 4.0)
                 for k in ("P1", "P1", "P2")]
        files.append((f"product_changedata_{n:02d}.csv", lines))
    feed = _feed(spark, files)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")  # so that the versions of a product span batches
    try:
        actions = {r.row_id: r.action for r in merge_actions(feed, KEY, ATTRIBUTES).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = sorted(map(tuple, feed.collect()), key=lambda r: r[0])
    expected, target = {}, {}
    for n in range(20):
        load = [r for r in rows if r[1] == f"product_changedata_{n:02d}.csv"]
        last = {}
        for r in load:
            if r[5] in last:
                expected[last[r[5]][0]] = "superseded"
            last[r[5]] = r
        for key, r in last.items():
            new = tuple(r[6:])
            old = target.get(key)
            if old is None:
                expected[r[0]], target[key] = "insert", new
            elif any(a is not None and c is not None and a != c for a, c in zip(old, new)):
                expected[r[0]], target[key] = "update", new
            else:
                expected[r[0]] = "unchanged"
    assert actions == expected


@pytest.mark.parametrize("at", [dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc),
                                dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)])
def test_target_as_of_matches_replay_of_earlier_loads(spark, small, at):
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{small}/product_feed.parquet') "
                      f"WHERE loaded_at <= TIMESTAMPTZ '{at.isoformat()}'").fetchall()
    assert_same_rows(products.product_target_as_of(spark, small, at), replay(rows))
