"""Net changes of the employee table against a count kept row by row."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from row_compare import assert_same_rows
from tidemark.plans import roster, roster_copy
from tidemark.plans.roster import ROW_COLUMNS
from tidemark.sources.tables import read_table


def plain_changes(log):
    """Month, change, row and number of copies."""
    balance, seen, found = Counter(), Counter(), []
    months = sorted({r.committed_at.date().replace(day=1) for r in log})
    for month in months:
        for r in log:
            if r.committed_at.date().replace(day=1) == month:
                balance[tuple(r[c] for c in ROW_COLUMNS)] += {"INSERT": 1, "DELETE": -1}.get(r.change, 0)
        for row, n in balance.items():
            more = max(n, 0) - seen[row]
            if more:
                found.append((month, "INSERT" if more > 0 else "DELETE", *row, abs(more)))
                seen[row] += more
    return found


@pytest.mark.parametrize("where", ["small", "odd"])
def test_monthly_changes_match_a_running_count_and_add_up_to_the_table(spark, request, where):
    root = request.getfixturevalue(where)
    changes = roster_copy.roster_copy_sync(spark, root)
    assert_same_rows(changes, plain_changes(read_table(spark, root, "roster_log").collect()))
    table = Counter()
    for r in changes.collect():
        table[tuple(r[c] for c in ROW_COLUMNS)] += r.n if r.change == "INSERT" else -r.n
    assert +table == Counter(map(tuple, roster.roster_current(spark, root).collect()))


def _log(spark, rows):
    """Made-up log rows: day of January to March, change, id and salary."""
    return spark.createDataFrame(
        [(i, f"s{i}", dt.datetime(2024, 1 + day // 100, day % 100), "text", change, employee, "A", None, "IT", pay, None)
         for i, (day, change, employee, pay) in enumerate(rows)],
        "log_id bigint, stmt_id string, committed_at timestamp, stmt_text string, change string, " + roster.ROW_SCHEMA)


def test_net_changes_between_two_moments(spark):
    log = _log(spark, [(1, "INSERT", "E1", 1.0), (1, "INSERT", None, 9.0), (5, "INSERT", "E2", 5.0), (6, "DELETE", "E2", 5.0),
                       (7, "DELETE", "E1", 1.0), (7, "INSERT", "E1", 2.0), (8, "INSERT", None, 9.0), (9, None, None, None),
                       (20, "INSERT", "E3", 1.0)])
    found = roster_copy.net_changes(log, F.lit(dt.datetime(2024, 1, 1)), F.lit(dt.datetime(2024, 1, 10)))
    assert sorted((r.change, r.employee_id or "", r.salary, r.n) for r in found.collect()) == [
        ("DELETE", "E1", 1.0, 1), ("INSERT", "", 9.0, 1), ("INSERT", "E1", 2.0, 1)]


def test_sync_that_broke_off_is_done_again(spark, tmp_path, monkeypatch):
    log, copy = _log(spark, [(1, "INSERT", "E1", 1.0), (101, "DELETE", "E1", 1.0), (201, "INSERT", "E2", 2.0)]), str(tmp_path)
    assert roster_copy.sync_copy(log, copy, months=1)
    write = roster_copy.write_table

    def fail_at_the_copy(df, path):
        if "/copy/" in path:
            raise OSError("disk is full")
        write(df, path)

    monkeypatch.setattr(roster_copy, "write_table", fail_at_the_copy)
    with pytest.raises(OSError):
        roster_copy.sync_copy(log, copy)
    assert roster_copy.applied_changes(spark, copy).count() == 1
    monkeypatch.undo()
    assert roster_copy.sync_copy(log, copy) and not roster_copy.sync_copy(log, copy)
    assert sorted((r.month.month, r.change, r.employee_id) for r in roster_copy.applied_changes(spark, copy).collect()) == [
        (1, "INSERT", "E1"), (2, "DELETE", "E1"), (3, "INSERT", "E2")]
