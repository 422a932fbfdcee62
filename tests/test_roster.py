"""Roster history: undo laws and error cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.plans import roster


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restore_then_restore_again_returns_only_null_ids(spark, odd, tmp_path):
    log = roster.RosterLog.open(spark, odd, str(tmp_path))
    stmt = log.first_statement_with_text(roster.DEFAULT_UNDO_TEXT)
    before = log.before(stmt)
    roster.restore_deleted(log, stmt)
    again, _ = roster.restore_deleted(log, stmt)
    assert _rows(again) == _rows(before.where(F.col("employee_id").isNull()))


def test_delete_then_restore_is_identity_on_unique_ids(spark, tmp_path):
    # Made-up employees with unique ids.
    rows = [("E1", "A", "B", "HR", 1.0, None), ("E2", "C", "D", "IT", 2.0, None), ("E3", "E", "F", "IT", None, None)]
    log = roster.RosterLog(spark, spark.createDataFrame([], ", ".join(
        f"{c} {t}" for c, t in zip(roster.LOG_COLUMNS, ["bigint", "string", "timestamp", "string", "string",
                                                       "string", "string", "string", "string", "double",
                                                       "date"]))), str(tmp_path / "log"))
    roster.insert_values(log, [r[:5] + ("2020-01-01",) for r in rows])
    start = _rows(log.state())
    _, stmt = roster.delete_where(log, F.col("department") == "IT", "DELETE IT")
    assert len(_rows(log.state())) == 1
    roster.restore_deleted(log, stmt)
    assert _rows(log.state()) == start


def test_unknown_statement_is_an_error(spark, small):
    with pytest.raises(roster.UnknownStatement):
        roster.roster_before_statement(spark, small, stmt="no-such-statement")


def test_bad_literal_date_changes_nothing(spark, small, tmp_path):
    log = roster.RosterLog.open(spark, small, str(tmp_path))
    before = log.state().count()
    with pytest.raises(ValueError):
        roster.insert_values(log, [("X9", "A", "B", "C", 1.0, "2021-02-30")])
    assert log.state().count() == before


def test_recovery_of_a_delete_that_matched_nothing(spark, small):
    expected = sorted(map(tuple, roster.roster_current(spark, small).collect()), key=repr)
    kept = roster.roster_delete_and_recover(spark, small, department="no such department")
    assert sorted(map(tuple, kept.collect()), key=repr) == expected
