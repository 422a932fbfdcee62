"""Employee roster history: past table states and undo, from an append-only change log.

The employee table has no key. Its history is a change log with one row per
row added (``INSERT``) or removed (``DELETE``), tagged with the statement
that did it and the statement's commit time; an update is a delete plus an
insert under one statement. Statements are ordered by commit time, then
statement id. The table at any point is the multiset of inserted rows minus
the multiset of deleted rows up to that point, so reading the past is a
filter on the log plus a signed count per distinct row (see
``tidemark.operators.multiset``), with no table format or versioned storage.

New statements (deletes, restores, literal inserts) are appended to the log
as Parquet files in a writable folder, read together with the stored log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import strict_iso_date, sum_parts, total_of_parts
from tidemark.operators.joins import missing_rows
from tidemark.operators.multiset import expand_counts, net_counts
from tidemark.operators.ordered_prefix import with_global_row_number
from tidemark.session import new_work_dir
from tidemark.sources.tables import conform_schema, path_exists, read_table, write_table

ROW_COLUMNS = ["employee_id", "first_name", "last_name", "department", "salary", "hire_date"]
ROW_SCHEMA = ("employee_id string, first_name string, last_name string, department string, "
              "salary double, hire_date date")
LOG_COLUMNS = ["log_id", "stmt_id", "committed_at", "stmt_text", "change"] + ROW_COLUMNS
DEFAULT_UNDO_TEXT = "DELETE FROM employee WHERE employee_id IN ('E2', 'E7')"
DEFAULT_AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_DEPARTMENT = "Legal"
# Rows added by the literal insert when none are given: (id, first, last, department, salary, date text).
DEFAULT_INSERT_ROWS = [
    ("X1", "Ann", "Vale", "Legal", 50000.5, "2020-01-15"),
    ("X2", "Bo", "Rin", None, None, "2019-02-28"),
    ("X1", "Ann", "Vale", "Legal", 50000.5, "2020-01-15"),
]


class UnknownStatement(LookupError):
    """A statement id that the log does not hold."""


class RosterLog:
    """The change log: a stored log plus statements appended by this library."""

    def __init__(self, spark: SparkSession, stored: DataFrame, appended_path: str):
        self.spark = spark
        self.stored = stored.select(*LOG_COLUMNS)
        self.appended_path = appended_path

    @classmethod
    def open(cls, spark: SparkSession, root: str, work_dir: str | None = None) -> RosterLog:
        work_dir = work_dir or new_work_dir(spark, "roster-log")
        return cls(spark, read_table(spark, root, "roster_log"), f"{work_dir}/appended")

    def rows(self) -> DataFrame:
        if path_exists(self.spark, self.appended_path):
            return self.stored.unionByName(self.spark.read.parquet(self.appended_path).select(*LOG_COLUMNS))
        return self.stored

    # -- reading states

    def statement_time(self, stmt_id: str) -> Column:
        """The commit time of ``stmt_id`` as a scalar subquery; unknown ids raise."""
        rows = self.rows().where(F.col("stmt_id") == stmt_id)
        if not rows.limit(1).collect():
            raise UnknownStatement(f"no logged statement {stmt_id!r}")
        return rows.agg(F.min("committed_at")).scalar()

    def first_statement_with_text(self, text: str) -> str:
        first = (self.rows().where(F.col("stmt_text") == text)
                 .agg(F.min(F.struct("committed_at", "stmt_id")).alias("s")).first().s)
        if first is None:
            raise UnknownStatement(f"no logged statement with text {text!r}")
        return first.stmt_id

    def state(self, upto: Column | None = None) -> DataFrame:
        """The table after the statements selected by ``upto`` (all when None)."""
        log = self.rows() if upto is None else self.rows().where(upto)
        log = log.where(F.col("change").isin("INSERT", "DELETE"))
        sign = F.when(F.col("change") == "INSERT", 1).otherwise(-1)
        return expand_counts(net_counts(log, ROW_COLUMNS, sign))

    def before(self, stmt_id: str) -> DataFrame:
        t = self.statement_time(stmt_id)
        earlier = (F.col("committed_at") < t) | ((F.col("committed_at") == t) & (F.col("stmt_id") < stmt_id))
        return self.state(earlier)

    # -- writing statements

    def append_statement(self, rows: DataFrame, change: str | Column, stmt_text: str) -> str:
        """Append ``rows`` as one statement; returns its new id.

        The commit time is now, or just after the latest logged commit if the
        log runs ahead of this clock, so the statement orders last. A statement
        that changes no row leaves one log row whose ``change`` is NULL, so that
        the history has it too.
        """
        log = self.rows()
        latest = log.agg(F.max("committed_at")).scalar()
        committed_at = F.greatest(F.current_timestamp(), latest + F.expr("INTERVAL 1 MICROSECOND"))
        first_id = F.coalesce(log.agg(F.max("log_id")).scalar(), F.lit(0)) + 1
        stmt_id = str(uuid.uuid4())
        entries = rows.select(
            (first_id + F.monotonically_increasing_id()).alias("log_id"),
            F.lit(stmt_id).alias("stmt_id"),
            F.coalesce(committed_at, F.current_timestamp()).alias("committed_at"),
            F.lit(stmt_text).alias("stmt_text"),
            (F.lit(change) if isinstance(change, str) else change).alias("change"),
            *ROW_COLUMNS)
        write_table(entries, self.appended_path, "append")
        if self.spark.read.parquet(self.appended_path).where(F.col("stmt_id") == stmt_id).isEmpty():
            nothing = self.spark.range(1).select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                                   for c in ROW_COLUMNS])
            empty = nothing.select(
                first_id.alias("log_id"), F.lit(stmt_id).alias("stmt_id"),
                F.coalesce(committed_at, F.current_timestamp()).alias("committed_at"),
                F.lit(stmt_text).alias("stmt_text"), F.lit(None).cast("string").alias("change"), *ROW_COLUMNS)
            write_table(empty, self.appended_path, "append")
        return stmt_id

    def changed_rows(self, stmt_id: str, change: str) -> DataFrame:
        """The rows that an appended statement added or removed, as written to the log."""
        appended = self.spark.read.parquet(self.appended_path)
        return appended.where((F.col("stmt_id") == stmt_id) & (F.col("change") == change)).select(*ROW_COLUMNS)


# ---------------------------------------------------------------- queries

def roster_current(spark: SparkSession, root: str) -> DataFrame:
    """The employee table after every logged statement, each row as often as present."""
    return RosterLog.open(spark, root).state()


def roster_as_of_time(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """The table after every statement committed at or before ``at``."""
    return RosterLog.open(spark, root).state(F.col("committed_at") <= F.lit(at).cast("timestamp"))


def roster_before_statement(spark: SparkSession, root: str, stmt: str | None = None) -> DataFrame:
    """The table just before statement ``stmt`` (default: the first matching undo target)."""
    log = RosterLog.open(spark, root)
    return log.before(stmt or log.first_statement_with_text(DEFAULT_UNDO_TEXT))


def statement_history(log: RosterLog) -> DataFrame:
    """One row per statement: position, commit time, text, rows added and removed."""
    per_statement = (log.rows().groupBy("stmt_id")
                     .agg(F.min("committed_at").alias("committed_at"),
                          F.min("stmt_text").alias("stmt_text"),
                          F.count_if(F.col("change") == "INSERT").cast("bigint").alias("rows_inserted"),
                          F.count_if(F.col("change") == "DELETE").cast("bigint").alias("rows_deleted")))
    numbered = with_global_row_number(per_statement, [F.col("committed_at"), F.col("stmt_id")], "seq")
    return numbered.select("stmt_id", "seq", "committed_at", "stmt_text", "rows_inserted", "rows_deleted")


def roster_statement_history(spark: SparkSession, root: str) -> DataFrame:
    """Statement history of the stored log, to find the statement to undo."""
    return statement_history(RosterLog.open(spark, root))


def roster_statement_changes(spark: SparkSession, root: str, stmt: str | None = None) -> DataFrame:
    """The distinct rows one statement added and removed, with how many log rows each."""
    log = RosterLog.open(spark, root)
    stmt = stmt or log.first_statement_with_text(DEFAULT_UNDO_TEXT)
    log.statement_time(stmt)
    return (log.rows().where(F.col("stmt_id") == stmt)
            .groupBy("change", *ROW_COLUMNS).agg(F.count("*").alias("n")))


def delete_where(log: RosterLog, predicate: Column, stmt_text: str) -> tuple[DataFrame, str]:
    """Delete the current rows where ``predicate`` is true (NULL keeps the row).

    The removed rows are written to the log as one DELETE statement; returns
    them (read back from the log) and the statement id.
    """
    removed = log.state().where(F.coalesce(predicate, F.lit(False)))
    stmt_id = log.append_statement(removed, "DELETE", stmt_text)
    return log.changed_rows(stmt_id, "DELETE"), stmt_id


def rows_to_restore(before: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``before`` whose employee id no current row has; a NULL id always qualifies."""
    return missing_rows(before, current, ["employee_id"]).select(*ROW_COLUMNS)


def restore_deleted(log: RosterLog, stmt_id: str) -> tuple[DataFrame, str]:
    """Re-insert rows present just before ``stmt_id`` whose id is missing now.

    Ids removed by later statements come back too, and later inserts and
    updates of present ids stay untouched. Appended as one INSERT statement.
    """
    restored = rows_to_restore(log.before(stmt_id), log.state())
    new_id = log.append_statement(restored, "INSERT", f"INSERT INTO employee SELECT * FROM employee "
                                                      f"BEFORE (STATEMENT => '{stmt_id}') /* restore */")
    return log.changed_rows(new_id, "INSERT"), new_id


def roster_delete_where(spark: SparkSession, root: str, department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """Delete the rows of one department and log it; returns the removed rows."""
    log = RosterLog.open(spark, root)
    removed, _ = delete_where(log, F.col("department") == department,
                              f"DELETE FROM employee WHERE department = '{department}'")
    return removed


def roster_restore_deleted(spark: SparkSession, root: str, stmt: str | None = None) -> DataFrame:
    """Rows put back for statement ``stmt`` (default: the first matching undo target)."""
    log = RosterLog.open(spark, root)
    restored, _ = restore_deleted(log, stmt or log.first_statement_with_text(DEFAULT_UNDO_TEXT))
    return restored


def roster_delete_and_recover(spark: SparkSession, root: str,
                              department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """Delete a department, find that statement in the history, read the table before it
    and restore the missing rows. Returns the final table."""
    log = RosterLog.open(spark, root)
    text = f"DELETE FROM employee WHERE department = '{department}' /* {uuid.uuid4().hex[:8]} */"
    delete_where(log, F.col("department") == department, text)
    history = statement_history(log)
    found = (history.where(F.col("stmt_text") == text)
             .orderBy(F.col("seq").desc()).select("stmt_id").first())
    restore_deleted(log, found.stmt_id)
    return log.state()


def insert_values(log: RosterLog, rows: Sequence[tuple]) -> str:
    """Append literal rows (hire dates as ``YYYY-MM-DD`` text) as one INSERT statement.

    A date that is not a real day fails the whole statement before anything is written.
    """
    literal = log.spark.createDataFrame(
        list(rows), "employee_id string, first_name string, last_name string, department string, "
                    "salary double, hire_date string")
    typed = literal.withColumn("_date", strict_iso_date(F.col("hire_date")))
    bad = typed.where(F.col("hire_date").isNotNull() & F.col("_date").isNull()).limit(1).collect()
    if bad:
        raise ValueError(f"not a date: {bad[0].hire_date!r}; nothing inserted")
    values = ", ".join(repr(tuple(r)) for r in rows)
    conformed = conform_schema(typed.withColumn("hire_date", F.col("_date")).select(*ROW_COLUMNS), ROW_SCHEMA)
    return log.append_statement(conformed, "INSERT", f"INSERT INTO employee VALUES {values}")


def roster_insert_values(spark: SparkSession, root: str,
                         rows: Sequence[tuple] = tuple(DEFAULT_INSERT_ROWS)) -> DataFrame:
    """Insert literal rows as one statement; returns the table after the insert."""
    log = RosterLog.open(spark, root)
    insert_values(log, rows)
    return log.state()


def undo_statement(log: RosterLog, stmt_id: str) -> str:
    """Log the inverse of one statement, as one new statement; all others keep their effect.

    Per distinct row, what the log gives without the statement is compared
    with what it gives now. Returns the new statement's id.
    """
    log.statement_time(stmt_id)
    sign = F.when(F.col("change") == "INSERT", 1).when(F.col("change") == "DELETE", -1).otherwise(0)
    others = F.when(F.col("stmt_id") == stmt_id, 0).otherwise(sign)
    counts = log.rows().groupBy(*ROW_COLUMNS).agg(F.sum(sign).alias("_now"), F.sum(others).alias("_without"))
    more = F.greatest("_without", F.lit(0)) - F.greatest("_now", F.lit(0))
    inverse = expand_counts(counts.select(*ROW_COLUMNS, F.when(more > 0, "INSERT").otherwise("DELETE").alias("change"),
                                          F.abs(more).alias("_copies")))
    return log.append_statement(inverse, F.col("change"), f"UNDO STATEMENT '{stmt_id}'")


def last_update(log: RosterLog) -> str:
    """The last statement that both added and removed rows, or the last of all if none did."""
    per_statement = log.rows().groupBy("stmt_id").agg(
        F.min("committed_at").alias("at"),
        (F.bool_or(F.col("change") == "INSERT") & F.bool_or(F.col("change") == "DELETE")).alias("both"))
    found = per_statement.agg(F.max(F.struct(F.coalesce("both", F.lit(False)), "at", "stmt_id")).alias("s")).first().s
    if found is None:
        raise UnknownStatement("the log holds no statement")
    return found.stmt_id


def roster_statement_undo(spark: SparkSession, root: str, stmt: str | None = None) -> DataFrame:
    """Undo any one statement; returns the distinct rows put back or taken out, with their number."""
    log = RosterLog.open(spark, root)
    new_id = undo_statement(log, stmt or last_update(log))
    return (log.rows().where((F.col("stmt_id") == new_id) & F.col("change").isNotNull())
            .groupBy("change", *ROW_COLUMNS).agg(F.count("*").alias("n")))


def payroll_by_month(log: DataFrame) -> DataFrame:
    """Headcount and total salary per department at every month's end, from the change log alone.

    Changes are summed per distinct row and month, then per department and
    month; only those sums are carried forward, never the table's rows.
    """
    month = F.trunc(F.to_utc_timestamp("committed_at", F.current_timezone()), "month")
    sign = F.when(F.col("change") == "INSERT", 1).when(F.col("change") == "DELETE", -1).otherwise(0)
    changes = log.groupBy(month.alias("month"), *ROW_COLUMNS).agg(F.sum(sign).alias("_change"))
    so_far = Window.partitionBy(*ROW_COLUMNS).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_change").over(so_far)
    copies = changes.select("*", F.greatest(total, F.lit(0)).alias("_copies"),
                            F.greatest(total - F.col("_change"), F.lit(0)).alias("_before"))
    copies = copies.withColumn("_n", F.col("_copies") - F.col("_before"))
    part, rest = sum_parts(F.col("salary") * F.col("_n"))
    moves = copies.groupBy("department", "month").agg(
        F.sum("_n").alias("n"), F.sum(F.when(F.col("salary").isNotNull(), F.col("_n"))).alias("paid"),
        part.alias("part"), rest.alias("rest"))
    last = log.agg(F.max(month)).scalar()
    months = moves.groupBy("department").agg(F.min("month").alias("_first")).select(
        "department", F.explode(F.sequence("_first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = moves.unionByName(months, allowMissingColumns=True).groupBy("department", "month").agg(
        *[F.sum(c).alias(c) for c in ("n", "paid", "part", "rest")])
    to_date = Window.partitionBy("department").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    state = filled.select("month", "department",
                          *[F.sum(c).over(to_date).alias(c) for c in ("n", "paid", "part", "rest")])
    return state.where(F.col("n") > 0).select(
        "month", "department", F.col("n").cast("bigint").alias("headcount"),
        F.when(F.col("paid") > 0, total_of_parts(F.col("part"), F.col("rest"))).alias("total_salary"))


def department_payroll_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and total salary per department at the end of every month of the log."""
    return payroll_by_month(read_table(spark, root, "roster_log"))
