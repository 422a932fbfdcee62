"""Parsing landed employee CSV files, one stored row per text line.

The landing table holds every line of every file with its file name and line
number. Parsing is row-local (no shuffle): each line is split, checked and
typed on the executor that scanned it, so it scales with the number of scan
splits.

Rules: line 1 of a file is the header and is skipped whatever it holds; one
trailing carriage return is removed; a line that is then empty is skipped;
the line splits on every comma (no quoting) into exactly seven fields; an
empty field is NULL; nothing is trimmed or recased. A non-empty salary must
be digits with an optional leading ``-`` and an optional point plus one or
two digits, at most 8,333,333.33 in absolute value (so twelve months still
fit ``DECIMAL(10,2)``). A non-empty hire date must be a real ``YYYY-MM-DD``
day. A line failing a check is rejected with the first failing reason:
``field_count``, ``bad_salary`` or ``bad_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import empty_as_null, strict_iso_date, strip_one_trailing
from tidemark.sources.tables import rows_where

STAFF_FIELDS = ["employee_id", "first_name", "last_name", "department", "salary",
                "hire_date", "location"]
SALARY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Largest monthly salary whose twelvefold still fits DECIMAL(10,2).
MAX_MONTHLY_SALARY = "8333333.33"

RAW_COLUMNS = ["file_name", "line_no"] + STAFF_FIELDS
RAW_SCHEMA_DDL = ("file_name string, line_no int, employee_id string, first_name string, "
                  "last_name string, department string, salary decimal(10,2), hire_date date, "
                  "location string")


def check_staff_lines(lines: DataFrame) -> DataFrame:
    """Every data line (not a header, not empty) with its typed fields and ``reason``.

    ``reason`` is NULL for an accepted line. Keeps ``file_name``, ``line_no``,
    ``line`` and, when present, ``landed_at``.
    """
    text = strip_one_trailing(F.col("line"), "\r")
    keep = [c for c in ("file_name", "landed_at", "line_no", "line") if c in lines.columns]
    parsed = (lines
              .where((F.col("line_no") != 1) & (text != ""))
              .select(*keep, F.split(text, ",", -1).alias("_fields")))
    fields = {name: empty_as_null(F.get(F.col("_fields"), i)) for i, name in enumerate(STAFF_FIELDS)}
    salary_text, date_text = fields["salary"], fields["hire_date"]
    salary_wide = F.when(salary_text.rlike(SALARY_PATTERN), salary_text.try_cast("decimal(38,2)"))
    salary_ok = (salary_text.isNull()
                 | (salary_wide.isNotNull() & (F.abs(salary_wide) <= F.lit(MAX_MONTHLY_SALARY).cast("decimal(10,2)"))))
    hire_date = strict_iso_date(date_text)
    date_ok = date_text.isNull() | hire_date.isNotNull()
    reason = (F.when(F.size("_fields") != len(STAFF_FIELDS), F.lit("field_count"))
              .when(~salary_ok, F.lit("bad_salary"))
              .when(~date_ok, F.lit("bad_date")))
    return parsed.select(
        *keep,
        fields["employee_id"].alias("employee_id"),
        fields["first_name"].alias("first_name"),
        fields["last_name"].alias("last_name"),
        fields["department"].alias("department"),
        F.when(reason.isNull(), salary_wide.cast("decimal(10,2)")).alias("salary"),
        F.when(reason.isNull(), hire_date).alias("hire_date"),
        fields["location"].alias("location"),
        reason.alias("reason"),
    )


def accepted_staff_rows(checked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw rows of the accepted lines (the check runs once per line)."""
    return rows_where(checked.select(*RAW_COLUMNS, *extra, "reason"),
                      F.col("reason").isNull()).select(*RAW_COLUMNS, *extra)


def rejected_staff_lines(checked: DataFrame) -> DataFrame:
    """Rejected lines, stored text unchanged, with the first failing reason."""
    return rows_where(checked.select("file_name", "line_no", "line", "reason"), F.col("reason").isNotNull())
