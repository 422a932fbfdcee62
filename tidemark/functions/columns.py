"""Column expressions shared by the workloads.

All are built-in Spark expressions, so they run inside whole-stage codegen
with no Python worker involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The reporting date: a fixed date when given, else today."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def calendar_years_between(start: Column, end: Column) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``.

    31 December to 1 January counts as one year, unlike a whole-year count.
    """
    return F.year(end) - F.year(start)


def days_between(start: Column, end: Column) -> Column:
    """Signed number of days from ``start`` to ``end``."""
    return F.datediff(end, start)


def strict_iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` string that names a real calendar day, as a date; else NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def first_field(text: Column, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.split_part(text, F.lit(sep), F.lit(1))


def last_field(text: Column, sep: str) -> Column:
    """Text after the last ``sep``; the whole text when there is none."""
    return F.split_part(text, F.lit(sep), F.lit(-1))


def strip_one_trailing(text: Column, char: str) -> Column:
    """Remove a single trailing ``char`` if present."""
    return F.when(text.endswith(char), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def row_changed(old: list[Column], new: list[Column], null_safe: bool = False) -> Column:
    """True when some column pair differs.

    With ``null_safe=False`` this is an ``OR`` of ``<>`` tests, so a change to
    or from NULL alone is not seen; with ``null_safe=True`` NULL equals only
    NULL. Never NULL itself.
    """
    tests = [~a.eqNullSafe(b) if null_safe else (a != b) for a, b in zip(old, new)]
    changed = tests[0]
    for test in tests[1:]:
        changed = changed | test
    return F.coalesce(changed, F.lit(False))


def sum_parts(value: str | Column) -> tuple[Column, Column]:
    """Two additive aggregates that make up ``exact_sum``, for totals carried over from run to run.

    The first sums each value's decimal part (12 places), which gives the same
    result in any order; the second sums what the decimal leaves over, which
    is zero for amounts of money and the whole value where no decimal holds it.
    """
    column = F.col(value) if isinstance(value, str) else value
    part = F.coalesce(column.try_cast("decimal(28,12)"), F.lit(0).cast("decimal(28,12)"))
    return F.sum(F.when(column.isNotNull(), part)), F.sum(column - part.cast("double"))


def total_of_parts(part: Column, rest: Column) -> Column:
    """The sum that the two results of ``sum_parts`` stand for; NULL when nothing was summed."""
    return part.cast("double") + rest


def exact_sum(value: str | Column) -> Column:
    """Sum of a double column, the same to the last bit in any row order for values of up to 12 decimals.

    NULLs are ignored; the sum is NULL when nothing was summed.
    """
    return total_of_parts(*sum_parts(value))
