"""Typed reads of parsed JSON (variant) values.

Each ``json_*`` helper takes a SQL expression of variant type and returns one
for the converted value: NULL when the field is missing, is JSON null or can't
be converted. ``unconverted`` tells the last case apart. They are SQL text so
they can be used inside higher-order-function lambdas (``transform``,
``exists``), which keeps whole documents on the executor that parsed them.
"""

from __future__ import annotations

# SQL raw-string patterns: a date written YYYY-MM-DD, and a number.
ISO_DATE_SQL_PATTERN = r"r'^[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
NUMBER_SQL_PATTERN = r"r'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z'"


def unconverted(v: str, value: str) -> str:
    """True when ``v`` is there and not JSON null, but its converted ``value`` is NULL."""
    return f"({v} IS NOT NULL AND ({value}) IS NULL AND NOT is_variant_null({v}))"


def _numeric_as(v: str, sql_type: str) -> str:
    # Read as text, only numbers and strings holding one look like a number.
    return (f"CASE WHEN try_variant_get({v}, '$', 'string') RLIKE {NUMBER_SQL_PATTERN} "
            f"THEN try_variant_get({v}, '$', '{sql_type}') END")


def json_double(v: str) -> str:
    """A number, or a string holding one, as double."""
    return _numeric_as(v, "double")


def json_bigint_rounded(v: str) -> str:
    """An integer, a fractional number (rounded half away from zero) or a string holding
    either, as bigint. Out-of-range values do not convert.

    The decimal has room for the 19 digits of a bigint and 19 more behind the
    point, so a value just below a half is not rounded up on the way.
    """
    return f"try_cast(round({_numeric_as(v, 'decimal(38,19)')}, 0) AS bigint)"


def json_string(v: str) -> str:
    """A JSON string, unchanged."""
    return f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') END"


def json_iso_date(v: str) -> str:
    """A ``YYYY-MM-DD`` string naming a real day, as date."""
    text = f"try_variant_get({v}, '$', 'string')"
    return f"CASE WHEN {text} RLIKE {ISO_DATE_SQL_PATTERN} THEN try_cast({text} AS date) END"


def field(v: str, key: str) -> str:
    """The variant under object key ``key`` (matched exactly), NULL if missing."""
    return f"variant_get({v}, '$.{key}')"


def as_object(v: str) -> str:
    """The entries of a JSON object as ``map<string, variant>``; NULL for anything else."""
    return f"try_variant_get({v}, '$', 'map<string,variant>')"


def as_array(v: str) -> str:
    """The elements of a JSON array as ``array<variant>``; NULL for anything else."""
    return f"try_variant_get({v}, '$', 'array<variant>')"
