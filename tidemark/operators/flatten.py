"""General flattening of parsed JSON (variant) columns, one generator per level.

Each function is row-local: an array or object inside a row becomes rows
through ``posexplode``/``explode``, with no shuffle. A missing, NULL, empty
or wrongly shaped container yields no rows at its level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _path(column: str, path: str) -> Column:
    return F.col(column) if path in ("", "$") else F.expr(f"variant_get({column}, '$.{path}')")


def flatten_array(df: DataFrame, column: str, path: str = "$", prefix: str = "") -> DataFrame:
    """One row per element of the JSON array at ``path``: adds ``<prefix>pos`` and ``<prefix>value``."""
    elements = F.try_variant_get(_path(column, path), "$", "array<variant>")
    return df.select("*", F.posexplode(elements).alias(f"{prefix}pos", f"{prefix}value"))


def flatten_object(df: DataFrame, column: str, path: str = "$", prefix: str = "") -> DataFrame:
    """One row per entry of the JSON object at ``path``: adds ``<prefix>key`` and ``<prefix>value``."""
    entries = F.try_variant_get(_path(column, path), "$", "map<string,variant>")
    return df.select("*", F.explode(entries).alias(f"{prefix}key", f"{prefix}value"))


def flatten_nested(df: DataFrame, column: str, levels: Sequence[tuple[str, str]]) -> DataFrame:
    """Chain object flattens, one per ``(path, name)`` level, carrying each level down.

    Level i reads ``path`` inside the previous level's value and adds
    ``<name>_key`` and ``<name>_value``; a parent with no children yields no row.
    """
    current = column
    for path, name in levels:
        df = flatten_object(df, current, path, prefix=f"{name}_")
        current = f"{name}_value"
    return df


def extract_fields(value: str, fields: Mapping[str, str]) -> list[Column]:
    """Typed reads ``value:key::type``; a missing or null key gives NULL, a value that
    does not convert gives NULL (check with a typed read of your own where that must fail)."""
    return [F.try_variant_get(F.col(value), f"$.{key}", dtype).alias(key) for key, dtype in fields.items()]
