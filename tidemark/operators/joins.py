"""Joins the workloads share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key no ``target`` row has; a row with a NULL key always counts as missing.

    A left anti-join (Catalyst keeps "left join + IS NULL" as an outer join
    and a filter, so it is written as the anti-join directly). The target side
    is reduced to its distinct non-null keys first; adaptive execution
    broadcasts it when it is small and otherwise shuffles both sides on the key.
    """
    all_set = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        all_set = all_set & F.col(k).isNotNull()
    present = target.select(*keys).where(all_set).distinct()
    return source.join(present, list(keys), "left_anti")
