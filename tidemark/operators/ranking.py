"""Top-k, bottom-k and rows-at-the-extreme with explicit NULL placement.

The analyses rank NULL above every number: a NULL leads a descending
ranking and trails an ascending one. Tie-breaking columns sort ascending with
NULL last. ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each
partition keeps its own k best rows and only those k x partitions rows meet
in the final task, so no full sort or large shuffle happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_order(value: str | Column, descending: bool, tie_break: Sequence[str | Column] = ()) -> list[Column]:
    """Sort keys: ``value`` with NULL ranked above every number, then ties ascending, NULL last."""
    v = _col(value)
    keys = [v.desc_nulls_first() if descending else v.asc_nulls_last()]
    keys += [_col(t).asc_nulls_last() for t in tie_break]
    return keys


def top_k(df: DataFrame, value: str | Column, k: int, tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """The k rows with the largest ``value`` (NULL first); ties cut by ``tie_break``."""
    return df.orderBy(*rank_order(value, True, tie_break)).limit(k)


def bottom_k(df: DataFrame, value: str | Column, k: int, tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """The k rows with the smallest ``value`` (NULL last); ties cut by ``tie_break``."""
    return df.orderBy(*rank_order(value, False, tie_break)).limit(k)


def rows_at_extreme(df: DataFrame, value: str, largest: bool) -> DataFrame:
    """Every row whose ``value`` equals the largest (or smallest) non-null value.

    Ties and duplicates are all kept and a NULL never qualifies. Nothing is
    shuffled but one value per task: the extreme is a scalar subquery and the
    rows are a filter, so ``df`` is read twice. Pass costly inputs that are
    small, such as totals per group, through ``computed_once``.
    """
    extreme = F.max(value) if largest else F.min(value)
    return df.where(F.col(value) == df.agg(extreme).scalar())


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that readers don't compute it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
