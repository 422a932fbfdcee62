"""The first k rows of a total order, where k is a share of the table.

For a fixed small k, ``orderBy(...).limit(k)`` is best (``TakeOrderedAndProject``
keeps k rows per partition). For a k that grows with the table, that plan would
hold k rows in every task and merge them in one, so here the table is
range-sorted across the cluster, frozen with a reliable checkpoint (so
partition boundaries and row numbers stay fixed), and each row's global rank
is its partition's offset plus its position in the partition. Only one count
per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def first_rows_in_order(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    numbered = with_global_row_number(df, order, "_position")
    return numbered.where(F.col("_position") <= k).drop("_position")


def with_global_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: each row's 1-based position in the total ``order``.

    A window without partitioning would pull every row into one task; here
    the rows are range-sorted across the cluster and numbered by partition
    offset, as in ``first_rows_in_order``.
    """
    checkpoint_root(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = dict(ranked.groupBy(part.alias("p")).count().collect())
    parts = sorted(counts)
    offsets = dict(zip(parts, [0] + list(accumulate(counts[p] for p in parts))[:-1]))
    if not parts:
        return ranked.drop("_row_id").withColumn(name, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*[x for p in parts for x in (F.lit(p), F.lit(offsets[p]))])
    position = offset_map[part] + F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return ranked.withColumn(name, position.cast("bigint")).drop("_row_id")
