"""Multiset arithmetic over keyless tables.

A keyless table (duplicates and NULLs allowed) is represented by signed
counts: one row per distinct tuple with how many copies it holds. Counting
is a group-by with map-side partial aggregation, so a tuple repeated a
billion times costs one partial row per task before the shuffle. Expanding
counts back into rows splits any tuple with many copies into chunks that are
spread over the cluster first, so no single task emits a hot tuple's copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies of one tuple that a single task emits before the rest move elsewhere.
CHUNK_ROWS = 100_000


def net_counts(rows: DataFrame, columns: Sequence[str], sign: Column) -> DataFrame:
    """Distinct tuples of ``columns`` with the sum of ``sign`` (NULL equals NULL), kept when positive."""
    return (rows.groupBy(*columns).agg(F.sum(sign).alias("_copies"))
            .where(F.col("_copies") > 0))


def expand_counts(counted: DataFrame, count_col: str = "_copies", chunk: int = CHUNK_ROWS) -> DataFrame:
    """One output row per copy: a tuple with count n appears n times.

    Each tuple becomes ceil(n / chunk) chunk rows, which are hash-spread by
    (tuple, chunk) before being expanded, so a tuple with very many copies is
    expanded by many tasks and no task holds more than ``chunk`` copies at once.
    """
    columns = [c for c in counted.columns if c != count_col]
    n = F.col(count_col)
    chunk_index = F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))).alias("_chunk")
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk).cast("int")
    return (counted.where(n > 0).select(*columns, n, chunk_index)
            .repartition("_chunk", *columns)
            .select(*columns, F.explode(F.array_repeat(F.lit(0), size)))
            .select(*columns))


def multiset_difference(added: DataFrame, removed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``added`` minus ``removed`` as multisets over ``columns``."""
    signed = (added.select(*columns, F.lit(1).alias("_sign"))
              .unionByName(removed.select(*columns, F.lit(-1).alias("_sign"))))
    return expand_counts(net_counts(signed, columns, F.col("_sign")))
