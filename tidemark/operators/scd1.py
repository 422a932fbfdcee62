"""Type 1 slowly changing dimension merge, set-based.

A merge applies loads in order to a target: per key, a load's row is
inserted when the key is new, overwrites every attribute when the change test
says the row changed, and is ignored otherwise; nothing is deleted. Applied
one load at a time this is a per-key fold over the key's versions, so a batch
holding any number of loads is merged in one pass:

1. each load keeps one version per key (its greatest ``row_id``), a
   partially aggregated group-by, so a hot key costs one partial row per task;
2. each touched key's current target row and new versions are sorted by load
   order within the partition that the key hashes to;
3. a fold streams over the sorted rows and holds one version at a time, so a
   key with a million versions needs no more memory than one with two.

Rows with a NULL key match nothing and are each inserted. Untouched target
rows pass through an anti-join; the join sides are sized at run time by
adaptive execution, which broadcasts the touched keys when they are small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_ORDER = ("loaded_at", "file_name")


def _differ(old, new) -> bool:
    return old != new and (old == old or new == new)  # NaN equals NaN, as in SQL


def _changed(old: tuple, new: tuple, null_safe: bool) -> bool:
    return any(_differ(a, b) and (null_safe or (a is not None and b is not None)) for a, b in zip(old, new))


def latest_per_load(changes: DataFrame, key: str, load_order: Sequence[str] = LOAD_ORDER,
                    tie: str = "row_id") -> DataFrame:
    """Per load and non-null key, the row with the greatest ``tie`` (later line wins)."""
    rest = [c for c in changes.columns if c not in (key, *load_order)]
    return (changes.where(F.col(key).isNotNull())
            .groupBy(*load_order, key)
            .agg(F.max_by(F.struct(*rest), F.col(tie)).alias("_v"))
            .select(*load_order, key, "_v.*"))


def _folder(key: str, attributes: Sequence[str], null_safe: bool, with_actions: bool):
    """Fold rows that arrive sorted by key and load order, one at a time.

    Returns each key's final row or, ``with_actions``, what the merge did with each row.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, current, schema = None, None, None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field(c) for c in (key, *attributes)])
            actions, finished = [], []
            for new_name, *new in zip(*(batch.column(c).to_pylist() for c in schema.names)):
                if new_name != name:
                    finished.append((name, current))
                    name, current, action = new_name, new, "insert"
                elif _changed(current, new, null_safe):
                    current, action = new, "update"
                else:
                    action = "unchanged"
                actions.append(action)
            if with_actions:
                yield pa.RecordBatch.from_arrays([batch.column("row_id"), pa.array(actions, pa.string())], ["row_id", "action"])
            else:
                yield _rows(finished, schema)
        if schema and not with_actions:
            yield _rows([(name, current)], schema)
    return fold


def _rows(finished: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    rows = [(name, *values) for name, values in finished if name is not None]
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], field.type) for k, field in enumerate(schema)],
                                      schema=schema)


def fold_versions(versions: DataFrame, key: str, attributes: Sequence[str], order: Sequence[str], null_safe: bool,
                  with_actions: bool = False) -> DataFrame:
    """Apply each key's versions in ``order`` (NULLs first), one by one; returns the final row per key.

    ``with_actions`` returns ``row_id`` and ``action`` of every version
    instead: whether it was inserted, updated the row, or left it unchanged.
    """
    in_order = versions.repartition(key).sortWithinPartitions(key, *[F.col(c).asc_nulls_first() for c in order])
    schema = "row_id bigint, action string" if with_actions else ", ".join(
        f"{c} {versions.schema[c].dataType.simpleString()}" for c in (key, *attributes))
    return in_order.mapInArrow(_folder(key, attributes, null_safe, with_actions), schema)


def merge_scd1(target: DataFrame | None, changes: DataFrame, key: str, attributes: Sequence[str],
               null_safe: bool = False, load_order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """The target after applying every load in ``changes``, one load at a time in load order.

    ``changes`` carries ``key``, ``attributes``, the ``load_order`` columns and
    ``row_id``; ``target`` carries ``key`` and ``attributes`` (None: empty).
    """
    columns, order = [key, *attributes], [*load_order, "row_id"]
    versions = latest_per_load(changes.select(*order, *columns), key, load_order)
    inserted_null_keys = changes.where(F.col(key).isNull()).select(*columns)
    if target is None:
        return fold_versions(versions, key, attributes, order, null_safe).unionByName(inserted_null_keys)
    touched = versions.select(key).distinct()
    current = target.select(*columns)
    kept = current.join(touched, key, "left_anti")
    # A target row has no place in load order and so comes before all new versions.
    old = current.join(touched, key, "left_semi").select(
        *columns, *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in order])
    merged = fold_versions(old.unionByName(versions), key, attributes, order, null_safe)
    return kept.unionByName(merged).unionByName(inserted_null_keys)


def merge_actions(changes: DataFrame, key: str, attributes: Sequence[str], null_safe: bool = False,
                  load_order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """What a load-by-load merge into an empty target does with every change row.

    ``superseded``: a later line of the same load has the same key; ``insert``:
    NULL key or key new to the target; ``update``: the row overwrote the
    target; ``unchanged``: the change test found no change.
    """
    order = [*load_order, "row_id"]
    rows = changes.select(*order, key, *attributes)
    done = fold_versions(latest_per_load(rows, key, load_order), key, attributes, order, null_safe, with_actions=True)
    return (rows.join(done, "row_id", "left")
            .withColumn("action", F.coalesce(
                "action", F.when(F.col(key).isNull(), F.lit("insert")).otherwise(F.lit("superseded")))))
