"""Product dimension: an append-only product source table, its change feed, and type 1 merges.

The source table receives every loaded CSV line (a full extract, then change
extracts), tagged with its file, extract date, load time and line. A load is
all rows with one (file name, load time). The dimension keeps one row per
product id with the latest attributes, following the scheduled merge's rules
(see ``tidemark.operators.scd1``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.scd1 import merge_actions, merge_scd1
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table, write_table

KEY = "productid"
ATTRIBUTES = ["productname", "category", "price", "stockquantity", "supplier", "rating"]
PRODUCT_COLUMNS = [KEY, *ATTRIBUTES]
DEFAULT_FEED_AFTER = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_TARGET_AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def product_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_feed")


def change_feed(feed: DataFrame, after: dt.datetime, through: dt.datetime | None = None) -> DataFrame:
    """Rows appended after ``after`` and up to ``through``; reading consumes nothing.

    The bounds are plain filters on the load time, pushed into the scan.
    """
    window = F.col("loaded_at") > F.lit(after).cast("timestamp")
    if through is not None:
        window = window & (F.col("loaded_at") <= F.lit(through).cast("timestamp"))
    return feed.where(window).select("row_id", "loaded_at", F.lit("INSERT").alias("action"), *PRODUCT_COLUMNS)


def product_change_feed(spark: SparkSession, root: str, after: dt.datetime = DEFAULT_FEED_AFTER,
                        through: dt.datetime | None = None) -> DataFrame:
    """Changes appended to the product source after a position."""
    return change_feed(product_feed(spark, root), after, through)


def latest_by(feed: DataFrame, order: list[str]) -> DataFrame:
    """Per non-null product id, the row greatest in ``order`` (a partially aggregated max_by)."""
    return (feed.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.max_by(F.struct(*ATTRIBUTES, *order), F.struct(*order)).alias("_w"))
            .select(KEY, "_w.*"))


def product_merge_scd1(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The dimension from the whole feed in one merge into an empty target.

    The row loaded last wins per product id (load time, then line); each row
    with a NULL id is inserted as it is. The target table is written, never
    deleted from.
    """
    feed = product_feed(spark, root)
    target = (latest_by(feed, ["loaded_at", "row_id"]).select(*PRODUCT_COLUMNS)
              .unionByName(feed.where(F.col(KEY).isNull()).select(*PRODUCT_COLUMNS)))
    path = f"{work_dir or new_work_dir(spark, 'product-merge')}/target"
    write_table(target, path, "append")
    return spark.read.parquet(path)


def product_scd1_by_extract_date(spark: SparkSession, root: str) -> DataFrame:
    """Per product id, the version with the latest extract date (then load time, then line),
    so a file loaded late cannot overwrite newer data."""
    return latest_by(product_feed(spark, root), ["extract_date", "loaded_at", "row_id"]).select(
        *PRODUCT_COLUMNS, "extract_date")


def product_target_as_of(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_TARGET_AT,
                         null_safe: bool = False) -> DataFrame:
    """The dimension as the load-by-load merge had it after the loads made at or before ``at``."""
    feed = product_feed(spark, root).where(F.col("loaded_at") <= F.lit(at).cast("timestamp"))
    return merge_scd1(None, feed, KEY, ATTRIBUTES, null_safe)


def product_scd1_final(spark: SparkSession, root: str, null_safe: bool = False) -> DataFrame:
    """The dimension after every load, merged load by load (batch form of the scheduled merge)."""
    return merge_scd1(None, product_feed(spark, root), KEY, ATTRIBUTES, null_safe)


def product_merge_actions(spark: SparkSession, root: str, null_safe: bool = False) -> DataFrame:
    """Audit of the load-by-load merge: what it did with every source row."""
    return merge_actions(product_feed(spark, root), KEY, ATTRIBUTES, null_safe).select(
        "row_id", "file_name", "loaded_at", KEY, "action")


def product_versions(feed: DataFrame) -> DataFrame:
    """Every version of each product with the time it held, from the rows of all loads.

    A load counts once per product, by its last row; a row equal to the one
    before (NULL equal to NULL) starts no version.
    """
    per_load = (feed.where(F.col(KEY).isNotNull()).groupBy(KEY, "loaded_at")
                .agg(F.max_by(F.struct(*ATTRIBUTES), "row_id").alias("_row")))
    in_time = Window.partitionBy(KEY).orderBy("loaded_at")
    starts = (per_load.withColumn("_before", F.lag("_row").over(in_time))
              .where(~F.col("_row").eqNullSafe(F.col("_before"))))
    return starts.select(KEY, F.row_number().over(in_time).cast("bigint").alias("version"), "_row.*",
                         F.col("loaded_at").alias("valid_from"),
                         F.lead("loaded_at").over(in_time).alias("valid_to"))


def product_history_scd2(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Write and return the type 2 dimension: all versions of each product."""
    path = f"{work_dir or new_work_dir(spark, 'product-history')}/history"
    write_table(product_versions(product_feed(spark, root)), path)
    return spark.read.parquet(path)


def product_target_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Products that the load-by-load merge left wrong, with the columns that differ from the newest extract.

    ``null_change_missed``: the merge ignored a change to or from NULL;
    ``late_file_won``: a file loaded late overwrote newer data.
    """
    feed = product_feed(spark, root)
    row = F.struct(*ATTRIBUTES)
    newest = (feed.where(F.col(KEY).isNotNull()).groupBy(KEY)
              .agg(F.max_by(row, F.struct("loaded_at", "row_id")).alias("_loaded"),
                   F.max_by(row, F.struct("extract_date", "loaded_at", "row_id")).alias("_extracted")))
    merged = merge_scd1(None, feed.where(F.col(KEY).isNotNull()), KEY, ATTRIBUTES).select(KEY, row.alias("_merged"))
    differing = [F.when(~F.col(f"_merged.{a}").eqNullSafe(F.col(f"_extracted.{a}")), a) for a in ATTRIBUTES]
    return (merged.join(newest, KEY)
            .select(KEY, (~F.col("_merged").eqNullSafe(F.col("_loaded"))).alias("null_change_missed"),
                    (~F.col("_loaded").eqNullSafe(F.col("_extracted"))).alias("late_file_won"),
                    F.concat_ws(",", *differing).alias("differing"))
            .where(F.col("null_change_missed") | F.col("late_file_won")))
