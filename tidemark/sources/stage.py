"""Listing landed files, as a stage listing shows them.

Each landing table records which file every row came from and when it
landed, so the listing is one grouped count per table, unioned; only the
(file, time, count) groups are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# Stage name of each landing table, and the column holding the landing time.
STAGES = [
    ("employees", "staff_lines", "landed_at"),
    ("purchases", "purchase_docs", "landed_at"),
    ("company_sales", "company_reports", "landed_at"),
    ("products", "product_feed", "loaded_at"),
]


def list_stage(table: DataFrame, stage: str, time_col: str = "landed_at") -> DataFrame:
    """One row per landed (file name, landing time) with its number of records."""
    return (table.groupBy("file_name", F.col(time_col).alias("landed_at"))
            .agg(F.count("*").alias("n_records"))
            .select(F.lit(stage).alias("stage"), "file_name", "landed_at", "n_records"))


def stage_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file of the four stages with its landing time and record count."""
    listings = [list_stage(read_table(spark, root, table), stage, time_col)
                for stage, table, time_col in STAGES]
    result = listings[0]
    for listing in listings[1:]:
        result = result.unionByName(listing)
    return result
