"""Repeated batch loads of staged files, each taking only files that no earlier load took.

A load runs a stream over the stage folder until it has taken every new file, then
stops. The stream's checkpoint remembers the files, so a later load lists the
folder but opens none of them again. A load counts once it is recorded, which
happens last and also where there was nothing new; one that failed is completed
by the next, under the same number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.company_sales import load_company_reports
from tidemark.plans.employees import LOADED_LINES_SCHEMA, load_checked_lines, raw_rows
from tidemark.plans.purchases import load_purchase_docs
from tidemark.sources.landed_files import file_text, numbered_lines, text_documents
from tidemark.sources.staff_csv import check_staff_lines
from tidemark.sources.tables import list_children, path_exists, write_table
from tidemark.streaming.file_loads import KEEP_ALL_FILES, batch_folder, read_batched_table, run_until_caught_up


def load_new_lines(rows: DataFrame, out_dir: str, batch: int) -> None:
    load_checked_lines(check_staff_lines(rows), batch_folder(f"{out_dir}/lines", batch), mode="overwrite")


def load_new_purchases(rows: DataFrame, out_dir: str, batch: int) -> None:
    load_purchase_docs(rows, *[batch_folder(f"{out_dir}/{t}", batch) for t in ("raw", "flat", "quarantine")])


def load_new_reports(rows: DataFrame, out_dir: str, batch: int) -> None:
    load_company_reports(rows, *[batch_folder(f"{out_dir}/{t}", batch) for t in ("raw", "flat", "quarantine")])


def taken_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every file taken so far with the number of its load: ``file_name, load_no``."""
    return spark.read.schema("file_name string, load_no int").parquet(f"{out_dir}/taken")


def load_new_files(stage: DataFrame, out_dir: str, load: Callable[[DataFrame, str, int], None]) -> int:
    """Load what ``stage``, a stream over files, has that no earlier load into ``out_dir`` took.

    Returns the load's number. ``load(rows, out_dir, batch)`` writes the rows
    under the number of the stream's batch, so a batch that is run again
    replaces what it wrote. All rows need a ``file_name``.
    """
    spark = stage.sparkSession
    load_no = 1 + len([name for name in list_children(spark, f"{out_dir}/loads") if name.startswith("load_no=")])

    def take(batch: DataFrame, batch_id: int) -> None:
        load(batch, out_dir, batch_id)
        files = batch.select("file_name").distinct().withColumn("load_no", F.lit(load_no))
        write_table(files, batch_folder(f"{out_dir}/taken", batch_id))

    run_until_caught_up(stage.writeStream.foreachBatch(take).trigger(availableNow=True)
                        .option("checkpointLocation", f"{out_dir}/checkpoint").start())
    if not path_exists(spark, f"{out_dir}/taken"):
        take(spark.createDataFrame([], stage.schema), -1)  # so that all tables exist
    write_table(spark.range(1).select(F.current_timestamp().alias("finished_at")), f"{out_dir}/loads/load_no={load_no}")
    return load_no


def load_staff_files(spark: SparkSession, stage: str, out_dir: str) -> DataFrame:
    """Load the new CSV files of a stage folder; returns all raw employee rows loaded so far."""
    text = file_text(spark.readStream.options(**KEEP_ALL_FILES), stage, "*.csv")
    load_new_files(text, out_dir, lambda rows, out, batch: load_new_lines(numbered_lines(rows), out, batch))
    return raw_rows(spark, f"{out_dir}/lines")


def load_purchase_files(spark: SparkSession, stage: str, out_dir: str, one_per_file: bool = False) -> DataFrame:
    """Load the new JSON files of a stage folder (JSON Lines, or one document per file);
    returns all flat purchases loaded so far."""
    text = file_text(spark.readStream.options(**KEEP_ALL_FILES), stage, "*.json", whole=one_per_file)
    load_new_files(text, out_dir, lambda rows, out, batch: load_new_purchases(text_documents(rows, one_per_file), out, batch))
    return read_batched_table(spark, f"{out_dir}/flat")


def load_company_files(spark: SparkSession, stage: str, out_dir: str, one_per_file: bool = True) -> DataFrame:
    """Load the new company sales files of a stage folder; returns all flat sales loaded so far."""
    text = file_text(spark.readStream.options(**KEEP_ALL_FILES), stage, "*.json", whole=one_per_file)
    load_new_files(text, out_dir, lambda rows, out, batch: load_new_reports(
        text_documents(rows, one_per_file, "report_id"), out, batch))
    return read_batched_table(spark, f"{out_dir}/flat")


def _line_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    lines = spark.read.schema(LOADED_LINES_SCHEMA + ", batch_id int").parquet(f"{out_dir}/lines")
    return lines.groupBy("file_name").agg(F.count_if(F.col("outcome") == "accepted").alias("n_loaded"),
                                          F.count_if(F.col("outcome") == "rejected").alias("n_rejected"))


def _document_counts(items: str) -> Callable[[SparkSession, str], DataFrame]:
    def counts(spark: SparkSession, out_dir: str) -> DataFrame:
        loads = F.col("reason").isNull() & F.col(items).isNotNull()
        return (spark.read.parquet(f"{out_dir}/raw").groupBy("file_name")
                .agg(F.sum(F.when(loads, F.size(items)).otherwise(0)).alias("n_loaded"),
                     F.count_if(F.col("reason").isNotNull()).alias("n_rejected")))
    return counts


# Stage name, its landing table, how a load writes its rows, and what the stored tables hold of each file.
STAGES = [
    ("employees", "staff_lines", load_new_lines, _line_counts),
    ("purchases", "purchase_docs", load_new_purchases, _document_counts("items")),
    ("company_sales", "company_reports", load_new_reports, _document_counts("leaves")),
]


def loaded_file_report(spark: SparkSession, stage: str, out_dir: str,
                       counts: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """Every file taken from a stage, with the load that took it and how many rows it added and rejected."""
    files = taken_files(spark, out_dir).join(counts(spark, out_dir), "file_name", "left")
    return files.select(F.lit(stage).alias("stage"), "file_name", "load_no",
                        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_loaded", "n_rejected")])
