"""The scheduled type 1 merge of the product source into the product dimension.

The product source is an append-only table, and a stream over its files hands
each merge the rows that arrived since the last one. A merge applies their loads
one at a time in load order and writes the whole dimension as a Parquet folder,
which the next merge reads. A merge that is run again after a failure reads the
same folder as before and overwrites its own.

Every product remembers the last load that named it. Rows that come after a
later load, or belong to a load already seen in part, would be out of order;
their products, and only those, are merged anew from the source table.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators.scd1 import LOAD_ORDER, merge_scd1
from tidemark.plans.products import ATTRIBUTES, KEY, PRODUCT_COLUMNS
from tidemark.sources.tables import remove_path, write_table
from tidemark.streaming.file_loads import KEEP_ALL_FILES, batch_folder, latest_finished_batch

EVERY_MINUTE = {"processingTime": "1 minute"}
_STORED_SCHEMA = ("productid string, productname string, category string, price double, stockquantity double, "
                  "supplier string, rating double, last_load struct<loaded_at:timestamp,file_name:string>")
# Dimensions that a running merge leaves in place, for readers that started with them.
_KEPT = 3


def _stored(spark: SparkSession, target_dir: str, below: int) -> DataFrame:
    folder = latest_finished_batch(spark, target_dir, below)
    return spark.read.schema(_STORED_SCHEMA).parquet(folder) if folder else spark.createDataFrame([], _STORED_SCHEMA)


def read_dimension(spark: SparkSession, target_dir: str) -> DataFrame:
    """The product dimension after the last finished merge (empty before the first)."""
    return _stored(spark, target_dir, sys.maxsize).select(*PRODUCT_COLUMNS)


def _by_minute(rows: DataFrame) -> DataFrame:
    """All loads of one minute as one."""
    return rows.withColumn("loaded_at", F.date_trunc("minute", "loaded_at")).withColumn("file_name", F.lit(""))


def merge_arrived(before: DataFrame, arrived: DataFrame, source: DataFrame, null_safe: bool = False) -> DataFrame:
    """The stored dimension ``before`` after merging the rows that ``arrived``, as if all came whole and in order.

    ``source`` is the whole product source table. It is read only if rows are late.
    """
    load = F.struct(*LOAD_ORDER)
    first = arrived.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(load).alias("first"))
    late = first.join(before, KEY).where("first <= last_load").select(KEY)
    if not late.isEmpty():
        before = before.join(late, KEY, "left_anti")
        arrived = arrived.join(late, KEY, "left_anti").unionByName(source.join(late, KEY, "left_semi").select(*arrived.columns))
    last = (arrived.where(F.col(KEY).isNotNull()).select(KEY, load.alias("last_load"))
            .unionByName(before.where(F.col(KEY).isNotNull()).select(KEY, "last_load"))
            .groupBy(KEY).agg(F.max("last_load").alias("last_load")))
    return merge_scd1(before, arrived, KEY, ATTRIBUTES, null_safe).join(last, KEY, "left")


def start_product_merge(spark: SparkSession, source_dir: str, source_schema: StructType,
                        target_dir: str, checkpoint_dir: str, null_safe: bool = False,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None,
                        per_minute: bool = False) -> StreamingQuery:
    """Start the merge stream: on each trigger, merge the loads newly appended to the source.

    ``max_files_per_trigger`` bounds how many new source files one batch takes,
    for example while catching up on a backlog. With ``per_minute`` the loads of
    one minute are merged as one. The run removes dimensions that it wrote
    itself once newer ones have taken their place.
    """
    written: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        source = session.read.schema(source_schema).parquet(source_dir)
        if per_minute:
            batch, source = _by_minute(batch), _by_minute(source)
        path = batch_folder(target_dir, batch_id)
        write_table(merge_arrived(_stored(session, target_dir, batch_id), batch, source, null_safe), path)
        written.append(path)
        while len(written) > _KEPT:
            remove_path(session, written.pop(0))

    reader = spark.readStream.schema(source_schema).options(**KEEP_ALL_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source_dir).writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or EVERY_MINUTE))
            .start())


def run_product_pipeline(spark: SparkSession, stage: str, file_names: list[str], source_table: str,
                         target_dir: str, checkpoint_dir: str, null_safe: bool = False) -> DataFrame:
    """Load named product files one after another, letting the merge catch up after each.

    The product source table is the stream's source folder, so each load is
    picked up by the next merge; the merge resumes from its checkpoint.
    """
    from tidemark.sources.landed_files import append_product_file
    from tidemark.streaming.file_loads import run_until_caught_up
    for name in file_names:
        append_product_file(spark, stage, name, source_table)
        schema = spark.read.parquet(source_table).schema
        run_until_caught_up(start_product_merge(spark, source_table, schema, target_dir, checkpoint_dir,
                                                null_safe=null_safe, trigger={"availableNow": True}))
    return read_dimension(spark, target_dir)
