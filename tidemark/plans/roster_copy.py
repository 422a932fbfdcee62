"""Net changes of the employee table, and a reporting copy kept in step by them.

The change log says what every statement did; a reader who catches up now and
then wants the difference only. A row that came and went in between is no
change, and an update is the old row going and the new one coming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.roster import ROW_COLUMNS, ROW_SCHEMA
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table, write_table
from tidemark.streaming.file_loads import latest_finished_batch

_BALANCE_SCHEMA = f"{ROW_SCHEMA}, balance bigint"


def _signed(log: DataFrame) -> Column:
    return F.when(F.col("change") == "INSERT", 1).when(F.col("change") == "DELETE", -1).otherwise(0)


def changes_by_period(balances: DataFrame, log: DataFrame, period: Column) -> DataFrame:
    """How often each row is more (``INSERT``) or less (``DELETE``) in the table after a period than before it.

    ``balances`` has the rows before the first period with their ``balance``,
    inserts less deletes; ``log`` holds the changes since. A row with a balance
    below zero is not in the table. A period without net changes gives nothing.
    """
    moved = (log.select(period.alias("period"), *ROW_COLUMNS, _signed(log).alias("sign"))
             .groupBy("period", *ROW_COLUMNS).agg(F.sum("sign").alias("sign")).where("sign != 0"))
    touched = moved.select(*ROW_COLUMNS).distinct().alias("m")
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ROW_COLUMNS]
    known = balances.alias("b").join(touched, same, "left_semi").select(
        F.lit(None).cast(moved.schema["period"].dataType).alias("period"), *ROW_COLUMNS, F.col("balance").alias("sign"))
    so_far = Window.partitionBy(*ROW_COLUMNS).orderBy(F.col("period").asc_nulls_first())
    copies = F.greatest(F.sum("sign").over(so_far.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    counted = known.unionByName(moved).withColumn("copies", copies)
    n = F.col("copies") - F.coalesce(F.lag("copies").over(so_far), F.lit(0))
    return (counted.withColumn("n", n).where("period IS NOT NULL AND n != 0")
            .select("period", F.when(F.col("n") > 0, "INSERT").otherwise("DELETE").alias("change"), *ROW_COLUMNS,
                    F.abs("n").alias("n")))


def net_changes(log: DataFrame, after: Column, through: Column) -> DataFrame:
    """The net changes made by statements committed after one moment and up to another: change, the row, and n."""
    before = _balances(None, log.where(F.col("committed_at") <= after))
    since = log.where((F.col("committed_at") > after) & (F.col("committed_at") <= through))
    return changes_by_period(before, since, F.lit(1)).drop("period")


def _balances(known: DataFrame | None, log: DataFrame) -> DataFrame:
    moved = log.select(*ROW_COLUMNS, _signed(log).cast("bigint").alias("balance"))
    return ((known.unionByName(moved) if known else moved)
            .groupBy(*ROW_COLUMNS).agg(F.sum("balance").alias("balance")).where("balance != 0"))


def sync_copy(log: DataFrame, copy_dir: str, months: int | None = None) -> bool:
    """Bring the copy forward over all whole months since its last sync, or so many; False if it is up to date.

    Months end in UTC, and the last one is that of the latest statement. A sync
    writes its changes first and the copy after them, under the number of the
    last month synced. That folder, once complete, is the copy's position; a
    sync that broke off is done again from the one before and overwrites what
    it left.
    """
    spark = log.sparkSession
    number = (F.year("committed_at") * 12 + F.month("committed_at") - 1).alias("number")
    folder = latest_finished_batch(spark, f"{copy_dir}/copy", 1 << 31)
    position = int(folder.rsplit("=", 1)[1]) if folder else 0
    first_day = F.make_date(F.lit(position // 12 or 1), F.lit(position % 12 + 1), F.lit(1))
    new = log.where((F.col("committed_at") >= F.add_months(first_day, 1)) if folder else F.lit(True))
    first, last = new.agg(F.min(number), F.max(number)).first()
    if last is None:
        return False
    if months:
        last = min(last, (position or first - 1) + months)
    new = new.where(number <= last)
    known = spark.read.schema(_BALANCE_SCHEMA).parquet(folder) if folder else spark.createDataFrame([], _BALANCE_SCHEMA)
    changes = changes_by_period(known, new, F.trunc("committed_at", "month")).withColumnRenamed("period", "month")
    write_table(changes, f"{copy_dir}/changes/batch_id={last}")
    write_table(_balances(known, new), f"{copy_dir}/copy/batch_id={last}")
    return True


def applied_changes(spark: SparkSession, copy_dir: str) -> DataFrame:
    """The changes of every finished sync, by month."""
    position = latest_finished_batch(spark, f"{copy_dir}/copy", 1 << 31).rsplit("=", 1)[1]
    return spark.read.parquet(f"{copy_dir}/changes").where(F.col("batch_id") <= int(position)).drop("batch_id")


def roster_copy_sync(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Sync a reporting copy of the employee table month by month; the net changes that each sync applied.

    The copy starts with its first year, and a second sync catches up with the rest.
    """
    copy_dir = work_dir or new_work_dir(spark, "roster-copy")
    log = read_table(spark, root, "roster_log")
    sync_copy(log, copy_dir, months=12)
    sync_copy(log, copy_dir)
    return applied_changes(spark, copy_dir)
