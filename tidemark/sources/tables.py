"""Reading and writing the Parquet tables the jobs work on.

A table named ``name`` under a root folder is the Parquet dataset
``{root}/{name}.parquet``. Reads are lazy, so Catalyst prunes columns and
pushes filters into the scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``SELECT *`` from a stored table."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Persist a result as Parquet (``overwrite`` replaces, ``append`` adds)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder tree. Callers pass only folders they wrote in the same run."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing).

    Only folder metadata passes through the driver, never table rows.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def rows_where(df: DataFrame, condition) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, tested after ``df`` is computed.

    A plain filter on a computed column is pushed below the computation, so
    the expensive expression runs twice. Emitting each row through a
    generator that the condition empties keeps the test where it is written.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.explode(packed).alias("_row")).select("_row.*")


def conform_schema(df: DataFrame, schema: str, columns: list[str] | None = None) -> DataFrame:
    """Fit rows to a declared table schema (Spark DDL), converting types explicitly.

    Without ``columns`` the input's columns map to the schema by position, as
    an ``INSERT ... SELECT`` does; with ``columns`` they map by those names and
    schema columns not listed are NULL. A value that does not convert fails the
    statement (ANSI cast), never silently becomes NULL.
    """
    fields = StructType.fromDDL(schema).fields
    if columns is None:
        if len(df.columns) != len(fields):
            raise ValueError(f"{len(df.columns)} columns for a {len(fields)}-column table")
        return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, fields)])
    given = dict(zip(columns, df.columns))
    return df.select(*[(F.col(given[f.name]) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in fields])
