"""Read a JSON file that is one huge array, in parallel splits, one object at a time.

A parser would need the whole file in one task. Here the file is cut at every
closing brace, so that any split can be read on its own. Whether a brace ends an
array element or stands in a string or a nested object depends on all text before
it, that is on two running sums: of quotation marks and of braces outside strings.
A split's sums are added up first, then those of all earlier splits are put in
front, so no task sees more than its own split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import new_work_dir
from tidemark.sources.tables import write_table


class BrokenArchive(ValueError):
    """A file that isn't one whole JSON array of objects."""


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _with_sum_before(pieces: DataFrame, column: str) -> DataFrame:
    """Adds ``before``, the sum of a column over all earlier pieces of the file."""
    earlier = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = pieces.groupBy("split").agg(F.sum(column).alias("n")).select(
        "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.join(splits, "split")
            .withColumn("before", F.col("offset") + F.coalesce(F.sum(column).over(inside), F.lit(0))).drop("offset"))


def array_objects(spark: SparkSession, path: str) -> DataFrame:
    """The objects of the JSON array in a file, as ``position`` (from 0) and ``text``.

    Raises ``BrokenArchive`` if the array isn't closed. Any other element than an
    object ends up in the text of the next one, which then isn't valid JSON; the
    caller parses the texts.
    """
    cut = spark.read.text(path, lineSep="}").select(
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("text"))
    plain = F.regexp_replace("text", r"(?s)\\.", "")  # without escapes, every quotation mark opens or closes a string

    def opened(start: str) -> Column:
        return _count(F.regexp_replace(F.concat(F.lit(start), plain), '"[^"]*("|$)', ""), "{")

    folder = new_work_dir(spark, "json-archive") + "/pieces"
    write_table(cut.select("*", _count(plain, '"').alias("quotes"), opened("").alias("outside"), opened('"').alias("inside")), folder)
    pieces = spark.read.parquet(folder)
    last = pieces.orderBy(F.desc("split"), F.desc("row")).first()
    tail = "".join(last.text.split()) if last else ""
    if tail == "[]" and pieces.count() == 1:
        return spark.createDataFrame([], "position bigint, text string")
    if tail != "]":
        raise BrokenArchive(f"{path} does not end as a JSON array")

    marks = pieces.where(F.col("row") != last.row).select("split", "row", "quotes", "outside", "inside")
    in_string = F.col("before") % 2 == 1
    ends_outside = (F.col("before") + F.col("quotes")) % 2 == 0
    marks = _with_sum_before(marks, "quotes").select(
        "split", "row", (F.when(in_string, F.col("inside")).otherwise(F.col("outside")) - ends_outside.cast("int")).alias("deeper"),
        ends_outside.alias("closes")).checkpoint()
    marks = _with_sum_before(marks, "deeper").select(
        "split", "row", (F.col("closes") & (F.col("before") + F.col("deeper") == 0)).cast("int").alias("ends")).checkpoint()
    if not marks.agg(F.max_by("ends", F.struct("split", "row"))).first()[0]:
        raise BrokenArchive(f"{path} breaks off inside an object")
    marks = _with_sum_before(marks, "ends").select("row", F.col("before").alias("position"), "split")
    parts = F.array_sort(F.collect_list(F.struct("split", "row", "text")))
    whole = (pieces.select("row", "text").join(marks, "row").groupBy("position")
             .agg(F.concat(F.array_join(F.transform(parts, lambda p: p["text"]), "}"), F.lit("}")).alias("text")))
    start = F.when(F.col("position") == 0, F.lit(r"^\s*\[")).otherwise(F.lit(r"^\s*,"))
    return whole.select("position", F.when(F.regexp_like("text", start), F.regexp_replace("text", start, F.lit("")))
                        .otherwise(F.lit("")).alias("text"))
