"""Reading files landed in a stage folder into the landing-table model.

The loaders work on rows that carry the file they came from, its landing
time (the file's modification time) and a position in the file: one row per
text line for CSV files, one row per JSON document for JSON files. Lines are
read in parallel splits with exact line numbers; only a JSON file that holds
one document is read whole, since the document cannot be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import strip_one_trailing
from tidemark.sources.tables import path_exists, write_table

PRODUCT_CSV_FIELDS = ["productid", "productname", "category", "price", "stockquantity", "supplier", "rating"]


def list_stage(spark: SparkSession, stage: str) -> DataFrame:
    """The files in a stage folder with size and modification time; no file contents are read."""
    if not path_exists(spark, stage):
        return spark.createDataFrame([], "path string, length bigint, modificationTime timestamp")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stage)
            .select("path", "length", "modificationTime"))


# Reader options of the comma-separated format: one header line, ``\n``
# records, no quote character, and a malformed row fails the whole load.
CSV_FORMAT = {"header": "true", "sep": ",", "lineSep": "\n", "quote": "", "mode": "FAILFAST"}


def load_csv(spark: SparkSession, stage: str, schema: str, options: dict[str, str] | None = None,
             pattern: str | None = "*.csv") -> DataFrame:
    """Every CSV file of a stage folder as typed columns (Spark DDL ``schema``).

    Splittable and parallel per file split. With the default options a row
    with the wrong number of fields or a value that does not convert fails
    the load when it runs; pass ``{"mode": "DROPMALFORMED"}`` or
    ``"PERMISSIVE"`` to skip or keep such rows instead. Column pruning would
    hide bad values in unread columns, so callers that need the strict check
    should read every column.
    """
    reader = spark.read.schema(schema).options(**{**CSV_FORMAT, **(options or {})})
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.csv(stage)


def file_text(reader, stage: str, pattern: str | None, whole: bool = False) -> DataFrame:
    """The text of a stage's files by line, or whole, with where it stands: for ``spark.read`` or ``spark.readStream``."""
    return reader.text(stage, wholetext=whole, lineSep=None if whole else "\n", pathGlobFilter=pattern).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_split"), F.col("value").alias("line"))


def numbered_lines(text: DataFrame) -> DataFrame:
    """Lines of ``file_text`` with their number in the file: ``line_id, file_name, landed_at, line_no, line``.

    Each split's lines are counted, a window over each file's splits (a
    handful of rows per file) turns the counts into offsets, and a line's
    number is its split's offset plus its position in the split.
    """
    rows = text.withColumn("_row", F.monotonically_increasing_id())
    splits = (rows.groupBy("file_name", "landed_at", "_split")
              .agg(F.count("*").alias("_n"), F.min("_row").alias("_first")))
    earlier = Window.partitionBy("file_name", "landed_at").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int")
    return (rows.join(splits, ["file_name", "landed_at", "_split"])
            .select(F.xxhash64("file_name", "landed_at", line_no).alias("line_id"), "file_name", "landed_at",
                    line_no.alias("line_no"), "line"))


def landed_lines(spark: SparkSession, stage: str, pattern: str | None = "*.csv") -> DataFrame:
    """One row per text line of every file: ``line_id, file_name, landed_at, line_no, line`` (1-based).

    Lines split on ``\n`` only; a carriage return before it stays on the line,
    as the parsers expect, and a final newline ends the last line. Files are
    read in parallel splits, so a single very large file is spread over many
    tasks.
    """
    return numbered_lines(file_text(spark.read, stage, pattern))


def text_documents(text: DataFrame, one_per_file: bool, id_col: str = "doc_id") -> DataFrame:
    """One row per JSON document in the rows of ``file_text``: ``<id_col>, file_name, landed_at, body``.

    With ``one_per_file`` each file, read whole, is one document; otherwise each
    non-blank line is. Ids are stable hashes of the file, its landing time and
    the document's position.
    """
    if one_per_file:
        docs = text.select("file_name", "landed_at", F.lit(0).alias("pos"), F.col("line").alias("body"))
    else:
        docs = (numbered_lines(text)
                .select("file_name", "landed_at", (F.col("line_no") - 1).alias("pos"), F.col("line").alias("body"))
                .where(F.trim("body") != ""))
    return docs.select(F.xxhash64("file_name", "landed_at", "pos").alias(id_col), "file_name", "landed_at", "body")


def landed_documents(spark: SparkSession, stage: str, one_per_file: bool,
                     pattern: str | None = "*.json", id_col: str = "doc_id") -> DataFrame:
    """One row per JSON document of a stage: whole files, or JSON Lines read in parallel splits."""
    return text_documents(file_text(spark.read, stage, pattern, whole=one_per_file), one_per_file, id_col)


def product_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Product CSV lines (header skipped) as typed product columns plus file, line and extract date.

    Fields split on commas with no quoting; an empty field is NULL; numbers
    that do not parse are NULL. The extract date is the ``YYYYMMDD`` part of
    the file name.
    """
    text = strip_one_trailing(F.col("line"), "\r")
    body = lines.where((F.col("line_no") != 1) & (text != "")).select(
        "file_name", "landed_at", "line_no", F.split(text, ",", -1).alias("_f"))
    field = {name: F.when(F.get("_f", i) != "", F.get("_f", i)) for i, name in enumerate(PRODUCT_CSV_FIELDS)}
    typed = [field[n].try_cast("double").alias(n) if n in ("price", "stockquantity", "rating") else field[n].alias(n)
             for n in PRODUCT_CSV_FIELDS]
    extract = F.to_date(F.regexp_extract("file_name", r"_(\d{8})", 1), "yyyyMMdd")
    return body.select("file_name", extract.alias("extract_date"), "line_no", *typed)


def append_product_file(spark: SparkSession, stage: str, file_name: str, source_table: str) -> None:
    """Load one named product CSV file into the product source table, ignoring the rest of the stage.

    Every row of the load gets the same load time; row ids continue after the
    largest id in the table, in line order. A name that is not in the stage is
    an error.
    """
    lines = landed_lines(spark, stage, pattern=file_name)
    if not lines.limit(1).collect():
        raise FileNotFoundError(f"{file_name!r} is not in stage {stage!r}")
    rows = product_rows_from_lines(lines)
    next_id = F.lit(1)
    if path_exists(spark, source_table):
        next_id = F.coalesce(spark.read.parquet(source_table).agg(F.max("row_id")).scalar(), F.lit(0)) + 1
    loaded = rows.select(
        (next_id + F.col("line_no") - 2).cast("bigint").alias("row_id"),
        "file_name", "extract_date", F.current_timestamp().alias("loaded_at"), "line_no", *PRODUCT_CSV_FIELDS)
    write_table(loaded, source_table, "append")
