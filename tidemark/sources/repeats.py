"""Finding landed content that repeats earlier content verbatim.

Landing areas receive re-sent files and documents. A fingerprint groups them
(a partially aggregated group-by, so a file or document repeated very many
times costs one partial row per task). Documents match by a cryptographic
digest; files, whose fingerprint adds up line hashes, are then compared line
by line with the earliest holder of theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_files(lines: DataFrame) -> DataFrame:
    """Landed files whose lines equal, line for line, those of an earlier file.

    ``lines`` has ``file_name, landed_at, line_no, line``. Earlier means
    earlier landing time, then file name. Returns ``file_name, landed_at,
    n_lines, first_file_name, first_landed_at``.
    """
    files = (lines.groupBy("file_name", "landed_at")
             .agg(F.count("*").alias("n_lines"),
                  F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("_h1"),
                  F.sum(F.hash("line", "line_no").cast("decimal(38,0)")).alias("_h2")))
    fingerprint = ["n_lines", "_h1", "_h2"]
    order = F.struct("landed_at", "file_name")
    firsts = files.groupBy(*fingerprint).agg(F.min(order).alias("_first"))
    candidates = (files.join(firsts, fingerprint).where(order != F.col("_first"))
                  .select("file_name", "landed_at", "n_lines",
                          F.col("_first.file_name").alias("first_file_name"),
                          F.col("_first.landed_at").alias("first_landed_at")))
    theirs = lines.join(candidates.select("file_name", "landed_at", "first_file_name", "first_landed_at"),
                        ["file_name", "landed_at"])
    holders = candidates.select(F.col("first_file_name").alias("file_name"),
                                F.col("first_landed_at").alias("landed_at")).distinct()
    originals = (lines.join(holders, ["file_name", "landed_at"], "left_semi")
                 .select(F.col("file_name").alias("first_file_name"),
                         F.col("landed_at").alias("first_landed_at"), "line_no", "line"))
    matched = (theirs.join(originals, ["first_file_name", "first_landed_at", "line_no", "line"])
               .groupBy("file_name", "landed_at").agg(F.count("*").alias("_matched")))
    return (candidates.join(matched, ["file_name", "landed_at"])
            .where(F.col("_matched") == F.col("n_lines")).drop("_matched"))


def text_copies(docs: DataFrame, id_col: str) -> DataFrame:
    """Every document whose text is there more than once: ``<id_col>, file_name, landed_at,
    first_<id_col>, n_copies``.

    First means earliest landing time, then smallest id. Texts count as equal
    when their length and SHA-256 are, so no text is shuffled.
    """
    same_text = ["_n", "_digest"]
    keyed = docs.select(id_col, "file_name", "landed_at", F.length("body").alias("_n"),
                        F.unhex(F.sha2("body", 256)).alias("_digest"))
    groups = (keyed.groupBy(*same_text)
              .agg(F.min(F.struct("landed_at", id_col)).alias("_first"), F.count("*").alias("n_copies"))
              .where(F.col("n_copies") > 1))
    return keyed.join(groups, same_text).select(
        id_col, "file_name", "landed_at", F.col(f"_first.{id_col}").alias(f"first_{id_col}"), "n_copies")


def repeated_documents(docs: DataFrame, id_col: str) -> DataFrame:
    """Documents whose text equals that of an earlier document, without that first one."""
    return text_copies(docs, id_col).where(F.col(id_col) != F.col(f"first_{id_col}")).drop("n_copies")
