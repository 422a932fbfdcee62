"""Remove lines that many documents share, such as menus, license notes and forum footers.

Two Bloom filters, for lines seen once and seen twice, leave only suspected
repeats to shuffle, count exactly and, where confirmed, remove (see
``shared_parts``). Two lines are the same if they agree after stripping ASCII
white space and folding A-Z. Empty lines always stay.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared_parts import digest, use_shared_parts
from tidemark.llm.text import texts
from tidemark.sources.tables import read_table

MIN_DOCUMENTS = 10

_KEPT = "struct<text:string,n_lines:bigint,n_dropped:bigint>"
_KEPT_ARROW = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def line_keys(text: bytes) -> list[bytes]:
    """The lines of a text, stripped and folded."""
    return [line.strip() for line in text.lower().split(b"\n")]


def distinct_lines(text: bytes) -> set[bytes]:
    return set(line_keys(text)) - {b""}


def without_lines(text: bytes, shared: dict[bytes, bool]) -> list[bytes]:
    """The lines to keep. ``shared`` says for each shared line's digest whether its first occurrence stays."""
    kept, waiting = [], {line for line, stays in shared.items() if stays}
    for line, key in zip(text.split(b"\n"), line_keys(text)):
        mark = digest(key) if key else None
        if mark not in shared:
            kept.append(line)
        elif mark in waiting:
            kept.append(line)
            waiting.remove(mark)
    return kept


def _kept(column: pa.Array, shared: pa.Array, place: pa.Array) -> pa.Array:
    rows = []
    for text, lines, own in zip(texts(column), shared, place.to_pylist()):
        total = text.count(b"\n") + 1
        gone = {line["part"]: own is not None and line["first_in"] == own for line in lines.as_py() or ()}
        kept = without_lines(text, gone) if gone else text.split(b"\n")
        rows.append({"text": b"\n".join(kept).decode(errors="replace"), "n_lines": total, "n_dropped": total - len(kept)})
    return pa.array(rows, _KEPT_ARROW)


def drop_shared_lines(docs: DataFrame, text_col: str = "text", min_documents: int = MIN_DOCUMENTS,
                      first_by: str | None = None) -> DataFrame:
    """``docs`` as column ``row`` and ``kept``: the text without shared lines, its line count and lines dropped.

    A line found in at least ``min_documents`` rows (two or more) is removed
    from all of them. With ``first_by``, the name of an ordering column, the
    row with the lowest value keeps the line's first occurrence; should several
    rows hold that value, each keeps one, and if it is null in every row, none
    does. A null text is one empty line. ``kept.text`` may end up empty; no row
    goes.
    """
    return use_shared_parts(docs, text_col, distinct_lines, min_documents, _kept, _KEPT, first_by).withColumnRenamed("found", "kept")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many of them ten or more documents share, and a digest of the rest."""
    kept = drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select(F.col("row.doc_id").alias("doc_id"), F.col("kept.n_lines").alias("n_lines"),
                       F.col("kept.n_dropped").alias("n_dropped"),
                       F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))
