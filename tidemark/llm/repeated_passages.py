"""Find and remove passages that documents copy from one another.

Texts are cut into chunks where a gear rolling hash of the last 16 bytes falls
under a threshold. The cuts depend on nearby content only, so text inserted
before a passage shifts its chunks but doesn't change them. Chunks are short, so
two neighbours are looked up together: a digest of both finds the documents that
have them side by side (see ``shared_parts``). A run of chunks that are shared with
a neighbour, with enough words, is repeated text. It is split into passages where the
first document that has them changes; that document keeps the passage.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared_parts import digest, use_shared_parts
from tidemark.llm.text import mixed, texts, words
from tidemark.sources.tables import read_table

MIN_WORDS = 25
_LEAST_CHUNK, _MEAN_GAP = 12, 20  # bytes
_GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)

_FOUND = "struct<text:string,passages:array<struct<start:int,end:int,first_in:string>>>"
_FOUND_ARROW = pa.struct([("text", pa.string()), ("passages", pa.list_(pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("first_in", pa.string())])))])


def chunk_limits(text: bytes) -> list[int]:
    """Where the text's chunks begin and end, as byte offsets between characters."""
    data = np.frombuffer(text, np.uint8)
    hashes = _GEAR[data]
    for span in (1, 2, 4, 8):  # after each step a hash covers twice as many bytes
        hashes[span:] = hashes[span:] + (hashes[:-span] << np.uint32(span))
    cut = hashes < np.uint32((1 << 32) // _MEAN_GAP)
    cut[:-1] &= (data[1:] & 0xC0) != 0x80
    limits = [0]
    for at in (np.flatnonzero(cut) + 1).tolist():
        if at - limits[-1] >= _LEAST_CHUNK:
            limits.append(at)
    if limits[-1] != len(text):
        limits.append(len(text))
    return limits


def _neighbours(text: bytes, limits: list[int]) -> list[bytes]:
    """The text of every two chunks that follow one another; a text of one chunk is a pair on its own."""
    return [text[a:b] for a, b in zip(limits, limits[2:] or limits[1:])]


def distinct_neighbours(text: bytes) -> set[bytes]:
    return set(_neighbours(text, chunk_limits(text)))


def passages(text: bytes, shared: dict[bytes, str | None], min_words: int) -> list[tuple[int, int, str | None]]:
    """Runs of shared chunks with at least so many words, split by the first document: start, end (bytes), and it.

    A chunk belongs to the first document that has it with the next chunk or,
    if none shares that, with the one before. So no chunk goes everywhere.
    """
    limits = chunk_limits(text) if shared else [0]
    pairs = [digest(pair) for pair in _neighbours(text, limits)]
    owners = [next((pair for pair in (*pairs[k:k + 1], *pairs[max(k - 1, 0):k]) if pair in shared), None)
              for k in range(len(limits) - 1)]
    found = []
    for repeated, run in groupby(range(len(owners)), lambda k: owners[k] is not None):
        run = list(run)
        start, end = limits[run[0]], limits[run[-1] + 1]
        if repeated and len(words(text[start:end])) >= min_words:
            for first, part in groupby(run, lambda k: shared[owners[k]]):
                part = list(part)
                found.append((limits[part[0]], limits[part[-1] + 1], first))
    return found


def _finder(min_words: int):
    def find(column: pa.Array, shared: pa.Array, place: pa.Array) -> pa.Array:
        rows = []
        for text, parts, own in zip(texts(column), shared, place.to_pylist()):
            runs = passages(text, {p["part"]: p["first_in"] for p in parts.as_py() or ()}, min_words)
            kept, spans, last, chars = [], [], 0, 0
            for start, end, first in runs:
                chars += len(text[last:start].decode(errors="replace"))
                kept.append(text[last:start])
                if own is None or first == own:
                    kept.append(text[start:end])
                length = len(text[start:end].decode(errors="replace"))
                spans.append({"start": chars, "end": chars + length, "first_in": first})
                chars, last = chars + length, end
            rows.append({"text": b"".join([*kept, text[last:]]).decode(errors="replace"), "passages": spans})
        return pa.array(rows, _FOUND_ARROW)
    return find


def find_repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` as column ``row`` with ``found``: its repeated passages, and the text without those of other documents.

    Text repeats where a run of at least ``min_words`` words has only chunks that
    two rows or more have beside the same neighbour. ``found.passages`` has the start and end
    (characters) of each part of such a run whose chunks have the same lowest id,
    and that id (``first_in``). The edges of a run lie on chunk limits, up to a
    few words inside the repeated text. That document keeps the passage in
    ``found.text``; so does one with a null id. Null and empty texts have none.
    """
    # Copied text brings so many chunks that they would soon be too many for every task to hold.
    return use_shared_parts(docs, text_col, distinct_neighbours, 2, _finder(min_words), _FOUND, id_col, held_parts=0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The documents that share passages with others: how much, where, and which document has them first."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_repeated_passages(docs).where(F.size("found.passages") > 0)
    length = F.aggregate("found.passages", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    return found.select(F.col("row.doc_id").alias("doc_id"), length.alias("repeated_chars"),
                        F.length("found.text").cast("bigint").alias("kept_chars"),
                        F.transform("found.passages", lambda p: F.struct(
                            p["start"].alias("start"), p["end"].alias("end"),
                            p["first_in"].cast("bigint").alias("first_doc_id"))).alias("passages"))
