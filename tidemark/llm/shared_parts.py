"""Find text parts (lines, chunks) that several documents share, without shuffling the rest.

Almost every part of a corpus occurs once, so shuffling all of them to count
them is wasted work. Two Bloom filters find the few that may repeat: the first
holds the parts seen so far, the second those seen again. Only parts in the
second filter are shuffled and counted exactly.

The filters are built in segments by part hash, each segment in one task, from
packed hashes. They grow with the texts, a bit for every two bytes, up to
``MOST_SEGMENTS`` times 256 KiB. On a corpus with more distinct parts than they can
tell apart, more unique parts reach the exact count. That costs shuffle, never
correctness.

The parts that turn out to be shared go to the documents, not the other way round:
up to ``HELD_PARTS`` of them are sent to every task, which looks its texts up
where they are. If there are more, a filter of them picks out the texts that may
have one, and only those are shuffled to meet their parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import texts
from tidemark.session import checkpoint_root

MOST_SEGMENTS = 256
HELD_PARTS = 1_000_000  # about 30 MB in each task
_ROWS = 2000  # documents whose parts a task holds at once
_SEGMENT_BITS = 21

_SHARED = "array<struct<part:binary,first_in:string>>"
_SHARED_ARROW = pa.list_(pa.struct([("part", pa.binary()), ("first_in", pa.string())]))

Splitter = Callable[[bytes], set[bytes]]
Use = Callable[[pa.Array, pa.Array, pa.Array], pa.Array]
digest = xxhash.xxh3_128_digest


def _digests(split: Splitter, text: bytes) -> list[bytes]:
    return list(map(digest, split(text)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(k, _ROWS) for k in range(0, batch.num_rows, _ROWS))


def _hashes(digests: bytes) -> np.ndarray:
    """The first half of each digest as a number."""
    return np.frombuffer(digests, np.uint64)[::2]


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter positions of each hash within its segment."""
    mask = np.uint64((1 << _SEGMENT_BITS) - 1)
    return hashes & mask, (hashes >> np.uint64(_SEGMENT_BITS)) & mask


def _segment_of(hashes: np.ndarray, segments: int) -> np.ndarray:
    return ((hashes >> np.uint64(48)) * np.uint64(segments)) >> np.uint64(16)


def _by_segment(once: np.ndarray, again: np.ndarray, segments: int) -> pa.RecordBatch:
    """One row per segment: its sorted hashes, and those of them that ``again`` marks."""
    cuts = np.searchsorted(_segment_of(once, segments), np.arange(segments + 1, dtype=np.uint64))
    rows = [(k, once[a:b].tobytes(), once[a:b][again[a:b]].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in
                                       enumerate((pa.int32(), pa.binary(), pa.binary()))], ["segment", "hashes", "shared"])


def _packed(split: Splitter, segments: int):
    """Per batch of documents and segment: its part hashes, and those that two of its documents share."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            hashes = _hashes(b"".join(b"".join(_digests(split, text)) for text in texts(batch.column(0))))
            once, counts = np.unique(hashes, return_counts=True)
            yield _by_segment(once, counts > 1, segments)
    return pack


def _confirmed(segments: int):
    """The same for a table of part digests, all of them shared."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            once = np.unique(_hashes(b"".join(batch.column(0).to_pylist())))
            yield _by_segment(once, np.ones(len(once), bool), segments)
    return pack


def _seen_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The twice-seen filter of every segment in a partition, packed to bits; rows come sorted by segment."""
    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"segment": pa.array([current], pa.int32()),
                                           "bits": pa.array([np.packbits(twice).tobytes()], pa.binary())})

    current = None
    for batch in batches:
        for segment, hashes, shared in zip(*batch.columns):
            if segment.as_py() != current:
                if current is not None:
                    yield packed()
                current, (once, twice) = segment.as_py(), np.zeros((2, 1 << _SEGMENT_BITS), bool)
            first, second = _bits(np.frombuffer(hashes.as_buffer(), np.uint64))
            again = once[first] & once[second]
            once[first] = once[second] = True
            for positions in (first[again], second[again], *_bits(np.frombuffer(shared.as_buffer(), np.uint64))):
                twice[positions] = True
    if current is not None:
        yield packed()


def shared_filter(rows: DataFrame, pack, segments: int) -> np.ndarray:
    """The filter of parts that ``pack`` finds shared in the rows, or in two batches: packed bits per segment."""
    found = np.zeros((segments, (1 << _SEGMENT_BITS) // 8), np.uint8)
    for segment, bits in (rows.mapInArrow(pack, "segment int, hashes binary, shared binary")
                          .repartition("segment").sortWithinPartitions("segment").mapInArrow(_seen_again, "segment int, bits binary").collect()):
        found[segment] = np.frombuffer(bits, np.uint8)
    return found


def _in_filter(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    segment, hit = _segment_of(hashes, len(bits)), np.ones(len(hashes), bool)
    for place in _bits(hashes):
        hit &= (bits[segment, place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return hit


def _suspects(split: Splitter, known: Broadcast):
    """Rows (part digest, text id, place) for the parts that the twice-seen filter holds."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            digests, owners = [], []
            for k, text in enumerate(texts(batch.column(0))):
                own = _digests(split, text)
                digests += own
                owners += [k] * len(own)
            chosen = np.flatnonzero(_in_filter(_hashes(b"".join(digests)), known.value))
            yield pa.RecordBatch.from_arrays(
                [pa.array([digests[k] for k in chosen], pa.binary()),
                 *(column.take(pa.array(np.array(owners, np.int64)[chosen])) for column in batch.columns[1:])],
                names=["part", "text_id", "place"])
    return pick


def _may_have(split: Splitter, known: Broadcast):
    def test(column: pa.Array) -> pa.Array:
        return pa.array([bool(_in_filter(_hashes(b"".join(_digests(split, text))), known.value).any())
                         for text in texts(column)], pa.bool_())
    return test


def _looker(split: Splitter, known: Broadcast, use: Use):
    """``use`` on each text with its shared parts, from sorted digests and the first places that belong to them."""
    def look(column: pa.Array, place: pa.Array) -> pa.Array:
        digests, first_in = known.value
        marks, rows = digests.view(np.uint64)[::2], []
        for text in texts(column):
            own = np.frombuffer(b"".join(_digests(split, text)), "V16")
            spots = np.minimum(np.searchsorted(marks, own.view(np.uint64)[::2]), len(digests) - 1)
            rows.append([{"part": digests[k].tobytes(), "first_in": first_in[k].as_py()}
                         for k in spots[digests[spots] == own].tolist()] or None)
        return use(column, pa.array(rows, _SHARED_ARROW), place)
    return look


def _segments_for(docs: DataFrame, text_col: str) -> int:
    """How many filter segments the texts need."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return min(MOST_SEGMENTS, 1 + (size >> (_SEGMENT_BITS + 1)))


def use_shared_parts(docs: DataFrame, text_col: str, split: Splitter, min_documents: int, use: Use, result: str,
                     first_by: str | None = None, held_parts: int | None = None) -> DataFrame:
    """``docs`` as column ``row`` with ``found``: what ``use`` makes of its parts that at least ``min_documents`` rows have.

    ``split`` gives a text's distinct parts. ``use`` takes a batch's texts, their
    shared parts and their places, and returns values of the type ``result``.
    Each shared part has its digest (``part``) and, if ``first_by`` names an
    ordering column, the lowest value among its documents as a string
    (``first_in``); the place is the row's own.
    Every row counts as a document, repeated rows and null ids included. Up to
    ``held_parts`` shared parts are sent to the tasks.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be 2 or more")
    checkpoint_root(docs.sparkSession)
    held_parts = HELD_PARTS if held_parts is None else held_parts
    order = F.col(first_by) if first_by else F.lit(None).cast("bigint")
    order_type = docs.schema[first_by].dataType.simpleString() if first_by else "bigint"
    text_id = F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    sc = docs.sparkSession.sparkContext
    segments = _segments_for(docs, text_col)
    known = sc.broadcast(shared_filter(docs.select(text_col), _packed(split, segments), segments))
    suspects = (docs.select(F.col(text_col).alias("text"), text_id.alias("text_id"), order.alias("place"))
                .mapInArrow(_suspects(split, known), f"part binary, text_id binary, place {order_type}")
                .groupBy("part", "text_id").agg(F.count("*").alias("documents"), F.min("place").alias("place"))
                .checkpoint())
    known.destroy()  # frees its copies on all machines; a checkpoint is never computed again
    shared = (suspects.groupBy("part").agg(F.sum("documents").alias("documents"), F.min("place").alias("first_in"))
              .where(F.col("documents") >= min_documents).select("part", F.col("first_in").cast("string"))
              .checkpoint())  # a plain table on either side lets Spark split the join where a part is very common
    rows = docs.select(F.struct("*").alias("row"), text_id.alias("text_id"), order.cast("string").alias("place"))
    text = F.col("row")[text_col]

    def used(function, *columns) -> Column:  # a filter on the result would run a deterministic function twice
        return F.arrow_udf(function, result).asNondeterministic()(text, *columns).alias("found")

    n_shared = shared.count()
    if not n_shared:
        return rows.select("row", used(use, F.lit(None).cast(_SHARED), "place"))
    if n_shared <= held_parts:
        held = shared.toArrow()
        digests = np.frombuffer(b"".join(held.column("part").to_pylist()), "V16")
        order_of = np.argsort(digests.view(np.uint64)[::2], kind="stable")
        held = sc.broadcast((digests[order_of], held.column("first_in").combine_chunks().take(pa.array(order_of))))
        return rows.select("row", used(_looker(split, held, use), "place"))
    # Equal texts share all their parts, so the lists are kept by text and not by row.
    lists = (suspects.select("part", "text_id").join(shared, "part")
             .groupBy("text_id").agg(F.collect_list(F.struct("part", "first_in")).alias("shared")))
    confirmed = sc.broadcast(shared_filter(shared.select("part"), _confirmed(segments), segments))
    may_have = F.arrow_udf(_may_have(split, confirmed), "boolean")(text)
    without = rows.where(~may_have).select("row", "place", F.lit(None).cast(_SHARED).alias("shared"))
    return (rows.where(may_have).join(lists, "text_id", "left").select("row", "place", "shared").unionByName(without)
            .select("row", used(use, "shared", "place")))
