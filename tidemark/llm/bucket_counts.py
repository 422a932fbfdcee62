"""Count hashed features over a whole corpus into one array of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SEGMENTS = 64
_SCHEMA = "segment int, places binary, counts binary"


def _row(segment: int, counts: np.ndarray) -> pa.RecordBatch:
    """A segment's counts without its zeros, which are most of it in any one task."""
    places = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([places.astype(np.int32).tobytes()], pa.binary()),
                                       pa.array([counts[places].tobytes()], pa.binary())], ["segment", "places", "counts"])


def _add(total: np.ndarray, places: bytes | pa.Buffer, counts: bytes | pa.Buffer) -> None:
    total[np.frombuffer(places, np.int32)] += np.frombuffer(counts, np.int64)


def bucket_counts(df: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], size: int) -> np.ndarray:
    """The sum of what ``add`` puts into an array of ``size`` counts for every batch of ``df``'s rows.

    Each task fills one array. Arrays are added up in segments, so that no task
    but the driver, at the end, holds more than its own; ``size`` is a multiple
    of 64.
    """
    width = size // _SEGMENTS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            add(counts, batch)
        yield from (_row(*segment) for segment in enumerate(counts.reshape(_SEGMENTS, width)))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, places, counts in zip(*batch.columns):
                if segment.as_py() not in totals:
                    totals[segment.as_py()] = np.zeros(width, np.int64)
                _add(totals[segment.as_py()], places.as_buffer(), counts.as_buffer())
        yield from (_row(*total) for total in totals.items())

    total = np.zeros((_SEGMENTS, width), np.int64)
    for segment, places, counts in df.mapInArrow(counted, _SCHEMA).repartition(_SEGMENTS, "segment").mapInArrow(added, _SCHEMA).collect():
        _add(total[segment], places, counts)
    return total.ravel()
