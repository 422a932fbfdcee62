"""Cluster embedding vectors around centroids with exact integer arithmetic.

Every component becomes an integer, so sums don't depend on the order in which
tasks add them up and reruns agree to the last bit.

The vectors are packed once into blocks. A block keeps, for every dimension, the
integers that occur in it and each vector's position among them. In a round, a
task tabulates the squared difference between every occurring integer and every
centroid; the distances of all its vectors are then table lookups and sums. Only
sums per centroid and dimension leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table, write_table

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
LARGEST = 1 << 27  # of a component, so that a squared distance fits 64 bits
_BLOCK = 8192  # vectors
_MOST = (1 << 63) - 1
_COUNT, _INERTIA = -1, -2  # stand for a dimension in the rows of sums


def to_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(scale * vectors.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)


def _packer(dimensions: int, scale: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                ids, vectors = batch.slice(at, _BLOCK).columns
                numbers = to_integers(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions), scale)
                levels, codes = zip(*(np.unique(column, return_inverse=True) for column in numbers.T))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     pa.array([np.array([len(found) for found in levels], np.int32).tobytes()], pa.binary()),
                     pa.array([np.concatenate(levels).tobytes()], pa.binary()),
                     pa.array([np.array(codes, np.uint16).tobytes()], pa.binary())], ["ids", "sizes", "levels", "codes"])
    return pack


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    """Each block's ids, the integers that occur in every dimension, and the vectors' positions among them."""
    for batch in batches:
        ids, *packed = batch.columns
        for k in range(batch.num_rows):
            sizes, levels, codes = (np.frombuffer(column[k].as_buffer(), kind)
                                    for column, kind in zip(packed, (np.int32, np.int64, np.uint16)))
            yield ids[k].values, np.split(levels, np.cumsum(sizes)[:-1]), codes.reshape(len(sizes), -1)


def nearest(levels: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first one of several, and its squared distance."""
    distances = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for occurring, positions, centres in zip(levels, codes, centroids.T):
        distances += ((occurring[:, None] - centres) ** 2)[positions]
    best = distances.argmin(1)
    return best, distances[np.arange(len(best)), best]


def _summer(centroids: np.ndarray):
    """Per centroid: the sum of its vectors in every dimension, their number and their distances."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, levels, codes in _blocks(batches):
            count, (best, distances) = len(centroids), nearest(levels, codes, centroids)
            sums = {_COUNT: np.bincount(best, minlength=count).tolist(), _INERTIA: [0] * count}
            for k, distance in enumerate(distances.tolist()):
                sums[_INERTIA][best[k]] += distance
            for dimension, (occurring, positions) in enumerate(zip(levels, codes)):
                tally = np.bincount(positions.astype(np.int64) * count + best, minlength=len(occurring) * count)
                sums[dimension] = (occurring @ tally.reshape(-1, count)).tolist()
            rows = [(k, dimension, str(value)) for dimension, values in sums.items() for k, value in enumerate(values)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["cluster", "dimension", "value"])
    return add


def _sums(blocks: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    rows = blocks.mapInArrow(_summer(centroids), "cluster bigint, dimension bigint, value string")
    total = F.sum(F.col("value").cast("decimal(38,0)")).alias("value")
    return {(row.cluster, row.dimension): int(row.value) for row in rows.groupBy("cluster", "dimension").agg(total).collect()}


def _assigner(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, levels, codes in _blocks(batches):
            best, distances = nearest(levels, codes, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(best.astype(np.int32)), pa.array(distances)],
                                             ["id", "cluster", "distance"])
    return assign


def _usable(vector: Column, dimensions: int) -> Column:
    """Whether the vector has the right length and only finite components."""
    return (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, seed: int = 3, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Every usable vector's ``id``, ``cluster`` and squared ``distance``, with its cluster's sums.

    A component x becomes floor(scale * x), held within +-``LARGEST``. The
    clustering starts from the vectors whose SHA-256 of "seed:id" is lowest,
    with ties in order of their components, and runs a fixed number of rounds. A
    vector as near to two centroids belongs to the lower number; a centroid
    without vectors stays where it is.

    ``cluster_inertia`` and ``inertia`` are the distances summed over the cluster
    and over all vectors, at most 2^63 - 1, and ``centroid`` has the final
    centroid's components. Vectors that are null, of another length, or have a
    null or non-finite component are left out. Repeated rows all count; a null
    id counts as an empty one. Without usable vectors, the result is empty.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        _usable(F.col("vector"), dimensions))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    first = usable.orderBy(F.sha2(name.cast("binary"), 256), "vector").select("vector").limit(clusters).collect()
    id_type = vectors.schema[id_col].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame([], f"id {id_type}, cluster int, distance bigint, "
                                                        "cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    path = new_work_dir(vectors.sparkSession, "vector-blocks") + "/blocks"
    write_table(usable.mapInArrow(_packer(dimensions, scale), f"ids array<{id_type}>, sizes binary, levels binary, codes binary"), path)
    blocks = vectors.sparkSession.read.parquet(path)

    centroids = to_integers(np.array([row.vector for row in first]), scale)
    for _ in range(rounds):
        sums = _sums(blocks, centroids)
        centroids = np.array([[sums[k, d] // sums[k, _COUNT] for d in range(dimensions)] if sums[k, _COUNT] else centre
                              for k, centre in enumerate(centroids)], np.int64)
    sums = _sums(blocks, centroids)
    inertia = [sums[k, _INERTIA] for k in range(len(centroids))]

    def of_cluster(values: list) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)

    return blocks.mapInArrow(_assigner(centroids), f"id {id_type}, cluster int, distance bigint").select(
        "id", "cluster", "distance", of_cluster([min(x, _MOST) for x in inertia]).cast("bigint").alias("cluster_inertia"),
        F.lit(min(sum(inertia), _MOST)).cast("bigint").alias("inertia"),
        F.split(of_cluster([",".join(map(str, c.tolist())) for c in centroids]), ",").cast("array<bigint>").alias("centroid"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every usable embedding, its distance from the centre, and how tight the clusters are."""
    found = cluster_vectors(read_table(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
                        .alias("centroid_sha256"))
