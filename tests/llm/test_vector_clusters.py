"""Integer k-means against a plain Python version."""

from __future__ import annotations

import hashlib
import math

import pytest

from tests.row_compare import assert_same_rows
from tidemark.llm import integer_kmeans
from tidemark.sources.tables import read_table


def plain_clusters(rows, clusters=8, rounds=10, dimensions=64, seed=3):
    """Rows of id, cluster, distance, cluster inertia, inertia and digest of the centroid's components."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest(), v) for i, v in kept)
    centres = [v for _, v in named[:clusters]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        near = [k for _, k in assigned()]
        for k in range(len(centres)):
            mine = [v for (_, v), own in zip(kept, near) if own == k]
            if mine:
                centres[k] = [sum(column) // len(mine) for column in zip(*mine)]
    found = assigned()
    sums = [sum(d for d, own in found if own == k) for k in range(len(centres))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, k, d, sums[k], sum(sums), digests[k]) for (i, _), (d, k) in zip(kept, found)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings_are_clustered_as_by_a_plain_version(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = read_table(spark, root, "embeddings").select("vec_id", "embedding").collect()
    assert_same_rows(integer_kmeans.vector_clusters(spark, root), plain_clusters(rows))


ODD_VECTORS = [(1, [0.5, -0.25], "a"), (1, [0.5, -0.25], "a"), (None, [0.5, 0.5], "b"), (2, None, "c"), (3, [1.0], "c"),
               (4, [1.0, None], "c"), (5, [float("nan"), 0.0], "c"), (6, [float("inf"), 0.0], "c"), (7, [90.0, -90.0], "d"),
               (8, [0.0, 0.0], None), (9, [1e-9, -1e-9], "e")]


def test_odd_vectors(spark):
    vectors = spark.createDataFrame(ODD_VECTORS, "id int, vector array<double>, cluster string")
    found = integer_kmeans.cluster_vectors(vectors, "id", "vector", clusters=3, rounds=2, dimensions=2)
    expected = plain_clusters([row[:2] for row in ODD_VECTORS], 3, 2, 2)
    assert_same_rows(found.drop("centroid"), [row[:5] for row in expected])


def test_no_usable_vector_gives_an_empty_result(spark):
    vectors = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    found = integer_kmeans.cluster_vectors(vectors)
    assert found.count() == 0
    assert found.columns == ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
