"""K-means with bounds equals plain k-means that computes every distance."""

import random

import numpy as np
import pytest

from roadpulse.llm.centroids import cluster_vectors
from roadpulse.llm.jobs import whole_components


def plain_kmeans(vectors, centroids, rounds):
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (sum((a - b) ** 2 for a, b in zip(v, centroids[c])), c))
    for _ in range(rounds):
        members = {}
        for v in vectors:
            members.setdefault(nearest(v), []).append(v)
        centroids = [[sum(x) // len(members[c]) for x in zip(*members[c])] if c in members else old for c, old in enumerate(centroids)]
    clusters = [nearest(v) for v in vectors]
    return [(c, sum((a - b) ** 2 for a, b in zip(v, centroids[c]))) for v, c in zip(vectors, clusters)], centroids


@pytest.mark.parametrize("seed,width,count,k,spread", [(1, 2, 300, 12, 6), (2, 3, 200, 9, 300), (3, 1, 150, 7, 4), (4, 8, 120, 1, 50), (5, 2, 40, 2, 2)])
def test_clusters_equal_plain_kmeans(spark, seed, width, count, k, spread):
    """Small components make many ties, repeated vectors make equal centroids."""
    rng = random.Random(seed)
    vectors = [[rng.randint(-spread, spread) for _ in range(width)] for _ in range(count)]
    vectors += [vectors[0]] * 50
    start = [list(rng.choice(vectors)) for _ in range(k)]
    table = spark.createDataFrame([(i, v, "kept") for i, v in enumerate(vectors)], "id bigint, vector array<int>, `a.b` string").repartition(3)
    got, centroids = cluster_vectors(spark, table, start, rounds=4)
    expected, expected_centroids = plain_kmeans(vectors, start, rounds=4)
    assert centroids == expected_centroids
    assert [(r.cluster, r.distance) for r in sorted(got.collect())] == expected
    assert got.columns == ["id", "vector", "a.b", "cluster", "distance"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id bigint, vector array<int>")
    assert cluster_vectors(spark, empty, [], 3)[0].collect() == []
    rows, centroids = cluster_vectors(spark, empty, [[1, 2], [3, 4]], 3)
    assert rows.collect() == [] and centroids == [[1, 2], [3, 4]]


def test_unusable_vectors_have_no_components(spark):
    rows = [(1, [0.5, -0.001]), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, None), (5, []), (6, [1.0]), (7, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "id int, v array<float>")
    got = {r.id: r.w for r in table.select("id", whole_components("v", 2).alias("w")).collect()}
    assert got == {1: [int(np.floor(128)), -1], **{i: None for i in range(2, 8)}}
