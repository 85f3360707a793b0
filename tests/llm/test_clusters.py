"""Vector clusters against whole-number k-means in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

from retailstar.llm.centroids import LARGEST, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, v int"


def k_means(vectors, dimensions, clusters, rounds):
    """``vectors``: pairs of id and components. Rows of id, cluster, distance, both inertias and centroid."""
    kept = []
    for key, vector in vectors:
        if vector is None or len(vector) != dimensions or any(x is None or not math.isfinite(x) for x in vector):
            continue
        kept.append((key, [max(-LARGEST, min(LARGEST, math.floor(256 * x))) for x in vector]))
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        chosen = [near(v)[1] for _, v in kept]
        for i in range(len(centroids)):
            own = [v for (_, v), c in zip(kept, chosen, strict=True) if c == i]
            if own:
                centroids[i] = [sum(axis) // len(own) for axis in zip(*own, strict=True)]
    found = [(key, *near(v)) for key, v in kept]
    by_cluster = [sum(d for _, d, c in found if c == i) for i in range(len(centroids))]
    return [(key, c, d, by_cluster[c], sum(by_cluster), tuple(centroids[c])) for key, d, c in found]


def compared(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1:]))


def found(df, **sizes):
    return compared((*r[:5], tuple(r[5])) for r in cluster_vectors(df, **sizes).collect())


def test_clusters_match_brute_force_with_odd_vectors(spark):
    draw = random.Random(3)
    rounded = spark.createDataFrame([([draw.gauss(0, 0.3) for _ in range(6)],) for _ in range(300)], "v array<float>")
    vectors = [(i, r.v) for i, r in enumerate(rounded.collect())]
    same = vectors[0][1]
    # Made up: unusable vectors, huge components, repeated rows and ids, a frequent vector.
    vectors += [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0] * 7), (304, [None, *same[1:]]), (305, [float("nan"), *same[1:]])]
    vectors += [(306, [float("inf"), *same[1:]]), (307, [-(2.0**100), *same[1:]]), (None, same), (5, vectors[5][1]), (5, same)]
    vectors += [(i, same) for i in range(400, 600)]
    df = spark.createDataFrame([(*v, 0, "x", 1) for v in vectors], SCHEMA).repartition(5)
    assert found(df, dimensions=6, clusters=7, rounds=4) == compared(k_means(vectors, 6, 7, 4))


def test_fewer_vectors_than_clusters_and_empty_tables(spark):
    vectors = [(1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [-0.5, 0.001])]
    df = spark.createDataFrame([(*v, 0, "x", 1) for v in vectors], SCHEMA)
    assert found(df, dimensions=2) == compared(k_means(vectors, 2, 40, 5))
    for nothing in (df.where("false"), df.where("vec_id = 1")):  # the second has no vector of three components
        empty = cluster_vectors(nothing, dimensions=3)
        assert empty.columns == cluster_vectors(df, dimensions=2).columns
        assert empty.count() == 0
