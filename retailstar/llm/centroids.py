"""Clustering of embedding vectors around centroids, in whole numbers and built-in expressions.

Vectors are rounded down to multiples of a fixed step, so that distances and sums are exact and a rerun
on any number of executors gives the same clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.components import stored

#: Largest component in steps; larger ones count as this, so that a squared distance fits into a bigint.
LARGEST = 1 << 26


def whole_vector(vector: Column, dimensions: int, steps: int) -> Column:
    """``floor(steps * x)`` of every component, or null unless there are exactly ``dimensions``, all finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # The cast comes first: a float times the steps would be rounded.
    scaled = F.transform(
        vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * steps, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    )
    return F.when((F.size(vector) == dimensions) & usable, scaled)


def nearest(vector: Column, centroids: Sequence[Sequence[int]]) -> Column:
    """Struct of squared ``distance`` and ``cluster`` of the nearest of ``centroids``, the first among equals.

    The square of ``v - c`` is ``v.v + (c.c - 2 v.c)``. Only the bracket differs between centroids, so each
    costs one product and one sum per component."""
    doubled = F.lit([[-2 * x for x in c] for c in centroids]).cast("array<array<bigint>>")
    squares = F.lit([sum(x * x for x in c) for c in centroids]).cast("array<bigint>")

    def compared(c: Column, i: Column) -> Column:
        products = F.zip_with(vector, c, lambda x, y: x * y)
        return F.struct(F.aggregate(products, F.get(squares, i), lambda s, x: s + x).alias("distance"), i.alias("cluster"))

    best = F.array_min(F.transform(doubled, compared))
    own = F.aggregate(vector, F.lit(0).cast("bigint"), lambda s, x: s + x * x)
    return F.struct((own + best["distance"]).alias("distance"), best["cluster"].alias("cluster"))


def _first_centroids(rows: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    return [list(r["v"]) for r in rows.orderBy(drawn, "v").limit(clusters).collect()]


def _moved(rows: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid moved to the floor of its vectors' mean; those without vectors stay."""
    axes = range(len(centroids[0]))
    near = rows.select(nearest(F.col("v"), centroids)["cluster"].alias("cluster"), "v")
    totals = near.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.col("v")[i]).alias(f"s{i}") for i in axes))
    moved = list(centroids)
    for r in totals.collect():  # one row for each centroid at most
        moved[r["cluster"]] = [r[f"s{i}"] // r["n"] for i in axes]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimensions: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    steps: int = 256,
    seed: int = 2,
) -> DataFrame:
    """Assign every usable vector to one of ``clusters`` centroids after ``rounds`` of k-means.

    Returns one row per vector of exactly ``dimensions`` finite components: ``id``, ``cluster``, squared
    ``distance`` in steps of ``1 / steps``, ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid``. Other vectors are left out. The centroids start as the vectors
    with the smallest hashes of ``seed`` and id. With fewer vectors there are fewer centroids; without any the result
    is empty. Repeated rows count each time, rows without an id like any other. Components beyond 2^26 steps
    count as 2^26. Other columns are ignored, whatever their names.

    Each round reads the vectors once and shuffles, after summing in every task, a row per centroid. The
    centroids, ``clusters`` times ``dimensions`` numbers, are all that the driver holds.
    """
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        whole_vector(F.col(vector_column), dimensions, steps).alias("v"),
    ).where("v is not null")
    centroids = _first_centroids(rows, clusters, seed)
    if not centroids:
        return vectors.sparkSession.createDataFrame(
            [], "id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        )
    for _ in range(rounds):
        centroids = _moved(rows, centroids)
    found = stored(rows.select("id", nearest(F.col("v"), centroids).alias("near")).select("id", "near.cluster", "near.distance"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    by_cluster = F.lit([inertia.get(i, 0) for i in range(len(centroids))]).cast("array<bigint>")
    return found.select(
        "id",
        "cluster",
        "distance",
        F.get(by_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.get(F.lit(centroids).cast("array<array<bigint>>"), F.col("cluster")).alias("centroid"),
    )
