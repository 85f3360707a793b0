"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.sources.workspace import new_run_id, shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back: later steps
    neither recompute it nor depend on the executors that made it."""
    location = shared_dir(df.sparkSession, "llm", name, new_run_id())
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Root of every node that has an edge: ``(node, root)``, root the smallest node id
    of the component, itself included.

    ``edges`` has two bigint columns ``a`` and ``b``; loops, nulls, repeated and reversed
    edges are allowed and carry no weight. Rounds of two steps turn each component into
    a star around its smallest node: every node first hands its larger neighbours to its
    smallest neighbour, then its smaller neighbours. A round costs two grouped minimums
    (combined before the shuffle) and two joins, both on rows of two numbers; their
    number grows with the logarithm of the longest path.
    """
    a, b = F.col("a"), F.col("b")
    current = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges"
    )
    seen = None
    for _ in range(max_rounds):
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = current.unionAll(current.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(a, F.min("b")).alias("m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(b == F.col("m"), a).otherwise(b).alias("a"), F.col("m").alias("b"))
        current = stored(small.where(a != b).distinct(), "edges")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return current.select(a.alias("node"), b.alias("root")).unionAll(
        current.select(b.alias("node"), b.alias("root")).distinct()
    )
