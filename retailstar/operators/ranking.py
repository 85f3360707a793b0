"""Dense positions 1..n over a whole table, and top-n lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.sources.workspace import new_run_id, shared_dir


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order (end it with
    a unique key) so that equal values still get distinct, reproducible positions.

    A window without ``partitionBy`` would move every row into one task. Instead the
    rows are range-partitioned and sorted on the order (Spark samples the bounds, so a
    block of equal values is split by the unique key), and each row takes its place
    inside its partition from ``monotonically_increasing_id`` (partition id in the upper
    bits, record number in the lower 33 bits). The sorted rows and their places are
    written once to a table in the shared checkpoint folder, which fixes the positions
    and cuts the lineage; the rows before each partition come from a table with one row
    per partition, small by construction and broadcast.
    """
    spark = df.sparkSession
    ordered = (
        df.orderBy(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_pid", F.spark_partition_id())
    )
    location = shared_dir(spark, "ranked", new_run_id())
    ordered.write.mode("errorifexists").parquet(location)
    frozen = spark.read.parquet(location)
    local = F.col("_rid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = frozen.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    ).fillna(0, subset=["_before"])
    ranked = frozen.join(F.broadcast(before), on="_pid", how="inner")
    return ranked.withColumn(name, (F.col("_before") + local + F.lit(1)).cast("bigint")).drop(
        "_rid", "_pid", "_before"
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with positions 1..n.

    ``orderBy().limit()`` is planned as a per-partition top-n followed by a merge of at
    most ``n`` rows per partition, so no task sees more than that; numbering the
    ``n`` survivors needs no further shuffle of the table.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
