"""Joins whose keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one part in this many of all rows is split. At most as many keys can have so many rows.
PARTS = 1000


def join_per_key(rows: DataFrame, table: DataFrame, key: str, sizes: DataFrame, id_column: str = "id", how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, which has one row per ``key`` at most, so that no task gets a whole frequent key.

    ``sizes`` counts the rows of every key (``key``, ``n``). Rows of a frequent key are dealt to several tasks by ``id_column``, and its
    row of ``table`` is copied to each of them; the frequent keys, no more than ``PARTS``, are sent to all tasks. Rows without
    a key have no match and are dealt out as well."""
    total = sizes.agg(F.sum("n")).first()[0] or 0
    most = max(1, total // PARTS)
    frequent = F.broadcast(sizes.where(F.col("n") > most).select(key, F.ceil(F.col("n") / most).alias("_copies")))
    copies = F.when(F.col(key).isNull(), F.lit(PARTS)).otherwise(F.coalesce("_copies", F.lit(1)))
    left = rows.join(frequent, key, "left").withColumn("_copy", F.pmod(F.xxhash64(id_column), copies))
    right = table.join(frequent, key, "left").withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_copies", F.lit(1)) - 1)))
    return left.drop("_copies").join(right.drop("_copies"), [key, "_copy"], how).drop("_copy")
