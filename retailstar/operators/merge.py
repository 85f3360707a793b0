"""Merging a batch of new versions into a stored table by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.dedup import latest_per_key

#: Rows that a task merges: about these, fewer than three times as many.
TASK_ROWS = 250_000


def part_rows(rows: DataFrame, part: str) -> dict[str, int]:
    """The number of rows in every part: one short row for each."""
    return {name: count for name, count in rows.groupBy(part).count().collect()}


def deal_parts(rows: DataFrame, keys: Sequence[str], part: str, counts: Mapping[str, int]) -> DataFrame:
    """``rows`` in tasks of about :data:`TASK_ROWS`, with the number of the task as ``_task``. All rows of a key share one.

    Large parts are cut into slices by key, small ones that follow each other share a task. So a task stays as small
    however large the table is and whatever number of shuffle partitions is set."""
    places, before = {}, 0
    for name in sorted(counts):
        places[name] = (before // TASK_ROWS, max(1, counts[name] // TASK_ROWS))
        before += counts[name]
    if not places:
        return rows.withColumn("_task", F.lit(0))
    place = F.create_map(*(x for name, at in places.items() for x in (F.lit(name), F.struct(*map(F.lit, at)))))[F.col(part)]
    task = place["col1"] + F.pmod(F.xxhash64(*keys), place["col2"])
    return rows.withColumn("_task", task.cast("int")).repartitionById(max(map(sum, places.values())), F.col("_task"))


def merge_latest(
    stored: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    part: str | None = None,
    counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """The table after merging ``incoming`` into ``stored``: per key, the row that is
    greatest by ``order``. When the stored row and an incoming row are equal on every
    ``order`` column the stored row is kept, with its own audit values, so merging the
    same batch again changes nothing and the result does not depend on how the input
    was cut into batches or in which order they came.

    ``order`` must cover every business column (audit columns excepted), so that rows
    equal on it are the same version. ``incoming`` may hold several versions of a key.

    ``part`` names a column that is the same for all rows of a key. The rows are then shuffled once by :func:`deal_parts`, so that
    each task merges slices of few parts and can write them as they are. ``counts`` holds the rows of every part, stored
    and incoming ones together; they are counted if it is missing."""
    columns = incoming.columns
    parts = incoming.select(*columns, F.lit(0).alias("_stored"))
    if stored is not None:
        parts = stored.select(*columns, F.lit(1).alias("_stored")).unionByName(parts)
    keys = list(keys)
    if part is not None:
        parts = deal_parts(parts, keys, part, part_rows(parts, part) if counts is None else counts)
        keys = [part, "_task", *keys]
    return latest_per_key(parts, keys, list(order) + ["_stored"], keep=columns)
