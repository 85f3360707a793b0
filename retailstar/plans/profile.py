"""Profiles of table columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(value: Column, kind: str) -> Column:
    """A value as text; times with all six digits of a second's fraction."""
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if kind.startswith("timestamp") else value.cast("string")


def column_profile(table: DataFrame, name: str, columns: Iterable[str]) -> DataFrame:
    """Per column of ``table``: its type, rows, NULLs, blank texts (empty or only spaces), distinct values
    and the smallest and greatest one as text.

    Each column is counted by value first. The scan reads one column at a time, equal values are combined
    before the shuffle, and no row is multiplied as it would be by several distinct counts in one aggregation."""
    kinds = dict(table.dtypes)
    parts = []
    for column in columns:
        value, kind = F.col("value"), kinds[column]
        counts = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        blank = F.trim(value) == "" if kind == "string" else F.lit(False)
        parts.append(
            counts.agg(
                F.sum("n").alias("rows"),
                F.sum(F.when(value.isNull(), F.col("n"))).alias("nulls"),
                F.sum(F.when(blank, F.col("n"))).alias("blanks"),
                F.count("value").alias("distinct_values"),
                F.min("value").alias("least"),
                F.max("value").alias("greatest"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(kind).alias("stored_type"),
                *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")),
                as_text(F.col("least"), kind).alias("min_value"),
                as_text(F.col("greatest"), kind).alias("max_value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
