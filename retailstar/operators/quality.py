"""Declarative data checks that count violations instead of blocking the data.

Four kinds of check, as in the table contracts:

- ``not_null``: rows where the column is NULL;
- ``unique``: distinct non-NULL values that occur twice or more;
- ``accepted_values``: distinct non-NULL values outside the accepted list;
- ``relationships``: non-NULL child rows whose value has no row in the parent.

All ``not_null`` checks of one table share a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("table_name", "column_name", "check_name", "failures")


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # not_null | unique | accepted_values | relationships
    values: tuple[str, ...] = field(default=())
    parent: tuple[str, str] | None = None  # (parent table, parent column)


def _row(table: str, column: str, kind: str, failures: DataFrame) -> DataFrame:
    return (
        failures.select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(kind).alias("check_name"),
            F.col("failures").cast("bigint").alias("failures"),
        )
    )


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One report row per column, all counted in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failures"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("r")
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        F.col("r.column_name").alias("column_name"),
        F.lit("not_null").alias("check_name"),
        F.col("r.failures").cast("bigint").alias("failures"),
    )


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return _row(table, column, "unique", repeated.agg(F.count(F.lit(1)).alias("failures")))


def check_accepted_values(df: DataFrame, table: str, column: str, values: Sequence[str]) -> DataFrame:
    outside = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return _row(
        table,
        column,
        "accepted_values",
        outside.agg(F.count_distinct(column).alias("failures")),
    )


def check_relationship(child: DataFrame, table: str, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows per value are counted first (combined map-side), so the anti join
    sees one row per distinct value however skewed the child is."""
    per_value = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_value.join(parent.select(F.col(field_name).alias(column)), on=column, how="left_anti")
    return _row(
        table,
        column,
        "relationships",
        orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures")),
    )


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``tables`` and return one row per check, passing ones
    with 0 failures: ``table_name, column_name, check_name, failures``."""
    parts: list[DataFrame] = []
    not_null: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == "not_null":
            not_null.setdefault(c.table, []).append(c.column)
    for table, cols in not_null.items():
        parts.append(check_not_null(tables[table], table, cols))
    for c in checks:
        df = tables[c.table]
        if c.kind == "unique":
            parts.append(check_unique(df, c.table, c.column))
        elif c.kind == "accepted_values":
            parts.append(check_accepted_values(df, c.table, c.column, c.values))
        elif c.kind == "relationships":
            assert c.parent is not None
            parts.append(check_relationship(df, c.table, c.column, tables[c.parent[0]], c.parent[1]))
        elif c.kind != "not_null":
            raise ValueError(f"unknown check kind {c.kind!r}")
    return reduce(DataFrame.unionByName, parts)
