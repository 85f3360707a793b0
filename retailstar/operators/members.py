"""Set operations on keys, and placeholder members for a dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Distinct rows of the union, matched by column name (one ``distinct`` at the end)."""
    first, *rest = dfs
    out = first
    for df in rest:
        out = out.unionByName(df)
    return out.distinct()


def missing_keys(refs: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Rows of ``refs`` whose ``key`` has no match in ``dim`` (a left anti join)."""
    dim_key = dim_key or key
    return refs.join(dim.select(F.col(dim_key).alias(key)), on=key, how="left_anti")


def infer_members(
    dim: DataFrame,
    referenced: DataFrame,
    key: str,
    placeholder: Mapping[str, Column],
) -> DataFrame:
    """Append one placeholder row for each distinct referenced key missing from ``dim``.

    ``referenced`` holds one column named ``key`` (NULLs are ignored). ``placeholder``
    maps every other column of ``dim`` to an expression that may use ``key``.
    """
    refs = referenced.where(F.col(key).isNotNull()).distinct()
    missing = missing_keys(refs, dim, key)
    cols = []
    for name, dtype in dim.dtypes:
        if name == key:
            cols.append(F.col(key).cast(dtype).alias(name))
        else:
            cols.append(placeholder[name].cast(dtype).alias(name))
    return dim.unionByName(missing.select(*cols))


def distinct_keys(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` across several tables."""
    return union_distinct(*[d.select(key).where(F.col(key).isNotNull()) for d in dfs])
