"""Keep the newest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row that is greatest by ``order`` compared column by
    column (NULL is smallest, so a NULL time loses to any time).

    Written as ``max(struct(order..., rest...))`` grouped by key rather than a
    ``row_number`` window: the aggregate is combined map-side, so a key holding a large
    share of the rows is reduced in every input task before the shuffle instead of
    being sorted whole in one task. Columns after ``order`` make the choice total, so the
    result never depends on input order or partitioning. Output columns follow
    ``keep`` (default: the input's columns).
    """
    keep = list(keep) if keep is not None else list(df.columns)
    keys = list(keys)
    order = list(order)
    rest = [c for c in keep if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    cols: dict[str, Column] = {k: F.col(k) for k in keys}
    cols.update({c: F.col(f"_latest.{c}") for c in order + rest})
    return out.select(*[cols[c].alias(c) for c in keep])
