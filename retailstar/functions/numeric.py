"""Numeric casts, bands and ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: ColumnOrName) -> Column:
    """Price with two decimals, rounding half away from zero (``decimal(10,2)``)."""
    return _col(c).cast(DecimalType(10, 2))


def to_int(c: ColumnOrName, source_type=None) -> Column:
    """Integer quantity. Fractional input is rounded rather than truncated (floats half
    to even, decimals half away from zero) and NaN becomes NULL."""
    col = _col(c)
    if isinstance(source_type, DecimalType):
        return F.round(col, 0).cast("int")
    if isinstance(source_type, FractionalType):
        return F.bround(F.nanvl(col, F.lit(None).cast("double")), 0).cast("int")
    return col.cast("int")


def to_count(c: ColumnOrName) -> Column:
    """Counts as ``bigint``."""
    return _col(c).cast("bigint")


def band(c: ColumnOrName, rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Searched CASE: the label of the first true condition, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def sale_price_band(price: ColumnOrName, cheap_max: int, mid_max: int) -> Column:
    """Sale band by unit price: below ``cheap_max`` is ``barato``, up to ``mid_max``
    inclusive ``medio``, otherwise ``caro``."""
    p = _col(price)
    return band(p, [(p < F.lit(cheap_max), "barato"), (p <= F.lit(mid_max), "medio")], "caro")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    den = _col(denominator)
    return F.when(den != 0, _col(numerator).cast("double") / den.cast("double"))


def pct_diff(value: ColumnOrName, base: ColumnOrName) -> Column:
    """``(value - base) / base * 100`` as a double; NULL if base is 0 or either is NULL.

    The difference is taken exactly (decimal) and divided once, in double precision.
    """
    v, b = _col(value), _col(base)
    return F.when(b != 0, ((v - b) * F.lit(100)).cast("double") / b.cast("double"))
