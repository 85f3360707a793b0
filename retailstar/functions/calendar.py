"""Calendar attributes of a date.

Weekdays count from Sunday = 0. Weekday names are fixed Portuguese labels without
accents; month names follow a configurable list, English by default. Week numbers are
ISO-8601 while the year stays the calendar year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Weekday labels, Sunday first.
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado")

# Full English month names, January first.
ENGLISH_MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_number(d: ColumnOrName) -> Column:
    """0 for Sunday to 6 for Saturday (Spark's ``dayofweek`` starts at 1)."""
    return F.dayofweek(_col(d)) - 1


def weekday_name(d: ColumnOrName) -> Column:
    """Portuguese weekday label."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(_col(d)))


def month_name(d: ColumnOrName, names: Sequence[str] = ENGLISH_MONTHS) -> Column:
    """Full month name from a twelve-name list."""
    if len(names) != 12:
        raise ValueError("month names need exactly twelve entries")
    arr = F.array(*[F.lit(n) for n in names])
    return F.element_at(arr, F.month(_col(d)))


def iso_week(d: ColumnOrName) -> Column:
    """ISO-8601 week number (2025-12-29 is week 1)."""
    return F.weekofyear(_col(d))


def is_weekend(d: ColumnOrName) -> Column:
    return F.dayofweek(_col(d)).isin(1, 7)


def is_month_start(d: ColumnOrName) -> Column:
    return F.dayofmonth(_col(d)) == 1


def calendar_columns(d: ColumnOrName, month_names: Sequence[str] = ENGLISH_MONTHS) -> dict[str, Column]:
    """Every attribute of the date dimension, keyed by its published column name."""
    c = _col(d)
    return {
        "ano": F.year(c),
        "mes": F.month(c),
        "dia": F.dayofmonth(c),
        "dia_semana": weekday_number(c),
        "dia_semana_nome": weekday_name(c),
        "trimestre": F.quarter(c),
        "nome_mes": month_name(c, month_names),
        "numero_semana": iso_week(c),
        "is_fim_de_semana": is_weekend(c),
        "is_primeiro_dia_mes": is_month_start(c),
    }
