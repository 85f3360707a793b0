"""Column functions: ``Column -> Column`` building blocks made of built-in expressions."""

from retailstar.functions.calendar import (
    calendar_columns,
    is_month_start,
    is_weekend,
    iso_week,
    month_name,
    weekday_name,
    weekday_number,
)
from retailstar.functions.numeric import (
    band,
    pct_diff,
    ratio,
    sale_price_band,
    to_count,
    to_int,
    to_money,
)
from retailstar.functions.text import (
    clean_key,
    clean_label,
    concat_text,
    id_text,
    slug_label,
    surrogate_key,
    title_case,
    title_label,
    upper_label,
)

__all__ = [
    "band",
    "calendar_columns",
    "clean_key",
    "clean_label",
    "concat_text",
    "id_text",
    "is_month_start",
    "is_weekend",
    "iso_week",
    "month_name",
    "pct_diff",
    "ratio",
    "sale_price_band",
    "slug_label",
    "surrogate_key",
    "title_case",
    "title_label",
    "to_count",
    "to_int",
    "to_money",
    "upper_label",
    "weekday_name",
    "weekday_number",
]
