"""Column expressions shared by the jobs; all are Spark built-ins."""

from shoplens.functions.calendar import day_of, iso_week_of, iso_year_of, month_of
from shoplens.functions.parsing import (
    field,
    split_fields,
    strict_int,
    strict_long,
    strict_timestamp,
    strip_bom,
)
from shoplens.functions.scoring import (
    category_score,
    category_score_numerator,
    popularity,
    popularity_numerator,
)

__all__ = [
    "category_score",
    "category_score_numerator",
    "day_of",
    "field",
    "iso_week_of",
    "iso_year_of",
    "month_of",
    "popularity",
    "popularity_numerator",
    "split_fields",
    "strict_int",
    "strict_long",
    "strict_timestamp",
    "strip_bom",
]
