"""Column expressions: keys, exact money arithmetic, dates, text and code lists."""

from spokehouse.functions.codes import customer_type, status_name
from spokehouse.functions.dates import (
    day_name,
    days_between,
    month_name,
    month_start,
    months_between_boundaries,
    weekday_sunday0,
    year_start,
)
from spokehouse.functions.keys import surrogate_key
from spokehouse.functions.numeric import percent_change, ratio, round_money
from spokehouse.functions.text import clean_part, full_name, is_blank, like_ci, split_field

__all__ = [
    "clean_part",
    "customer_type",
    "day_name",
    "days_between",
    "full_name",
    "is_blank",
    "like_ci",
    "month_name",
    "month_start",
    "months_between_boundaries",
    "percent_change",
    "ratio",
    "round_money",
    "split_field",
    "status_name",
    "surrogate_key",
    "weekday_sunday0",
    "year_start",
]
