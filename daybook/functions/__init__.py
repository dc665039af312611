"""Scalar expressions: lenient text readers and per-line measures."""

from daybook.functions.measures import (
    day_span,
    line_profit,
    line_revenue,
    money_sum,
    month_bucket,
    rounded,
)
from daybook.functions.parsing import read_as, read_date, read_double, read_int, read_timestamp

__all__ = [
    "day_span",
    "line_profit",
    "line_revenue",
    "money_sum",
    "month_bucket",
    "read_as",
    "read_date",
    "read_double",
    "read_int",
    "read_timestamp",
    "rounded",
]
