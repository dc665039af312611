"""Measures the reports compute per sales line, and sums of money.

Money arrives as decimal text and is typed as double. Sums are doubles too, so
that no amount is too large or too small to count. The order in which rows are
added can change their last digits; results are rounded to a millionth of a
currency unit, which makes reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.parsing import read_date

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_profit(unit_price="unit_price", order_gty="order_gty", standard_cost="standard_cost") -> Column:
    """Profit of one line: price times quantity minus the product's cost, counted once per line.

    NULL when any input is NULL. The discount is not applied.
    """
    return _col(unit_price) * _col(order_gty) - _col(standard_cost)


def line_revenue(unit_price="unit_price", order_gty="order_gty") -> Column:
    """Price times quantity of one line; NULL when either is NULL."""
    return _col(unit_price) * _col(order_gty)


def month_bucket(date_text: Column | str) -> Column:
    """First day of the month of a date given as text; NULL when unreadable."""
    return F.trunc(read_date(date_text), "month")


def day_span(end_text: Column | str, start_text: Column | str) -> Column:
    """Signed whole days from ``start_text`` to ``end_text``, both read as dates."""
    return F.datediff(read_date(end_text), read_date(start_text))


def money_sum(value: Column | str) -> Column:
    """Sum of amounts; NULLs skipped, NULL when all are NULL."""
    return F.sum(_col(value))


def rounded(value: Column | str) -> Column:
    """A sum of money to a millionth of a currency unit."""
    return F.round(_col(value), 6)
