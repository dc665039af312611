"""Sums of money count every amount, however large or small."""

from __future__ import annotations

import pytest

from daybook.plans import reports

LINES = "sales_order_id int, product_id int, unit_price double, order_gty int, total_due double, order_date string"


def _lines(spark, prices=(10.0,), dues=(1.0,)):
    rows = [(1, 1, price, 1, due, "2022-01-05") for price in prices for due in dues]
    return spark.createDataFrame(rows, LINES), spark.createDataFrame([(1, 10.0)], "product_id int, standard_cost double")


@pytest.mark.parametrize(
    ("dues", "expected"),
    [((9e31, 9e31), 1.8e32), ((0.0000004,) * 1000, 0.0004), ((1e33, 20.0), 1e33), ((None, 5.0), 5.0)],
)
def test_amounts_due_add_up(spark, dues, expected):
    row = reports.monthly_sales_totals(*_lines(spark, dues=dues)).first()
    assert row.sum_total_due == pytest.approx(expected, rel=1e-9)


def test_a_huge_price_counts_in_profits(spark):
    row = reports.product_profit_totals(*_lines(spark, prices=(1e33, 20.0))).first()
    assert row.total_profit == pytest.approx(1e33)
