"""Customer scores, order checks, demand forecasts and erasure, on rows made up for the tests."""

from __future__ import annotations

import bisect
import datetime
import math
import random

import pytest
from compare import assert_same_rows, duck
from pyspark.sql import functions as F

from daybook.operators.shares import share_score
from daybook.plans import amounts, customers, erasure, forecast
from daybook.plans.current import CURRENT_SALES_LINES_SQL
from daybook.plans.extracts import typed_sales
from daybook.plans.typed_sql import sql_month
from daybook.schemas import  SALES_ORDER


def _rows(spark, spec, *rows: dict):
    return spark.createDataFrame([tuple(r.get(n) for n in spec.names) for r in rows], spec.schema)


def _line(i, order, customer=1, day="2022-01-05", **more):
    return {"sales_order_detail_id": i, "sales_order_id": order, "customer_id": customer, "order_date": day,
            "revision_number": 2, "rowguid": f"r{i}", **more}


@pytest.mark.parametrize("n", [0, 1, 2, 7, 20_000])
def test_scores_equal_ranks(spark, n):
    chance = random.Random(n)
    values = [chance.choice([-math.inf, 5.0, chance.gauss(0, 100), float(chance.randint(0, 50))]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    got = df.select("v", share_score(df, F.col("v")).alias("score")).collect()
    assert len(got) == n
    assert all(r.score == 1 + 5 * bisect.bisect_left(ordered, r.v) // n for r in got)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_jobs_equal_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duck(folder)
    assert_same_rows(customers.customer_scores_job(spark, folder), con.execute(customers.CUSTOMER_SCORES_SQL).df())
    assert_same_rows(amounts.order_amount_check_job(spark, folder), con.execute(amounts.ORDER_AMOUNT_CHECK_SQL).df())


def test_order_amounts(spark):
    right = {"unit_price": 10.0, "order_gty": 2, "unit_price_discount": 0.1, "line_total": 18.0}
    header = {"sub_total": 36.0, "tax_amt": 3.0, "freight": 1.0, "total_due": 40.0}
    sales = _rows(
        spark, SALES_ORDER,
        _line(1, 1, **right, **header), _line(2, 1, **right, **header),
        _line(3, 2, **right, **header), _line(4, 2, **right | {"line_total": 20.0}, **header),
        _line(5, 3, **right | {"line_total": None}, **header), _line(6, None, **right | {"line_total": 1.0}),
        _line(7, 4, **right, **header | {"sub_total": 18.005, "total_due": 22.005}),
        _line(8, 5, **right, **header | {"sub_total": 18.0}),
    )
    got = {r.sales_order_id: tuple(r)[1:] for r in amounts.order_amount_check(sales).collect()}
    assert got == {
        2: (2, 1, 20.0, 18.0, 36.0, 38.0, 40.0, 40.0),
        5: (1, 0, None, None, 18.0, 18.0, 40.0, 22.0),
    }


def test_forecast_uses_earlier_lines_alone(spark, sf01):
    lines = typed_sales(spark, sf01)
    changes = _rows(spark, SALES_ORDER, _line(-1, 1, day="2022-06-01", product_id=-5, order_gty=1000))

    def units(sales):
        return {(r.product_id, r.month): r.units for r in forecast.product_demand_forecast(sales).collect()}

    got = units(lines)
    assert units(lines.union(changes)) == pytest.approx(got)
    assert {m for _, m in got} == {datetime.date(2022, m, 1) for m in (6, 7, 8)}

    demand = f"SELECT product_id, {sql_month('order_date')}, sum(order_gty) FROM ({CURRENT_SALES_LINES_SQL}) GROUP BY 1, 2"
    real = {(p, m): q or 0 for p, m, q in duck(sf01).execute(demand).fetchall()}
    last = datetime.date(2022, 5, 1)
    error = sum((u - real.get(key, 0)) ** 2 for key, u in got.items())
    repeated = sum((real.get((p, last), 0) - real.get((p, m), 0)) ** 2 for p, m in got)
    assert error < 0.7 * repeated


def test_forecast_of_odd_rows(spark):
    sales = _rows(
        spark, SALES_ORDER,
        _line(1, 1, product_id=1, order_gty=6, day="2022-05-31"), _line(2, 1, product_id=2, order_gty=-1, day="2022-05"),
        _line(3, 1, product_id=3, day="2016-01-01"), _line(4, 1, product_id=4, order_gty=9, day="5/1/2022"),
        _line(5, 1, order_gty=4, day="2022-04-01"), _line(6, 1, product_id=6, order_gty=4, day="2022-06-01"),
    )
    got = {r.product_id: r.units for r in forecast.product_demand_forecast(sales, months=1).collect()}
    assert got.keys() == {1, 2, 3} and got[1] > 0 and got[2] == got[3] == 0
    assert {r.units for r in forecast.product_demand_forecast(sales.where("product_id = 3")).collect()} == {0.0}
    assert forecast.product_demand_forecast(sales.limit(0)).count() == 0


DATES = ("2022-09-22", "2022-09-23")
