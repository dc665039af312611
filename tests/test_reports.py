"""Reports: a hand-worked case, and agreement with the equivalent SQL on the test tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from daybook.operators.relational import cast_to_schema
from daybook.plans import reports
from daybook.schemas import ADDRESS, CUSTOMER_ADDRESS, PRODUCT, SALES_ORDER


def _typed(spark, spec, rows):
    """A typed table from a few text rows; columns not given are NULL."""
    names = spec.names
    full = [tuple(r.get(n) for n in names) for r in rows]
    return cast_to_schema(spark.createDataFrame(full, spec.text_schema), spec.schema)


@pytest.fixture(scope="module")
def golden(spark):
    # A small made-up day: a cost counted once per line, an order total counted on
    # each of its lines, a line landing in two cities, a NULL cost, an unreadable
    # date, a customer without address and a line without product.
    product = _typed(spark, PRODUCT, [
        {"product_id": "1", "standard_cost": "10.0", "modified_date": "2008-03-11 10:01:36.827"},
        {"product_id": "2", "standard_cost": "100.0", "modified_date": "2008-07-01"},
        {"product_id": "3"},
    ])
    line = "sales_order_id sales_order_detail_id order_date customer_id total_due order_gty product_id unit_price".split()
    sales = _typed(spark, SALES_ORDER, [dict(zip(line, v)) for v in [
        ("100", "1", "2008-06-01", "1", "500.0", "3", "1", "20.0"),
        ("100", "2", "2008-06-01", "1", "500.0", "1", "2", "80.0"),
        ("101", "3", "2008-07-15", "2", "300.0", "2", "2", "150.0"),
        ("102", "4", "2008-08-31", "1", "40.0", "1", "3", "40.0"),
        ("103", "5", "6/1/2008", "1", "25.0", "1", "1", "25.0"),
        ("104", "6", "2008-06-02", "9", "60.0", "2", "1", "30.0"),
        ("105", "7", "2008-06-03", "1", "70.0", "1", "99", "70.0"),
    ]])
    links = _typed(spark, CUSTOMER_ADDRESS, [
        {"customer_id": "1", "address_id": "10"},
        {"customer_id": "2", "address_id": "20"},
        {"customer_id": "2", "address_id": "21"},
    ])
    address = _typed(spark, ADDRESS, [
        {"address_id": "10", "city": "Alder"},
        {"address_id": "20", "city": "Birch"},
        {"address_id": "21", "city": "Cedar"},
    ])
    return sales, product, links, address


def test_city_month_report_golden(golden):
    got = reports.sales_profit_diff_cities(*golden).collect()
    rows = [(r.city, r.order_date_month, r.sum_total_due, r.sum_profits) for r in got]
    assert rows[0] == ("Alder", None, 25.0, 15.0)
    assert rows[1] == ("Alder", datetime.date(2008, 8, 1), 40.0, None)
    assert sorted(rows[2:4]) == [
        ("Birch", datetime.date(2008, 7, 1), 300.0, 200.0),
        ("Cedar", datetime.date(2008, 7, 1), 300.0, 200.0),
    ]
    assert rows[4] == ("Alder", datetime.date(2008, 6, 1), 1000.0, 30.0)


def test_top_profit_lines_golden(golden):
    sales, product, _, _ = golden
    got = [(r.product_id, r.profits) for r in reports.total_profit_top10_ranked(sales, product).collect()]
    assert got == [(2, 200.0), (1, 50.0), (1, 50.0), (1, 15.0), (2, -20.0), (3, None)]


def test_longest_spans_golden(golden):
    sales, product, _, _ = golden
    got = [tuple(r) for r in reports.longest_time_span_ranked(sales, product, "2022-09-22").collect()]
    assert got == [
        (6, "2008-03-11 10:01:36.827", "2008-06-02", 83, "2022-09-22"),
        (1, "2008-03-11 10:01:36.827", "2008-06-01", 82, "2022-09-22"),
        (3, "2008-07-01", "2008-07-15", 14, "2022-09-22"),
        (2, "2008-07-01", "2008-06-01", -30, "2022-09-22"),
        (4, None, "2008-08-31", None, "2022-09-22"),
        (5, "2008-03-11 10:01:36.827", "6/1/2008", None, "2022-09-22"),
    ]


def test_any_rows_reports_take_rows_of_the_join(golden):
    sales, product, _, _ = golden
    anyten = reports.total_profit_top10(sales, product).collect()
    ranked = reports.total_profit_top10_ranked(sales, product).collect()
    assert sorted(map(tuple, anyten), key=str) == sorted(map(tuple, ranked), key=str)
    assert reports.longest_time_span(sales, product, "2022-09-22", n=3).count() == 3


def test_empty_input_gives_empty_reports(spark, golden):
    sales, product, links, address = golden
    none = sales.where(F.lit(False))
    assert reports.sales_profit_diff_cities(none, product, links, address).count() == 0
    assert reports.product_profit_totals(none, product).count() == 0
    assert reports.total_profit_top10_ranked(none, product).count() == 0


def test_repartitioned_input_gives_same_totals(golden):
    sales, product, links, address = golden
    a = sorted(map(tuple, reports.city_profit_totals(sales, product, links, address).collect()), key=str)
    b = sorted(map(tuple, reports.city_profit_totals(sales.repartition(5), product.repartition(3), links, address).collect()), key=str)
    assert a == b


CASES = [
    ("sales_profit_diff_cities_job", "SALES_PROFIT_DIFF_CITIES_SQL"),
    ("city_profit_totals_job", "CITY_PROFIT_TOTALS_SQL"),
    ("monthly_sales_totals_job", "MONTHLY_SALES_TOTALS_SQL"),
    ("customer_profit_totals_job", "CUSTOMER_PROFIT_TOTALS_SQL"),
    ("product_profit_totals_job", "PRODUCT_PROFIT_TOTALS_SQL"),
    ("product_profit_top10_totals_job", "PRODUCT_PROFIT_TOP10_TOTALS_SQL"),
    ("product_longest_span_job", "PRODUCT_LONGEST_SPAN_SQL"),
    ("sales_lines_by_city_job", "SALES_LINES_BY_CITY_SQL"),
    ("total_profit_top10_ranked_job", "TOTAL_PROFIT_TOP10_RANKED_SQL"),
    ("longest_time_span_ranked_job", "LONGEST_TIME_SPAN_RANKED_SQL"),
    ("order_headers_job", "ORDER_HEADERS_SQL"),
    ("sales_line_profit_job", "SALES_LINE_PROFIT_SQL"),
    ("category_profit_totals_job", "CATEGORY_PROFIT_TOTALS_SQL"),
    ("ship_method_totals_job", "SHIP_METHOD_TOTALS_SQL"),
    ("late_order_lines_job", "LATE_ORDER_LINES_SQL"),
    ("ship_to_city_totals_job", "SHIP_TO_CITY_TOTALS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_reports_match_equivalent_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(getattr(reports, job)(spark, odd), duck(odd).execute(getattr(reports, sql)).df())


@pytest.mark.parametrize("job,sql", CASES[:3])
def test_reports_match_equivalent_sql_at_sf0_01(spark, sf01, job, sql):
    assert_same_rows(getattr(reports, job)(spark, sf01), duck(sf01).execute(getattr(reports, sql)).df())


def test_city_report_is_sorted_by_amount(spark, odd):
    amounts = [r.sum_total_due for r in reports.sales_profit_diff_cities_job(spark, odd).collect()]
    assert amounts[0] is None or amounts == sorted(amounts, key=lambda v: (v is not None, v))
    present = [a for a in amounts if a is not None]
    assert present == sorted(present)


def test_any_ten_lines_are_lines_of_the_join(spark, odd):
    anyten = reports.total_profit_top10_job(spark, odd).collect()
    assert len(anyten) == 10
    pairs = duck(odd).execute(
        "SELECT product_id, profits FROM (" + reports.SALES_LINE_PROFIT_SQL + ")"
    ).fetchall()
    pool = {}
    for p in pairs:
        key = (p[0], None if p[1] is None else round(p[1], 6))
        pool[key] = pool.get(key, 0) + 1
    for r in anyten:
        key = (r.product_id, None if r.profits is None else round(r.profits, 6))
        assert pool.get(key, 0) > 0
        pool[key] -= 1


def test_any_fifty_spans_are_rows_of_the_join(spark, odd):
    anyfifty = reports.longest_time_span_job(spark, odd).collect()
    assert len(anyfifty) == 50
    rows = duck(odd).execute(
        "SELECT sales_order_detail_id, modified_date, order_date, date_diff, execution_date FROM ("
        + reports.LONGEST_TIME_SPAN_RANKED_SQL.replace("LIMIT 50", "") + ")"
    ).fetchall()
    pool = {}
    for r in rows:
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    for r in anyfifty:
        assert pool.get(tuple(r), 0) > 0
        pool[tuple(r)] -= 1
