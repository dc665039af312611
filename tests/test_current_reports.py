"""Reports over current lines, against results worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from daybook.operators.versions import current_sales_lines
from daybook.plans import extracts
from daybook.plans.current import sales_profit_diff_cities_current, stored_sales_lines, store_current_sales_lines
from daybook.plans.customers import baskets, customer_retention, products_bought_together
from daybook.plans.daily import REPORTS, DailyRun, NotIngested
from daybook.plans.facts import sales_facts
from daybook.plans.restatement import merge_and_compare
from daybook.schemas import ADDRESS, PRODUCT, SALES_ORDER
from daybook.sources.report_store import TableReportStore


def _rows(spark, spec, *rows: dict):
    """Typed rows made up for the test; columns not given are NULL."""
    return spark.createDataFrame([tuple(r.get(n) for n in spec.names) for r in rows], spec.schema)


def _line(i, order, product=1, customer=1, day="2022-01-05", **more):
    return {
        "sales_order_detail_id": i, "sales_order_id": order, "product_id": product, "customer_id": customer,
        "order_date": day, "revision_number": 2, "rowguid": f"r{i}", **more,
    }


def test_products_bought_together(spark):
    sales = _rows(
        spark, SALES_ORDER,
        _line(1, 10, 1), _line(2, 10, 2), _line(3, 10, 2), _line(3, 10, 2),
        _line(4, 11, 1), _line(5, 11, 2), _line(6, 11, 3),
        _line(7, 12, 1), _line(8, 13, 3), _line(9, None, 3), _line(10, 14, None),
    )
    assert [tuple(r) for r in products_bought_together(baskets(sales)).collect()] == [(1, 2, 2, 3, 2, 2 * 4 / 6)]
    every = {(r.product_a, r.product_b): r.lift for r in products_bought_together(baskets(sales), 1).collect()}
    assert every == {(1, 2): 2 * 4 / 6, (1, 3): 4 / 6, (2, 3): 4 / 4}
    assert products_bought_together(baskets(sales.limit(0))).count() == 0


def test_customer_retention(spark):
    sales = _rows(
        spark, SALES_ORDER,
        _line(1, 1, customer=1, day="2021-12-31"), _line(2, 2, customer=1, day="2022-02-01 00:00:00.000"),
        _line(3, 3, customer=2, day="2021-12"), _line(4, 4, customer=2, day="2/1/2022"),
        _line(5, 5, customer=3, day="2022-02-03"), _line(6, 6, customer=None),
    )
    december, february = datetime.date(2021, 12, 1), datetime.date(2022, 2, 1)
    got = sorted(tuple(r) for r in customer_retention(sales).collect())
    assert got == [(december, 0, 2, 2, 1.0), (december, 2, 2, 1, 0.5), (february, 0, 1, 1, 1.0)]


def test_sales_facts_split_the_order_amount(spark):
    sales = _rows(
        spark, SALES_ORDER,
        _line(1, 10, total_due=90.0, line_total=10.0, unit_price=5.0, order_gty=2, ship_to_address_id=7),
        _line(2, 10, product=9, total_due=100.0, line_total=30.0, unit_price=5.0, order_gty=2),
        _line(3, 10, total_due=None, line_total=None),
        _line(4, 11, total_due=8.0, line_total=0.0), _line(5, 11, total_due=8.0, line_total=None),
        _line(6, None, total_due=3.0, line_total=2.0), _line(7, None, total_due=4.0), _line(8, 12, line_total=1.0),
    )
    product = _rows(spark, PRODUCT, {"product_id": 1, "name": "lamp ", "standard_cost": 4.0, "product_category_id": 3})
    address = _rows(spark, ADDRESS, {"address_id": 7, "city": "Ostra", "country_region": "X"})
    got = {r.sales_order_detail_id: r for r in sales_facts(sales, product, address).collect()}
    shares = {i: r.due_share for i, r in got.items()}
    assert shares == {1: 25.0, 2: 75.0, 3: 0.0, 4: 4.0, 5: 4.0, 6: 3.0, 7: 4.0, 8: None}
    assert (got[1].product_name, got[1].city, got[1].profits) == ("lamp ", "Ostra", 6.0)
    assert (got[2].product_name, got[2].city, got[2].profits) == (None, None, None)
    assert got[1].order_date == datetime.date(2022, 1, 5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restated_months_equal_the_reports_before_and_after(spark, scratch, request, folder):
    folder = request.getfixturevalue(folder)
    dimensions = [f(spark, folder) for f in (extracts.typed_product, extracts.typed_links, extracts.typed_address)]
    sales, later = extracts.typed_sales(spark, folder), extracts.typed_next_sales(spark, folder)
    store_current_sales_lines(spark, sales, scratch)
    got = {(r.city, r.order_date_month): r for r in merge_and_compare(spark, later, scratch, *dimensions).collect()}

    def report(lines):
        rows = sales_profit_diff_cities_current(lines, *dimensions).collect()
        return {(r.city, r.order_date_month): (r.sum_total_due, r.sum_profits) for r in rows}

    before, after = report(sales), report(sales.union(later))
    for group in before.keys() | after.keys() | got.keys():
        if group not in got:
            assert before[group] == pytest.approx(after[group])
            continue
        row = got[group]
        assert (row.lines_before > 0, row.lines_after > 0) == (group in before, group in after)
        assert (row.total_due_before, row.profits_before) == pytest.approx(before.get(group, (None, None)))
        assert (row.total_due_after, row.profits_after) == pytest.approx(after.get(group, (None, None)))
    assert got
    merged = stored_sales_lines(spark, scratch)
    assert merged.exceptAll(current_sales_lines(sales.union(later))).count() == 0
    assert merge_and_compare(spark, later, scratch, *dimensions).count() == 0


def test_publishing_one_report_again(spark, sf001, scratch):
    run = DailyRun(spark, sf001, scratch, TableReportStore(scratch))
    with pytest.raises(NotIngested):
        run.publish_again(REPORTS[0])
    once = {r.table_name: r.rows for r in run.run().collect()}
    run.extract_dir = f"{scratch}/gone"
    with pytest.raises(ValueError):
        run.publish_again("no_such_report")
    assert run.publish_again(REPORTS[0]) == once[REPORTS[0]]
    stored = {name: run.store.read(spark, name).agg(F.count("*")).first()[0] for name in REPORTS}
    assert stored == {name: once[name] * (2 if name == REPORTS[0] else 1) for name in REPORTS}
