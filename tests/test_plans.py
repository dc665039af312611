"""Physical plans: pruned scans, partial aggregation before shuffles, bounded top-k."""

from __future__ import annotations

import contextlib
import io
import re

from daybook.plans import extracts, reports
from daybook.plans.extracts import typed_product, typed_sales


def _formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def _typed(spark, folder, n):
    tables = (extracts.typed_sales, extracts.typed_product, extracts.typed_links, extracts.typed_address)
    return [read(spark, folder) for read in tables[:n]]


def test_sales_scan_reads_only_needed_columns(spark, sf001):
    plan = _formatted(reports.sales_profit_diff_cities(*_typed(spark, sf001, 4)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    sales = [s for s in schemas if "total_due" in s]
    assert sales
    assert len(sales[0].split(",")) == 6


def test_report_aggregates_partially_before_shuffling(spark, sf001):
    plan = _formatted(reports.product_profit_totals_job(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan


def test_ranked_report_is_a_bounded_top_k(spark, sf001):
    df = reports.total_profit_top10_ranked(typed_sales(spark, sf001), typed_product(spark, sf001))
    plan = _formatted(df)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_no_python_in_report_plans(spark, sf001):
    plan = _formatted(reports.sales_profit_diff_cities(*_typed(spark, sf001, 4)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
