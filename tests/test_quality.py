"""Data-quality reports against the equivalent SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from daybook.plans import quality


@pytest.mark.parametrize("job,sql", [
    ("cast_failure_counts_job", "CAST_FAILURE_COUNTS_SQL"),
    ("repeated_extract_rows_job", "REPEATED_EXTRACT_ROWS_SQL"),
    ("unmatched_sales_lines_job", "UNMATCHED_SALES_LINES_SQL"),
])
def test_quality_reports_match_equivalent_sql(spark, odd, job, sql):
    assert_same_rows(getattr(quality, job)(spark, odd), duck(odd).execute(getattr(quality, sql)).df())


def test_unmatched_reasons_always_present(spark, sf001):
    got = {r.reason: r.lines for r in quality.unmatched_sales_lines_job(spark, sf001).collect()}
    assert set(got) == {"no_product", "no_link", "no_address"}
    assert all(v >= 0 for v in got.values())


def test_cast_failures_cover_every_checked_column(spark, sf001):
    got = quality.cast_failure_counts_job(spark, sf001)
    assert got.count() == 36
    assert got.where("failed > non_null").count() == 0
