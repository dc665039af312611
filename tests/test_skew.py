"""Hot keys and sort-merge plans: results stay exact when one customer and one
product carry a third of all lines and no side may be broadcast."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from daybook.plans import current, extracts, quality, reports
from daybook.schemas import ADDRESS, CUSTOMER_ADDRESS, PRODUCT, SALES_ORDER

LINES = 30_000


def _text(df, spec):
    return df.select(*[F.col(n).cast("string").alias(n) if n in df.columns else F.lit(None).cast("string").alias(n)
                       for n in spec.names])


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Made-up extracts: customer 29 and product 707 each carry a third of the lines."""
    root = str(tmp_path_factory.mktemp("skewed"))
    ids = spark.range(LINES)
    sales = ids.select(
        (F.col("id") / 3).cast("int").alias("sales_order_id"),
        F.col("id").cast("int").alias("sales_order_detail_id"),
        F.lit(2).alias("revision_number"),
        F.concat(F.lit("2021-"), F.lpad(((F.col("id") % 12) + 1).cast("string"), 2, "0"), F.lit("-15")).alias("order_date"),
        F.when(F.col("id") % 3 == 0, F.lit(29)).otherwise((F.col("id") % 500).cast("int")).alias("customer_id"),
        F.when(F.col("id") % 3 == 1, F.lit(707)).otherwise((F.col("id") % 97).cast("int")).alias("product_id"),
        ((F.col("id") % 7) + 1).alias("order_gty"),
        F.format_string("%.4f", (F.col("id") % 1000) / 7.0).alias("unit_price"),
        F.format_string("%.4f", (F.col("id") % 313) * 3.5).alias("total_due"),
        F.concat(F.lit("g"), F.col("id").cast("string")).alias("rowguid"),
        F.lit("2022-01-01 00:00:00.000").alias("modified_date"),
    )
    product = spark.range(100).select(
        F.col("id").cast("int").alias("product_id"),
        F.format_string("%.4f", F.col("id") * 1.25).alias("standard_cost"),
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("rowguid"),
        F.lit("2020-05-05 00:00:00.000").alias("modified_date"),
    ).unionByName(
        # A second version of the hot product.
        spark.createDataFrame([(707, "9.5000", "p707b", "2021-05-05")], "product_id int, standard_cost string, rowguid string, modified_date string")
    ).unionByName(
        spark.createDataFrame([(707, "3.0000", "p707a", "2020-01-01")], "product_id int, standard_cost string, rowguid string, modified_date string")
    )
    links = spark.range(500).select(
        F.col("id").cast("int").alias("customer_id"), (F.col("id") % 200).cast("int").alias("address_id")
    ).unionByName(spark.createDataFrame([(29, 150), (29, 151)], "customer_id int, address_id int"))
    address = spark.range(200).select(
        F.col("id").cast("int").alias("address_id"),
        F.concat(F.lit("City "), (F.col("id") % 13).cast("string")).alias("city"),
    )
    for df, spec in ((sales, SALES_ORDER), (product, PRODUCT), (links, CUSTOMER_ADDRESS), (address, ADDRESS)):
        _text(df, spec).write.parquet(f"{root}/{spec.extract}.parquet")
    return root


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


CASES = [
    (reports, "sales_profit_diff_cities_job", "SALES_PROFIT_DIFF_CITIES_SQL"),
    (reports, "customer_profit_totals_job", "CUSTOMER_PROFIT_TOTALS_SQL"),
    (reports, "product_profit_totals_job", "PRODUCT_PROFIT_TOTALS_SQL"),
    (reports, "sales_lines_by_city_job", "SALES_LINES_BY_CITY_SQL"),
    (reports, "total_profit_top10_ranked_job", "TOTAL_PROFIT_TOP10_RANKED_SQL"),
    (current, "sales_profit_diff_cities_current_job", "SALES_PROFIT_DIFF_CITIES_CURRENT_SQL"),
    (quality, "unmatched_sales_lines_job", "UNMATCHED_SALES_LINES_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES)
def test_hot_keys_with_sort_merge_joins(spark, skewed, no_broadcast, module, job, sql):
    df = getattr(module, job)(spark, skewed)
    assert_same_rows(df, duck(skewed).execute(getattr(module, sql)).df())


def test_plans_use_sort_merge_without_broadcast(spark, skewed, no_broadcast):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        tables = extracts.typed_sales, extracts.typed_product, extracts.typed_links, extracts.typed_address
        reports.sales_lines_by_city(*(typed(spark, skewed) for typed in tables)).explain()
    plan = buffer.getvalue()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
