"""Orders whose stored amounts contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.measures import rounded
from daybook.operators.versions import current_sales_lines
from daybook.plans import extracts
from daybook.plans.current import NEWEST_LINES_SQL
from daybook.plans.typed_sql import TYPED_TABLES_SQL

TOLERANCE = 0.005
"""Amounts further apart than this differ: half a cent."""

_HEADER = ("sub_total", "tax_amt", "freight", "total_due")


def differ(a: Column, b: Column) -> Column:
    """Whether two amounts differ; false if one is missing."""
    return F.coalesce(F.round(F.abs(a - b), 8) > TOLERANCE, F.lit(False))


def _whole_sum(value: str) -> Column:
    return F.when(F.count(value) == F.count("*"), F.sum(value))


def order_amount_check(sales: DataFrame) -> DataFrame:
    """Current orders with a line total, sub total or total due that their other amounts contradict.

    A line's total should be price times quantity less the discount, the sub total the sum
    of the lines, and the total due the sub total with tax and freight. ``stated_amount``
    and ``correct_amount`` cover the wrong lines alone.
    """
    lines = current_sales_lines(
        sales, "sales_order_id", *_HEADER, "order_gty", "unit_price", "unit_price_discount", "line_total"
    )
    correct = F.col("unit_price") * F.col("order_gty") * (1 - F.col("unit_price_discount"))
    wrong = F.col("wrong")
    orders = (
        lines.where("sales_order_id is not null")
        .withColumn("correct", correct)
        .withColumn("wrong", differ(F.col("line_total"), F.col("correct")))
        .groupBy("sales_order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(wrong).alias("wrong_lines"),
            rounded(F.sum(F.when(wrong, F.col("line_total")))).alias("stated_amount"),
            rounded(F.sum(F.when(wrong, F.col("correct")))).alias("correct_amount"),
            rounded(_whole_sum("line_total")).alias("lines_total"),
            *[F.max(c).alias(c) for c in _HEADER],
        )
        .withColumn("parts_total", rounded(F.col("sub_total") + F.col("tax_amt") + F.col("freight")))
    )
    contradicts = (
        (F.col("wrong_lines") > 0)
        | differ(F.col("sub_total"), F.col("lines_total"))
        | differ(F.col("total_due"), F.col("parts_total"))
    )
    return orders.where(contradicts).select(
        "sales_order_id",
        "lines",
        "wrong_lines",
        "stated_amount",
        "correct_amount",
        "sub_total",
        "lines_total",
        "total_due",
        "parts_total",
    )


def order_amount_check_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return order_amount_check(extracts.typed_sales(spark, extract_dir))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over the text extracts)

ORDER_AMOUNT_CHECK_SQL = f"""
WITH {TYPED_TABLES_SQL},
newest AS ({NEWEST_LINES_SQL}),
lines AS (
  SELECT *, unit_price * order_gty * (1 - unit_price_discount) AS correct,
         coalesce(round(abs(line_total - correct), 8) > {TOLERANCE}, false) AS wrong
  FROM newest WHERE sales_order_id IS NOT NULL),
orders AS (
  SELECT sales_order_id, count(*) AS lines, count(*) FILTER (WHERE wrong) AS wrong_lines,
         round(sum(line_total) FILTER (WHERE wrong), 6) AS stated_amount,
         round(sum(correct) FILTER (WHERE wrong), 6) AS correct_amount,
         max(sub_total) AS sub_total,
         CASE WHEN count(line_total) = count(*) THEN round(sum(line_total), 6) END AS lines_total,
         max(total_due) AS total_due,
         round(max(sub_total) + max(tax_amt) + max(freight), 6) AS parts_total
  FROM lines GROUP BY 1)
SELECT * FROM orders
WHERE wrong_lines > 0 OR round(abs(sub_total - lines_total), 8) > {TOLERANCE}
   OR round(abs(total_due - parts_total), 8) > {TOLERANCE}
"""
