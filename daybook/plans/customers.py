"""What customers order together, whether they come back, and which of them matter most.

All reports count current order lines, so repeated and superseded rows of the
extract change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.measures import month_bucket
from daybook.functions.parsing import read_date
from daybook.operators.shares import share_score
from daybook.operators.versions import current_sales_lines
from daybook.plans import extracts
from daybook.plans.current import NEWEST_LINES_SQL
from daybook.plans.typed_sql import TYPED_TABLES_SQL, sql_date
from daybook.schemas import DEFAULT_RUN_DATE
from daybook.sources.parquet import overwrite_table
from daybook.sources.warehouse import new_folder, table_path

LEAST_SHARED_ORDERS = 2


def baskets(sales: DataFrame) -> DataFrame:
    """Each product of each order once, as (``sales_order_id``, ``product_id``)."""
    lines = current_sales_lines(sales, "sales_order_id", "product_id")
    return lines.where("sales_order_id is not null and product_id is not null").distinct()


def products_bought_together(baskets: DataFrame, least: int = LEAST_SHARED_ORDERS) -> DataFrame:
    """Pairs of products that at least ``least`` orders share, the smaller id first.

    ``lift`` compares the shared orders with those to expect if the two products
    were ordered independently: above 1, customers buy them together more often.
    Products in fewer than ``least`` orders leave before the pairs are formed.
    """
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= least)
    likely = baskets.join(orders.select("product_id"), "product_id", "left_semi")
    a, b = (likely.select("sales_order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = (
        a.join(b, "sales_order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
        .where(F.col("orders_together") >= least)
    )
    for x in "ab":
        pairs = pairs.join(orders.toDF(f"product_{x}", f"orders_{x}"), f"product_{x}")
    every = baskets.agg(F.count_distinct("sales_order_id").cast("double").alias("every"))
    return pairs.crossJoin(F.broadcast(every)).select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        F.expr("orders_together * every / (cast(orders_a as double) * orders_b)").alias("lift"),
    )


def products_bought_together_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Products ordered together; the baskets are stored first, as several steps read them."""
    path = table_path(new_folder(spark, "baskets"), "baskets")
    overwrite_table(baskets(extracts.typed_sales(spark, extract_dir)), path)
    return products_bought_together(spark.read.parquet(path))


def customer_retention(sales: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many of those customers order again.

    Lines without a customer or a readable order date do not count. Months in
    which no customer of a cohort orders have no row.
    """
    lines = current_sales_lines(sales, "customer_id", "order_date")
    active = lines.select("customer_id", month_bucket("order_date").alias("month"))
    active = active.where("customer_id is not null and month is not null").distinct()
    started = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.expr("12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)")
    # In month 0 every customer of the cohort is active.
    all_of_them = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active.withColumn("cohort_month", started)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_customers", all_of_them)
        .select(
            "cohort_month",
            "months_since",
            "cohort_customers",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        )
    )


def customer_retention_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return customer_retention(extracts.typed_sales(spark, extract_dir))


def customer_activity(sales: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Per customer with an order up to ``run_date``: the last order date, the orders and their amount.

    The extract repeats an order's amount on each line; it counts once, as the largest on
    the customer's lines. ``amount`` is NULL if no order has one.
    """
    lines = current_sales_lines(sales, "customer_id", "sales_order_id", "order_date", "total_due")
    orders = (
        lines.withColumn("order_date", read_date("order_date"))
        .where("customer_id is not null and sales_order_id is not null")
        .where(F.col("order_date") <= F.lit(run_date).cast("date"))
        .groupBy("customer_id", "sales_order_id")
        .agg(F.max("order_date").alias("order_date"), F.max("total_due").alias("total_due"))
    )
    return orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("orders"),
        F.round(F.sum("total_due"), 4).alias("amount"),
    )


def customer_scores(activity: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 by last order date, number of orders and amount.

    A score tells in which fifth a customer is, 5 being the best; equal values score alike
    and a missing amount is the worst. ``activity`` is read several times, so store it first.
    """
    values = {
        "recency_score": F.unix_date("last_order_date").cast("double"),
        "frequency_score": F.col("orders").cast("double"),
        "amount_score": F.coalesce("amount", F.lit(float("-inf"))),
    }
    return activity.select("*", *[share_score(activity, v).alias(name) for name, v in values.items()])


def customer_scores_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Store what each customer ordered; returns it with the scores."""
    path = table_path(new_folder(spark, "scores"), "customer_activity")
    overwrite_table(customer_activity(extracts.typed_sales(spark, extract_dir)), path)
    return customer_scores(spark.read.parquet(path))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over the text extracts)

CUSTOMER_SCORES_SQL = f"""
WITH {TYPED_TABLES_SQL},
newest AS ({NEWEST_LINES_SQL}),
orders AS (
  SELECT customer_id, sales_order_id, max({sql_date('order_date')}) AS order_date, max(total_due) AS total_due
  FROM newest
  WHERE customer_id IS NOT NULL AND sales_order_id IS NOT NULL AND {sql_date('order_date')} <= DATE '{DEFAULT_RUN_DATE}'
  GROUP BY 1, 2),
customers AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS orders, round(sum(total_due), 4) AS amount
  FROM orders GROUP BY 1)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY amount NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM customers
"""
