"""One fact row per current sales line, ready to be grouped any way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.measures import line_profit
from daybook.functions.parsing import read_date
from daybook.operators.versions import current_addresses, current_products, current_sales_lines
from daybook.plans import extracts
from daybook.sources.parquet import overwrite_table
from daybook.sources.warehouse import new_folder, table_path

LINE_COLUMNS = (
    "sales_order_detail_id",
    "sales_order_id",
    "customer_id",
    "product_id",
    "order_date",
    "ship_to_address_id",
    "order_gty",
    "unit_price",
    "line_total",
    "total_due",
)


def sales_facts(sales: DataFrame, product: DataFrame, address: DataFrame) -> DataFrame:
    """Every current line once, with its product, its ship-to city and its share of the order's amount.

    The extract repeats an order's amount on each line, so sums over lines count
    it many times. ``due_share`` splits it in proportion to ``line_total``, or
    evenly where those add up to nothing. An order's shares add up to its largest
    ``total_due``. A line without an order id is an order of its own.
    """
    lines = current_sales_lines(sales, *LINE_COLUMNS)
    own = F.coalesce("line_total", F.lit(0.0))
    orders = (
        lines.where("sales_order_id is not null")
        .groupBy("sales_order_id")
        .agg(F.max("total_due").alias("amount"), F.sum(own).alias("whole"), F.count("*").alias("n"))
    )
    products = current_products(product, "product_id", "name", "product_category_id", "standard_cost")
    cities = current_addresses(address, "address_id", "city", "country_region")
    alone = F.col("sales_order_id").isNull()
    amount = F.when(alone, F.col("total_due")).otherwise(F.col("amount"))
    share = F.when(F.col("whole") > 0, amount * own / F.col("whole")).otherwise(amount / F.coalesce("n", F.lit(1)))
    return (
        lines.join(orders, "sales_order_id", "left")
        .join(products, "product_id", "left")
        .join(cities.withColumnRenamed("address_id", "ship_to_address_id"), "ship_to_address_id", "left")
        .select(
            "sales_order_detail_id",
            "sales_order_id",
            "customer_id",
            "product_id",
            read_date("order_date").alias("order_date"),
            F.col("name").alias("product_name"),
            "product_category_id",
            "city",
            "country_region",
            "order_gty",
            "line_total",
            line_profit().alias("profits"),
            share.alias("due_share"),
        )
    )


def sales_facts_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Store the fact table; returns the stored rows."""
    path = table_path(new_folder(spark, "facts"), "sales_facts")
    facts = sales_facts(
        extracts.typed_sales(spark, extract_dir),
        extracts.typed_product(spark, extract_dir),
        extracts.typed_address(spark, extract_dir),
    )
    overwrite_table(facts, path)
    return spark.read.parquet(path)
