"""Current-state tables built from the extracts: current lines and products,
product version history, upserts of later extracts, and the city report on
deduplicated data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.versions import (
    current_addresses,
    current_products,
    current_sales_lines,
    distinct_links,
    product_history,
    sales_line_version,
)
from daybook.plans import extracts
from daybook.plans.reports import sales_profit_diff_cities
from daybook.plans.typed_sql import TYPED_TABLES_SQL, sql_money_sum, sql_month, sql_timestamp
from daybook.schemas import PRODUCT, SALES_ORDER
from daybook.sources.parquet import overwrite_table
from daybook.sources.keyed_table import read_keyed, upsert_compared, upsert_keyed, write_keyed
from daybook.sources.warehouse import new_folder, table_path

CURRENT_SALES_LINES = "current_sales_lines"
CURRENT_PRODUCTS = "current_products"


def store_current_sales_lines(spark: SparkSession, sales: DataFrame, root: str) -> DataFrame:
    """Store the current version of each line as a table keyed by line id; returns the stored rows."""
    path = table_path(root, CURRENT_SALES_LINES)
    write_keyed(sales, path, SALES_ORDER.key, newest=current_sales_lines)
    return read_keyed(spark, path, SALES_ORDER.schema)


def stored_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """The current lines as stored under ``root``."""
    return read_keyed(spark, table_path(root, CURRENT_SALES_LINES), SALES_ORDER.schema)


def merge_sales_lines(spark: SparkSession, increment: DataFrame, root: str) -> DataFrame:
    """Upsert typed sales rows into the stored current-lines table; returns the stored rows.

    A stored line is replaced only by a newer version; new line ids are
    inserted; lines absent from the increment stay. Repeating a merge
    changes nothing.
    """
    path = table_path(root, CURRENT_SALES_LINES)
    upsert_keyed(spark, path, increment, SALES_ORDER.key, current_sales_lines, version=sales_line_version())
    return read_keyed(spark, path, SALES_ORDER.schema)


def merge_compared_sales_lines(spark: SparkSession, increment: DataFrame, root: str, *compared: str) -> DataFrame:
    """:func:`merge_sales_lines`, returning the columns ``compared`` of all lines and what the merge changed in them."""
    path = table_path(root, CURRENT_SALES_LINES)
    return upsert_compared(
        spark, path, increment, SALES_ORDER.key, current_sales_lines, sales_line_version(), compared
    )


def store_current_products(spark: SparkSession, product: DataFrame, root: str) -> DataFrame:
    path = table_path(root, CURRENT_PRODUCTS)
    write_keyed(product, path, PRODUCT.key, newest=current_products)
    return read_keyed(spark, path, PRODUCT.schema)


def current_sales_lines_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Current order lines of the sales extract, stored keyed by line id."""
    return store_current_sales_lines(spark, extracts.typed_sales(spark, extract_dir), new_folder(spark, "current"))


def current_products_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Current products of the product extract, stored keyed by product id."""
    return store_current_products(spark, extracts.typed_product(spark, extract_dir), new_folder(spark, "current"))


def product_history_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Every product version with its validity period, stored as a table."""
    path = table_path(new_folder(spark, "history"), "product_history")
    overwrite_table(product_history(extracts.typed_product(spark, extract_dir)), path)
    return spark.read.parquet(path)


def sales_profit_diff_cities_current(
    sales: DataFrame, product: DataFrame, links: DataFrame, address: DataFrame
) -> DataFrame:
    """The monthly city report over current lines, current products, distinct links and current addresses."""
    return sales_profit_diff_cities(
        current_sales_lines(sales, "order_date", "customer_id", "product_id", "total_due", "unit_price", "order_gty"),
        current_products(product, "product_id", "standard_cost"),
        distinct_links(links),
        current_addresses(address, "address_id", "city"),
    )


def sales_profit_diff_cities_current_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return sales_profit_diff_cities_current(
        extracts.typed_sales(spark, extract_dir),
        extracts.typed_product(spark, extract_dir),
        extracts.typed_links(spark, extract_dir),
        extracts.typed_address(spark, extract_dir),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over the text extracts)

_TS = sql_timestamp("modified_date")

NEWEST_LINES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id
            ORDER BY revision_number DESC NULLS LAST, {_TS} DESC NULLS LAST, rowguid DESC NULLS LAST) AS rn
  FROM sales_order WHERE sales_order_detail_id IS NOT NULL)
WHERE rn = 1
"""

_NEWEST_PRODUCTS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
            ORDER BY {_TS} DESC NULLS LAST, rowguid DESC NULLS LAST) AS rn
  FROM product WHERE product_id IS NOT NULL)
WHERE rn = 1
"""

CURRENT_SALES_LINES_SQL = f"WITH {TYPED_TABLES_SQL} {NEWEST_LINES_SQL}"

CURRENT_PRODUCTS_SQL = f"WITH {TYPED_TABLES_SQL} {_NEWEST_PRODUCTS}"

PRODUCT_HISTORY_SQL = f"""
WITH {TYPED_TABLES_SQL},
versions AS (
  SELECT DISTINCT product_id, rowguid, standard_cost, list_price, {_TS} AS since
  FROM product WHERE product_id IS NOT NULL)
SELECT product_id, rowguid, standard_cost, list_price, since AS valid_from,
       lead(since) OVER w AS valid_to,
       lead(rowguid) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY product_id ORDER BY since ASC NULLS FIRST, rowguid ASC NULLS FIRST)
"""

SALES_PROFIT_DIFF_CITIES_CURRENT_SQL = f"""
WITH {TYPED_TABLES_SQL},
cur_sales AS ({NEWEST_LINES_SQL}),
cur_product AS ({_NEWEST_PRODUCTS}),
links AS (SELECT DISTINCT customer_id, address_id FROM customer_address
          WHERE customer_id IS NOT NULL AND address_id IS NOT NULL),
cur_address AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY address_id
              ORDER BY {_TS} DESC NULLS LAST, rowguid DESC NULLS LAST) AS rn
    FROM address WHERE address_id IS NOT NULL)
  WHERE rn = 1)
SELECT a.city, {sql_month('s.order_date')} AS order_date_month,
       {sql_money_sum('s.total_due')} AS sum_total_due,
       {sql_money_sum('s.unit_price * s.order_gty - p.standard_cost')} AS sum_profits
FROM cur_sales s JOIN cur_product p ON s.product_id = p.product_id
JOIN links l ON s.customer_id = l.customer_id
JOIN cur_address a ON l.address_id = a.address_id
GROUP BY 1, 2
ORDER BY sum_total_due ASC NULLS FIRST
"""
