"""Standalone exports from the sales extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.parsing import read_date
from daybook.operators.relational import preview, type_extract
from daybook.operators.versions import current_products
from daybook.plans import extracts
from daybook.schemas import DEFAULT_RUN_DATE, PRODUCT, SALES_ORDER
from daybook.sources.report_store import ReportStore, TableReportStore
from daybook.plans.typed_sql import TYPED_SALES_ORDER_SQL, TYPED_TABLES_SQL, sql_date, sql_timestamp
from daybook.sources.warehouse import new_folder

ORDER_KEYS_TABLE = "test"


def export_order_keys(spark: SparkSession, raw_sales: DataFrame, store: ReportStore, show: int = 20, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Append every sales row's order id and line id to report table ``test``.

    The 28 columns are typed, two are kept, repeated rows stay. The first
    ``show`` rows (any of them) are printed before the append. Returns the
    stored table.
    """
    keys = type_extract(raw_sales, SALES_ORDER).select("sales_order_id", "sales_order_detail_id")
    preview(keys, show)
    store.append(keys, ORDER_KEYS_TABLE, run_date)
    return store.read(spark, ORDER_KEYS_TABLE)


def export_order_keys_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    store = TableReportStore(new_folder(spark, "export"))
    return export_order_keys(spark, extracts.read_extract(spark, extract_dir, SALES_ORDER), store)


PRODUCT_COLUMNS = (
    "product_id",
    "name",
    "product_number",
    "color",
    "size",
    "standard_cost",
    "list_price",
    "product_category_id",
    "product_model_id",
    "sell_start_date",
)
"""What the product selection gives of each product."""


def product_select(product: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The products on sale on ``run_date``: current versions whose selling period covers the date.

    A product is on sale when its sell start date is on or before the run
    date, and its sell end and discontinue dates are each missing, unreadable
    or after it. Unreadable start dates exclude the product.
    """
    day = F.lit(run_date).cast("date")
    on_sale = (
        (read_date("sell_start_date") <= day)
        & (read_date("sell_end_date").isNull() | (read_date("sell_end_date") > day))
        & (read_date("discontinue_date").isNull() | (read_date("discontinue_date") > day))
    )
    current = current_products(product, *PRODUCT_COLUMNS, "sell_end_date", "discontinue_date")
    return current.where(on_sale).select(*PRODUCT_COLUMNS)


def product_select_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return product_select(extracts.typed(spark, extract_dir, PRODUCT))


EXPORT_ORDER_KEYS_SQL = f"SELECT sales_order_id, sales_order_detail_id FROM ({TYPED_SALES_ORDER_SQL})"

PRODUCT_SELECT_SQL = f"""
WITH {TYPED_TABLES_SQL},
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
              ORDER BY {sql_timestamp('modified_date')} DESC NULLS LAST, rowguid DESC NULLS LAST) AS rn
    FROM product WHERE product_id IS NOT NULL)
  WHERE rn = 1)
SELECT product_id, name, product_number, color, size, standard_cost, list_price,
       product_category_id, product_model_id, sell_start_date
FROM current
WHERE {sql_date('sell_start_date')} <= DATE '{DEFAULT_RUN_DATE}'
  AND ({sql_date('sell_end_date')} IS NULL OR {sql_date('sell_end_date')} > DATE '{DEFAULT_RUN_DATE}')
  AND ({sql_date('discontinue_date')} IS NULL OR {sql_date('discontinue_date')} > DATE '{DEFAULT_RUN_DATE}')
"""
