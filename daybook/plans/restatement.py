"""What the next day's extract changes in amounts that were already reported.

The extract brings new lines, some of them late, and new versions of old lines.
Merging it into the stored current lines therefore restates past months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.measures import line_profit, month_bucket, rounded
from daybook.operators.dimensions import customer_cities
from daybook.operators.versions import current_addresses, current_products, distinct_links
from daybook.plans import extracts
from daybook.plans.current import merge_compared_sales_lines, store_current_sales_lines
from daybook.sources.keyed_table import CHANGED, REPLACED
from daybook.sources.warehouse import new_folder

_MEASURED = ("customer_id", "product_id", "order_date", "total_due", "unit_price", "order_gty")


def restated_city_months(
    merged: DataFrame, product: DataFrame, links: DataFrame, address: DataFrame
) -> DataFrame:
    """City and month totals before and after a merge, where it inserted or replaced a line.

    ``merged`` holds the current lines after the merge and what it changed, as
    :func:`merge_compared_sales_lines` returns them. All lines of a city and month count,
    changed or not, each once per address of its customer.
    """
    after = merged.select(*_MEASURED, (~F.col(CHANGED)).alias("was"), F.lit(True).alias("now"))
    replaced = merged.where(F.col(CHANGED) & F.col(REPLACED).isNotNull())
    replaced = replaced.select(f"{REPLACED}.*", F.lit(True).alias("was"), F.lit(False).alias("now"))
    lines = after.union(replaced).join(current_products(product, "product_id", "standard_cost"), "product_id")
    lines = lines.withColumns({"order_date_month": month_bucket("order_date"), "profits": line_profit()})

    sides = {"before": "was", "after": "now"}
    sums = [F.max(F.expr("was <> now")).alias("restated")]
    for side, flag in sides.items():
        sums += [F.count_if(flag).alias(f"lines_{side}")]
        sums += [F.sum(F.when(F.col(flag), F.col(c))).alias(f"{c}_{side}") for c in ("total_due", "profits")]
    by_customer = lines.groupBy("customer_id", "order_date_month").agg(*sums)

    cities = customer_cities(distinct_links(links), current_addresses(address, "address_id", "city"))
    names = [f"{c}_{side}" for c in ("lines", "total_due", "profits") for side in sides]
    totals = (
        by_customer.join(cities, "customer_id")
        .groupBy("city", "order_date_month")
        .agg(F.max("restated").alias("restated"), *[F.sum(F.col(n) * F.col("paths")).alias(n) for n in names])
    )
    money = [rounded(n).alias(n) for n in names[2:]]
    return totals.where("restated").select("city", "order_date_month", *names[:2], *money)


def merge_and_compare(
    spark: SparkSession,
    increment: DataFrame,
    root: str,
    product: DataFrame,
    links: DataFrame,
    address: DataFrame,
) -> DataFrame:
    """Merge typed sales rows into the current lines stored under ``root``; returns what that restates."""
    merged = merge_compared_sales_lines(spark, increment, root, *_MEASURED)
    return restated_city_months(merged, product, links, address)


def restated_city_months_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Store the day's current lines, merge the next day's extract and report the restated months."""
    root = new_folder(spark, "restated")
    store_current_sales_lines(spark, extracts.typed_sales(spark, extract_dir), root)
    return merge_and_compare(
        spark,
        extracts.typed_next_sales(spark, extract_dir),
        root,
        extracts.typed_product(spark, extract_dir),
        extracts.typed_links(spark, extract_dir),
        extracts.typed_address(spark, extract_dir),
    )
