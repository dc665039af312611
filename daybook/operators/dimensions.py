"""Dimension sides collapsed to one row per join key.

The reports join every sales line to *every* product row with its
``product_id`` and to *every* address reachable through its customer's links,
so repeated dimension rows multiply lines. Rather than materialising that
fan-out, each dimension is collapsed to one row per key carrying how many rows
the key stands for and the sums the reports need. Joins against these frames
never multiply rows, the frames are as small as the number of keys, and every
report total stays exactly what the full fan-out join would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import money_sum
from daybook.functions.parsing import read_date


def product_costs(product: DataFrame, *attributes: str) -> DataFrame:
    """Per ``product_id`` (and product ``attributes``): rows, rows with a cost, and the sum of those costs."""
    return (
        product.where(F.col("product_id").isNotNull())
        .groupBy("product_id", *attributes)
        .agg(
            F.count(F.lit(1)).alias("product_rows"),
            F.count("standard_cost").alias("costed_rows"),
            money_sum("standard_cost").alias("cost_total"),
        )
    )


def product_change_dates(product: DataFrame) -> DataFrame:
    """Per ``product_id``: rows, and the earliest and latest readable ``modified_date``."""
    changed = read_date("modified_date")
    return (
        product.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("product_rows"),
            F.min(changed).alias("first_change"),
            F.max(changed).alias("last_change"),
        )
    )


def customer_addresses(links: DataFrame, address: DataFrame) -> DataFrame:
    """Every (customer, address, city) path: one row per matching link and address row."""
    return links.select("customer_id", "address_id").join(
        address.select("address_id", "city"), "address_id", "inner"
    )


def customer_cities(links: DataFrame, address: DataFrame) -> DataFrame:
    """Per (``customer_id``, ``city``): how many link-and-address paths lead there.

    A NULL city is a city of its own; NULL or unmatched ids lead nowhere.
    """
    return (
        customer_addresses(links, address)
        .groupBy("customer_id", "city")
        .agg(F.count(F.lit(1)).alias("paths"))
    )
