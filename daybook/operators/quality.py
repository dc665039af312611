"""Data-quality measures over the raw extracts.

Each measure is a handful of aggregations: counters are computed in one pass
per extract with partial aggregation in every task, so only a row of
counters per task is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from daybook.functions.parsing import read_as, read_date, read_int
from daybook.operators.dimensions import customer_addresses
from daybook.operators.relational import rename_by_position
from daybook.schemas import TableSpec


def checked_columns(spec: TableSpec) -> list[str]:
    """Integer and double columns, and every column whose name ends in ``_date``."""
    return [
        f.name
        for f in spec.schema.fields
        if isinstance(f.dataType, (IntegerType, DoubleType)) or f.name.endswith("_date")
    ]


def cast_failure_counts(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per checked column: non-null text values and how many of them fail to read.

    Returns ``table_name``, ``column_name``, ``non_null``, ``failed``, zero counts included.
    """
    named = rename_by_position(raw, spec.names)
    fields = {f.name: f.dataType for f in spec.schema.fields}
    counters = []
    for i, name in enumerate(checked_columns(spec)):
        text = F.col(name)
        value = read_date(text) if name.endswith("_date") else read_as(text, fields[name])
        counters += [
            F.count(text).alias(f"n{i}"),
            F.count_if(text.isNotNull() & value.isNull()).alias(f"f{i}"),
        ]
    totals = named.agg(*counters)
    per_column = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("non_null"), F.col(f"f{i}").alias("failed"))
            for i, name in enumerate(checked_columns(spec))
        ]
    )
    return totals.select(F.lit(spec.name).alias("table_name"), F.inline(per_column))


def _key(spec: TableSpec):
    parts = [read_int(F.col(k)) for k in spec.key]
    if len(parts) == 1:
        return parts[0]
    all_present = reduce(lambda a, b: a & b, [p.isNotNull() for p in parts])
    return F.when(all_present, F.struct(*parts))


def repeated_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows, verbatim-distinct rows, distinct keys, and keys carried by two or more distinct rows.

    Rows that are equal in ``rowguid`` are copies of each other, so the other
    columns are not compared. Keys are the typed business key, so ``' 12 '`` and
    ``'12.0'`` are one key.
    """
    named = rename_by_position(raw, spec.names)
    per_row = named.groupBy("rowguid", *spec.key).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.select(_key(spec).alias("k"), "copies").groupBy("k").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows")
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count("k").alias("distinct_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("versions") >= 2)).alias("versioned_keys"),
    ).select(F.lit(spec.name).alias("table_name"), "*")


REASONS = ("no_product", "no_link", "no_address")


def unmatched_sales_lines(sales: DataFrame, product: DataFrame, links: DataFrame, address: DataFrame) -> DataFrame:
    """Sales lines the city report drops, by the first join that loses them.

    Lines are first counted per (product, customer), so each key set is
    probed once per distinct pair rather than once per line.
    """
    per_pair = sales.groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    products = product.select("product_id").where(F.col("product_id").isNotNull()).distinct().withColumn("has_product", F.lit(True))
    linked = links.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().withColumn("has_link", F.lit(True))
    reachable = customer_addresses(links, address).select("customer_id").distinct().withColumn("has_address", F.lit(True))
    probed = (
        per_pair.join(products, "product_id", "left")
        .join(linked, "customer_id", "left")
        .join(reachable, "customer_id", "left")
    )
    reason = (
        F.when(F.col("has_product").isNull(), "no_product")
        .when(F.col("has_link").isNull(), "no_link")
        .when(F.col("has_address").isNull(), "no_address")
    )
    counted = probed.agg(*[F.sum(F.when(reason == r, F.col("n")).otherwise(0)).alias(r) for r in REASONS])
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("lines")) for r in REASONS])
    return counted.select(F.inline(rows))
