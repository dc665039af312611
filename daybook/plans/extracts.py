"""Loading a run date's extracts, as text or typed.

An extract folder holds one text table per extract, as Parquet
(``<extract>.parquet``, every column a string) or as the delivered headed CSV
file (``<csv_file>``). Typing binds columns by position and reads every value
leniently, exactly as the ingest jobs store them, so reports computed straight
from the extracts equal reports computed from the stored typed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.relational import type_extract
from daybook.schemas import ADDRESS, CUSTOMER_ADDRESS, PRODUCT, SALES_ORDER, SALES_ORDER_NEXT, TableSpec
from daybook.sources.csv import read_csv_text


def extract_path(extract_dir: str, spec: TableSpec, fmt: str = "parquet") -> str:
    if fmt == "csv":
        return f"{extract_dir.rstrip('/')}/{spec.csv_file}"
    return f"{extract_dir.rstrip('/')}/{spec.extract}.{fmt}"


def read_extract(spark: SparkSession, extract_dir: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """The raw text extract of one table, columns as delivered."""
    path = extract_path(extract_dir, spec, fmt)
    return read_csv_text(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)


def typed(spark: SparkSession, extract_dir: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """The typed table of one extract."""
    return type_extract(read_extract(spark, extract_dir, spec, fmt), spec)


def typed_sales(spark: SparkSession, extract_dir: str) -> DataFrame:
    return typed(spark, extract_dir, SALES_ORDER)


def typed_next_sales(spark: SparkSession, extract_dir: str) -> DataFrame:
    """The next run date's sales extract, delivered beside the current one."""
    return typed(spark, extract_dir, SALES_ORDER_NEXT)


def typed_product(spark: SparkSession, extract_dir: str) -> DataFrame:
    return typed(spark, extract_dir, PRODUCT)


def typed_links(spark: SparkSession, extract_dir: str) -> DataFrame:
    return typed(spark, extract_dir, CUSTOMER_ADDRESS)


def typed_address(spark: SparkSession, extract_dir: str) -> DataFrame:
    return typed(spark, extract_dir, ADDRESS)
