"""Headed comma-separated extracts, read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_text(spark: SparkSession, path: str, schema: StructType | None = None, **options: str) -> DataFrame:
    """Read headed CSV with the default dialect, every column as text.

    Comma separator, double quote, backslash escape, no type inference; an
    empty field, quoted or not, is NULL. Without ``schema`` the columns take
    the header's names. Extra reader options pass through unchanged.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
