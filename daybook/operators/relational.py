"""Relational building blocks shared by the ingest jobs and the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.functions.parsing import read_as
from daybook.schemas import TableSpec


class WidthMismatch(ValueError):
    """An extract does not have the column count of its schema."""


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give column i the name ``names[i]``, whatever the header said.

    A different column count is an error: binding by position must never
    shift columns silently.
    """
    if len(df.columns) != len(names):
        raise WidthMismatch(f"extract has {len(df.columns)} columns, the schema {len(names)}")
    return df.toDF(*names)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Read every text column as its schema type in one projection; bad values become NULL."""
    return df.select(*[read_as(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def type_extract(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed table of one extract: bind columns by position, then read each as its type."""
    return cast_to_schema(rename_by_position(raw, spec.names), spec.schema)


def top_k(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The ``n`` first rows in ``order``.

    Planned as a per-partition top-n followed by one merge of at most
    ``n`` rows per partition, never as a global sort.
    """
    return df.orderBy(*order).limit(n)


def any_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows (fewer when the input is smaller), without sorting."""
    return df.limit(n)


def preview(df: DataFrame, n: int = 20, truncate: bool = True) -> None:
    """Print the first ``n`` rows (any ``n``) of a result before it is published."""
    df.show(n, truncate=truncate)
