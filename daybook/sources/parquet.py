"""Parquet tables: whole-table overwrite and multi-table reads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Open each named table under ``root``; frames come back in argument order."""
    return [spark.read.parquet(f"{root.rstrip('/')}/{n}") for n in names]


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``; a rerun gives the same table."""
    df.write.mode("overwrite").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, recursive: bool = False) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing was stored yet.

    With ``recursive``, files in every sub-folder are read, without partition columns.
    """
    try:
        reader = spark.read.schema(schema)
        if recursive:
            reader = reader.option("recursiveFileLookup", True)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise


def exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a table has been stored at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return False
        raise
