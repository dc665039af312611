"""DuckDB over the extracts, and order-insensitive comparison of its rows with Spark's."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

EXTRACTS = ("product_data", "sales_order_data", "customer_address_data", "address_data")


def _value(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if x is pd.NaT or x is pd.NA:
        return None
    if hasattr(x, "item") and not isinstance(x, (str, bytes)):
        try:
            x = x.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime()
    if isinstance(x, bool):
        return x
    if isinstance(x, (int, float)):
        if isinstance(x, float) and math.isnan(x):
            return None
        return round(float(x), 6)
    if isinstance(x, datetime.datetime):
        return x.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(x, datetime.date):
        return x.strftime("%Y-%m-%d 00:00:00.000000")
    return str(x)


def canonical_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(duck_df.columns)
    a, b = canonical_rows(actual), canonical_rows(duck_df)
    assert len(a) == len(b)
    assert a == b


def duck(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the four text extracts of ``extract_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in EXTRACTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{extract_dir}/{t}.parquet')")
    return con
