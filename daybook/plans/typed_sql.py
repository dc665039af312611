"""Equivalent SQL (DuckDB dialect) for the typed extracts.

These texts restate the lenient readers of ``daybook.functions.parsing`` in
plain SQL over the text extracts (views named after the extracts). The report
modules build their equivalent SQL on top of them, and the tests run that SQL
in DuckDB to check the Spark plans against an independent statement of the
same rules.
"""

from __future__ import annotations

from daybook.functions.parsing import DATE_TEXT, DECIMAL_TEXT, INTEGER_TEXT, TIMESTAMP_TEXT
from daybook.schemas import ADDRESS, CUSTOMER_ADDRESS, PRODUCT, SALES_ORDER, TableSpec

_YMD = r"^[\x00-\x20]*([0-9]{4})-([0-9]{1,2})(?:-([0-9]{1,2}))?"


def sql_int(c: str) -> str:
    sign = f"regexp_extract({c}, '{INTEGER_TEXT}', 1)"
    digits = f"regexp_extract({c}, '{INTEGER_TEXT}', 2)"
    return (
        f"CASE WHEN regexp_matches({c}, '{INTEGER_TEXT}') AND regexp_matches({c}, '[0-9.]') "
        f"THEN TRY_CAST({sign} || CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS INTEGER) END"
    )


def sql_double(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{DECIMAL_TEXT}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def sql_date(c: str) -> str:
    y = f"regexp_extract({c}, '{_YMD}', 1)"
    m = f"regexp_extract({c}, '{_YMD}', 2)"
    d = f"regexp_extract({c}, '{_YMD}', 3)"
    return (
        f"CASE WHEN regexp_matches({c}, '{DATE_TEXT}') THEN TRY_CAST("
        f"{y} || '-' || lpad({m}, 2, '0') || '-' || lpad(CASE WHEN {d} = '' THEN '1' ELSE {d} END, 2, '0') "
        f"AS DATE) END"
    )


def sql_timestamp(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{TIMESTAMP_TEXT}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def sql_month(c: str) -> str:
    return f"CAST(date_trunc('month', {sql_date(c)}) AS DATE)"


def sql_day_span(end: str, start: str) -> str:
    return f"CAST(date_diff('day', {sql_date(start)}, {sql_date(end)}) AS INTEGER)"


def sql_money_sum(expr: str) -> str:
    return f"ROUND(SUM({expr}), 6)"


def _typed(spec: TableSpec) -> str:
    cols = []
    for f in spec.schema.fields:
        t = f.dataType.simpleString()
        if t == "int":
            cols.append(f"{sql_int(f.name)} AS {f.name}")
        elif t == "double":
            cols.append(f"{sql_double(f.name)} AS {f.name}")
        else:
            cols.append(f.name)
    return f"SELECT {', '.join(cols)} FROM {spec.extract}"


TYPED_PRODUCT_SQL = _typed(PRODUCT)
TYPED_SALES_ORDER_SQL = _typed(SALES_ORDER)
TYPED_CUSTOMER_ADDRESS_SQL = _typed(CUSTOMER_ADDRESS)
TYPED_ADDRESS_SQL = _typed(ADDRESS)

TYPED_TABLES_SQL = (
    f"product AS ({TYPED_PRODUCT_SQL}), "
    f"sales_order AS ({TYPED_SALES_ORDER_SQL}), "
    f"customer_address AS ({TYPED_CUSTOMER_ADDRESS_SQL}), "
    f"address AS ({TYPED_ADDRESS_SQL})"
)
"""CTE list defining the four typed tables over the text extracts."""
