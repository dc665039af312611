"""Data-quality reports over a run date's extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import quality
from daybook.plans import extracts
from daybook.plans.typed_sql import TYPED_TABLES_SQL, sql_date, sql_double, sql_int
from daybook.schemas import TABLES


def cast_failure_counts_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """For every typed or date column of the four extracts: non-null values and unreadable ones."""
    parts = [quality.cast_failure_counts(extracts.read_extract(spark, extract_dir, s), s) for s in TABLES.values()]
    return reduce(DataFrame.unionByName, parts)


def repeated_extract_rows_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Per extract: rows, verbatim-distinct rows, distinct keys and keys with several versions."""
    parts = [quality.repeated_rows(extracts.read_extract(spark, extract_dir, s), s) for s in TABLES.values()]
    return reduce(DataFrame.unionByName, parts)


def unmatched_sales_lines_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Sales lines the city report drops, by the join that loses them."""
    return quality.unmatched_sales_lines(
        extracts.typed_sales(spark, extract_dir),
        extracts.typed_product(spark, extract_dir),
        extracts.typed_links(spark, extract_dir),
        extracts.typed_address(spark, extract_dir),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over the text extracts)


def _failure_rows() -> str:
    selects = []
    for spec in TABLES.values():
        for f in spec.schema.fields:
            name = f.name
            if name.endswith("_date"):
                value = sql_date(name)
            elif f.dataType.simpleString() == "int":
                value = sql_int(name)
            elif f.dataType.simpleString() == "double":
                value = sql_double(name)
            else:
                continue
            selects.append(
                f"SELECT '{spec.name}' AS table_name, '{name}' AS column_name, COUNT({name}) AS non_null, "
                f"COUNT(*) FILTER (WHERE {name} IS NOT NULL AND ({value}) IS NULL) AS failed FROM {spec.extract}"
            )
    return "\nUNION ALL\n".join(selects)


CAST_FAILURE_COUNTS_SQL = _failure_rows()


def _repeat_rows() -> str:
    selects = []
    for spec in TABLES.values():
        cols = ", ".join(spec.names)
        if len(spec.key) == 1:
            key = sql_int(spec.key[0])
        else:
            parts = [sql_int(k) for k in spec.key]
            key = f"CASE WHEN {' AND '.join(f'({p}) IS NOT NULL' for p in parts)} THEN struct_pack({', '.join(f'k{i} := {p}' for i, p in enumerate(parts))}) END"
        selects.append(
            f"""SELECT '{spec.name}' AS table_name,
       (SELECT COUNT(*) FROM {spec.extract}) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {spec.extract})) AS distinct_rows,
       (SELECT COUNT(DISTINCT k) FROM (SELECT {key} AS k FROM {spec.extract})) AS distinct_keys,
       (SELECT COUNT(*) FROM (SELECT k FROM (SELECT DISTINCT {key} AS k, {cols} FROM {spec.extract})
                              WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) >= 2)) AS versioned_keys"""
        )
    return "\nUNION ALL\n".join(selects)


REPEATED_EXTRACT_ROWS_SQL = _repeat_rows()

UNMATCHED_SALES_LINES_SQL = f"""
WITH {TYPED_TABLES_SQL},
reached AS (SELECT DISTINCT l.customer_id FROM customer_address l JOIN address a ON l.address_id = a.address_id),
tagged AS (
  SELECT CASE
    WHEN s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL) THEN 'no_product'
    WHEN s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customer_id FROM customer_address WHERE customer_id IS NOT NULL) THEN 'no_link'
    WHEN s.customer_id NOT IN (SELECT customer_id FROM reached WHERE customer_id IS NOT NULL) THEN 'no_address'
  END AS reason
  FROM sales_order s)
SELECT r.reason, COUNT(t.reason) AS lines
FROM (VALUES ('no_product'), ('no_link'), ('no_address')) AS r(reason)
LEFT JOIN tagged t ON t.reason = r.reason
GROUP BY r.reason
"""
