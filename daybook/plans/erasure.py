"""Erasing the orders and addresses of inactive customers from the typed tables of every run date.

The rows that remain are stored beside the tables first. Only then, once this is noted in
a log, do they replace the stored ones. A job that stops before the note has changed
nothing; one that stops after it is finished by the next erasure, so no remaining row is
lost. Ingests must not write to the tables meanwhile.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.parsing import read_date
from daybook.schemas import ADDRESS, CUSTOMER_ADDRESS, SALES_ORDER
from daybook.sources.parquet import overwrite_table, read_or_empty
from daybook.sources.snapshot import read_snapshots, write_snapshot
from daybook.sources.warehouse import new_folder, table_path

INACTIVE_SINCE = "2021-09-22"
ERASED_TABLES = (SALES_ORDER, CUSTOMER_ADDRESS, ADDRESS)

COUNTS = "counts"
COUNTS_SCHEMA = "ds date, table_name string, removed_rows long, remaining_rows long"

_LOG = "at long, inactive_since string, remaining string, finished boolean"


def inactive_customers(sales: DataFrame, since: str) -> DataFrame:
    """Customers whose latest readable order date is before ``since``."""
    last = sales.where("customer_id is not null").groupBy("customer_id").agg(F.max(read_date("order_date")).alias("last"))
    return last.where(F.col("last") < F.lit(since).cast("date")).select("customer_id")


def _named_addresses(sales: DataFrame, links: DataFrame) -> DataFrame:
    shipped = sales.select(F.explode(F.array("ship_to_address_id", "bill_to_address_id")).alias("address_id"))
    return shipped.union(links.select("address_id")).where("address_id is not null").distinct()


def remaining_rows(sales: DataFrame, links: DataFrame, address: DataFrame, inactive: DataFrame) -> list[DataFrame]:
    """The rows of the three tables that stay when the ``inactive`` customers go.

    An address goes if only erased rows name it; one that no row names stays, and so do rows with a NULL id.
    """
    kept = [t.join(inactive, "customer_id", "left_anti").select(*t.columns) for t in (sales, links)]
    gone = [t.join(inactive, "customer_id", "left_semi") for t in (sales, links)]
    erased = _named_addresses(*gone).join(_named_addresses(*kept), "address_id", "left_anti")
    return [*kept, address.join(erased, "address_id", "left_anti").select(*address.columns)]


def _tables(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_snapshots(spark, root, spec.name, spec.schema) for spec in ERASED_TABLES]


def _rows(tables: list[DataFrame], name: str) -> DataFrame:
    """Rows per run date and table."""
    counts = [
        t.groupBy("ds").agg(F.count("*").alias(name)).select("ds", F.lit(spec.name).alias("table_name"), name)
        for t, spec in zip(tables, ERASED_TABLES)
    ]
    return counts[0].union(counts[1]).union(counts[2])


def store_remaining(spark: SparkSession, root: str, since: str) -> str:
    """Store the rows to remain, and their number per table and date, in a new folder; the tables stay as they are."""
    folder = new_folder(spark, "erasure")
    tables = _tables(spark, root)
    # The ids are stored, as five joins read them.
    overwrite_table(inactive_customers(tables[0], since), table_path(folder, "inactive"))
    inactive = spark.read.parquet(table_path(folder, "inactive"))
    for rows, spec in zip(remaining_rows(*tables, inactive), ERASED_TABLES):
        # Rows of a date come together, so that each date gets few files, and a large date several tasks.
        rows.hint("rebalance", "ds").write.partitionBy("ds").parquet(table_path(folder, spec.name))
    stored = [
        read_or_empty(spark, table_path(folder, spec.name), t.schema) for t, spec in zip(tables, ERASED_TABLES)
    ]
    before, after = _rows(tables, "before"), _rows(stored, "after")
    remaining = F.coalesce("after", F.lit(0))
    counts = before.join(after, ["ds", "table_name"], "left").select(
        "ds", "table_name", (F.col("before") - remaining).alias("removed_rows"), remaining.alias("remaining_rows")
    )
    overwrite_table(counts, table_path(folder, COUNTS))
    return folder


def _log(spark: SparkSession, root: str, since: str, folder: str, finished: bool) -> None:
    entry = spark.createDataFrame([(time.time_ns(), since, folder, finished)], _LOG)
    entry.coalesce(1).write.mode("append").parquet(table_path(root, "erasures"))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(table_path(folder, COUNTS))


def replace_by_remaining(spark: SparkSession, root: str, folder: str) -> None:
    """Replace the stored rows of each date that loses some; doing so again changes nothing."""
    changed = _counts(spark, folder).where("removed_rows > 0").collect()  # one row per table and run date
    for spec in ERASED_TABLES:
        dates = [r for r in changed if r.table_name == spec.name]
        partly = [r.ds for r in dates if r.remaining_rows]
        if partly:
            rows = read_snapshots(spark, folder, spec.name, spec.schema).where(F.col("ds").isin(partly))
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("ds").parquet(table_path(root, spec.name))
        for r in dates:
            if not r.remaining_rows:
                write_snapshot(spark.createDataFrame([], spec.schema), root, spec.name, str(r.ds))


def erase_inactive_customers(spark: SparkSession, root: str, since: str = INACTIVE_SINCE) -> DataFrame:
    """Erase customers without an order from ``since`` on from all run dates stored under ``root``.

    Returns the removed and remaining rows per run date and table. An erasure that stopped
    part way is finished first; if it was for the same date, its counts are returned.
    """
    last = read_or_empty(spark, table_path(root, "erasures"), _LOG).orderBy(F.desc("at")).first()
    if last and not last.finished:
        replace_by_remaining(spark, root, last.remaining)
        _log(spark, root, last.inactive_since, last.remaining, True)
        if last.inactive_since == since:
            return _counts(spark, last.remaining)
    folder = store_remaining(spark, root, since)
    _log(spark, root, since, folder, False)
    replace_by_remaining(spark, root, folder)
    _log(spark, root, since, folder, True)
    return _counts(spark, folder)
