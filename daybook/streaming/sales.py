"""Structured Streaming jobs over sales extract files as they arrive.

Sales rows land as headed CSV files in a landing folder, in any split and any
order. Every job reads them with the fixed 28-column text schema (columns
bind by position), types them exactly like the batch ingest, and keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off:
no file is lost and none is processed twice.

* ``start_sales_ingest``: typed rows appended to a Parquet table through the
  file sink, whose commit log makes the output exactly-once.
* ``start_product_profit_totals`` and ``start_city_month_totals``: running
  aggregations held in the state store; each micro-batch stores the full
  (small) totals as a new version in rotating slots (``store_version``), so
  a replayed batch rewrites the same version, readers take the latest
  (``read_latest``) and the table keeps only a few versions.
* ``start_current_sales_lines``: each micro-batch upserts its newest versions
  into a keyed table; newest-wins makes replays harmless.
* ``start_longest_time_span_ranked``: each micro-batch merges its own top
  rows with the previous version's top rows and stores the result as a new
  version; a replayed batch rewrites the same version.

Product, link and address tables are fixed (static) sides of stream-static
joins, collapsed to one row per key so no join multiplies streamed lines and
materialised once per start. ``max_files_per_trigger`` bounds how many
landed files one micro-batch takes, so a backlog after an outage is worked
off in batches of bounded size.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from daybook.functions.measures import month_bucket, rounded
from daybook.operators.dimensions import customer_cities, product_costs
from daybook.operators.relational import cast_to_schema, top_k
from daybook.plans.reports import line_spans, priced_lines
from daybook.schemas import DEFAULT_RUN_DATE, SALES_ORDER
from daybook.sources.keyed_table import read_keyed, upsert_keyed
from daybook.operators.versions import current_sales_lines
from daybook.sources.parquet import read_or_empty

TOP_SPANS = 50


_OTHER_WIDTH = "_other_width"
"""Holds a row that has more or fewer values than the extract has columns."""


def sales_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed sales rows from CSV files arriving in ``landing_dir``.

    Columns bind by position, so a row of another width stops the stream before anything of
    its batch is stored: its values would land in the wrong columns.
    """
    reader = (
        spark.readStream.schema(StructType([*SALES_ORDER.text_schema.fields, StructField(_OTHER_WIDTH, StringType())]))
        .option("header", True)
        .option("enforceSchema", True)
        .option("columnNameOfCorruptRecord", _OTHER_WIDTH)
        # All values of a row are read, also where a job needs few columns, or they couldn't be counted.
        .option("columnPruning", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    found = F.concat(F.lit(f"a row doesn't have {len(SALES_ORDER.names)} values: "), F.left(_OTHER_WIDTH, F.lit(200)))
    fits = F.when(F.col(_OTHER_WIDTH).isNull(), True).otherwise(F.raise_error(found).cast("boolean"))
    return cast_to_schema(reader.csv(landing_dir).where(fits), SALES_ORDER.schema)


def _start(writer, checkpoint_dir: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_sales_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every arriving sales row, typed, to the Parquet table at ``table_dir``."""
    writer = sales_stream(spark, landing_dir, max_files_per_trigger).writeStream.format("parquet").option("path", table_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now, interval)


def fixed_side(df: DataFrame) -> DataFrame:
    """Materialise a static join side once, in the shared checkpoint folder.

    Without this, every micro-batch would recompute the side from its
    extract; the checkpoint also cuts its lineage, so a lost executor
    re-reads the materialised rows rather than the extract.
    """
    return df.checkpoint(eager=True)


KEPT_VERSIONS = 3
"""Versions a stream table keeps unless told otherwise: one per recent micro-batch, in rotating slots."""

PRODUCT_PROFIT_TOTALS = "product_id int, lines long, total_profit double"
CITY_MONTH_TOTALS = "city string, order_date_month date, sum_total_due double, sum_profits double"
TOP_SPANS_COLUMNS = "sales_order_detail_id int, modified_date string, order_date string, date_diff int, execution_date string"


def store_version(df: DataFrame, table_dir: str, batch_id: int, kept: int = KEPT_VERSIONS) -> None:
    """Store ``df`` as version ``batch_id`` of a stream table, in one of ``kept`` slots that take turns.

    Writing a version replaces only the oldest slot, so the table holds the
    last few versions whatever the stream's age, and readers always find a
    complete earlier version while the newest one is being written. A reader
    has its files until ``kept`` further versions are stored, so slow readers need more. A
    replayed micro-batch rewrites its own slot with the same rows.
    """
    slot = batch_id % kept
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id").parquet(
        f"{table_dir}/slot={slot}"
    )


def _store_each_batch(table_dir: str, kept: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        store_version(batch, table_dir, batch_id, kept)

    return write


def read_latest(spark: SparkSession, table_dir: str, schema: str, before_batch: int | None = None) -> DataFrame:
    """The latest stored version of a stream table (before ``before_batch`` when given).

    Without one, or if it has no rows, the result is empty, with the columns of ``schema``.
    """
    versions = read_or_empty(spark, table_dir, f"{schema}, slot int, batch_id long")
    # Version numbers come from the file listing alone; no file is opened to find the latest.
    ids = {int(m.group(1)) for f in versions.inputFiles() if (m := re.search(r"/batch_id=(\d+)/", f))}
    ids = {i for i in ids if before_batch is None or i < before_batch}
    return versions.where(F.col("batch_id") == max(ids, default=-1)).drop("batch_id", "slot")


def start_product_profit_totals(
    spark: SparkSession,
    landing_dir: str,
    product: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    kept_versions: int = KEPT_VERSIONS,
) -> StreamingQuery:
    """Keep per-product joined line counts and total profit for all lines seen so far."""
    totals = (
        priced_lines(sales_stream(spark, landing_dir, max_files_per_trigger), product, ["product_id"], costs=fixed_side(product_costs(product)))
        .groupBy("product_id")
        .agg(F.sum("lines").alias("lines"), F.sum("profit").alias("profit"))
        .select("product_id", "lines", rounded("profit").alias("total_profit"))
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_store_each_batch(table_dir, kept_versions))
    return _start(writer, checkpoint_dir, available_now, interval)


def start_city_month_totals(
    spark: SparkSession,
    landing_dir: str,
    product: DataFrame,
    links: DataFrame,
    address: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    kept_versions: int = KEPT_VERSIONS,
) -> StreamingQuery:
    """Keep amount due and profit per (city, order month) for all lines seen so far.

    No watermark: old or unreadable order dates count like new ones, and the
    state holds one row per (city, month).
    """
    stream = sales_stream(spark, landing_dir, max_files_per_trigger).withColumn("order_date_month", month_bucket("order_date"))
    lines = priced_lines(
        stream, product, ["customer_id", "order_date_month"], costs=fixed_side(product_costs(product))
    )
    routed = lines.join(fixed_side(customer_cities(links, address)), "customer_id", "inner")
    totals = (
        routed.groupBy("city", "order_date_month")
        .agg(
            F.sum(F.col("due") * F.col("paths")).alias("due"),
            F.sum(F.col("profit") * F.col("paths")).alias("profit"),
        )
        .select(
            "city",
            "order_date_month",
            rounded("due").alias("sum_total_due"),
            rounded("profit").alias("sum_profits"),
        )
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_store_each_batch(table_dir, kept_versions))
    return _start(writer, checkpoint_dir, available_now, interval)


def start_current_sales_lines(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert each arriving line version into a table keyed by line id, newest version winning."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch.sparkSession, table_dir, batch, SALES_ORDER.key, current_sales_lines)

    writer = sales_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(upsert)
    return _start(writer, checkpoint_dir, available_now, interval)


def read_current_sales_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_keyed(spark, table_dir, SALES_ORDER.schema)


def _span_order() -> tuple:
    return (
        F.col("date_diff").desc_nulls_last(),
        F.col("sales_order_detail_id").asc_nulls_last(),
        F.col("modified_date").asc_nulls_last(),
        F.col("order_date").asc_nulls_last(),
    )


def read_top_spans(spark: SparkSession, table_dir: str, before_batch: int | None = None) -> DataFrame:
    """The latest stored top rows (before ``before_batch`` when given)."""
    return read_latest(spark, table_dir, TOP_SPANS_COLUMNS, before_batch)


def start_longest_time_span_ranked(
    spark: SparkSession,
    landing_dir: str,
    product: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    n: int = TOP_SPANS,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    kept_versions: int = KEPT_VERSIONS,
) -> StreamingQuery:
    """Keep the ``n`` joined lines with the longest change-to-order span over all lines seen so far."""
    changes = fixed_side(product.select("product_id", "modified_date"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        candidates = top_k(line_spans(batch, changes, run_date), n, *_span_order())
        candidates = candidates.unionByName(read_top_spans(session, table_dir, before_batch=batch_id))
        top = top_k(candidates, n, *_span_order())
        store_version(top, table_dir, batch_id, kept_versions)

    writer = sales_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(merge)
    return _start(writer, checkpoint_dir, available_now, interval)
