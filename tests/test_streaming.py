"""Streaming jobs: files arrive in several drops, the job restarts between them."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from daybook.plans import current, reports
from daybook.plans.extracts import read_extract, typed_links, typed_address, typed_product
from daybook.schemas import SALES_ORDER
from daybook.sources.parquet import read_or_empty
from daybook.streaming import sales as streams


def _land(spark, odd, landing, drops=3):
    """Yield after each drop of CSV files holding a disjoint part of the sales extract."""
    raw = read_extract(spark, odd, SALES_ORDER)
    tagged = raw.withColumn("_drop", F.pmod(F.xxhash64(*[F.coalesce(F.col(c), F.lit("")) for c in raw.columns]), F.lit(drops)))
    for d in range(drops):
        (tagged.where(F.col("_drop") == d).drop("_drop").repartition(2).write.mode("append")
         .option("header", True).option("escape", "\\")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(landing))
        yield d


def _run(spark, odd, scratch, start):
    landing = f"{scratch}/landing"
    for _ in _land(spark, odd, landing):
        start(landing).awaitTermination()
    start(landing).awaitTermination()


def test_stream_product_totals(spark, odd, scratch):
    product = typed_product(spark, odd)
    _run(spark, odd, scratch, lambda landing: streams.start_product_profit_totals(
        spark, landing, product, f"{scratch}/table", f"{scratch}/cp", available_now=True))
    assert_same_rows(streams.read_latest(spark, f"{scratch}/table", streams.PRODUCT_PROFIT_TOTALS), duck(odd).execute(reports.PRODUCT_PROFIT_TOTALS_SQL).df())


def test_stream_city_month_totals(spark, odd, scratch):
    product, links, address = typed_product(spark, odd), typed_links(spark, odd), typed_address(spark, odd)
    _run(spark, odd, scratch, lambda landing: streams.start_city_month_totals(
        spark, landing, product, links, address, f"{scratch}/table", f"{scratch}/cp", available_now=True))
    assert_same_rows(streams.read_latest(spark, f"{scratch}/table", streams.CITY_MONTH_TOTALS), duck(odd).execute(reports.CITY_MONTH_TOTALS_SQL).df())


def test_stream_current_lines(spark, odd, scratch):
    _run(spark, odd, scratch, lambda landing: streams.start_current_sales_lines(
        spark, landing, f"{scratch}/table", f"{scratch}/cp", available_now=True))
    assert_same_rows(streams.read_current_sales_lines(spark, f"{scratch}/table"),
                     duck(odd).execute(current.CURRENT_SALES_LINES_SQL).df())


def test_stream_longest_spans(spark, odd, scratch):
    product = typed_product(spark, odd)
    _run(spark, odd, scratch, lambda landing: streams.start_longest_time_span_ranked(
        spark, landing, product, f"{scratch}/table", f"{scratch}/cp", available_now=True))
    got = streams.read_top_spans(spark, f"{scratch}/table")
    assert_same_rows(got, duck(odd).execute(reports.LONGEST_TIME_SPAN_RANKED_SQL).df())


def test_one_file_per_batch_gives_the_same_results(spark, odd, scratch):
    product = typed_product(spark, odd)
    _run(spark, odd, f"{scratch}/spans", lambda landing: streams.start_longest_time_span_ranked(
        spark, landing, product, f"{scratch}/spans/table", f"{scratch}/spans/cp", available_now=True,
        max_files_per_trigger=1))
    assert_same_rows(streams.read_top_spans(spark, f"{scratch}/spans/table"),
                     duck(odd).execute(reports.LONGEST_TIME_SPAN_RANKED_SQL).df())
    versions = spark.read.parquet(f"{scratch}/spans/table").select("batch_id").distinct().collect()
    assert len(versions) == streams.KEPT_VERSIONS
    assert max(r.batch_id for r in versions) >= 5
    _run(spark, odd, f"{scratch}/lines", lambda landing: streams.start_current_sales_lines(
        spark, landing, f"{scratch}/lines/table", f"{scratch}/lines/cp", available_now=True,
        max_files_per_trigger=1))
    assert_same_rows(streams.read_current_sales_lines(spark, f"{scratch}/lines/table"),
                     duck(odd).execute(current.CURRENT_SALES_LINES_SQL).df())


@pytest.mark.parametrize("dropped", [["order_gty"], []])
def test_a_file_of_another_width_is_refused(spark, odd, scratch, dropped):
    """A made-up delivery: one column is missing, or one was added."""
    raw = read_extract(spark, odd, SALES_ORDER).drop(*dropped)
    raw = raw if dropped else raw.withColumn("added", F.lit("1"))
    raw.coalesce(1).write.option("header", True).option("escape", "\\").csv(f"{scratch}/landing")
    product = typed_product(spark, odd)
    for start in (
        lambda: streams.start_sales_ingest(spark, f"{scratch}/landing", f"{scratch}/rows", f"{scratch}/a", available_now=True),
        lambda: streams.start_product_profit_totals(
            spark, f"{scratch}/landing", product, f"{scratch}/totals", f"{scratch}/b", available_now=True),
    ):
        with pytest.raises(StreamingQueryException, match="doesn't have 28 values"):
            start().awaitTermination()
    assert read_or_empty(spark, f"{scratch}/rows", SALES_ORDER.schema).count() == 0


def test_lines_without_a_product_give_empty_totals(spark, odd, scratch):
    none = typed_product(spark, odd).limit(0)
    _run(spark, odd, scratch, lambda landing: streams.start_product_profit_totals(
        spark, landing, none, f"{scratch}/totals", f"{scratch}/a", available_now=True))
    got = streams.read_latest(spark, f"{scratch}/totals", streams.PRODUCT_PROFIT_TOTALS)
    assert got.columns == ["product_id", "lines", "total_profit"] and got.count() == 0
    assert streams.read_top_spans(spark, f"{scratch}/never_stored").count() == 0
