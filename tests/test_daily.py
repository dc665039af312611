"""The daily run: order of steps, reruns, resumes, report stores."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from daybook.operators.relational import WidthMismatch
from daybook.plans import reports
from daybook.plans.daily import REPORTS, DailyRun, daily_run, publish_reports_replace, stored_counts
from daybook.plans.extracts import read_extract
from daybook.schemas import PRODUCT, TABLES
from daybook.sources.report_store import TableReportStore

DAY = "2022-09-22"


def _counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_daily_run_counts(spark, sf001, scratch):
    got = _counts(daily_run(spark, sf001, scratch, TableReportStore(scratch), DAY))
    for name, spec in TABLES.items():
        assert got[name] == read_extract(spark, sf001, spec).count()
    assert set(got) == set(TABLES) | set(REPORTS)
    assert got["total_profit_top10"] == 10 and got["longest_time_span"] == 50


def test_replay_replaces_tables_and_appends_reports(spark, sf001, scratch):
    store = TableReportStore(scratch)
    once = _counts(daily_run(spark, sf001, scratch, store, DAY))
    daily_run(spark, sf001, scratch, store, DAY)
    stored = _counts(stored_counts(spark, scratch, store, DAY))
    for name in TABLES:
        assert stored[name] == once[name]
    for name in REPORTS:
        assert stored[name] == 2 * once[name]


def test_failed_ingest_publishes_nothing(spark, sf001, scratch):
    # A copy of the day's extracts where the product extract has lost a column.
    broken = f"{scratch}/extracts"
    os.makedirs(broken)
    for spec in TABLES.values():
        if spec is not PRODUCT:
            shutil.copy(f"{sf001}/{spec.extract}.parquet", f"{broken}/{spec.extract}.parquet")
    read_extract(spark, sf001, PRODUCT).drop("color").write.parquet(f"{broken}/{PRODUCT.extract}.parquet")
    store = TableReportStore(scratch)
    with pytest.raises(WidthMismatch):
        daily_run(spark, broken, scratch, store, DAY)
    for name in REPORTS:
        assert not os.path.exists(store.path(name))


def test_resume_finishes_only_missing_steps(spark, sf001, scratch):
    store = TableReportStore(scratch)
    first = _counts(DailyRun(spark, sf001, scratch, store, DAY).run(steps=("product", "sales_order")))
    assert set(first) == {"product", "sales_order"}
    finished = _counts(DailyRun(spark, sf001, scratch, store, DAY).run(resume=True))
    assert set(finished) == set(TABLES) | set(REPORTS)
    again = _counts(DailyRun(spark, sf001, scratch, store, DAY).run(resume=True))
    assert again == finished
    stored = _counts(stored_counts(spark, scratch, store, DAY))
    assert stored["total_profit_top10"] == 10


def test_replacing_publication_keeps_one_copy_per_date(spark, sf001, scratch):
    store = TableReportStore(scratch)
    for day in (DAY, DAY, "2022-09-21"):
        publish_reports_replace(spark, sf001, scratch, store, day)
    for name in REPORTS:
        per_day = {r.run_date: r.n for r in store.read_dated(spark, name).groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}
        assert per_day[DAY] == per_day["2022-09-21"]
        if name == "total_profit_top10":
            assert per_day[DAY] == 10


def test_daily_run_from_delivered_csv_files(spark, sf001, scratch):
    extracts = f"{scratch}/delivered"
    for spec in TABLES.values():
        (read_extract(spark, sf001, spec).write.option("header", True).option("escape", "\\")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{extracts}/{spec.csv_file}"))
    from_csv = _counts(daily_run(spark, extracts, f"{scratch}/a", TableReportStore(f"{scratch}/a"), DAY, fmt="csv"))
    from_parquet = _counts(daily_run(spark, sf001, f"{scratch}/b", TableReportStore(f"{scratch}/b"), DAY))
    assert from_csv == from_parquet


def test_export_appends_order_keys_each_run(spark, sf001, scratch):
    from daybook.plans.export import export_order_keys
    from daybook.schemas import SALES_ORDER

    store = TableReportStore(scratch)
    raw = read_extract(spark, sf001, SALES_ORDER)
    once = export_order_keys(spark, raw, store).count()
    twice = export_order_keys(spark, raw, store).count()
    assert once == raw.count() and twice == 2 * once
    assert store.read(spark, "test").columns == ["sales_order_id", "sales_order_detail_id"]


def test_command_line_runs_and_resumes_a_date(spark, sf001, scratch, capsys):
    from daybook.__main__ import main

    assert main(["--extracts", sf001, "--root", scratch, "--run-date", DAY]) == 0
    first = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(first) == set(TABLES) | set(REPORTS)
    assert main(["--extracts", sf001, "--root", scratch, "--run-date", DAY, "--resume"]) == 0
    again = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert again == first
    assert TableReportStore(scratch).read(spark, "total_profit_top10").count() == 10


def test_resume_after_a_failed_ingest_redoes_only_that_ingest(spark, sf001, scratch):
    # A copy of the day's extracts where the address extract has lost a column.
    broken = f"{scratch}/extracts"
    os.makedirs(broken)
    for spec in TABLES.values():
        if spec.name != "address":
            shutil.copy(f"{sf001}/{spec.extract}.parquet", f"{broken}/{spec.extract}.parquet")
    address = TABLES["address"]
    read_extract(spark, sf001, address).drop("city").write.parquet(f"{broken}/{address.extract}.parquet")
    store = TableReportStore(scratch)
    with pytest.raises(WidthMismatch):
        DailyRun(spark, broken, scratch, store, DAY).run()
    run = DailyRun(spark, sf001, scratch, store, DAY)
    finished = _counts(run.run(resume=True))
    assert set(finished) == set(TABLES) | set(REPORTS)
    log = run._progress().groupBy("attempt", "step").count()
    assert log.where("count > 1").count() == 0
    assert log.select("attempt").distinct().count() == 1
    assert log.count() == len(TABLES) + len(REPORTS)


def test_a_report_stored_before_a_crash_is_published_once(spark, sf001, scratch, monkeypatch):
    store = TableReportStore(scratch)
    run = DailyRun(spark, sf001, scratch, store, DAY)
    record = run._record

    def stop_after_publishing(attempt, step, rows):
        if step in REPORTS:
            raise RuntimeError("stopped between storing the report and recording it")
        record(attempt, step, rows)

    monkeypatch.setattr(run, "_record", stop_after_publishing)
    with pytest.raises(RuntimeError, match="stopped"):
        run.run()
    assert store.read(spark, "total_profit_top10").count() == 10
    finished = _counts(DailyRun(spark, sf001, scratch, store, DAY).run(resume=True))
    for name in REPORTS:
        assert store.read(spark, name).count() == finished[name]


def test_appended_and_replaced_dates_share_one_table(spark, scratch):
    store = TableReportStore(scratch)
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "city string, n int")
    store.append(rows, "made_up", "2022-09-21")
    store.replace_date(rows, "made_up", "2022-09-22")
    assert store.read(spark, "made_up").count() == 4
    store.replace_date(rows.limit(1), "made_up", "2022-09-22")
    store.append(rows, "made_up", "2022-09-21")
    assert store.read(spark, "made_up").columns == ["city", "n"]
    per_day = dict(store.read_dated(spark, "made_up").groupBy("run_date").count().collect())
    assert per_day == {"2022-09-21": 4, "2022-09-22": 1}
    assert store.read(spark, "missing", rows.schema).count() == 0


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (reports.sales_profit_diff_cities_job, "sales_profit_diff_cities"),
        (reports.total_profit_top10_job, "total_profit_top10"),
        (reports.total_profit_top10_ranked_job, "total_profit_top10"),
        (reports.longest_time_span_job, "longest_time_span"),
        (reports.longest_time_span_ranked_job, "longest_time_span"),
    ],
)
def test_each_run_of_a_report_adds_a_copy_to_its_table(spark, sf001, scratch, job, table):
    store = TableReportStore(scratch)
    once = job(spark, sf001, store)
    job(spark, sf001, store)
    stored = store.read(spark, table)
    assert stored.columns == once.columns
    assert stored.count() == 2 * once.count() > 0
