"""The daily run: ingest the four extracts of a run date, then publish the reports.

Steps run in a fixed order: the four ingests (as concurrent Spark jobs), and
only after all of them succeed, the three reports (also concurrently). An ingest failure raises before any report is
published. Each finished step is recorded in a progress log next to the
stored tables, so a run that stopped part way can be resumed: finished
steps are skipped and the rest run. A report's publication carries the id of its
attempt, so one that was stored but not recorded before a crash is replaced
by the resumed run, not added again. A plain rerun of a date runs every step
again: typed tables of the date are replaced, reports are appended again.

Published reports are the ranked readings of the top-ten and longest-span
reports (the ``n`` largest rows are also a valid "any ``n`` rows").
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from daybook.plans.extracts import read_extract
from daybook.plans.ingest import ingest
from daybook.plans.reports import (
    CITY_MONTH_SELECT,
    JOINED_LINES_SELECT,
    longest_time_span_ranked,
    sales_profit_diff_cities,
    total_profit_top10_ranked,
)
from daybook.plans.typed_sql import TYPED_TABLES_SQL
from daybook.schemas import ADDRESS, CUSTOMER_ADDRESS, DEFAULT_RUN_DATE, PRODUCT, SALES_ORDER, TABLES
from daybook.sources.parquet import exists, read_or_empty
from daybook.sources.report_store import ReportStore, TableReportStore, new_publication
from daybook.sources.snapshot import read_snapshot, snapshot_path
from daybook.sources.warehouse import new_folder

REPORTS = ("sales_profit_diff_cities", "total_profit_top10", "longest_time_span")

RESULT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])

PROGRESS_SCHEMA = StructType(
    [StructField("attempt", StringType()), StructField("step", StringType()), StructField("rows", LongType())]
)


class NotIngested(RuntimeError):
    """A run date has no stored typed tables."""


def typed_tables(spark: SparkSession, root: str, run_date: str) -> dict[str, DataFrame]:
    """The four stored typed tables of ``run_date``."""
    return {name: read_snapshot(spark, root, name, run_date, spec.schema) for name, spec in TABLES.items()}


def build_reports(tables: dict[str, DataFrame], run_date: str) -> dict[str, DataFrame]:
    """The three published reports of a run date, by report table name."""
    sales, product = tables[SALES_ORDER.name], tables[PRODUCT.name]
    return {
        "sales_profit_diff_cities": sales_profit_diff_cities(
            sales, product, tables[CUSTOMER_ADDRESS.name], tables[ADDRESS.name]
        ),
        "total_profit_top10": total_profit_top10_ranked(sales, product),
        "longest_time_span": longest_time_span_ranked(sales, product, run_date),
    }


@dataclass
class DailyRun:
    """One run date's ingests and report publications.

    ``root`` is the folder of stored tables (one dated snapshot per table)
    and of the progress log; ``store`` receives the reports.
    """

    spark: SparkSession
    extract_dir: str
    root: str
    store: ReportStore
    run_date: str = DEFAULT_RUN_DATE
    fmt: str = "parquet"
    replace_reports: bool = False
    parallel_steps: int = 4
    """How many independent steps (ingests, then publications) run at once."""

    @property
    def progress_path(self) -> str:
        return f"{self.root.rstrip('/')}/_progress/ds={self.run_date}"

    def _progress(self) -> DataFrame:
        return read_or_empty(self.spark, self.progress_path, PROGRESS_SCHEMA, recursive=True)

    def _record(self, attempt: str, step: str, rows: int) -> None:
        # One folder per record: steps running at once never write into the same folder.
        self.spark.createDataFrame([(attempt, step, rows)], PROGRESS_SCHEMA).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.progress_path}/{attempt}/{step}")

    def _last_attempt(self) -> tuple[str | None, dict[str, int]]:
        log = self._progress()
        attempt = log.agg(F.max("attempt")).first()[0]
        if attempt is None:
            return None, {}
        done = {r["step"]: r["rows"] for r in log.where(F.col("attempt") == attempt).collect()}
        return attempt, done

    def run(self, resume: bool = False, steps: tuple[str, ...] | None = None) -> DataFrame:
        """Run the steps of the date; with ``resume``, skip those the last attempt finished.

        ``steps`` limits the run to the named steps (table or report names),
        in the fixed order; reports still wait for all four ingests.
        Returns ``table_name`` and the rows each output received.
        """
        attempt, done = self._last_attempt() if resume else (None, {})
        # Attempt ids sort by start time, so the greatest is the latest attempt.
        attempt = attempt or f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        wanted = set(steps) if steps is not None else None
        results: dict[str, int] = {}

        def ingest_step(spec):
            raw = read_extract(self.spark, self.extract_dir, spec, self.fmt)
            rows = ingest(self.spark, raw, spec, self.root, self.run_date)
            self._record(attempt, spec.name, rows)
            return rows

        todo = [s for s in TABLES.values() if wanted is None or s.name in wanted]
        results.update({s.name: done[s.name] for s in todo if s.name in done})
        results.update(self._in_parallel({s.name: (ingest_step, s) for s in todo if s.name not in done}))

        ingested = {**done, **results}
        if any(name not in ingested for name in TABLES):
            return self._result(results)

        reports = build_reports(typed_tables(self.spark, self.root, self.run_date), self.run_date)

        def publish_step(name):
            rows = self._publish(reports[name], name, attempt)
            self._record(attempt, name, rows)
            return rows

        todo = [n for n in reports if wanted is None or n in wanted]
        results.update({n: done[n] for n in todo if n in done})
        results.update(self._in_parallel({n: (publish_step, n) for n in todo if n not in done}))
        return self._result({k: results[k] for k in [*TABLES, *reports] if k in results})

    def publish_again(self, report: str) -> int:
        """Publish one report of the date once more from its stored typed tables; returns its rows.

        The extracts are not read, and it does not matter whether the report was
        published before. An unknown report or a date without stored tables is an error.
        """
        if report not in REPORTS:
            raise ValueError(f"unknown report {report!r}; there are {', '.join(REPORTS)}")
        missing = [n for n in TABLES if not exists(self.spark, snapshot_path(self.root, n, self.run_date))]
        if missing:
            raise NotIngested(f"nothing is stored for {self.run_date} in {', '.join(missing)}")
        reports = build_reports(typed_tables(self.spark, self.root, self.run_date), self.run_date)
        return self._publish(reports[report], report, new_publication())

    def _in_parallel(self, steps: dict) -> dict[str, int]:
        """Run independent steps as concurrent Spark jobs; re-raise the first failure in step order.

        The small dimension ingests then share the cluster with the large
        sales ingest instead of waiting for it. Every step that finished is
        recorded before a failure is raised, so a resume skips it.
        """
        if not steps:
            return {}
        with ThreadPoolExecutor(max_workers=min(self.parallel_steps, len(steps))) as pool:
            futures = {name: pool.submit(fn, arg) for name, (fn, arg) in steps.items()}
            wait(futures.values())
        return {name: future.result() for name, future in futures.items()}

    def _publish(self, report: DataFrame, name: str, publication: str) -> int:
        # The ranked reports are tiny and may pick any tied row, so the published
        # rows are fixed once in the shared checkpoint folder, then counted and written.
        fixed = report.checkpoint(eager=True)
        rows = fixed.count()
        store = self.store.replace_date if self.replace_reports else self.store.append
        store(fixed, name, self.run_date, publication)
        return rows

    def _result(self, results: dict[str, int]) -> DataFrame:
        return self.spark.createDataFrame(list(results.items()), RESULT_SCHEMA)


def daily_run(
    spark: SparkSession,
    extract_dir: str,
    root: str,
    store: ReportStore,
    run_date: str = DEFAULT_RUN_DATE,
    fmt: str = "parquet",
) -> DataFrame:
    """Ingest the four extracts of ``run_date`` and append the three reports to ``store``."""
    return DailyRun(spark, extract_dir, root, store, run_date, fmt).run()


def resume_daily_run(
    spark: SparkSession,
    extract_dir: str,
    root: str,
    store: ReportStore,
    run_date: str = DEFAULT_RUN_DATE,
    fmt: str = "parquet",
) -> DataFrame:
    """Finish the last attempt of ``run_date``: run only the steps it has not finished."""
    return DailyRun(spark, extract_dir, root, store, run_date, fmt).run(resume=True)


def publish_reports_replace(
    spark: SparkSession,
    extract_dir: str,
    root: str,
    store: ReportStore,
    run_date: str = DEFAULT_RUN_DATE,
    fmt: str = "parquet",
) -> DataFrame:
    """Daily run whose reports replace the rows of ``run_date`` instead of appending."""
    return DailyRun(spark, extract_dir, root, store, run_date, fmt, replace_reports=True).run()


def daily_run_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """One daily run into a fresh store; returns what each output received."""
    root = new_folder(spark, "daily")
    return daily_run(spark, extract_dir, root, TableReportStore(root), DEFAULT_RUN_DATE)


def stored_counts(spark: SparkSession, root: str, store: TableReportStore, run_date: str) -> DataFrame:
    """Rows stored for ``run_date`` in each typed table, and rows in each report table."""
    parts = [
        read_snapshot(spark, root, name, run_date, spec.schema).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, spec in TABLES.items()
    ]
    parts += [
        store.read(spark, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in REPORTS
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over the text extracts): what one daily run stores


def published_rows_sql(copies: int = 1) -> str:
    """Rows per output after ``copies`` daily runs of one date (typed tables replaced, reports appended)."""
    typed = "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM {spec.extract}" for name, spec in TABLES.items()
    )
    return f"""
WITH {TYPED_TABLES_SQL}, joined AS ({JOINED_LINES_SELECT})
{typed}
UNION ALL SELECT 'sales_profit_diff_cities', {copies} * COUNT(*) FROM ({CITY_MONTH_SELECT})
UNION ALL SELECT 'total_profit_top10', LEAST({10 * copies}, {copies} * n) FROM joined
UNION ALL SELECT 'longest_time_span', LEAST({50 * copies}, {copies} * n) FROM joined
"""


DAILY_RUN_SQL = published_rows_sql(1)
