"""Command line for schedulers: run (or resume) the daily run of one date.

    spark-submit --py-files daybook.zip daybook/__main__.py \\
        --extracts s3a://extracts/2022-09-22 --root s3a://warehouse/sales \\
        --run-date 2022-09-22 [--format csv] [--resume] [--replace-reports] \\
        [--jdbc-url jdbc:postgresql://host/db --jdbc-properties props.json]

or ``python -m daybook ...`` where the session's settings come from the
Spark configuration.

Without ``--jdbc-url`` the reports go to Parquet tables under
``<root>/report``. ``--jdbc-properties`` names a JSON file with the JDBC
connection properties (user, password, driver). Prints one line per output
with the rows it received.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from daybook.plans.daily import DailyRun
from daybook.schemas import DEFAULT_RUN_DATE
from daybook.sources.report_store import JdbcReportStore, TableReportStore


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="daybook", description="Ingest a run date's extracts and publish its reports.")
    p.add_argument("--extracts", required=True, help="folder holding the run date's extracts")
    p.add_argument("--root", required=True, help="folder of the stored typed tables and the progress log")
    p.add_argument("--run-date", default=DEFAULT_RUN_DATE)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="how the extracts are delivered")
    p.add_argument("--resume", action="store_true", help="finish the last attempt of the date")
    p.add_argument("--replace-reports", action="store_true", help="replace the date's report rows instead of appending")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-properties", help="JSON file with JDBC connection properties")
    p.add_argument("--jdbc-partitions", type=int, help="most JDBC connections one report write opens")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"daybook {args.run_date}").getOrCreate()
    if args.jdbc_url:
        properties = {}
        if args.jdbc_properties:
            with open(args.jdbc_properties, encoding="utf-8") as f:
                properties = json.load(f)
        store = JdbcReportStore(args.jdbc_url, properties, num_partitions=args.jdbc_partitions)
    else:
        store = TableReportStore(args.root)
    run = DailyRun(spark, args.extracts, args.root, store, args.run_date, args.format, args.replace_reports)
    for row in run.run(resume=args.resume).collect():
        print(f"{row.table_name}\t{row.rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
