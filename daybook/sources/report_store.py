"""Report stores: where published reports land.

A report goes to table ``<schema>.<name>`` (schema ``report`` by default). Every
publication has an id and belongs to a run date. Publishing adds rows, so a rerun of a date
leaves a second copy, unless ``replace_date`` swaps the rows of that date.

Two stores share this interface:

* ``TableReportStore`` keeps each publication in a folder of its own, below one for its
  run date. Storing a publication again replaces only itself, so a job that stopped after
  storing its rows, but before noting it, can safely do so again.
* ``JdbcReportStore`` writes to a SQL database through Spark's JDBC writer,
  one connection per partition. A JDBC append commits per partition, so a failed job can leave
  part of a report and its retry can add it again; delivery is at-least-once.
"""

from __future__ import annotations

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daybook.schemas import DEFAULT_RUN_DATE
from daybook.sources.parquet import read_or_empty

RUN_DATE = "run_date"
PUBLICATION = "publication"


def new_publication() -> str:
    """An id for a publication that is none of those before it."""
    return uuid.uuid4().hex


class ReportStore(Protocol):
    """Where reports are published."""

    def append(self, df: DataFrame, name: str, run_date: str = DEFAULT_RUN_DATE, publication: str | None = None) -> None: ...

    def replace_date(self, df: DataFrame, name: str, run_date: str, publication: str | None = None) -> None: ...

    def read(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame: ...


class TableReportStore:
    """Reports as Parquet tables under ``root/<schema>/<name>``."""

    def __init__(self, root: str, schema: str = "report"):
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, name: str) -> str:
        return f"{self.root}/{self.schema}/{name}"

    def append(self, df: DataFrame, name: str, run_date: str = DEFAULT_RUN_DATE, publication: str | None = None) -> None:
        """Add the rows of a publication; those that it stored before are replaced."""
        folder = f"{self.path(name)}/{RUN_DATE}={run_date}/{PUBLICATION}={publication or new_publication()}"
        df.write.mode("overwrite").parquet(folder)

    def replace_date(self, df: DataFrame, name: str, run_date: str, publication: str | None = None) -> None:
        """Store ``df`` as the rows of ``run_date``, in place of all earlier publications of that date."""
        rows = df.withColumn(PUBLICATION, F.lit(publication or new_publication()))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PUBLICATION)
        writer.parquet(f"{self.path(name)}/{RUN_DATE}={run_date}")

    def read_dated(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        """All rows of a report with the text columns ``run_date`` and ``publication``.

        Without a ``schema``, a table that holds nothing is an error.
        """
        if schema is None:
            rows = spark.read.parquet(self.path(name))
            return rows.withColumns({c: F.col(c).cast("string") for c in (RUN_DATE, PUBLICATION)})
        dated = [StructField(RUN_DATE, StringType()), StructField(PUBLICATION, StringType())]
        return read_or_empty(spark, self.path(name), StructType([*schema.fields, *dated]))

    def read(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        """All rows of a report, as they were published."""
        return self.read_dated(spark, name, schema).drop(RUN_DATE, PUBLICATION)


class JdbcReportStore:
    """Reports appended to a SQL database over JDBC.

    ``url`` and ``properties`` (user, password, driver) come from the caller;
    nothing is hard-coded. The table is created on first append. ``num_partitions`` is the
    most connections that one write opens; without it, there are as many as partitions.
    """

    def __init__(self, url: str, properties: dict[str, str], schema: str = "report", num_partitions: int | None = None):
        self.url = url
        self.properties = dict(properties)
        self.schema = schema
        self.num_partitions = num_partitions

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def append(self, df: DataFrame, name: str, run_date: str = DEFAULT_RUN_DATE, publication: str | None = None) -> None:
        """Add rows to the database table, which keeps neither the run date nor the publication."""
        writer = df.write.format("jdbc").mode("append").option("url", self.url).option("dbtable", self.table(name))
        if self.num_partitions:
            writer = writer.option("numPartitions", self.num_partitions)
        writer.options(**self.properties).save()

    def replace_date(self, df: DataFrame, name: str, run_date: str, publication: str | None = None) -> None:
        raise NotImplementedError(
            "replacing one run date needs a DELETE in the database; publish to a TableReportStore instead"
        )

    def read(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .option("url", self.url)
            .option("dbtable", self.table(name))
            .options(**self.properties)
            .load()
        )
