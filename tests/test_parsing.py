"""Lenient readers: every dirty value reads the same whatever the session's ANSI setting."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from daybook.functions import read_date, read_double, read_int, read_timestamp

# Dirty text values and what each reader must make of them.
INT_CASES = [
    ("12", 12),
    (" 12 ", 12),
    ("\t7\n", 7),
    ("+5", 5),
    ("12.7", 12),
    ("-12.7", -12),
    (".5", 0),
    ("-.5", 0),
    ("2147483647.9", 2147483647),
    ("-2147483648", -2147483648),
    ("5.", 5),
    ("12.0", 12),
    ("0007", 7),
    ("1e3", None),
    ("2147483648", None),
    ("NaN", None),
    ("", None),
    ("NULL", None),
    ("True", None),
    ("1,234", None),
    ("12.x", None),
    ("+", None),
    ("-", None),
    (None, None),
]

DOUBLE_CASES = [
    ("12", 12.0),
    (" 12 ", 12.0),
    ("56.8824", 56.8824),
    (" 56.8824", 56.8824),
    ("12.7", 12.7),
    ("-12.7", -12.7),
    (".5", 0.5),
    ("-.5", -0.5),
    ("5.", 5.0),
    ("1e3", 1000.0),
    ("2.5E-2", 0.025),
    ("2147483648", 2147483648.0),
    (".", None),
    ("", None),
    ("NULL", None),
    ("1,234", None),
    ("12.x", None),
    ("1.0d", None),
    (None, None),
]

DATE_CASES = [
    ("2008-06-01", datetime.date(2008, 6, 1)),
    ("2008-06-01 00:00:00.000", datetime.date(2008, 6, 1)),
    ("2008-06-01T23:59:59Z", datetime.date(2008, 6, 1)),
    ("2008-6-1", datetime.date(2008, 6, 1)),
    ("2008-06", datetime.date(2008, 6, 1)),
    (" 2008-06-01 ", datetime.date(2008, 6, 1)),
    ("6/1/2008", None),
    ("2008/06/01", None),
    ("2008-02-30", None),
    ("2008", None),
    ("NULL", None),
    (None, None),
]

TIMESTAMP_CASES = [
    ("2019-06-17 21:14:02.841", datetime.datetime(2019, 6, 17, 21, 14, 2, 841000)),
    ("2019-06-17 21:14:02", datetime.datetime(2019, 6, 17, 21, 14, 2)),
    ("2019-06-17", datetime.datetime(2019, 6, 17)),
    ("6/17/2019", None),
    ("2019-6-17", None),
    ("NULL", None),
    (None, None),
]


def _read(spark, cases, reader):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", reader(F.col("t")).alias("v")).collect()}
    return [(t, expected, got[i]) for i, (t, expected) in enumerate(cases)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_int(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for text, expected, got in _read(spark, INT_CASES, read_int):
            assert got == expected, text
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_double(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for text, expected, got in _read(spark, DOUBLE_CASES, read_double):
            if expected is None:
                assert got is None, text
            else:
                assert math.isclose(got, expected), text
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_date(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for text, expected, got in _read(spark, DATE_CASES, read_date):
            assert got == expected, text
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_read_timestamp(spark):
    for text, expected, got in _read(spark, TIMESTAMP_CASES, read_timestamp):
        assert got == expected, text


def test_sql_readers_agree_with_spark(spark):
    """The equivalent SQL readers give the same values as the Spark readers."""
    import duckdb

    from daybook.plans.typed_sql import sql_date, sql_double, sql_int

    con = duckdb.connect()
    for cases, reader, sql in ((INT_CASES, read_int, sql_int), (DOUBLE_CASES, read_double, sql_double), (DATE_CASES, read_date, sql_date)):
        texts = [t for t, _ in cases]
        con.execute("CREATE OR REPLACE TABLE t (i INTEGER, s VARCHAR)")
        con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(texts)))
        duck = dict(con.execute(f"SELECT i, {sql('s')} FROM t").fetchall())
        for i, (text, _expected, got) in enumerate(_read(spark, cases, reader)):
            want = duck[i]
            if isinstance(want, float) and got is not None:
                assert math.isclose(got, want), text
            else:
                assert got == want, text
