"""Current versions, version history and keyed upserts."""

from __future__ import annotations

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from daybook.functions.parsing import read_timestamp
from daybook.operators.relational import cast_to_schema
from daybook.operators.versions import current_sales_lines, newest_per_key
from daybook.plans import current
from daybook.plans.extracts import typed_product, typed_sales
from daybook.schemas import PRODUCT, SALES_ORDER
from daybook.sources import keyed_table
from daybook.sources.keyed_table import read_keyed, upsert_compared, upsert_keyed, write_keyed


def test_newest_per_key_brute_force(spark):
    # Made-up versions: NULL orderings count as oldest; copies collapse.
    rows = [
        (1, None, "a", "v1"), (1, 2, "a", "v2"), (1, 2, "b", "v3"), (1, 2, "b", "v3"),
        (2, None, "a", "w1"), (2, None, "c", "w2"),
        (3, 5, None, "x1"), (3, 5, "a", "x2"),
        (None, 9, "z", "ignored"),
    ]
    df = spark.createDataFrame(rows, "k int, rev int, tag string, payload string")
    got = {r.k: r.payload for r in newest_per_key(df, ["k"], [F.col("rev"), F.col("tag")]).collect()}
    expected = {}
    for k, rev, tag, payload in rows:
        if k is None:
            continue
        rank = ((rev is not None, rev or 0), (tag is not None, tag or ""))
        if k not in expected or rank > expected[k][0]:
            expected[k] = (rank, payload)
    assert got == {k: v[1] for k, v in expected.items()}


def test_current_tables_match_equivalent_sql(spark, odd):
    assert_same_rows(current.current_sales_lines_job(spark, odd), duck(odd).execute(current.CURRENT_SALES_LINES_SQL).df())
    assert_same_rows(current.current_products_job(spark, odd), duck(odd).execute(current.CURRENT_PRODUCTS_SQL).df())
    assert_same_rows(current.product_history_job(spark, odd), duck(odd).execute(current.PRODUCT_HISTORY_SQL).df())
    assert_same_rows(
        current.sales_profit_diff_cities_current_job(spark, odd),
        duck(odd).execute(current.SALES_PROFIT_DIFF_CITIES_CURRENT_SQL).df(),
    )


def test_history_has_one_current_version_per_product(spark, odd):
    history = current.product_history_job(spark, odd)
    per_product = history.groupBy("product_id").agg(F.count_if("is_current").alias("n"))
    assert per_product.where(F.col("n") != 1).count() == 0
    assert history.where(~F.col("is_current") & F.col("valid_to").isNull() & F.col("valid_from").isNotNull()).count() == 0


def test_merge_of_increment_equals_current_of_all(spark, odd, scratch):
    sales = typed_sales(spark, odd)
    changed = read_timestamp("modified_date")
    early = changed.isNull() | (changed < F.lit("2022-09-01 00:00:00").cast("timestamp_ntz"))
    current.store_current_sales_lines(spark, sales.where(early), scratch)
    merged = current.merge_sales_lines(spark, sales.where(~early), scratch)
    expected = current_sales_lines(sales)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    again = current.merge_sales_lines(spark, sales.where(~early), scratch)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    path = f"{scratch}/keyed"
    base = spark.range(1000).select(F.col("id").cast("int").alias("k"), F.lit(1).alias("v"))
    write_keyed(base, path, ["k"], width=100)

    def files():
        return {
            int(d.split("=")[1]): sorted(f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet"))
            for d in os.listdir(path)
            if d.startswith("bucket=")
        }

    before = files()
    assert len(before) == 10

    def newest(df):
        return newest_per_key(df, ["k"], [F.col("v")])

    update = spark.createDataFrame([(5, 2), (2000, 1)], "k int, v int")
    upsert_keyed(spark, path, update, ["k"], newest)
    stored = sorted(map(tuple, read_keyed(spark, path).collect()))
    assert len(stored) == 1001
    assert dict(stored)[5] == 2
    after = files()
    rewritten = {b for b in after if after[b] != before.get(b)}
    assert rewritten == {0, 20}
    upsert_keyed(spark, path, update, ["k"], newest)
    assert sorted(map(tuple, read_keyed(spark, path).collect())) == stored


def test_keyed_table_keeps_schema(spark, odd, scratch):
    stored = current.store_current_products(spark, typed_product(spark, odd), scratch)
    assert stored.schema == PRODUCT.schema


def test_current_lines_brute_force_on_random_versions(spark):
    import random

    # Made-up line versions: few ids, repeated rows, NULL and unreadable change times.
    rng = random.Random(3)
    stamps = [None, "NULL", "6/1/2021", "2021-06-01", "2021-06-01 10:00:00.000", "2021-06-01 10:00:00.500", "2022-01-01"]
    rows = []
    for _ in range(600):
        row = {
            "sales_order_detail_id": rng.choice([None, "1", "2", "3", " 4 ", "4.0", "5"]),
            "revision_number": rng.choice([None, "2", "3", "x"]),
            "modified_date": rng.choice(stamps),
            "rowguid": rng.choice(["a", "b", "c"]),
        }
        row["order_gty"] = str(hash((row["revision_number"], row["modified_date"], row["rowguid"])) % 100)
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(dict(row))
    text = spark.createDataFrame([tuple(r.get(n) for n in SALES_ORDER.names) for r in rows], SALES_ORDER.text_schema)
    got = {r.sales_order_detail_id: r.order_gty for r in current_sales_lines(cast_to_schema(text, SALES_ORDER.schema)).collect()}

    def as_int(t):
        try:
            return int(float(t.strip()))
        except (AttributeError, ValueError):
            return None

    def stamp(t):
        for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d"):
            try:
                return datetime.datetime.strptime(t, fmt)
            except (TypeError, ValueError):
                pass
        return None

    best = {}
    for r in rows:
        key = as_int(r["sales_order_detail_id"])
        if key is None:
            continue
        rev, ts = as_int(r["revision_number"]), stamp(r["modified_date"])
        rank = ((rev is not None, rev or 0), (ts is not None, ts or datetime.datetime.min), r["rowguid"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, int(r["order_gty"]))
    assert got == {k: v[1] for k, v in best.items()}


def test_an_upsert_that_stops_half_way_loses_no_line(spark, scratch, monkeypatch):
    """The job ends after some bucket folders are gone and before the new ones are in place."""
    path = f"{scratch}/keyed"

    def newest(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    write_keyed(spark.range(1000).select(F.col("id").cast("int").alias("k"), F.lit(1).alias("v")), path, ["k"], width=100)
    update = spark.createDataFrame([(5, 2), (950, 2), (1500, 2)], "k int, v int")
    with monkeypatch.context() as patch:

        def stop(spark, path, merge, merged):
            shutil.rmtree(f"{path}/bucket=9")
            raise RuntimeError("stopped")

        patch.setattr(keyed_table, "_replace", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert_keyed(spark, path, update, ["k"], newest)
    expected = {k: 1 for k in range(1000)} | {5: 2, 950: 2, 1500: 2}
    assert dict(map(tuple, read_keyed(spark, path).collect())) == expected
    upsert_keyed(spark, path, spark.createDataFrame([(7, 3)], "k int, v int"), ["k"], newest)
    assert dict(map(tuple, read_keyed(spark, path).collect())) == expected | {7: 3}
    assert read_keyed(spark, path).count() == 1001


def _files(path):
    return {f for d, _, names in os.walk(path) if "bucket=" in d for f in names if f.endswith(".parquet")}


def test_merging_the_same_lines_again_rewrites_no_bucket(spark, scratch):
    text = [(str(i), "2", f"2022-01-0{i % 9 + 1}", f"guid-{i}") for i in range(1, 40)]
    columns = ["sales_order_detail_id", "revision_number", "modified_date", "rowguid"]

    def lines(rows):
        filled = [tuple(dict(zip(columns, r)).get(n) for n in SALES_ORDER.names) for r in rows]
        return cast_to_schema(spark.createDataFrame(filled, SALES_ORDER.text_schema), SALES_ORDER.schema)

    current.store_current_sales_lines(spark, lines(text), scratch)
    later = [("5", "3", "2021-01-01", "guid-5"), ("6", "1", "2023-01-01", "guid-6"), ("50", "1", None, None), text[7]]
    merged = current.merge_sales_lines(spark, lines(later), scratch)
    expected = {int(r[0]): int(r[1]) for r in text} | {5: 3, 50: 1}
    assert {r.sales_order_detail_id: r.revision_number for r in merged.collect()} == expected
    before = _files(scratch)
    again = current.merge_sales_lines(spark, lines(later), scratch)
    assert _files(scratch) == before
    assert {r.sales_order_detail_id: r.revision_number for r in again.collect()} == expected


def test_storing_newest_rows_shuffles_each_row_once(spark):
    rows = spark.range(100).selectExpr("cast(id % 10 as int) as k", "id as v")
    ranges = keyed_table._newest_in_ranges(rows, ["k"], lambda df: newest_per_key(df, ["k"], [F.col("v")]), [])
    plan = ranges._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert {r.k: r.v for r in ranges.collect()} == {k: 90 + k for k in range(10)}


def test_a_compared_merge_tells_what_it_changed_and_rewrites_only_that(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_table, "CROWDED", 50)
    path, columns = f"{scratch}/keyed", "k int, v int, note string"

    def newest(df):
        return newest_per_key(df, ["k"], [F.col("v")])

    def merge(rows):
        increment = spark.createDataFrame(rows, columns)
        merged = upsert_compared(spark, path, increment, ["k"], newest, [F.col("v")], ["k", "note"])
        changes = {r.k: r[keyed_table.REPLACED] and r[keyed_table.REPLACED].note for r in merged.where(keyed_table.CHANGED).collect()}
        return changes, {r.k: r.note for r in merged.collect()}

    write_keyed(spark.range(400).selectExpr("cast(id as int) as k", "5 as v", "'old' as note"), path, ["k"], width=100)
    before = _files(path)
    # Key 5 is newer, 6 older, 105 as new as the stored row, 450 unknown; key 7 has more rows than a task should get.
    rows = [(5, 6, "new"), (6, 4, "new"), (105, 5, "new"), (450, 1, "new"), (None, 9, "new")]
    rows += [(7, v, f"new {v}") for v in range(60)]
    expected = {k: "old" for k in range(400)} | {5: "new", 7: "new 59", 450: "new"}
    assert merge(rows) == ({5: "old", 7: "old", 450: None}, expected)
    assert {r.k: r.note for r in read_keyed(spark, path).collect()} == expected
    after = _files(path)
    assert {d for d in range(4) if _files(f"{path}/bucket={d}") <= before} == {1, 2, 3}
    assert merge(rows) == ({}, expected)
    assert merge([(None, 9, "new")]) == ({}, expected)
    assert _files(path) == after


def test_finding_what_a_merge_changes_shuffles_stored_rows_once(spark, scratch, monkeypatch):
    written = []
    write = keyed_table._write_buckets
    monkeypatch.setattr(keyed_table, "_write_buckets", lambda df, *a: (written.append(df), write(df, *a)))
    path, rows = f"{scratch}/keyed", spark.range(100).selectExpr("cast(id as int) as k", "id as v")
    write_keyed(rows, path, ["k"])
    merged = upsert_compared(
        spark, path, rows.withColumn("v", F.col("v") + 1), ["k"], lambda df: df, [F.col("v")], ["v"]
    )
    assert written[-1]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()


def test_a_compared_merge_finds_its_changes_without_reading_other_rows(spark, scratch, monkeypatch):
    path = f"{scratch}/keyed"
    write_keyed(spark.range(100).selectExpr("cast(id as int) as k", "if(id < 5, 1, 3) as v"), path, ["k"], width=50)
    increment, computed = _counted(spark, 10)

    def merge():
        return upsert_compared(spark, path, increment, ["k"], lambda df: df, [F.col("v")], ["k", "v"])

    with monkeypatch.context() as patch:

        def stop(*args):
            raise RuntimeError("stopped")

        patch.setattr(keyed_table, "_replace", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge()
    assert computed.value == 10
    expected = {k: 2 if k < 5 else 3 for k in range(100)}
    assert dict(map(tuple, read_keyed(spark, path).collect())) == expected
    merged = merge()
    assert merged.where(keyed_table.CHANGED).count() == 0
    assert dict(map(tuple, merged.select("k", "v").collect())) == expected
    changes = merged.where(keyed_table.CHANGED)._jdf.queryExecution().executedPlan().toString()
    assert f"PartitionFilters: [isnotnull({keyed_table.CHANGED}" in changes


def test_keys_with_very_many_versions_are_reduced_first(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_table, "CROWDED", 50)
    rows = spark.range(1000).selectExpr("cast(if(id % 2 = 0, 7, id) as int) as k", "id as v")

    def newest(df):
        return newest_per_key(df, ["k"], [F.col("v")])

    assert keyed_table._spread(rows, ["k"], 100)[1] == [7]
    write_keyed(rows, f"{scratch}/keyed", ["k"], width=100, newest=newest)
    expected = {k: k for k in range(1, 1000, 2)} | {7: 998}
    assert dict(map(tuple, read_keyed(spark, f"{scratch}/keyed").collect())) == expected
    upsert_keyed(spark, f"{scratch}/keyed", rows.withColumn("v", F.col("v") + 1), ["k"], newest)
    assert dict(map(tuple, read_keyed(spark, f"{scratch}/keyed").collect())) == {k: v + 1 for k, v in expected.items()}


def _counted(spark, rows):
    """``rows`` keys from 0, and how often one was computed."""
    computed = spark.sparkContext.accumulator(0)

    def key(i):
        computed.add(1)
        return i

    return spark.range(rows).select(F.udf(key, "int")("id").alias("k"), F.lit(2).alias("v")), computed


def test_an_upsert_computes_its_increment_once(spark, scratch):
    def newest(df):
        return newest_per_key(df, ["k"], [F.col("v")])

    for version in ((), (F.col("v"),)):
        path = f"{scratch}/keyed-{len(version)}"
        for rows in (40, 60):
            increment, computed = _counted(spark, rows)
            upsert_keyed(spark, path, increment, ["k"], newest, version=version)
            assert computed.value == rows
            assert not increment.storageLevel.useDisk
        assert dict(map(tuple, read_keyed(spark, path).collect())) == {k: 2 for k in range(60)}


def test_storing_a_keyed_table_computes_its_rows_once(spark, scratch):
    for newest in (None, lambda df: newest_per_key(df, ["k"], [F.col("v")])):
        df, computed = _counted(spark, 50)
        write_keyed(df, f"{scratch}/keyed", ["k"], newest=newest)
        assert computed.value == 50
        assert not df.storageLevel.useDisk
        assert dict(map(tuple, read_keyed(spark, f"{scratch}/keyed").collect())) == {k: 2 for k in range(50)}


def test_an_upsert_leaves_rows_that_its_caller_keeps(spark, scratch):
    increment = spark.range(10).selectExpr("cast(id as int) as k", "1 as v").persist()
    upsert_keyed(spark, f"{scratch}/keyed", increment, ["k"], lambda df: df)
    assert increment.storageLevel.useMemory
    increment.unpersist()


def test_larger_tables_are_merged_in_more_tasks_not_larger_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_TASK", 100, raising=False)
    largest_tasks = []
    write = keyed_table._write_buckets

    def counted(df, *args):
        largest_tasks.append(max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()))
        write(df, *args)

    monkeypatch.setattr(keyed_table, "_write_buckets", counted)
    path, rows = f"{scratch}/keyed", spark.range(4000).selectExpr("cast(id as int) as k", "1 as v")

    def newest(df):
        return newest_per_key(df, ["k"], [F.col("v")])

    write_keyed(rows, path, ["k"], width=1000, newest=newest)
    update = rows.selectExpr("k + 2000 as k", "2 as v")
    upsert_keyed(spark, path, update, ["k"], newest)
    expected = {k: 1 if k < 2000 else 2 for k in range(6000)}
    assert dict(map(tuple, read_keyed(spark, path).collect())) == expected
    upsert_compared(spark, path, update.withColumn("v", F.lit(3)), ["k"], newest, [F.col("v")], ["v"])
    assert dict(map(tuple, read_keyed(spark, path).collect())) == {k: v if v == 1 else 3 for k, v in expected.items()}
    assert len(largest_tasks) == 3 and max(largest_tasks) <= 200
