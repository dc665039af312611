"""CSV reading, positional typing, dated snapshots and the checked ingest."""

from __future__ import annotations

import os

import pytest
from daybook.operators.relational import WidthMismatch, rename_by_position, type_extract
from daybook.plans.extracts import read_extract, typed
from daybook.schemas import ADDRESS, PRODUCT, SALES_ORDER
from daybook.sources.csv import read_csv_text


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_dialect(spark, scratch):
    # Made-up extract rows exercising the default CSV dialect.
    path = _write(
        f"{scratch}/dialect.csv",
        'a,b,c\n'
        '1,"x, y",NULL\n'
        '2,"",\n'
        '3,"say \\"hi\\"",z\n'
        '4,short\n'
        '5,long,row,extra\n',
    )
    rows = {r["a"]: r for r in read_csv_text(spark, path).collect()}
    assert rows["1"]["b"] == "x, y" and rows["1"]["c"] == "NULL"
    assert rows["2"]["b"] is None and rows["2"]["c"] is None
    assert rows["3"]["b"] == 'say "hi"'
    assert rows["4"]["c"] is None
    assert rows["5"]["c"] == "row"


def test_columns_bind_by_position(spark, scratch):
    # Header names deliberately differ from the schema's.
    path = _write(
        f"{scratch}/AddressData.csv",
        "id,l1,l2,town,state,country,zip,guid,changed\n"
        " 7 ,1 Main St,,Alder,S1,C1,00001,g1,2020-01-01\n"
        "8.0,2 Main St,Dock 1,Birch,S2,C2,00002,g2,NULL\n",
    )
    got = type_extract(read_csv_text(spark, path), ADDRESS).orderBy("address_id").collect()
    assert [r.address_id for r in got] == [7, 8]
    assert got[1].address_line2 == "Dock 1" and got[1].modified_date == "NULL"
    assert type_extract(read_csv_text(spark, path), ADDRESS).schema == ADDRESS.schema


def test_rename_by_position_rejects_other_width(spark):
    df = spark.createDataFrame([("1", "2")], "x string, y string")
    with pytest.raises(WidthMismatch):
        rename_by_position(df, ["a", "b", "c"])


def test_csv_and_parquet_extracts_type_alike(spark, odd, scratch):
    raw = read_extract(spark, odd, SALES_ORDER)
    (raw.write.option("header", True).option("escape", "\\")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(f"{scratch}/csv/{SALES_ORDER.csv_file}"))
    from_csv = typed(spark, f"{scratch}/csv", SALES_ORDER, fmt="csv")
    from_parquet = typed(spark, odd, SALES_ORDER)
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0


def test_read_tables_keeps_argument_order(spark, sf001, scratch):
    from daybook.sources.parquet import overwrite_table, read_tables

    for spec in (PRODUCT, ADDRESS):
        overwrite_table(read_extract(spark, sf001, spec), f"{scratch}/{spec.name}")
    address, product = read_tables(spark, scratch, "address", "product")
    assert address.columns == ADDRESS.names and product.columns == PRODUCT.names
