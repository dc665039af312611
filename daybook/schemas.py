"""Typed schemas of the four daily extracts.

Columns bind by position: the extract's header names are ignored and column i
takes the name and type of field i below. The column names, their order and
their types are those of the stored tables the reports read, typos included
(``order_gty`` is the ordered quantity, ``status_province`` the state).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType


@dataclass(frozen=True)
class TableSpec:
    """One extract and the typed table built from it."""

    name: str
    """Name of the typed table (also the ``table_name`` reported by jobs)."""
    extract: str
    """Name of the day's text extract, e.g. ``product_data``."""
    csv_file: str
    """File name under which the extract is delivered as CSV."""
    key: tuple[str, ...]
    """Business key of one entity (one version per key is current)."""
    schema: StructType

    @property
    def names(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def text_schema(self) -> StructType:
        """The all-text schema of the raw extract, in the typed column names."""
        return StructType([StructField(n, StringType()) for n in self.names])


def _fields(*pairs: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in pairs])


_I, _D, _S = IntegerType(), DoubleType(), StringType()

PRODUCT = TableSpec(
    name="product",
    extract="product_data",
    csv_file="ProductData.csv",
    key=("product_id",),
    schema=_fields(
        ("product_id", _I),
        ("name", _S),
        ("product_number", _S),
        ("color", _S),
        ("standard_cost", _D),
        ("list_price", _D),
        ("size", _S),
        ("weight", _D),
        ("product_category_id", _I),
        ("product_model_id", _I),
        ("sell_start_date", _S),
        ("sell_end_date", _S),
        ("discontinue_date", _S),
        ("thumb_nail_photo", _S),
        ("thumb_nail_photo_file_name", _S),
        ("rowguid", _S),
        ("modified_date", _S),
    ),
)

SALES_ORDER = TableSpec(
    name="sales_order",
    extract="sales_order_data",
    csv_file="SalesOrderData.csv",
    key=("sales_order_detail_id",),
    schema=_fields(
        ("sales_order_id", _I),
        ("sales_order_detail_id", _I),
        ("revision_number", _I),
        ("order_date", _S),
        ("due_date", _S),
        ("ship_date", _S),
        ("status", _I),
        ("online_order_flag", _I),
        ("sales_order_number", _S),
        ("purchase_order_number", _S),
        ("account_number", _S),
        ("customer_id", _I),
        ("ship_to_address_id", _I),
        ("bill_to_address_id", _I),
        ("ship_method", _S),
        ("credit_card_approval_code", _S),
        ("sub_total", _D),
        ("tax_amt", _D),
        ("freight", _D),
        ("total_due", _D),
        ("comment", _S),
        ("order_gty", _I),
        ("product_id", _I),
        ("unit_price", _D),
        ("unit_price_discount", _D),
        ("line_total", _D),
        ("rowguid", _S),
        ("modified_date", _S),
    ),
)

CUSTOMER_ADDRESS = TableSpec(
    name="customer_address",
    extract="customer_address_data",
    csv_file="CustomerAddress-data.csv",
    key=("customer_id", "address_id"),
    schema=_fields(
        ("customer_id", _I),
        ("address_id", _I),
        ("address_type", _S),
        ("rowguid", _S),
        ("modified_date", _S),
    ),
)

ADDRESS = TableSpec(
    name="address",
    extract="address_data",
    csv_file="AddressData.csv",
    key=("address_id",),
    schema=_fields(
        ("address_id", _I),
        ("address_line1", _S),
        ("address_line2", _S),
        ("city", _S),
        ("status_province", _S),
        ("country_region", _S),
        ("postal_code", _S),
        ("rowguid", _S),
        ("modified_date", _S),
    ),
)

SALES_ORDER_NEXT = replace(SALES_ORDER, extract="sales_order_next_data", csv_file="SalesOrderNextData.csv")
"""The sales extract of the following run date: new lines and new versions of old ones."""

TABLES: dict[str, TableSpec] = {t.name: t for t in (PRODUCT, SALES_ORDER, CUSTOMER_ADDRESS, ADDRESS)}
"""The four tables in ingest order."""

DEFAULT_RUN_DATE = "2022-09-22"
"""Run date used when a job is not given one."""
