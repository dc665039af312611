"""daybook: a PySpark batch and streaming engine for daily retail sales extracts.

Four text extracts arrive per run date (products, order lines, customer-address
links, addresses). daybook types them, stores one dated snapshot per run date,
computes sales and profit reports from them and publishes the reports to a
report store (Parquet tables or a JDBC database).

Every job is a plain DataFrame plan: Catalyst chooses join strategies from
checked size estimates, aggregations combine map-side before they shuffle and
no table data passes through the Python driver.
"""

from daybook.schemas import ADDRESS, CUSTOMER_ADDRESS, PRODUCT, SALES_ORDER, TABLES, TableSpec

__all__ = ["ADDRESS", "CUSTOMER_ADDRESS", "PRODUCT", "SALES_ORDER", "TABLES", "TableSpec"]
