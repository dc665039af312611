"""Current versions and version history of keyed rows.

An extract can carry several versions of one entity: verbatim repeats, and
changed rows with a later ``modified_date`` or a higher revision. The newest
version per key is picked with one aggregation that keeps the greatest
(ordering, row) pair. Unlike a ranking window, the aggregation combines
partially in every task before the shuffle, so a key with a huge number of
versions never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.parsing import read_timestamp


def newest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per non-NULL key: the row whose ``order`` values are greatest.

    Returns the columns ``keep``, or all; others are neither read nor shuffled.
    ``order`` compares left to right; NULL counts as older than any value.
    Rows equal in every ``order`` value must be copies of each other.
    """
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    ranked = F.struct(
        F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias("rank"),
        F.struct(*[F.col(c) for c in keep or df.columns]).alias("row"),
    )
    return df.where(present).groupBy(*key).agg(F.max(ranked).alias("newest")).select("newest.row.*")


def sales_line_version() -> list[Column]:
    """Newer line versions: higher revision, then later change time, then greater rowguid."""
    return [F.col("revision_number"), read_timestamp("modified_date"), F.col("rowguid")]


def change_version() -> list[Column]:
    """Newer versions: later change time, then greater rowguid."""
    return [read_timestamp("modified_date"), F.col("rowguid")]


def current_sales_lines(sales: DataFrame, *keep: str) -> DataFrame:
    """The current version of every order line with a line id: columns ``keep``, or all."""
    return newest_per_key(sales, ["sales_order_detail_id"], sales_line_version(), keep)


def current_products(product: DataFrame, *keep: str) -> DataFrame:
    """The current version of every product with an id: columns ``keep``, or all."""
    return newest_per_key(product, ["product_id"], change_version(), keep)


def current_addresses(address: DataFrame, *keep: str) -> DataFrame:
    """The current version of every address with an id: columns ``keep``, or all."""
    return newest_per_key(address, ["address_id"], change_version(), keep)


def distinct_links(links: DataFrame) -> DataFrame:
    """Each (customer, address) link once, both ids present."""
    return (
        links.select("customer_id", "address_id")
        .where(F.col("customer_id").isNotNull() & F.col("address_id").isNotNull())
        .distinct()
    )


def product_history(product: DataFrame) -> DataFrame:
    """Every version of each product's cost and price with the period it was current.

    Versions are the distinct rows with a product id (rows equal in
    ``rowguid`` are copies). ``valid_to`` is the next newer version's
    ``valid_from``; the newest version is current and open-ended.
    """
    since = read_timestamp("modified_date")
    versions = (
        product.where(F.col("product_id").isNotNull())
        .select("product_id", "rowguid", "standard_cost", "list_price", since.alias("since"))
        .distinct()
    )
    chain = Window.partitionBy("product_id").orderBy(F.col("since").asc_nulls_first(), F.col("rowguid").asc_nulls_first())
    following = F.lead(F.struct("since", "rowguid")).over(chain)
    return versions.select(
        "product_id",
        "rowguid",
        "standard_cost",
        "list_price",
        F.col("since").cast("timestamp").alias("valid_from"),
        following.getField("since").cast("timestamp").alias("valid_to"),
        following.isNull().alias("is_current"),
    )
