"""Sales and profit reports over typed tables.

Every report follows the same join semantics: each sales line joins every
product row with its ``product_id``, and (for city reports) every link with its
``customer_id`` and then every address with the link's ``address_id``. NULL
and unmatched keys drop out; repeated keys multiply lines. ``profits`` is
``unit_price * order_gty - standard_cost``, the cost counted once per line.

Aggregating reports never materialise that fan-out. Dimensions are
collapsed to one row per key with multiplicities and cost sums
(``daybook.operators.dimensions``), so joining a line to them never
multiplies rows, and the totals equal those of the full join. Per-product
reports aggregate lines per product before the join (products are far fewer
than lines). Other reports join each line to the collapsed products (a
broadcast when its measured size allows, so the lines are not shuffled at
all) and aggregate partially in the same task, so a customer or month holding
a large share of all lines shrinks to one row per task before any shuffle.
Money is summed as doubles and rounded (``daybook.functions.measures``).

Row-level reports join narrow projections of the tables and leave the join
strategy to Catalyst and adaptive execution, which broadcast a side only when
its measured size is under the broadcast threshold and split skewed
partitions of a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.measures import day_span, line_profit, line_revenue, money_sum, month_bucket, rounded
from daybook.functions.parsing import read_date
from daybook.operators.dimensions import customer_cities, customer_addresses, product_change_dates, product_costs
from daybook.operators.relational import any_rows, top_k
from daybook.operators.versions import current_addresses
from daybook.plans import extracts
from daybook.plans.typed_sql import TYPED_TABLES_SQL, sql_date, sql_day_span, sql_money_sum, sql_month, sql_timestamp
from daybook.schemas import DEFAULT_RUN_DATE
from daybook.sources.parquet import overwrite_table
from daybook.sources.report_store import ReportStore, TableReportStore
from daybook.sources.warehouse import new_folder, table_path

# ---------------------------------------------------------------------------
# Shared plan pieces


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("order_date_month", month_bucket("order_date"))


def priced_lines_by(
    sales: DataFrame, product: DataFrame, keys: Sequence[str], product_attributes: Sequence[str] = ()
) -> DataFrame:
    """Line count, amount due and profit per (``product_id``, ``keys``) over the product fan-out.

    Lines are aggregated per (``product_id``, ``keys``) before they meet the
    products, which pays off when those groups are far fewer than lines.
    Returns ``product_id``, ``product_attributes``, ``keys``, ``lines`` (joined
    rows), ``due`` (sum of ``total_due`` over joined rows) and ``profit``
    (sum of line profits over joined rows; NULL when no joined row has a
    profit). With ``product_attributes``, each product row contributes under
    its own attribute values.
    """
    revenue = line_revenue()
    per_product = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id", *keys)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            money_sum("total_due").alias("due_sum"),
            money_sum(revenue).alias("revenue_sum"),
            F.count(revenue).alias("n_priced"),
        )
    )
    costs = product_costs(product, *product_attributes)
    profit = F.when(
        (F.col("n_priced") > 0) & (F.col("costed_rows") > 0),
        F.col("revenue_sum") * F.col("costed_rows") - F.col("cost_total") * F.col("n_priced"),
    )
    return per_product.join(costs, "product_id", "inner").select(
        "product_id",
        *product_attributes,
        *keys,
        (F.col("n_lines") * F.col("product_rows")).alias("lines"),
        (F.col("due_sum") * F.col("product_rows")).alias("due"),
        profit.alias("profit"),
    )


def priced_lines(
    sales: DataFrame,
    product: DataFrame,
    keep: Sequence[str],
    product_attributes: Sequence[str] = (),
    costs: DataFrame | None = None,
) -> DataFrame:
    """Each line once, with its product fan-out folded into ``lines``, ``due`` and ``profit``.

    ``lines`` is the number of product rows the line joins, ``due`` its
    ``total_due`` counted once per such row, and ``profit`` the sum of
    its profits over them (NULL when none has a profit). Lines without a
    product row drop out. Columns ``keep`` of the line are carried along.
    ``costs`` may pass ``product_costs(product, *product_attributes)``
    already computed.
    """
    revenue = line_revenue()
    profit = F.when(
        revenue.isNotNull() & (F.col("costed_rows") > 0),
        revenue * F.col("costed_rows") - F.col("cost_total"),
    )
    wanted = list(dict.fromkeys(["product_id", "unit_price", "order_gty", "total_due", *keep]))
    return (
        sales.select(*wanted)
        .join(costs if costs is not None else product_costs(product, *product_attributes), "product_id", "inner")
        .select(
            *keep,
            *product_attributes,
            F.col("product_rows").alias("lines"),
            (F.col("total_due") * F.col("product_rows")).alias("due"),
            profit.alias("profit"),
        )
    )


def _totals(df: DataFrame, keys: Sequence[str], weight: Column | None = None) -> DataFrame:
    """Sums of ``lines``, ``due`` and ``profit`` per ``keys``, each row counted ``weight`` times."""

    def weighted(c: str) -> Column:
        return F.col(c) if weight is None else F.col(c) * weight

    return df.groupBy(*keys).agg(
        F.sum(weighted("lines")).alias("lines"),
        F.sum(weighted("due")).alias("due"),
        F.sum(weighted("profit")).alias("profit"),
    )


def city_totals(
    sales: DataFrame, product: DataFrame, links: DataFrame, address: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Totals per (``city``, ``keys``) through every address of the ordering customer."""
    per_customer = _totals(priced_lines(sales, product, ["customer_id", *keys]), ["customer_id", *keys])
    routed = per_customer.join(customer_cities(links, address), "customer_id", "inner")
    return _totals(routed, ["city", *keys], F.col("paths"))


# ---------------------------------------------------------------------------
# Reports of the daily run


def sales_profit_diff_cities(sales: DataFrame, product: DataFrame, links: DataFrame, address: DataFrame) -> DataFrame:
    """Amount due and profit per city and order month, smallest amount first.

    Despite the name no difference is computed. ``total_due`` is an order
    amount repeated on each line, so it is summed once per joined line.
    """
    totals = city_totals(_month(sales), product, links, address, ["order_date_month"])
    return totals.select(
        "city",
        "order_date_month",
        rounded("due").alias("sum_total_due"),
        rounded("profit").alias("sum_profits"),
    ).orderBy(F.col("sum_total_due").asc_nulls_first())


def _lines_with_product(sales: DataFrame, product: DataFrame, sales_cols: Sequence[str], product_cols: dict) -> DataFrame:
    p = product.where(F.col("product_id").isNotNull()).select(
        "product_id", *[F.col(c).alias(a) for c, a in product_cols.items()]
    )
    return sales.select("product_id", *sales_cols).join(p, "product_id", "inner")


def line_profits(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Every joined line as (``product_id``, ``profits``)."""
    joined = _lines_with_product(sales, product, ["unit_price", "order_gty"], {"standard_cost": "standard_cost"})
    return joined.select("product_id", line_profit().alias("profits"))


def total_profit_top10(sales: DataFrame, product: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` joined lines with their profit, unranked and not totalled."""
    return any_rows(line_profits(sales, product), n)


def total_profit_top10_ranked(sales: DataFrame, product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most profitable joined lines, largest profit first (ties by smaller product id)."""
    return top_k(line_profits(sales, product), n, F.col("profits").desc_nulls_last(), F.col("product_id").asc())


def line_spans(sales: DataFrame, product: DataFrame, run_date: str) -> DataFrame:
    """Every joined line with the days from its product's last change to its order date."""
    joined = _lines_with_product(
        sales, product, ["sales_order_detail_id", "order_date"], {"modified_date": "product_modified_date"}
    )
    return joined.select(
        "sales_order_detail_id",
        F.col("product_modified_date").alias("modified_date"),
        "order_date",
        day_span("order_date", "product_modified_date").alias("date_diff"),
        F.lit(run_date).alias("execution_date"),
    )


def longest_time_span(sales: DataFrame, product: DataFrame, run_date: str = DEFAULT_RUN_DATE, n: int = 50) -> DataFrame:
    """Any ``n`` joined lines with their span in days, stamped with the run date."""
    return any_rows(line_spans(sales, product, run_date), n)


def longest_time_span_ranked(
    sales: DataFrame, product: DataFrame, run_date: str = DEFAULT_RUN_DATE, n: int = 50
) -> DataFrame:
    """The ``n`` joined lines with the longest span, longest first."""
    return top_k(
        line_spans(sales, product, run_date),
        n,
        F.col("date_diff").desc_nulls_last(),
        F.col("sales_order_detail_id").asc_nulls_last(),
        F.col("modified_date").asc_nulls_last(),
        F.col("order_date").asc_nulls_last(),
    )


# ---------------------------------------------------------------------------
# Further reports over the same joins


def sales_line_profit(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Every joined line with profit, order month and days since the product's last change."""
    joined = _lines_with_product(
        sales,
        product,
        ["sales_order_detail_id", "sales_order_id", "customer_id", "order_gty", "unit_price", "order_date"],
        {"standard_cost": "standard_cost", "modified_date": "product_modified_date"},
    )
    return joined.select(
        "sales_order_detail_id",
        "sales_order_id",
        "product_id",
        "customer_id",
        "order_gty",
        "unit_price",
        "standard_cost",
        line_profit().alias("profits"),
        month_bucket("order_date").alias("order_date_month"),
        day_span("order_date", "product_modified_date").alias("date_diff"),
    )


def sales_lines_by_city(sales: DataFrame, product: DataFrame, links: DataFrame, address: DataFrame) -> DataFrame:
    """Every line joined through its product and its customer's address links to a city."""
    lines = _lines_with_product(
        sales,
        product,
        ["sales_order_detail_id", "customer_id", "order_date", "total_due", "unit_price", "order_gty"],
        {"standard_cost": "standard_cost"},
    )
    routed = lines.join(customer_addresses(links, address), "customer_id", "inner")
    return routed.select(
        "sales_order_detail_id",
        "customer_id",
        "address_id",
        "city",
        month_bucket("order_date").alias("order_date_month"),
        "total_due",
        line_profit().alias("profits"),
    )


def product_profit_totals(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Joined line count and total line profit per product with at least one joined line."""
    return priced_lines_by(sales, product, []).select(
        "product_id", "lines", rounded("profit").alias("total_profit")
    )


def product_profit_top10_totals(sales: DataFrame, product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest total profit, ties by smaller product id."""
    totals = product_profit_totals(sales, product).select("product_id", "total_profit")
    return top_k(totals, n, F.col("total_profit").desc_nulls_last(), F.col("product_id").asc())


def product_longest_span(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Per sold product: joined lines and the longest and shortest change-to-order span in days."""
    ordered = read_date("order_date")
    per_product = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.max(ordered).alias("last_order"), F.min(ordered).alias("first_order"))
    )
    joined = per_product.join(product_change_dates(product), "product_id", "inner")
    return joined.select(
        "product_id",
        (F.col("n_lines") * F.col("product_rows")).alias("lines"),
        F.datediff("last_order", "first_change").alias("max_date_diff"),
        F.datediff("first_order", "last_change").alias("min_date_diff"),
    )


def city_profit_totals(sales: DataFrame, product: DataFrame, links: DataFrame, address: DataFrame) -> DataFrame:
    """Joined lines, amount due and profit per city over all months."""
    return city_totals(sales, product, links, address, []).select(
        "city", "lines", rounded("due").alias("sum_total_due"), rounded("profit").alias("sum_profits")
    )


def monthly_sales_totals(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Joined lines, amount due and profit per order month, without the address fan-out."""
    per_month = _totals(priced_lines(_month(sales), product, ["order_date_month"]), ["order_date_month"])
    return per_month.select(
        "order_date_month", "lines", rounded("due").alias("sum_total_due"), rounded("profit").alias("sum_profits")
    )


def customer_profit_totals(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Per customer: joined lines, distinct orders among them, and total profit."""
    per_order = priced_lines(sales, product, ["customer_id", "sales_order_id"])
    return per_order.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("sales_order_id").alias("orders"),
        rounded(F.sum("profit")).alias("sum_profits"),
    )


def order_headers(sales: DataFrame) -> DataFrame:
    """One header row per order id, from the line-grain extract."""
    return (
        sales.where(F.col("sales_order_id").isNotNull())
        .groupBy("sales_order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("sales_order_detail_id").alias("distinct_lines"),
            F.min(read_date("order_date")).alias("order_date"),
            F.max("customer_id").alias("customer_id"),
            F.max("total_due").alias("total_due"),
        )
    )


def category_profit_totals(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Joined lines and total profit per product category and order month.

    Every product row a line joins contributes under that row's category, so
    a product whose versions changed category counts under each of them.
    """
    lines = priced_lines(_month(sales), product, ["order_date_month"], ["product_category_id"])
    totals = _totals(lines, ["product_category_id", "order_date_month"])
    return totals.select(
        "product_category_id", "order_date_month", "lines", rounded("profit").alias("sum_profits")
    )


def ship_method_totals(sales: DataFrame) -> DataFrame:
    """Lines, orders and amounts per ship method, its case and surrounding blanks ignored.

    ``order_amount`` counts each order's ``total_due`` once (the largest value
    on its lines); ``line_amount`` sums price times quantity over lines.
    """
    method = F.upper(F.trim(F.col("ship_method"))).alias("ship_method")
    revenue = line_revenue()
    per_order = sales.groupBy(method, "sales_order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("total_due").alias("order_due"),
        money_sum(revenue).alias("revenue"),
    )
    return per_order.groupBy("ship_method").agg(
        F.sum("n_lines").alias("lines"),
        F.count("sales_order_id").alias("orders"),
        rounded(money_sum(F.when(F.col("sales_order_id").isNotNull(), F.col("order_due")))).alias("order_amount"),
        rounded(F.sum("revenue")).alias("line_amount"),
    )


def ship_to_city_totals(sales: DataFrame, product: DataFrame, address: DataFrame) -> DataFrame:
    """Joined lines, amount due and profit per city of each order's ship-to address and order month.

    Each line counts once for every product row with its ``product_id``, in the
    city of the current version of its ``ship_to_address_id``; lines whose ship-to address is unknown drop out.
    Unlike the city report, a customer's other addresses play no part.
    """
    per_address = _totals(
        priced_lines(_month(sales), product, ["ship_to_address_id", "order_date_month"]),
        ["ship_to_address_id", "order_date_month"],
    )
    cities = current_addresses(address, "address_id", "city").withColumnRenamed("address_id", "ship_to_address_id")
    totals = _totals(per_address.join(cities, "ship_to_address_id", "inner"), ["city", "order_date_month"])
    return totals.select(
        "city",
        "order_date_month",
        "lines",
        rounded("due").alias("sum_total_due"),
        rounded("profit").alias("sum_profits"),
    )


LATE_DAYS = 365
"""A line changed more than this many days after its order date counts as a late correction."""


def late_order_lines(sales: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per order month: lines, lines last changed more than ``late_days`` after the order, and the largest lag.

    A day's extract also carries corrections to old orders; this sizes them
    before the reports publish them. Lines whose order or change date cannot
    be read count as lines but never as late.
    """
    lag = day_span("modified_date", "order_date")
    return (
        _month(sales)
        .groupBy("order_date_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(lag > late_days).alias("late_lines"),
            F.max(lag).alias("max_lag_days"),
        )
    )


# ---------------------------------------------------------------------------
# Jobs over an extract folder


def _four(spark: SparkSession, extract_dir: str):
    return (
        extracts.typed_sales(spark, extract_dir),
        extracts.typed_product(spark, extract_dir),
        extracts.typed_links(spark, extract_dir),
        extracts.typed_address(spark, extract_dir),
    )


def _two(spark: SparkSession, extract_dir: str):
    return extracts.typed_sales(spark, extract_dir), extracts.typed_product(spark, extract_dir)


def published(df: DataFrame, name: str, store: ReportStore | None = None) -> DataFrame:
    """Append a report's rows to its table in ``store``, or in a new one; returns the same rows in order.

    The rows are fixed first, so that a report of any ten lines returns the ten it published.
    """
    rows = df.checkpoint(eager=True)
    store = store or TableReportStore(new_folder(df.sparkSession, "reports"))
    store.append(rows, name)
    return rows


def sales_profit_diff_cities_job(spark: SparkSession, extract_dir: str, store: ReportStore | None = None) -> DataFrame:
    return published(sales_profit_diff_cities(*_four(spark, extract_dir)), "sales_profit_diff_cities", store)


def total_profit_top10_job(spark: SparkSession, extract_dir: str, store: ReportStore | None = None) -> DataFrame:
    return published(total_profit_top10(*_two(spark, extract_dir)), "total_profit_top10", store)


def total_profit_top10_ranked_job(spark: SparkSession, extract_dir: str, store: ReportStore | None = None) -> DataFrame:
    return published(total_profit_top10_ranked(*_two(spark, extract_dir)), "total_profit_top10", store)


def longest_time_span_job(spark: SparkSession, extract_dir: str, store: ReportStore | None = None) -> DataFrame:
    return published(longest_time_span(*_two(spark, extract_dir)), "longest_time_span", store)


def longest_time_span_ranked_job(spark: SparkSession, extract_dir: str, store: ReportStore | None = None) -> DataFrame:
    return published(longest_time_span_ranked(*_two(spark, extract_dir)), "longest_time_span", store)


def sales_lines_by_city_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Store every line joined to its customer's cities as a table for reuse; returns the stored table."""
    path = table_path(new_folder(spark, "lines"), "sales_lines_by_city")
    overwrite_table(sales_lines_by_city(*_four(spark, extract_dir)), path)
    return spark.read.parquet(path)


def product_profit_totals_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return product_profit_totals(*_two(spark, extract_dir))


def product_profit_top10_totals_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return product_profit_top10_totals(*_two(spark, extract_dir))


def product_longest_span_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return product_longest_span(*_two(spark, extract_dir))


def city_profit_totals_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return city_profit_totals(*_four(spark, extract_dir))


def monthly_sales_totals_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return monthly_sales_totals(*_two(spark, extract_dir))


def customer_profit_totals_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return customer_profit_totals(*_two(spark, extract_dir))


def sales_line_profit_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Store every joined line with its measures as a table for reuse; returns the stored table."""
    path = table_path(new_folder(spark, "lines"), "sales_line_profit")
    overwrite_table(sales_line_profit(*_two(spark, extract_dir)), path)
    return spark.read.parquet(path)


def category_profit_totals_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return category_profit_totals(*_two(spark, extract_dir))


def ship_method_totals_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return ship_method_totals(extracts.typed_sales(spark, extract_dir))


def ship_to_city_totals_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return ship_to_city_totals(
        extracts.typed_sales(spark, extract_dir),
        extracts.typed_product(spark, extract_dir),
        extracts.typed_address(spark, extract_dir),
    )


def late_order_lines_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return late_order_lines(extracts.typed_sales(spark, extract_dir))


def order_headers_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return order_headers(extracts.typed_sales(spark, extract_dir))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over the text extracts) stating what the reports return

_PROFIT = "s.unit_price * s.order_gty - p.standard_cost"
_JOINED = "sales_order s JOIN product p ON s.product_id = p.product_id"
_ROUTED = f"{_JOINED} JOIN customer_address l ON s.customer_id = l.customer_id JOIN address a ON l.address_id = a.address_id"

CITY_MONTH_SELECT = f"""
SELECT a.city, {sql_month('s.order_date')} AS order_date_month,
       {sql_money_sum('s.total_due')} AS sum_total_due,
       {sql_money_sum(_PROFIT)} AS sum_profits
FROM {_ROUTED}
GROUP BY 1, 2
"""
"""City-month totals as a SELECT over the typed tables of ``TYPED_TABLES_SQL``."""

JOINED_LINES_SELECT = f"SELECT COUNT(*) AS n FROM {_JOINED}"
"""Number of sales lines joined to product rows, over the typed tables."""

SALES_PROFIT_DIFF_CITIES_SQL = f"""
WITH {TYPED_TABLES_SQL}
{CITY_MONTH_SELECT}
ORDER BY sum_total_due ASC NULLS FIRST
"""

CITY_MONTH_TOTALS_SQL = f"WITH {TYPED_TABLES_SQL} {CITY_MONTH_SELECT}"

CITY_PROFIT_TOTALS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT a.city, COUNT(*) AS lines,
       {sql_money_sum('s.total_due')} AS sum_total_due,
       {sql_money_sum(_PROFIT)} AS sum_profits
FROM {_ROUTED}
GROUP BY 1
"""

MONTHLY_SALES_TOTALS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT {sql_month('s.order_date')} AS order_date_month, COUNT(*) AS lines,
       {sql_money_sum('s.total_due')} AS sum_total_due,
       {sql_money_sum(_PROFIT)} AS sum_profits
FROM {_JOINED}
GROUP BY 1
"""

CUSTOMER_PROFIT_TOTALS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT s.customer_id, COUNT(*) AS lines, COUNT(DISTINCT s.sales_order_id) AS orders,
       {sql_money_sum(_PROFIT)} AS sum_profits
FROM {_JOINED}
GROUP BY 1
"""

PRODUCT_PROFIT_TOTALS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT s.product_id, COUNT(*) AS lines, {sql_money_sum(_PROFIT)} AS total_profit
FROM {_JOINED}
GROUP BY 1
"""

PRODUCT_PROFIT_TOP10_TOTALS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT s.product_id, {sql_money_sum(_PROFIT)} AS total_profit
FROM {_JOINED}
GROUP BY 1
ORDER BY total_profit DESC NULLS LAST, s.product_id
LIMIT 10
"""

PRODUCT_LONGEST_SPAN_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT s.product_id, COUNT(*) AS lines,
       MAX({sql_day_span('s.order_date', 'p.modified_date')}) AS max_date_diff,
       MIN({sql_day_span('s.order_date', 'p.modified_date')}) AS min_date_diff
FROM {_JOINED}
GROUP BY 1
"""

SALES_LINE_PROFIT_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT s.sales_order_detail_id, s.sales_order_id, s.product_id, s.customer_id, s.order_gty,
       s.unit_price, p.standard_cost, {_PROFIT} AS profits,
       {sql_month('s.order_date')} AS order_date_month,
       {sql_day_span('s.order_date', 'p.modified_date')} AS date_diff
FROM {_JOINED}
"""

SALES_LINES_BY_CITY_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT s.sales_order_detail_id, s.customer_id, l.address_id, a.city,
       {sql_month('s.order_date')} AS order_date_month, s.total_due, {_PROFIT} AS profits
FROM {_ROUTED}
"""

TOTAL_PROFIT_TOP10_RANKED_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT s.product_id, {_PROFIT} AS profits
FROM {_JOINED}
ORDER BY profits DESC NULLS LAST, s.product_id
LIMIT 10
"""

LONGEST_TIME_SPAN_RANKED_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT s.sales_order_detail_id, p.modified_date, s.order_date,
       {sql_day_span('s.order_date', 'p.modified_date')} AS date_diff,
       '{DEFAULT_RUN_DATE}' AS execution_date
FROM {_JOINED}
ORDER BY date_diff DESC NULLS LAST, s.sales_order_detail_id, p.modified_date, s.order_date
LIMIT 50
"""

ORDER_HEADERS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT sales_order_id, COUNT(*) AS lines, COUNT(DISTINCT sales_order_detail_id) AS distinct_lines,
       MIN({sql_date('order_date')}) AS order_date,
       MAX(customer_id) AS customer_id, MAX(total_due) AS total_due
FROM sales_order
WHERE sales_order_id IS NOT NULL
GROUP BY 1
"""

CATEGORY_PROFIT_TOTALS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT p.product_category_id, {sql_month('s.order_date')} AS order_date_month, COUNT(*) AS lines,
       {sql_money_sum(_PROFIT)} AS sum_profits
FROM {_JOINED}
GROUP BY 1, 2
"""

SHIP_METHOD_TOTALS_SQL = f"""
WITH {TYPED_TABLES_SQL},
per_order AS (
  SELECT upper(trim(ship_method)) AS ship_method, sales_order_id, COUNT(*) AS n_lines,
         MAX(total_due) AS order_due,
         SUM(unit_price * order_gty) AS revenue
  FROM sales_order GROUP BY 1, 2)
SELECT ship_method, CAST(SUM(n_lines) AS BIGINT) AS lines, COUNT(sales_order_id) AS orders,
       {sql_money_sum('CASE WHEN sales_order_id IS NOT NULL THEN order_due END')} AS order_amount,
       CAST(SUM(revenue) AS DOUBLE) AS line_amount
FROM per_order
GROUP BY 1
"""

LATE_ORDER_LINES_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT {sql_month('order_date')} AS order_date_month, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE {sql_day_span('modified_date', 'order_date')} > {LATE_DAYS}) AS late_lines,
       MAX({sql_day_span('modified_date', 'order_date')}) AS max_lag_days
FROM sales_order
GROUP BY 1
"""

SHIP_TO_CITY_TOTALS_SQL = f"""
WITH {TYPED_TABLES_SQL},
cur_address AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY address_id
              ORDER BY {sql_timestamp('modified_date')} DESC NULLS LAST, rowguid DESC NULLS LAST) AS rn
    FROM address WHERE address_id IS NOT NULL)
  WHERE rn = 1)
SELECT a.city, {sql_month('s.order_date')} AS order_date_month, COUNT(*) AS lines,
       {sql_money_sum('s.total_due')} AS sum_total_due,
       {sql_money_sum(_PROFIT)} AS sum_profits
FROM {_JOINED} JOIN cur_address a ON s.ship_to_address_id = a.address_id
GROUP BY 1, 2
"""
