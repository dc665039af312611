"""How many units of each product will be ordered in the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.measures import month_bucket
from daybook.operators.versions import current_sales_lines
from daybook.plans import extracts

FIRST_MONTH = "2022-06-01"
MONTHS = 3
FADING = 0.9
"""Weight of a month's demand against that of the month after it."""
LEVEL_MONTHS = 3
"""Recent months whose average is the level that the forecast keeps."""


def product_demand_forecast(sales: DataFrame, first_month: str = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Units per product for ``months`` months from ``first_month``, learned from the lines dated before it.

    Single products sell too few units a month for a trend of their own. So the forecast
    takes the recent level of all demand and splits it by each product's share, in which
    older months fade. Every product ordered before ``first_month`` gets a forecast, 0 at least.
    """
    start = F.lit(first_month).cast("date")
    lines = current_sales_lines(sales, "product_id", "order_date", "order_gty")
    past = lines.withColumn("month", month_bucket("order_date")).where(F.col("month") < start)
    age = F.round(F.months_between(start, "month")).cast("int")
    demand = past.groupBy("product_id", age.alias("age")).agg(F.coalesce(F.sum("order_gty"), F.lit(0)).alias("units"))
    products = demand.groupBy("product_id").agg(
        F.sum(F.col("units") * F.pow(F.lit(FADING), "age")).alias("faded"),
        F.sum(F.when(F.col("age") <= LEVEL_MONTHS, F.col("units")).otherwise(0)).alias("recent"),
    )
    level = products.agg((F.sum("recent") / LEVEL_MONTHS / F.nullif(F.sum("faded"), F.lit(0.0))).alias("level"))
    units = F.greatest(F.coalesce(F.col("faded") * F.col("level"), F.lit(0.0)), F.lit(0.0))
    ahead = F.explode(F.sequence(start, F.add_months(start, months - 1), F.expr("interval 1 month")))
    return (
        products.where("product_id is not null")
        .crossJoin(F.broadcast(level))  # a single row
        .select("product_id", ahead.alias("month"), units.alias("units"))
    )


def product_demand_forecast_job(spark: SparkSession, extract_dir: str) -> DataFrame:
    return product_demand_forecast(extracts.typed_sales(spark, extract_dir))
