"""Exact scores by rank, such as fifths of all customers, without ordering all rows in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_ERROR = 0.001
"""Error of the approximate quantiles that narrow the search, as a share of the rows."""


def share_limits(df: DataFrame, value: Column, parts: int) -> list[float]:
    """For each k below ``parts``: the value that a row exceeds if at least k/``parts`` of the rows have smaller ones.

    ``value`` must be a double and never NULL. The limits are exact: approximate quantiles
    give a range around each, and only different values in that range, under 1% of the
    rows, are put in order. Without rows there are no limits.
    """
    values = df.select(value.alias("value"))
    n = values.count()
    if not n:
        return []
    ranks = [-(-k * n // parts) for k in range(1, parts)]
    margin = 2 * QUANTILE_ERROR + 2 / n
    around = [min(max(r / n + side * margin, 0.0), 1.0) for r in ranks for side in (-1, 1)]
    found = values.approxQuantile("value", around, QUANTILE_ERROR)
    ranges = [(k, r, found[2 * k], found[2 * k + 1]) for k, r in enumerate(ranks)]
    ranges = df.sparkSession.createDataFrame(ranges, "k int, rank long, low double, high double")
    sizes = values.groupBy("value").agg(F.count("*").alias("rows"))
    # All values below a range are one group, which comes first in it.
    in_range = (
        sizes.join(F.broadcast(ranges), F.col("value") <= F.col("high"))
        .groupBy("k", "rank", F.when(F.col("value") >= F.col("low"), F.col("value")).alias("value"))
        .agg(F.sum("rows").alias("rows"))
    )
    reached = F.sum("rows").over(Window.partitionBy("k").orderBy(F.asc_nulls_first("value")))
    limits = in_range.withColumn("reached", reached).where("reached >= rank").groupBy("k").agg(F.min("value"))
    return [limit for _, limit in sorted(limits.collect())]


def share_score(df: DataFrame, value: Column, parts: int = 5) -> Column:
    """1 plus the whole part of ``parts`` times the share of rows in ``df`` with a smaller value; equal values score alike."""
    exceeded = [(value > F.lit(limit)).cast("int") for limit in share_limits(df, value, parts)]
    return reduce(lambda a, b: a + b, exceeded, F.lit(1))
