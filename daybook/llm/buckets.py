"""Compare rows that share a bucket key, in blocks of bounded size, and group what is linked.

Near-duplicate searches put each item into a few buckets, so that items that
may match share one. A bucket with many items is cut into parts by hash, and
each pair of parts is compared on its own: no task ever holds more than two
parts of a bucket, and the pairs themselves are never written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.tables import stored

PART = 1024
"""Items of one bucket in a part."""


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no run of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        if held and keys[0] != held[0].column(key)[-1]:
            yield pa.Table.from_batches(held)
            held = []
        cut = pc.index(keys, keys[-1]).as_py()
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def pairs_of_runs(run: np.ndarray, half: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs to compare within runs, nearest positions first.

    ``run`` is the sorted run of each row. ``half`` is negative where all pairs
    of a run count, else only pairs of different halves do.
    """
    n, step = len(run), 1
    left = np.arange(n - 1)
    while len(left := left[left + step < n]):
        left = left[run[left] == run[left + step]]
        wanted = left[(half[left] < 0) | (half[left] != half[left + step])]
        if len(wanted):
            yield wanted, wanted + step
        step += 1


def stars(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The least position that each of ``n`` rows is linked with, by links between ``i`` and ``j``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def in_parts(rows: DataFrame) -> DataFrame:
    """The rows of each ``bucket``, which has ``n`` of them, dealt into runs of one or two parts of it.

    Replaces ``n`` by ``run`` and ``half``, which is negative in runs of one part, else 0 or 1. A pair of rows shares a run with equal,
    negative halves or one with different halves exactly once. ``item`` tells rows of a bucket apart.
    """
    return (
        rows.withColumn("parts", F.ceil(F.col("n") / PART))
        .withColumn("part", F.pmod(F.xxhash64("item", F.lit(7)), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("run", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
        .withColumn("half", F.expr("case when part < other then 0 when part > other then 1 else -1 end"))
        .drop("n", "parts", "part", "other")
    )


def in_buckets(
    postings: DataFrame, items: DataFrame, compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``compare`` over the items of each bucket that holds two or more.

    ``postings`` has ``bucket`` and ``item``; ``items`` has ``item`` and what is
    compared. ``compare`` gets batches sorted by ``run``, as :func:`in_parts` deals them, where only items of
    different halves are to be compared, or all of them if ``half`` is negative.
    """
    sizes = postings.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    rows = in_parts(postings.join(sizes, "bucket")).join(items, "item").repartition("run").sortWithinPartitions("run", "half", "item")
    return rows.mapInArrow(compare, schema)


def _grouped(edges: DataFrame) -> bool:
    """Whether every item hangs on one root and no root hangs on another."""
    many = edges.groupBy("u").count().where("count > 1").select("u")
    hanging = edges.select(F.col("u").alias("v")).distinct()
    return many.union(edges.join(hanging, "v", "left_semi").select("u")).isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``item`` and ``root`` for every item but the roots: the least item it is connected with.

    ``edges`` has columns ``u`` and ``v``. Alternates two steps until nothing is
    left to do: hang the larger neighbours of each item on its least neighbour,
    then the smaller ones. Each step is stored in the shared folder; their number
    grows with the logarithm of the longest chain.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = stored(edges.distinct(), "links")
    while not _grouped(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = stored(large.distinct(), "links")
        joined = large.join(large.groupBy("u").agg(F.min("v").alias("low")), "u")
        moved = joined.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(joined.select("u", F.col("low").alias("v")).union(moved).distinct(), "links")
    return edges.select(F.col("u").alias("item"), F.col("v").alias("root"))
