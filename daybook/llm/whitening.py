"""Whiten embeddings: project them on their principal components, each with variance one.

Vectors are first rounded down to a grid of 64 steps to the unit. Sums are then whole numbers, the
same however the rows are spread over tasks. Three passes give the mean, the covariance and the
covariance of the result, which shows how well it is whitened. Each task adds up its own rows,
so the driver receives only matrices of the vectors' size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.spectrum import leading
from daybook.llm.tables import table

COMPONENTS = 32

STEPS = 64
"""Grid steps to the unit."""

LARGEST = 2**48
"""Vectors that reach further, in grid steps, are not used, as sums of them could overflow."""


def _steps(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The vectors of a batch in grid steps, as whole numbers."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * values).astype(np.int64).reshape(-1, size)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            total = _steps(batch.filter(pa.array(sizes == size)), size).sum(axis=0)
            n = np.full(size, np.count_nonzero(sizes == size))
            yield pa.record_batch({"size": pa.array([size] * size, pa.int32()), "place": np.arange(size), "n": n, "total": total})


def _totals(rows: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each entry, for the most common length of vectors."""
    sums = rows.mapInArrow(_sums, "size int, place long, n long, total long").groupBy("size", "place")
    sums = sums.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    size = F.max(F.struct("n", "size"))["size"]
    found = sums.join(sums.agg(size.alias("size")), "size").orderBy("place").collect()
    return (found[0]["n"] if found else 0), [int(r["total"]) for r in found]


def _products(rows: DataFrame, size: int, centred: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of the outer products of all centred vectors with themselves."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = centred(_steps(batch, size))
            total += x.T @ x
        yield pa.record_batch({"slot": np.arange(width * width), "total": total.ravel()})

    sums = rows.mapInArrow(task, "slot long, total double").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros(width * width)
    result[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    return result.reshape(width, width)


def deviations(x: np.ndarray, n: int, total: list[int]) -> list[int | None]:
    """The sum of (n x - total)² over the entries of each row, exact; none where it doesn't fit in 64 bits."""
    size = len(total)
    reach = float(n) * np.abs(x).max(initial=0) + max(map(abs, total))
    if size * reach**2 < 2**62:
        return ((n * x - np.array(total)) ** 2).sum(axis=1).tolist()
    exact = (sum((n * v - t) ** 2 for v, t in zip(row, total, strict=True)) for row in x.tolist())
    return [d if d < 2**63 else None for d in exact]


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, of up to ``components``.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Returns ``vec_id``, ``component`` (from 1, the one with the largest
    variance first), ``n`` (vectors used), ``deviation`` (n² times the squared distance from the mean, in grid steps), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far any covariance of the result is from
    what it should be).

    A vector is left out if it is null, empty or holds entries that are null, not finite or beyond ``LARGEST``, or if its length is not
    the most common one. Repeated rows count as often as they occur. Components without variance are left out, so
    equal vectors, like an empty table, give no rows.
    """
    usable = f"embedding is not null and forall(embedding, x -> x is not null and abs(x) < {LARGEST // STEPS}D and not isnan(x))"
    rows = vectors.select("vec_id", F.expr(f"case when {usable} then embedding end").alias("vector"))
    rows = rows.withColumn("size", F.size("vector")).where("size > 0")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"

    n, total = _totals(rows)
    size = len(total)
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.col("size") == size)
    mean = np.array([t / n for t in total])
    covariance = _products(rows, size, lambda x: x - mean, size) / n
    variance, axes = leading(covariance, components)
    turn = (axes / np.sqrt(variance)[:, None]).T
    width = len(variance)
    error = float(np.abs(_products(rows, size, lambda x: (x - mean) @ turn, width) / n - np.eye(width)).max(initial=0.0))
    explained = variance / np.trace(covariance) if width else variance

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _steps(batch, size)
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), width))),
                    "component": pa.array(np.tile(np.arange(1, width + 1), len(x)), pa.int32()),
                    "n": np.full(len(x) * width, n),
                    "deviation": pa.array(deviations(x, n, total), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), width))),
                    "whitened": ((x - mean) @ turn).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(x) * width, error),
                }
            )

    return rows.mapInArrow(task, schema)


def whiten_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 leading components."""
    return whitened(table(spark, folder, "embeddings"))
