"""Shared pieces of the corpus operators: stored intermediate tables and bounded totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.words import CHUNK_BYTES, chunks
from daybook.sources.warehouse import new_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own tasks.
    """
    path = new_folder(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def slot_totals(
    docs: DataFrame, slots: int, count: Callable[[pa.RecordBatch], np.ndarray], size: int = CHUNK_BYTES, text: str = "text"
) -> np.ndarray:
    """Add up a vector of ``slots`` numbers over all rows of ``docs``.

    ``count`` gives the vector of a slice of rows with about ``size`` bytes in the column ``text``. Each task adds up its own
    slices before anything is exchanged, and the driver receives one number a
    slot, however large the corpus is.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots)
        for part in chunks(batches, text, size):
            total += count(part)
        used = np.flatnonzero(total)
        yield pa.record_batch({"slot": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    rows = docs.mapInArrow(task, "slot int, n double").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(slots)
    total[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return total
