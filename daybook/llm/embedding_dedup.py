"""Link vectors of the same label whose cosine reaches a threshold.

Each vector is turned by seeded random rotations and keeps only the signs of the
result, its binary code, with one correction factor. Code and factor give an unbiased
estimate of the inner product with any other turned vector, and a bound on its error.

Slices of the codes serve as bucket keys. There are so many of them that a pair right at the
threshold is missed in at most 1 of 7,000 cases, and closer pairs practically never: 64 slices
of 16 signs at a cosine of 0.93, where two signs agree with a chance of 0.88. Slices get
longer with the number of vectors, so that buckets don't. Within a bucket, pairs whose estimate plus bound
is below the threshold are dropped, and the exact cosine decides about the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.buckets import components, in_buckets, pairs_of_runs, stars, whole_runs
from daybook.llm.tables import stored, table
from daybook.llm.words import mix

SIMILARITY = 0.93
MISSED = 1 / 7000
"""Share of the pairs right at the threshold that may be missed."""
BUCKET = 128
"""Different vectors in a bucket for which longer slices don't pay yet."""
CERTAINTY = 5.0
"""Width of the error bound in standard deviations of the estimate."""


class Slices(NamedTuple):
    """How codes are cut: the number of slices and the signs in each, 32 at most."""

    number: int
    signs: int

    @staticmethod
    def for_vectors(n: int, similarity: float) -> Slices:
        """Slices for ``n`` different vectors, of which pairs with this cosine are to be found."""
        signs = min(32, max(16, math.ceil(math.log2(max(1, n) / BUCKET))))
        agree = 1 - math.acos(similarity) / math.pi
        return Slices(max(1, math.ceil(math.log(MISSED) / math.log1p(-(agree**signs)))) if agree < 1 else 1, signs)


@cache
def rotations(size: int, signs: int) -> np.ndarray:
    """Random rotations of vectors of this size, one above the other, with at least a row for each sign."""
    rng = np.random.default_rng(size)
    turns = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-signs // size))]
    return np.vstack(turns)


def _units(column: pa.Array, size: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    # Scaling by the largest component first keeps very large and very small vectors finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _slice_keys(codes: np.ndarray, which: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Bucket keys of code slices: the slice's value and number, and the group."""
    return mix(mix(group.view(np.uint64)) + codes.astype(np.uint64) + (which.astype(np.uint64) << np.uint64(32))).view(np.int64)


def _encode(slices: Slices):
    """A task that gives each vector its code, correction factor and bucket keys."""
    signs = slices.number * slices.signs
    places = 2.0 ** np.arange(slices.signs)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                turned = _units(part.column("vector"), size) @ rotations(size, signs).T
                codes = ((turned[:, :signs] > 0).reshape(-1, *slices) @ places).astype(np.uint32)
                group = part.column("group").to_numpy()
                keys = _slice_keys(codes, np.arange(slices.number), group[:, None])
                yield pa.record_batch(
                    {
                        "item": part.column("item"),
                        "code": pa.array([c.tobytes() for c in codes], pa.binary()),
                        "factor": pa.array(np.abs(turned[:, :size]).sum(axis=1) / np.sqrt(size)),
                        "buckets": pa.array(list(keys), pa.list_(pa.int64())),
                    }
                )

    return task


def _compare(similarity: float, slices: Slices):
    """A task that counts the links of each vector in a run and names the least item it hangs together with."""

    def links(rows: pa.Table, size: int) -> pa.RecordBatch:
        units = _units(rows["vector"].combine_chunks(), size)
        turned = units @ rotations(size, slices.number * slices.signs)[:size].T
        signs = np.where(turned > 0, 1.0, -1.0) / np.sqrt(size)
        factor = rows["factor"].to_numpy()
        bound = CERTAINTY * np.sqrt(np.maximum(0.0, 1 / factor**2 - 1) / max(1, size - 1))
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint32).reshape(-1, slices.number)
        group, bucket = rows["group"].to_numpy(), rows["bucket"].to_numpy()
        copies, item = rows["copies"].to_numpy(), rows["item"].to_numpy()
        count, linked = np.zeros(len(item), np.int64), []
        for i, j in pairs_of_runs(rows["run"].to_numpy(), rows["half"].to_numpy()):
            # A pair may share many buckets; only the first of them counts it.
            first = np.argmax(codes[i] == codes[j], axis=1)
            here = _slice_keys(codes[i, first], first, group[i]) == bucket[i]
            i, j = i[here], j[here]
            estimate = np.einsum("nk,nk->n", signs[i], turned[j]) / factor[i]
            open_ = estimate + bound[i] >= similarity
            i, j = i[open_], j[open_]
            near = np.einsum("nk,nk->n", units[i], units[j]) >= similarity
            i, j = i[near], j[near]
            np.add.at(count, i, copies[j])
            np.add.at(count, j, copies[i])
            linked.append((i, j))
        used = np.flatnonzero(count)
        root = stars(*map(np.concatenate, zip(*linked, strict=True)), len(item)) if linked else np.arange(len(item))
        return pa.record_batch({"u": pa.array(item[used]), "v": pa.array(item[root[used]]), "n": pa.array(count[used])})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "run"):
            sizes = rows["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                yield links(rows.filter(pa.array(sizes == size)), size)

    return task


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the least ``vec_id`` reachable over links, and
    ``kept`` marks the row that has it. A row links with nothing if its label is null or
    its vector is null, empty, zero or holds a null or non-finite component. Only vectors
    of the same length are compared. Equal vectors of a label are compared once and
    counted as often as they occur. An empty table gives an empty result.
    """
    usable = F.expr(
        """label is not null and embedding is not null and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
    )
    rows = vectors.select("vec_id", F.when(usable, F.xxhash64("label", "embedding")).alias("item"), "label", "embedding")
    same = rows.where("item is not null").groupBy("item")
    items = same.agg(
        F.first(F.xxhash64("label")).alias("group"),
        F.first("embedding").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first"),
    )
    items = stored(items.withColumn("size", F.size("vector")), "vectors")
    encoded = items.select("item", "group", "vector", "size")
    slices = Slices.for_vectors(items.count(), similarity)
    codes = stored(encoded.mapInArrow(_encode(slices), "item long, code binary, factor double, buckets array<long>"), "codes")
    postings = codes.select("item", F.explode("buckets").alias("bucket"))
    compared = items.drop("first").join(codes.drop("buckets"), "item")
    links = stored(in_buckets(postings, compared, _compare(similarity, slices), "u long, v long, n long"), "vector-links")

    counts = links.groupBy(F.col("u").alias("item")).agg(F.sum("n").alias("n"))
    roots = components(links.select("u", "v"))
    known = items.select("item", "copies", "first").join(counts, "item", "left").join(roots, "item", "left")
    known = stored(known.withColumn("root", F.coalesce("root", "item")), "vector-groups")
    least = known.groupBy("root").agg(F.min("first").alias("component"))
    known = known.join(least, "root").select(
        "item", "component", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")
    )
    found = rows.select("vec_id", "item").join(known, "item", "left")
    component = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicates among all embeddings."""
    return near_vectors(table(spark, folder, "embeddings"))
