"""Group documents whose SimHash fingerprints differ in a few bits.

A fingerprint has 64 bits. Bit b is set if it is set in over half of the XXH64
hashes of the text's word shingles. Equal fingerprints are grouped first, so a
text that many documents copy is compared once. Two fingerprints that differ in
at most ``bits`` places agree in all of ``BLOCKS - bits`` of their BLOCKS equal
blocks, so they share a bucket. Within a bucket, a table of Hamming distances to
fixed reference fingerprints discards pairs: by the triangle inequality, no
coordinate of two close fingerprints differs by more than ``bits``. The exact
distance of the survivors decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.buckets import components, in_buckets, pairs_of_runs, stars, whole_runs
from daybook.llm.tables import stored, table
from daybook.llm.words import chunks

SHINGLE = 3
BITS = 2
SEED = 42
PIVOTS = np.random.default_rng(9).integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.arange(16, dtype=np.uint64) % 2
"""The reference fingerprints."""


def _shingles(text: str | None, width: int) -> list[bytes]:
    # Lowering and splitting bytes touches only A-Z and the six ASCII white-space characters.
    words = (text or "").encode().lower().split()
    if len(words) <= width:
        return [b" ".join(words)] if words else []
    return [b" ".join(x) for x in zip(*(words[k:] for k in range(width)), strict=False)]


def fingerprints(texts: list[str | None], width: int = SHINGLE) -> np.ndarray:
    """The fingerprint of each text as an unsigned 64-bit number; a text without words has zero."""
    digest, hashed, counts = xxhash.xxh64_digest, [], []
    for text in texts:
        shingles = _shingles(text, width)
        hashed += [digest(x, SEED) for x in shingles]
        counts.append(len(shingles))
    counts = np.array(counts)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        begins = (np.cumsum(counts) - counts)[some]
        bits = np.unpackbits(np.frombuffer(b"".join(hashed), np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > counts[some, None], axis=1).view(">u8")[:, 0]
    return out


def _fingerprint_task(width: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            found = fingerprints(part.column("text").to_pylist(), width)
            yield part.select(["doc_id", "row"]).append_column("item", pa.array(found.view(np.int64)))

    return task


def _compare(bits: int):
    """A task that links fingerprints in the same run that differ in at most ``bits`` bits."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "run"):
            codes = rows["item"].to_numpy().view(np.uint64)
            pivots = np.bitwise_count(codes[:, None] ^ PIVOTS).astype(np.int8)
            linked = []
            for i, j in pairs_of_runs(rows["run"].to_numpy(), rows["half"].to_numpy()):
                for k in range(len(PIVOTS)):
                    near = np.abs(pivots[i, k] - pivots[j, k]) <= bits
                    i, j = i[near], j[near]
                near = np.bitwise_count(codes[i] ^ codes[j]) <= bits
                linked.append((i[near], j[near]))
            if linked:
                root = stars(*map(np.concatenate, zip(*linked, strict=True)), len(codes))
                moved = np.flatnonzero(root != np.arange(len(root)))
                items = rows["item"].to_numpy()
                yield pa.record_batch({"u": pa.array(items[moved]), "v": pa.array(items[root[moved]])})

    return task


def _buckets(bits: int) -> list[str]:
    """SQL for the bucket keys of a fingerprint: the blocks that are left when ``bits`` blocks may differ."""
    blocks = bits + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << b for b in range(low, high)) for low, high in pairwise(edges)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (sum(x) for x in combinations(masks, blocks - bits))]
    return [f"xxhash64({k}, item & {m}L)" for k, m in enumerate(signed)]


def _fingerprinted(docs: DataFrame, shingle: int) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    return stored(docs.mapInArrow(_fingerprint_task(shingle), f"doc_id {kind}, row long, item long"), "fingerprints")


def _firsts(docs: DataFrame, bits: int) -> DataFrame:
    """``item`` and ``first`` for every fingerprint: the least ``doc_id`` and ``row`` of its group."""
    items = stored(docs.groupBy("item").agg(F.min(F.struct("doc_id", "row")).alias("first")), "distinct-fingerprints")
    postings = items.select("item", F.explode(F.array(*map(F.expr, _buckets(bits)))).alias("bucket"))
    edges = in_buckets(postings, items.select("item"), _compare(bits), "u long, v long")
    known = items.join(components(edges), "item", "left").withColumn("root", F.coalesce("root", "item"))
    known = stored(known, "grouped-fingerprints")
    return known.drop("first").join(known.groupBy("root").agg(F.min("first").alias("first")), "root")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` that can be reached over fingerprints
    that differ in at most ``bits`` bits; a null id comes before all others. Null and
    empty texts have fingerprint zero and are linked like any other. Columns other
    than ``doc_id`` and ``text`` are ignored. An empty table gives an empty result.
    """
    docs = _fingerprinted(docs, shingle)
    digits = F.lower(F.lpad(F.hex("item"), 16, "0")).alias("fingerprint")
    return docs.join(_firsts(docs, bits), "item").select("doc_id", digits, F.col("first.doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the least ``doc_id``.

    Rows that share this ``doc_id`` are told apart by a hash of their text. Of rows
    that are equal in both, one stays.
    """
    firsts = stored(_firsts(_fingerprinted(docs, shingle), bits).select("first.row").distinct(), "kept-rows")
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    return keyed.join(firsts, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and group of near-duplicates of every document."""
    return near_duplicates(table(spark, folder, "documents"))
