"""Pack whole documents into training sequences by the sum of squares of open gaps.

Only documents longer than a sequence are cut. Sequences with the same room left
form one gap class, and a piece goes where the squared sizes of these classes add up to the
least. That keeps room of every length at hand for the pieces still to come.

Pieces are dealt by hash into groups of bounded size, and each group is packed on its own,
longest pieces first. A group knows how many sequences its tokens fill at least, and
opens more only for a piece that fits nowhere. So hardly a sequence is lost to a group,
whatever the number of documents or input files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import stored, table
from daybook.llm.token_ids import encoder
from daybook.llm.words import chunks

GROUP = 50_000
"""Pieces that are packed together, on average."""


def places(lengths: list[int], room: int) -> Iterator[tuple[int, int]]:
    """A sequence number and an offset in it for each piece, in the order given.

    No piece is longer than ``room``, the tokens of a sequence.
    """
    least = -(-sum(lengths) // room)
    gaps: list[list[int]] = [[] for _ in range(room + 1)]
    sizes = np.zeros(room + 1, np.int64)
    used = 0
    for length in lengths:
        # Moving a sequence from gap g to gap g - length changes the sum of squares by twice this, plus a constant.
        change = (sizes[: room - length + 1] - sizes[length:]).astype(float)
        change[0] = -sizes[length] - 0.5  # A full sequence has no gap and counts no more.
        change[sizes[length:] == 0] = np.inf
        if used < least or np.isinf(change).all():
            change[-1] = sizes[room - length] - 0.5  # A new sequence had no gap that counted.
        gap = int(np.argmin(change)) + length
        if gaps[gap]:
            sequence = gaps[gap].pop()
            sizes[gap] -= 1
        else:
            sequence = used
            used += 1
        if gap > length:
            gaps[gap - length].append(sequence)
            sizes[gap - length] += 1
        yield sequence, room - gap


def pieces(docs: DataFrame, vocabulary: str, room: int) -> DataFrame:
    """The ids of every text, then id 0, cut from the end into pieces of ``room`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. Only the first piece of a document can be shorter.
    """
    with open(vocabulary, encoding="utf-8") as file:
        known = file.read()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(known).encode
        for part in chunks(batches):
            texts = [ids + bytes(4) for ids in ids_of(part.column("text").to_pylist())]
            row, cuts = [], []
            for number, ids in enumerate(texts):
                tokens = len(ids) // 4
                ends = range((tokens - 1) % room + 1, tokens + 1, room)
                row += [number] * len(ends)
                cuts += [(k, max(0, end - room), end, zlib.crc32(ids[4 * max(0, end - room) : 4 * end])) for k, end in enumerate(ends)]
            piece, start, end, crc = np.array(cuts, np.int64).T
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, (start, end - start, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(task, schema)


def pack_whole(docs: DataFrame, vocabulary: str, room: int = 2048) -> DataFrame:
    """Place every row of ``docs`` into sequences of at most ``room`` tokens; one row for each piece.

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers library. To the columns of
    :func:`pieces` it adds ``sequence_id``, negative where a piece fills its sequence, and ``offset``. Null and empty
    texts are just id 0, repeated rows are packed as often as they occur, and columns other than ``doc_id``
    and ``text`` are ignored. An empty table gives no pieces.
    """
    cut = stored(pieces(docs, vocabulary, room).withColumn("row", F.monotonically_increasing_id()), "pieces")
    short = cut.where(F.col("length") < room)
    groups = max(1, round(short.count() / GROUP))

    def placed(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("row", "ascending")])
        sequence, offset = np.array(list(places(group["length"].to_pylist(), room)), np.int64).T
        sequence += group["dealt"][0].as_py() << 32
        return group.drop(["row", "dealt"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    full = cut.where(F.col("length") == room).withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")})
    columns = [c for c in full.columns if c != "row"]
    dealt = short.withColumn("dealt", F.pmod(F.xxhash64("row"), F.lit(groups)))
    schema = full.select(*columns).schema
    return dealt.groupBy("dealt").applyInArrow(placed, schema).union(full.select(*columns))


def pack_whole_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed whole into sequences of at most 2048 tokens."""
    return pack_whole(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
