"""Pack tokenized examples into training sequences under several limits at once.

Every sequence has room for so many tokens, segments (pieces of examples) and
loss-bearing tokens. Examples are cut only where that fills a sequence. What
is left of them is placed by the dot-product heuristic of vector bin packing:
the next piece is the one that fits and whose needs, as shares of the limits,
have the largest dot product with the room that is left. If none fits, one is cut
to fill the sequence. Each task packs its own rows, so nothing is exchanged.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.tables import table
from daybook.llm.token_ids import encoder
from daybook.llm.words import chunks

POOL = 2048
"""Pieces among which the next one is chosen."""


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


class Packer:
    """Places pieces of examples into numbered sequences.

    A piece is (example, start, end, loss_from): tokens ``start`` to ``end`` of an
    example whose tokens bear loss from ``loss_from`` on. ``placed`` collects
    (example, start, length, sequence, offset).
    """

    def __init__(self, limits: Limits, first_sequence: int) -> None:
        self.limits, self.sequence = limits, first_sequence
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.pool: list[tuple[int, int, int, int]] = []
        self.placed: list[tuple[int, int, int, int, int]] = []

    @staticmethod
    def _fitting(piece: tuple[int, int, int, int], tokens: int, loss: int) -> int:
        """How many tokens from the start of a piece fit."""
        _, start, end, loss_from = piece
        return min(end - start, tokens, max(loss_from - start, 0) + loss)

    def add(self, example: int, tokens: int, loss_from: int) -> None:
        """Take in an example; parts that fill a sequence get one of their own."""
        start = 0
        while start < tokens:
            piece = (example, start, tokens, loss_from)
            length = self._fitting(piece, self.limits.tokens, self.limits.loss_tokens)
            if length == self.limits.tokens:
                self._write([(example, start, length)])
            else:
                self.pool.append((example, start, start + length, loss_from))
            start += length
        if len(self.pool) >= 2 * POOL:
            self.settle(POOL)

    def _write(self, pieces: list[tuple[int, int, int]]) -> None:
        offset = 0
        for example, start, length in pieces:
            self.placed.append((example, start, length, self.sequence, offset))
            offset += length
        self.sequence += 1

    def settle(self, keep: int = 0) -> None:
        """Fill sequences from the pool until at most ``keep`` pieces are left.

        With ``keep`` zero, the last tokens go to sequences as long as a power of
        two, which need no padding.
        """
        pieces = self.pool
        needs = np.array([self._needs(p) for p in pieces], float).reshape(-1, 3) / self.capacity
        free = np.ones(len(pieces), bool)
        left = len(pieces)
        while left > keep:
            room, chosen, length = np.ones(3), [], 0
            while length < self.limits.tokens and left and room[1] > 1e-9:
                fits = free & (needs <= room + 1e-9).all(axis=1)
                last = room[1] < 1.5 / self.limits.segments
                if fits.any() and not last:
                    k = int(np.argmax(np.where(fits, needs @ room, -1.0)))
                else:
                    k = int(np.argmax(np.where(free, needs[:, 0], -1.0)))
                example, start, end, loss_from = pieces[k]
                loss = round(room[2] * self.limits.loss_tokens)
                part = self._fitting(pieces[k], self.limits.tokens - length, loss)
                if not part:
                    break
                chosen.append((example, start, part))
                length += part
                room = room - np.array(self._needs((example, start, start + part, loss_from))) / self.capacity
                if start + part < end:
                    pieces[k] = (example, start + part, end, loss_from)
                    needs[k] = np.array(self._needs(pieces[k])) / self.capacity
                else:
                    free[k] = False
                    left -= 1
            self._finish(chosen, length)
        self.pool = [p for p, f in zip(pieces, free, strict=True) if f]

    @staticmethod
    def _needs(piece: tuple[int, int, int, int]) -> tuple[int, int, int]:
        _, start, end, loss_from = piece
        return end - start, 1, max(0, end - max(start, loss_from))

    def _finish(self, chosen: list[tuple[int, int, int]], length: int) -> None:
        """Write a full sequence, or a shorter one as powers of two."""
        while length:
            size = self.limits.tokens if length >= self.limits.tokens else 1 << (length.bit_length() - 1)
            part, filled = [], 0
            while filled < size:
                example, start, tokens = chosen.pop(0)
                now = min(tokens, size - filled)
                part.append((example, start, now))
                if now < tokens:
                    chosen.insert(0, (example, start + now, tokens - now))
                filled += now
            self._write(part)
            length -= size


def pack(docs: DataFrame, vocabulary: str, limits: Limits | None = None, prompt: str | None = None) -> DataFrame:
    """Cut and pack every row of ``docs``; returns one row for each piece.

    An example is the ids of the column ``prompt``, if one is named, then those of
    ``text``, then id 0. Only ids after the prompt bear loss. ``vocabulary`` is the path of
    a byte-level BPE file of the tokenizers library. Null and empty texts are just
    id 0, and repeated rows are packed as often as they occur. An empty table gives no
    pieces. Returns ``doc_id``, ``start`` and ``length`` (ids of the piece), ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``loss_tokens``.
    """
    limits = limits or Limits()
    with open(vocabulary, encoding="utf-8") as file:
        known = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(known).encode
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        waiting: dict[int, tuple[object, bytes, int]] = {}
        number = 0

        def packed() -> pa.RecordBatch:
            rows = []
            for example, start, length, sequence, offset in packer.placed:
                doc_id, ids, loss_from = waiting[example]
                loss = max(0, start + length - max(start, loss_from))
                crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                rows.append((doc_id, start, length, crc, len(ids) // 4, sequence, offset, loss))
            packer.placed = []
            open_now = {p[0] for p in packer.pool}
            for example in [x for x in waiting if x not in open_now]:
                del waiting[example]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            types = [ids_type] + [pa.int64()] * (len(names) - 1)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
        ids_type = pa.null()
        for part in chunks(batches):
            ids_type = part.column("doc_id").type
            texts = ids_of(part.column("text").to_pylist())
            prompts = ids_of(part.column("prompt").to_pylist()) if prompt else [b""] * len(texts)
            for doc_id, before, ids in zip(part.column("doc_id").to_pylist(), prompts, texts, strict=True):
                waiting[number] = (doc_id, before + ids + bytes(4), len(before) // 4)
                packer.add(number, len(waiting[number][1]) // 4, len(before) // 4)
                number += 1
            yield packed()
        if number:
            packer.settle()
            yield packed()

    columns = [docs["doc_id"], docs["text"], *([docs[prompt].alias("prompt")] if prompt else [])]
    longs = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens")
    return docs.select(*columns).mapInArrow(task, ", ".join([f"doc_id {kind}", *(f"{c} long" for c in longs)]))


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 1024 tokens."""
    return pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
