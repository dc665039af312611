"""Score documents for quality with a linear-chain conditional random field over their lines.

The field labels each line good or bad from the looks of the line and of the lines beside
it, and from the labels of its neighbours. Its forward-backward marginals, weighted
by the length of the lines, give the share of a document that is good; a
logistic curve turns that into the probability that the document is.

Only whole documents are labelled, so a line is taught the label of its document.
The model learns from a bounded sample of labelled documents and scores all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from daybook.llm.chains import backward, forward, moves
from daybook.llm.tables import table
from daybook.llm.words import chunks, texts_of, words_of

SAMPLE = 4000
"""Labelled documents to learn from, at most."""
SAMPLE_CHARS = 20_000
"""Longer documents are not learned from."""
ROUNDS = 200

_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>{}[]()=+/\\_~^@",
    b"!?",
    b".,;:",
    bytes(range(128, 256)),
)
_MASKS = np.zeros((256, len(_CLASSES)), np.float32)
for _k, _class in enumerate(_CLASSES):
    _MASKS[list(_class), _k] = 1


@dataclass
class Lines:
    """The lines with a word of several texts: what they look like and how long they are."""

    looks: np.ndarray
    chars: np.ndarray
    per_text: np.ndarray

    @property
    def begins(self) -> np.ndarray:
        return (np.cumsum(self.per_text) - self.per_text)[self.per_text > 0]

    @property
    def sizes(self) -> np.ndarray:
        return self.per_text[self.per_text > 0]


def lines_of(column: pa.Array) -> Lines:
    """Describe the lines of a text column."""
    words = words_of(*texts_of(column))
    texts, n = len(column), len(words.starts)
    if not n:
        return Lines(np.zeros((0, 3 * (len(_CLASSES) + 4) + 1)), np.zeros(0), np.zeros(texts, np.int64))
    new = np.zeros(len(words.data), bool)
    new[1:] = words.data[:-1] == 10
    new[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    numbered = np.cumsum(new, dtype=np.int32)[words.starts]
    first = np.flatnonzero(np.diff(numbered, prepend=0))
    count = np.diff(first, append=n)
    begin = words.starts[first]
    chars = np.diff(begin, append=len(words.data)).astype(float)
    shares = [np.add.reduceat(_MASKS[:, k][words.data], begin) / chars for k in range(len(_CLASSES))]

    # How many of a line's words are different: sort their hashes within each line.
    row = np.repeat(np.arange(len(first)), count).astype(np.uint64)
    key = np.sort((row << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    fresh = np.diff(key, prepend=key[0] + np.uint64(1)) != 0
    different = np.bincount((key[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(first)) / count

    again = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    again = np.bincount(row[1:][again].astype(np.int64), minlength=len(first)) / count

    own = np.column_stack([*shares, different, again, np.log1p(count), np.minimum(chars / count, 40) / 10])
    text = words.text[first]
    per_text = np.bincount(text, minlength=texts)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = text[1:] == text[:-1]
    before[1:][same] = own[:-1][same]
    after[:-1][same] = own[1:][same]
    return Lines(np.column_stack([own, before, after, np.ones(len(own))]), chars, per_text)


@dataclass
class Field:
    """A trained field: states are 0 for a bad line and 1 for a good one."""

    weights: np.ndarray
    move: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    empty: float = 0.5

    def _emit(self, looks: np.ndarray) -> np.ndarray:
        good = 1 / (1 + np.exp(-np.clip(looks @ self.weights, -30, 30)))
        return np.column_stack([1 - good, good])

    def share_good(self, lines: Lines) -> np.ndarray:
        """The share of each text that is in good lines; not a number for texts without any."""
        emit = self._emit(lines.looks)
        seen, chance = forward(emit, np.ones(2), self.move, lines.begins, lines.sizes)
        good = (seen * backward(emit, self.move, chance, lines.begins, lines.sizes))[:, 1]
        share = np.full(len(lines.per_text), np.nan)
        if len(good):
            total = np.add.reduceat(lines.chars, lines.begins)
            share[lines.per_text > 0] = np.add.reduceat(good * lines.chars, lines.begins) / total
        return share

    def score(self, lines: Lines) -> np.ndarray:
        """The probability that each text is good."""
        share = self.share_good(lines)
        score = 1 / (1 + np.exp(-(self.slope * share + self.offset)))
        return np.where(np.isnan(share), self.empty, score)


def train(lines: Lines, labels: np.ndarray) -> Field:
    """Fit a field by gradient steps on the conditional likelihood of the lines' labels."""
    empty = float((labels.sum() + 1) / (len(labels) + 2))
    field = Field(np.zeros(lines.looks.shape[1]), np.ones((2, 2)), empty=empty)
    if not len(lines.looks):
        return field
    taught = np.repeat(labels, lines.per_text).astype(int)
    begins, sizes = lines.begins, lines.sizes
    inside = np.ones(len(taught), bool)
    inside[begins] = False
    to = np.flatnonzero(inside)
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (taught[to - 1], taught[to]), 1)

    spread = lines.looks.std(axis=0)
    spread[spread < 1e-6] = 1.0
    scaled = lines.looks / spread
    weights, log_move = np.zeros(scaled.shape[1]), np.zeros((2, 2))
    speeds = [np.zeros_like(weights), np.zeros_like(log_move)]
    for _ in range(ROUNDS):
        field.weights, field.move = weights / spread, np.exp(log_move)
        emit = field._emit(lines.looks)
        seen, chance = forward(emit, np.ones(2), field.move, begins, sizes)
        ahead = backward(emit, field.move, chance, begins, sizes)
        slopes = [
            scaled.T @ (taught - (seen * ahead)[:, 1]) / len(taught) - 1e-4 * weights,
            (seen_moves - moves(emit, field.move, seen, chance, ahead, begins)) / len(taught) - 1e-3 * log_move,
        ]
        for speed, slope, value in zip(speeds, slopes, (weights, log_move), strict=True):
            speed *= 0.9
            speed += slope
            value += 0.5 * speed
    field.weights, field.move = weights / spread, np.exp(log_move)

    # The curve from the good share to the document's label, by Newton's method.
    share = field.share_good(lines)
    known = ~np.isnan(share)
    x = np.column_stack([share[known], np.ones(known.sum())])
    curve = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (labels[known] - p) - 0.01 * curve
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    field.slope, field.offset = map(float, curve)
    return field


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, chars: int) -> pa.Table:
    """``text`` and ``label`` of at most ``size`` labelled documents, drawn by a hash of their id."""
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    # The sample has a fixed bound, so every task can hold it.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where(F.length("text") <= chars)
    rows = rows.orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(size)
    return rows.select("text", F.col("label").cast("int")).toArrow()


def trained(docs: DataFrame, labels: DataFrame) -> Field:
    """A field trained on the labelled documents: ``labels`` has ``doc_id`` and ``quality`` (0 or 1)."""
    sample = labelled_sample(docs, labels, "quality", SAMPLE, SAMPLE_CHARS)
    return train(lines_of(sample["text"].combine_chunks()), sample["label"].to_numpy())


def scored(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with a column ``score``, the probability of good quality.

    Reads only ``text``. Null texts, and others without a word, get the share of good
    documents among those learned from. A column of the name ``score`` is replaced. An
    empty table gives an empty result.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            yield part.append_column("score", pa.array(field.score(lines_of(part.column("text")))))

    docs = docs.drop("score")
    return docs.mapInArrow(task, StructType([*docs.schema, StructField("score", DoubleType())]))


def kept_good(docs: DataFrame, field: Field, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is good with a chance of at least ``least``, all columns as they are."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            yield part.filter(pa.array(field.score(lines_of(part.column("text"))) >= least))

    return docs.mapInArrow(task, docs.schema)


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of two of three folds."""
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scores = scored(docs, trained(docs, labels))
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
