"""Score texts with a hidden Markov language model.

Each word belongs to one of a fixed number of classes, by its first letters. A
hidden state gives a class, and the class gives the word by its frequency in the
training texts. One more token ends each text. Each class also keeps a little
probability for a word that was never seen, so that the probabilities of all texts add up to one.

Every Baum-Welch round counts over all training texts, added up across the cluster, and
rounds follow until the texts get hardly likelier. The scaled
forward recursion gives the exact probability of each whole text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.chains import expected, forward
from daybook.llm.line_quality import fold
from daybook.llm.tables import slot_totals, stored, table
from daybook.llm.words import SPACE, chunks, mix, texts_of, words_of

STATES = 8
CLASSES = 4096
"""Classes of words; one more is for the end of a text."""
LETTERS = 4
"""Bytes at the beginning of a word that decide its class."""
SETTLED = 1e-6
"""Training ends when a round adds less to the mean log10 probability of a token."""
STRETCH = 512
"""Training reads longer texts in stretches of so many tokens."""
FREQUENT = 1 << 19
"""Words whose counts every task holds (6 MB); those of the others are joined."""
BYTES = 4_000_000
SLICE = 1 << 19
"""Tokens that a training task reads at a time."""

END = np.uint64(0x9E3779B97F4A7C15)
"""The hash of the token that ends a text."""


@dataclass
class Tokens:
    """The tokens of several texts, one text after the other."""

    hashes: np.ndarray
    classes: np.ndarray
    sizes: np.ndarray

    @property
    def begins(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


def tokens_of(column: pa.Array) -> Tokens:
    """Words with A-Z in lower case, and the end of each text."""
    words = words_of(*texts_of(column), lower=True)
    stop = words.bounds[1:][words.text]
    data = np.concatenate([words.data, np.zeros(LETTERS, np.uint8)])
    head, inside = np.zeros(len(words.starts), np.uint64), np.ones(len(words.starts), bool)
    for k in range(LETTERS):
        letter = data[words.starts + k]
        inside &= (words.starts + k < stop) & ~SPACE[letter]
        head |= (letter * inside).astype(np.uint64) << np.uint64(8 * k)
    classes = (mix(head) % np.uint64(CLASSES)).astype(np.int32)
    ends = np.cumsum(words.per_text)
    return Tokens(np.insert(words.hashes, ends, END), np.insert(classes, ends, CLASSES), words.per_text + 1)


@dataclass
class Model:
    """State probabilities: of the first state, of the next one, and of the classes that each gives."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def random() -> Model:
        rng = np.random.default_rng(11)
        emit = rng.dirichlet(np.full(CLASSES + 1, 5.0), STATES)
        move = np.full((STATES, STATES), 0.05 / STATES) + 0.95 * np.eye(STATES)
        return Model(np.full(STATES, 1 / STATES), move, emit)

    @staticmethod
    def of_counts(counts: np.ndarray) -> Model:
        """The likeliest model for expected counts, which are smoothed a little."""
        start, move, emit = np.split(counts, [STATES, STATES + STATES**2])
        start, move = start + 0.1, move.reshape(STATES, STATES) + 0.1
        emit = emit.reshape(STATES, -1)
        emit = emit + 0.5 * (emit.sum(axis=0) + 0.5) / (emit.sum() + 1) * STATES
        return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))

    def log10(self, tokens: Tokens) -> np.ndarray:
        """The log probability of each text's classes."""
        _, chance = forward(
            self.emit.T.astype(np.float32)[tokens.classes],
            self.start.astype(np.float32),
            self.move.astype(np.float32),
            tokens.begins,
            tokens.sizes,
        )
        return np.add.reduceat(np.log10(chance.astype(float)), tokens.begins) if len(chance) else np.zeros(0)

    def counts(self, part: pa.RecordBatch) -> np.ndarray:
        """Expected starts, moves and classes given by each state, and the log probability of all stretches."""
        data, bounds = texts_of(part["classes"])
        start, move, emit = (x.astype(np.float32) for x in (self.start, self.move, self.emit))
        bounds = bounds // 2
        started, moved, given, log = expected(data.view(np.int16), bounds[:-1], np.diff(bounds), start, move, emit)
        return np.concatenate([started, moved.ravel(), given.ravel(), [log]])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The classes of all texts in stretches, two bytes for each token."""
    for part in chunks(batches, size=BYTES):
        tokens = tokens_of(part["text"])
        pieces = -(-tokens.sizes // STRETCH)
        place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sizes = np.minimum(np.repeat(tokens.sizes, pieces) - STRETCH * place, STRETCH)
        offsets = np.concatenate([[0], 2 * np.cumsum(sizes)]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens.classes.astype(np.int16))]
        yield pa.record_batch({"classes": pa.Array.from_buffers(pa.binary(), len(sizes), buffers)})


def train(docs: DataFrame) -> Model:
    """Train on every text of ``docs`` until another round makes them hardly likelier; a null text is empty."""
    stretches = stored(docs.select("text").mapInArrow(_stretches, "classes binary"), "word-classes")
    size = STATES + STATES**2 + STATES * (CLASSES + 1) + 1
    model, before = Model.random(), -math.inf
    while True:
        totals = slot_totals(stretches, size, model.counts, 2 * SLICE, "classes")
        model = Model.of_counts(totals[:-1])
        # Each token is given by one state.
        likely = totals[-1] / max(1.0, totals[STATES + STATES**2 : -1].sum())
        if likely < before + SETTLED:
            return model
        before = likely


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of the different words in each large slice of texts."""
    for part in chunks(batches, size=4 * BYTES):
        pieces = [tokens_of(x["text"]) for x in chunks(iter([part]))]
        hashes, first, n = np.unique(np.concatenate([x.hashes for x in pieces]), return_index=True, return_counts=True)
        classes = np.concatenate([x.classes for x in pieces])[first]
        yield pa.record_batch({"word": hashes.view(np.int64), "class": pa.array(classes), "n": n})


def scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Base and model scores for every row of ``docs``, both learned from the texts of ``training``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training texts hold), ``train_tokens``,
    ``base_score`` (log10 probability by word counts with one added) and ``score`` (by the
    hidden Markov model). Only ``doc_id`` and ``text`` are read. Null and empty texts have the
    end token alone. An empty table gives an empty result.
    """
    counted = training.select("text").mapInArrow(_count_words, "word long, class int, n long")
    counted = stored(counted.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")), "word-counts")
    by_class = counted.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens, vocabulary = sum(r.n for r in by_class), sum(r.words for r in by_class)
    room = np.zeros(CLASSES + 1)
    for r in by_class:
        room[r["class"]] = math.log10(r.n + r.words + 1)
    base = math.log10(tokens + vocabulary + 1)
    model = train(training)

    often = counted.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").toArrow()
    order = np.argsort(often["word"].to_numpy())
    # The tasks read these arrays from one broadcast copy on each machine.
    held = docs.sparkSession.sparkContext.broadcast(
        (often["word"].to_numpy()[order], np.log10(often["n"].to_numpy()[order] + 1.0).astype(np.float32))
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs = held.value
        row = TaskContext.get().partitionId() << 40
        for part in chunks(batches, size=BYTES):
            found = tokens_of(part["text"])
            hashes = found.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
            known = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
            add = np.where(known, logs[at], 0.0) if len(words) else np.zeros(len(hashes))
            begins = found.begins
            rare = np.add.reduceat(~known, begins, dtype=np.int64)
            offsets = np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)
            columns = {
                "row": pa.array(np.arange(row, row + part.num_rows)),
                "doc_id": part["doc_id"],
                "n_tokens": pa.array(found.sizes),
                "known": pa.array(found.sizes - rare),
                "logs": pa.array(np.add.reduceat(add, begins, dtype=float)),
                "path": pa.array(model.log10(found) - np.add.reduceat(room[found.classes], begins)),
                "rare": pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[~known])),
            }
            row += part.num_rows
            yield pa.record_batch(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, known long, logs double, path double, rare array<long>"
    texts = stored(docs.select("doc_id", "text").mapInArrow(task, schema), "text-scores")
    rare = texts.select("row", F.explode("rare").alias("word")).join(counted.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return (
        texts.drop("rare")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (logs - F.col("n_tokens") * base).alias("base_score"),
            (logs + F.col("path")).alias("score"),
        )
    )


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned from six of seven folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    scores = scored(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
