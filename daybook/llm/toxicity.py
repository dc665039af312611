"""Score documents for toxicity after undoing how words were disguised.

Digits and signs for letters, letters set apart and letters repeated are read as a
noisy channel. What a disguised word may stand for forms a lattice of
characters; the Viterbi path under a character trigram model of the corpus is the
restored word. Plain words have a single path and stay as they are.

Restored words are looked up among beginnings of words that stand out in
documents labelled toxic, so that endings that were never seen are covered as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from daybook.llm.line_quality import fold
from daybook.llm.tables import slot_totals, table
from daybook.llm.words import LOWER, chunks, mix, texts_of, words_of

SAMPLE = 20_000
"""Labelled documents to learn from, at most."""
SHORTEST, LONGEST = 4, 7
LEAST = 0.9
"""Beginnings that are less likely to be toxic do not count."""

# The letters that a sign may stand for.
SIGNS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}

_SIGNS_ONLY = re.compile(f"[{re.escape(''.join(SIGNS))}]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<!\S)[^\s.,;:](?:[ ._*-]{1,2}[^\s.,;:]){2,}(?!\w)")
_NODES = re.compile(r"(?P<run>([^\W\d_])\2{2,})|(?P<word>(?:([^\W\d_])(?!\4\4))+)|(?P<sign>.)", re.S)

_CODES = np.zeros(256, np.int32)
_CODES[97:123] = np.arange(1, 27)
_CODES[128:] = 27


class Speller:
    """A character trigram model over a-z, other letters and the space around words."""

    def __init__(self, counts: np.ndarray) -> None:
        counts = counts.reshape(28, 28, 28)
        pairs = counts.sum(axis=0) + 0.5
        pairs /= pairs.sum(axis=1, keepdims=True)
        self.logs = np.log((counts + 20 * pairs) / (counts.sum(axis=2, keepdims=True) + 20)).tolist()

    @staticmethod
    def code(letter: str) -> int:
        """The number of a letter; 0 is the space."""
        return ord(letter) - 96 if "a" <= letter <= "z" else 27 * (letter != " ")

    def restore(self, disguised: str) -> str:
        """The likeliest word behind a disguised one."""
        paths = {(0, 0): (0.0, "")}
        for node in _NODES.finditer(disguised + " "):
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for text, cost in self._readings(node):
                codes = [self.code(x) for x in text]
                for (a, b), (score, so_far) in paths.items():
                    score -= cost
                    for c in codes:
                        score += self.logs[a][b][c]
                        a, b = b, c
                    if (a, b) not in after or score > after[a, b][0]:
                        after[a, b] = (score, so_far + text)
            paths = after
        return max(paths.values())[1].strip()

    @staticmethod
    def _readings(node: re.Match[str]) -> list[tuple[str, float]]:
        """What a part of a disguised word may stand for, and the cost of each reading."""
        if node["word"]:
            return [(node["word"], 0.0)]
        if node["run"]:
            return [(node["run"][0], 0.0), (node["run"][:2], 1.0)]
        sign = node["sign"]
        if sign == " " and node.end() == len(node.string):
            return [(" ", 0.0)]
        # Leaving a sign out shortens the word, which the model rewards; the cost makes up for it.
        return [("", 6.0 if sign in SIGNS else 0.0), *((x, 1.0) for x in SIGNS.get(sign, ""))]


def _trigrams(part: pa.RecordBatch) -> np.ndarray:
    data, _ = texts_of(part.column("text"))
    codes = _CODES[LOWER[data]]
    return np.bincount((codes[:-2] * 28 + codes[1:-1]) * 28 + codes[2:], minlength=28**3) if len(codes) > 2 else np.zeros(28**3)


def restored_words(text: str | None, speller: Speller, known: dict[str, str]) -> set[str]:
    """The different words of a text in lower case, disguised ones also as restored."""
    text = (text or "").lower()
    words = set(_LETTERS.findall(text))
    parts = set(text.split())
    whole = {w.strip(".,;:?\"')").rstrip("(") for w in parts if not w.isalpha()}
    # A leading bracket may stand for a letter or just open a remark.
    odd = whole | {w.lstrip(".,;:?\"'()") for w in whole if w[:1] == "("}
    odd = {w for w in odd if w and not w.isalpha() and (_LETTERS.search(w) or _SIGNS_ONLY.fullmatch(w))}
    odd.update(w for w in parts if _REPEATED.search(w))
    odd.update(m[0] for m in _SPACED.finditer(text))
    for word in odd:
        if word not in known:
            if len(known) > 500_000:
                known.clear()
            known[word] = speller.restore(word)
        words.add(known[word])
    return words


def _beginnings(words: set[str]) -> set[str]:
    """Beginnings of the words, and each whole word with a mark at its end."""
    found = {w[:k] for w in words if len(w) >= SHORTEST for k in range(SHORTEST, min(len(w), LONGEST) + 1)}
    found.update(w + "." for w in words)
    return found


@dataclass
class Terms:
    """Telling word beginnings with the chance that a document with such a word is toxic."""

    chances: dict[str, float]
    usual: float

    def __post_init__(self) -> None:
        self.heads = {term[:3] for term in self.chances}

    def score(self, words: set[str]) -> float:
        """The chance that at least one word makes its document toxic."""
        clean = 1 - self.usual
        for word in words:
            if word[:3] in self.heads:
                found = [self.chances[x] for x in _beginnings({word}) if x in self.chances]
                clean *= 1 - max(found, default=0.0)
        return 1 - clean


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add three keys to each text, of which texts that are nearly alike share at least one."""
    for part in chunks(batches):
        words = words_of(*texts_of(part.column("text")))
        shingles = words.hashes.copy()
        for k in range(1, 5):
            shingles[:-k] = mix(shingles[:-k]) + words.hashes[k:]
        some = words.per_text > 0
        begins = (np.cumsum(words.per_text) - words.per_text)[some]
        for k in range(3):
            least = np.zeros(part.num_rows, np.uint64)
            if len(begins):
                least[some] = np.minimum.reduceat(mix(shingles ^ np.uint64(k + 1)), begins)
            part = part.append_column(f"k{k}", pa.array(least.view(np.int64)))
        yield part


@cache
def _tail(n: int, k: int, p: float) -> float:
    """The chance of ``k`` or more successes in ``n`` trials."""
    if p >= 1:
        return 1.0
    ways = (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) for i in range(k, n + 1))
    return sum(math.exp(w + i * math.log(p) + (n - i) * math.log1p(-p)) for i, w in enumerate(ways, k))


def learn_terms(docs: DataFrame, labels: DataFrame, speller: Speller) -> Terms:
    """Find the beginnings of words that occur almost only in toxic documents.

    Of labelled documents that are nearly alike, one is read, as their words do not occur
    independently. Among many rare beginnings, some are telling by chance. How many is known
    from how often beginnings of the same frequency occur, and lowers their chances.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", F.col("toxic").cast("int"))
    texts = texts.mapInArrow(_sketch, "text string, toxic int, k0 long, k1 long, k2 long")
    for key in ("k0", "k1", "k2"):
        texts = texts.dropDuplicates([key])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [Counter[str](), Counter[str]()]
        restored: dict[str, str] = {}
        for part in chunks(batches):
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                seen[toxic > 0].update(_beginnings(restored_words(text, speller, restored)))
                seen[toxic > 0][""] += 1
        for toxic in (0, 1):
            n = np.array(list(seen[toxic].values()), np.int64)
            rows = {"term": pa.array(seen[toxic], pa.string()), "clean": n * (1 - toxic), "toxic": n * toxic}
            yield pa.record_batch({k: pa.array(v) for k, v in rows.items()})

    counted = texts.mapInArrow(task, "term string, clean long, toxic long").groupBy("term")
    counted = counted.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist()
    total = counted.where("term = ''").first()
    if total is None or not total.toxic:
        counted.unpersist()
        return Terms({}, 0.01)
    usual = total.toxic / (total.clean + total.toxic)
    counted = counted.where("term <> ''")
    frequent = counted.groupBy((F.col("clean") + F.col("toxic")).alias("n")).agg(F.count("*").alias("terms"))
    alike = {r.n: r.terms for r in frequent.collect()}
    telling = counted.where("toxic >= 2 and toxic >= 0.8 * (clean + toxic)").collect()
    counted.unpersist()
    like = Counter(r.clean + r.toxic for r in telling)
    chances = {}
    for r in telling:
        n = r.clean + r.toxic
        by_chance = alike.get(n, 0) * _tail(n, math.ceil(0.8 * n), usual) / like[n]
        chance = (1 - by_chance) * r.toxic / (n + 0.1)
        if chance >= LEAST:
            chances[r.term] = chance
    return Terms(chances, min(usual, 0.1))


def scored(docs: DataFrame, speller: Speller, terms: Terms) -> DataFrame:
    """``docs`` with a column ``score``, the chance that a text is toxic.

    Reads only ``text``. Null and empty texts get the score of a text without telling words. A
    column of the name ``score`` is replaced. An empty table gives an empty result.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored: dict[str, str] = {}
        for part in chunks(batches):
            scores = [terms.score(restored_words(text, speller, restored)) for text in part.column("text").to_pylist()]
            yield part.append_column("score", pa.array(scores, pa.float64()))

    docs = docs.drop("score")
    return docs.mapInArrow(task, StructType([*docs.schema, StructField("score", DoubleType())]))


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two of three folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    speller = Speller(slot_totals(docs.select("text"), 28**3, _trigrams))
    scores = scored(docs, speller, learn_terms(docs, labels, speller))
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
