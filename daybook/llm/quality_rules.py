"""Keep documents that read like trusted text, by plain rules and an n-gram likelihood ratio.

Words and word pairs are hashed into a fixed number of slots. Two multinomials over
the slots are estimated: one from trusted documents, one from the whole corpus. A
document's score is its log-likelihood ratio between them, divided by its length;
documents below a threshold go. All of it is SQL, without Python on the executors.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import table
from daybook.llm.word_columns import words

SLOT_BITS = 16
THRESHOLD = -0.07
PRIOR = 10
"""Neutral n-grams added to each document, so that a few odd words cannot fail a short text."""
SMOOTHING = 20
"""Counts added to both sides of a slot's ratio, so that slots seen too seldom to tell stay neutral."""
TRUSTED = 20_000
"""Trusted documents that the target distribution is estimated from, at most."""

_EDGES = r" \011\012\013\014\015"
"""The white-space characters, as SQL writes them in a string."""

_WINDOW = 5

# Word positions that any repeated window covers: with the starts of such windows in
# order, each adds the words up to the next start, but no more than a window's length.
_REPEATED = f"""
case when size(windows) = size(array_distinct(windows)) then 0L else
  transform(array(array_sort(transform(windows, (h, i) -> struct(h as h, i as i)))), s ->
    transform(array(array_sort(transform(
        filter(s, (x, i) -> coalesce(x.h = get(s, i - 1).h, false) or coalesce(x.h = get(s, i + 1).h, false)),
        x -> x.i))), p ->
      aggregate(p, named_struct('n', 0L, 'end', 0),
        (a, i) -> named_struct('n', a.n + {_WINDOW} - greatest(0, a.end - i), 'end', i + {_WINDOW}),
        a -> a.n))[0])[0]
end"""


def _hashed(docs: DataFrame, *others: str) -> DataFrame:
    """Each document's words, their hashes and the hashes of neighbouring pairs, in order."""
    docs = docs.select(*others, "text", words(F.col("text")).alias("words"))
    docs = docs.withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
    but_last = F.slice("hashes", 1, F.greatest(F.lit(0), F.size("hashes") - 1))
    return docs.withColumn("pairs", F.zip_with(but_last, _from(2), _both))


def _both(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _from(place: int, column: str = "hashes") -> Column:
    """An array column without what comes before ``place``."""
    return F.slice(column, place, F.size(column))


def _slot(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - SLOT_BITS).cast("int")


def slot_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """The log ratio of each slot's count in trusted text to what the whole corpus lets expect there.

    ``trusted`` has the ``doc_id`` of trusted documents, TRUSTED at most.
    """
    marked = docs.join(F.broadcast(trusted.withColumn("trusted", F.lit(1))), "doc_id", "left")
    grams = _hashed(marked, "trusted").select("trusted", F.explode(F.concat("hashes", "pairs")).alias("gram"))
    counted = grams.select("trusted", _slot(F.col("gram")).alias("slot"))
    rows = counted.groupBy("slot").agg(F.count("*").alias("corpus"), F.count("trusted").alias("target")).collect()
    weights = [0.0] * (1 << SLOT_BITS)
    share = sum(r.target for r in rows) / max(1, sum(r.corpus for r in rows))
    for r in rows:
        weights[r.slot] = math.log((r.target + SMOOTHING) / (r.corpus * share + SMOOTHING))
    return weights


def _ratio(weights: list[float]) -> Column:
    """The length-normalised log-likelihood ratio of a document's n-grams."""
    # A constant array: Spark parses the text once, while it plans the query.
    known = F.from_json(F.lit(json.dumps([round(w, 6) for w in weights])), "array<double>")

    grams = F.concat("hashes", "pairs")
    total = F.aggregate(grams, F.lit(0.0), lambda total, gram: total + F.get(known, _slot(gram)))
    return total / (F.size("hashes") + F.size("pairs") + PRIOR)


def judged(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The measures and verdict for every row of ``docs``; only ``doc_id`` and ``text`` are read.

    ``base_failed`` marks texts of under ten words and those with over a fifth of their
    words in repeated five-word windows. ``kept`` is false for them and for texts
    whose ``ratio`` is below ``threshold``. Null and empty texts have no words and fail.
    """
    trusted = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED)
    docs = docs.select("doc_id", "text")
    ratio = _ratio(slot_weights(docs, trusted))
    # Five words are two pairs and a word.
    windows = F.zip_with(F.zip_with("pairs", _from(3, "pairs"), _both), _from(5), _both)
    windows = F.slice(windows, 1, F.greatest(F.lit(0), F.size("hashes") - (_WINDOW - 1)))
    lines = r"filter(split(text, '\n'), l -> btrim(l, '" + _EDGES + "') <> '')"
    measured = _hashed(docs, "doc_id").select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        F.expr(f"coalesce({lines}, array())").alias("lines"),
        windows.alias("windows"),
        ratio.alias("ratio"),
    )
    measured = measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_REPEATED).cast("long").alias("n_repeat_words"),
        "ratio",
    )
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    measured = measured.withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (F.col("ratio") >= threshold)
    return measured.select(*measured.columns[:6], "base_failed", kept.alias("kept"), "ratio")


def judge_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document, with those labelled good as trusted text."""
    return judged(table(spark, folder, "documents"), table(spark, folder, "labels").where("quality = 1"))
