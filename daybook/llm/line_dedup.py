"""Find and remove lines that repeat an earlier line of the corpus, exactly or nearly.

Two lines match when the Jaccard similarity of their token sets reaches the
threshold. The join is exact. Tokens are ordered by rarity, and two sets can
only match if they share a token among their rarest few (prefix filter), at
places that leave enough tokens to share (positional filter), and if neither is
much larger (length filter). Every token also flips one of 128 bits of its set's
summary. Two summaries differ in at most as many bits as there are tokens that
only one of the sets has, which rules out most of the remaining pairs inside the
join. The similarity of the rest is computed from their texts.

A line is removed if any line before it matches, where lines are ordered by
``doc_id``, then by a hash of the text, then by their number in the text. One
match is enough. So each line is compared first with the earliest line that has
one of its rare tokens, which settles nearly all lines of a large group of near copies. The
lines left are compared with all others that share a token, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.buckets import in_parts, pairs_of_runs, whole_runs
from daybook.llm.line_sets import SLOT_BITS, commonness, line_sets, slots
from daybook.llm.tables import slot_totals, stored, table
from daybook.llm.words import chunks, mix, texts_of, words_of

SHINGLE = 5
SIMILARITY = 0.8
SLOTS = 1 << 26
"""What is looked for is marked in so many slots (8 MB), whatever the size of the corpus."""

_LINES = "doc_id {id}, text_id long, line int, a long, b long, size int, m0 long, m1 long, rare array<long>"


def _word_slots(part: pa.RecordBatch) -> np.ndarray:
    words = words_of(*texts_of(part.column("text")))
    return np.bincount(slots(words.hashes), minlength=1 << SLOT_BITS)


def _ragged(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The first ``sizes`` values after each of ``begins`` as an array column."""
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - sizes), sizes)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[at].view(np.int64)))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _describe(common: np.ndarray, shingle: int, similarity: float):
    """A task that turns texts into one row for each line that has a word."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sets = line_sets(words_of(*texts_of(part.column("text"))), common, shingle)
            if not len(sets.text):
                continue
            mixed = mix(sets.tokens)
            a = np.add.reduceat(mixed, sets.begins)
            b = np.add.reduceat(mix(mixed ^ np.uint64(0x5BF03635)), sets.begins)
            bit = np.uint64(1) << (mixed & np.uint64(63))
            upper = (mixed & np.uint64(64)) > 0
            m0 = np.bitwise_xor.reduceat(np.where(upper, np.uint64(0), bit), sets.begins)
            m1 = np.bitwise_xor.reduceat(np.where(upper, bit, np.uint64(0)), sets.begins)
            # Of equal sets in one slice, one is enough to find similar ones.
            _, once = np.unique(a, return_index=True)
            rare = np.zeros(len(a), np.int64)
            rare[once] = (sets.sizes - np.ceil(similarity * sets.sizes - 1e-9) + 1).astype(np.int64)[once]
            yield pa.record_batch(
                [
                    part.column("doc_id").take(pa.array(sets.text)),
                    part.column("text_id").take(pa.array(sets.text)),
                    pa.array(sets.line, pa.int32()),
                    _signed(a),
                    _signed(b),
                    pa.array(sets.sizes, pa.int32()),
                    _signed(m0),
                    _signed(m1),
                    _ragged(sets.tokens, sets.begins, rare),
                ],
                ["doc_id", "text_id", "line", "a", "b", "size", "m0", "m1", "rare"],
            )

    return task


def _marked(numbers: DataFrame) -> np.ndarray:
    """One bit for each slot, set where the last bits of the only column of ``numbers`` name it."""
    slot = F.col(numbers.columns[0]).bitwiseAND(SLOTS - 1)
    bits = F.bitmap_construct_agg(slot.bitwiseAND(0x7FFF)).alias("bits")
    marks = np.zeros(SLOTS // 8, np.uint8)
    for row in numbers.groupBy(F.shiftright(slot, 15).alias("part")).agg(bits).collect():
        marks[row.part * 4096 :][:4096] = np.frombuffer(row.bits, np.uint8)
    return marks


def _in_marks(marks: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    slot = numbers & (SLOTS - 1)
    return (marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _tokens_of(texts: np.ndarray, lines: np.ndarray, common: np.ndarray, shingle: int):
    """A task that gives the tokens of the lines that are marked, in texts that are marked."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.filter(pa.array(_in_marks(texts, batch.column("text_id").to_numpy())))
            for part in chunks(iter([asked])):
                sets = line_sets(words_of(*texts_of(part.column("text"))), common, shingle)
                text_id = part.column("text_id").to_numpy()[sets.text]
                wanted = np.flatnonzero(_in_marks(lines, text_id ^ (sets.line << 8)))
                yield pa.record_batch(
                    [text_id[wanted], pa.array(sets.line[wanted], pa.int32()), _ragged(sets.tokens, sets.begins[wanted], sets.sizes[wanted])],
                    ["text_id", "line", "tokens"],
                )

    return task


def _maybe_shared(marks: np.ndarray):
    """A task that gives the rare tokens of each line, with their ranks, where their slot is marked."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = batch.column("rare")
            tokens, sizes = rare.flatten().to_numpy(), rare.value_lengths().to_numpy()
            kept = np.flatnonzero(_in_marks(marks, tokens))
            rank = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            a = np.repeat(batch.column("a").to_numpy(), sizes)
            yield pa.record_batch({"token": tokens[kept], "a": a[kept], "rank": pa.array(rank[kept], pa.int32())})

    return task


def _core(similarity: float) -> str:
    """How many of a set's rarest tokens must hold one that a matching set of the same size or a larger one shares."""
    return f"size - ceil({2 * similarity / (1 + similarity)!r} * size - 1e-9) + 1"


def _shared_tokens(lines: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The rare tokens that different sets share, one row for each set that has the token.

    Of two matching sets, the smaller one has a shared token in its core, so other tokens are left out.
    """
    rare = lines.select("a", F.expr(_core(similarity)).alias("core"), F.posexplode("rare").alias("rank", "token"))
    owners = rare.groupBy("token").agg(F.min("a").alias("low"), F.max("a").alias("high"), F.max(F.expr("rank < core")).alias("core"))
    owners = stored(owners.where("low <> high and core").select("token"), "shared-tokens")
    # Few tokens are shared, and the marks spare the others the exchange.
    rows = lines.select("a", "rare").mapInArrow(_maybe_shared(_marked(owners)), "token long, a long, rank int")
    shared = rows.join(owners, "token").distinct()
    return shared.join(sets.select("a", "key", "first", "size", "m0", "m1"), "a").drop("a")


def _may_match(similarity: float) -> str:
    """The filters on sets ``x`` and ``y`` that share a rare token."""
    need = f"ceil({similarity / (1 + similarity)!r} * (x.size + y.size) - 1e-9)"
    return f"""x.token = y.token
        and least(x.size, y.size) >= {similarity!r} * greatest(x.size, y.size) - 1e-9
        and least(x.size - x.rank, y.size - y.rank) >= {need}
        and bit_count(x.m0 ^ y.m0) + bit_count(x.m1 ^ y.m1) <= x.size + y.size - 2 * {need}"""


def _candidates(rows: pa.Table, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same run that pass the same filters, the earlier line first, where the later one is open."""
    size, rank = rows["size"].to_numpy(), rows["rank"].to_numpy()
    m0, m1 = rows["m0"].to_numpy().view(np.uint64), rows["m1"].to_numpy().view(np.uint64)
    open_ = rows["open"].to_numpy()
    for x, y in pairs_of_runs(rows["run"].to_numpy(), rows["half"].to_numpy()):
        x, y = x[open_[y]], y[open_[y]]
        both = size[x] + size[y]
        need = np.ceil(similarity / (1 + similarity) * both - 1e-9)
        fits = np.minimum(size[x], size[y]) >= similarity * np.maximum(size[x], size[y]) - 1e-9
        fits &= np.minimum(size[x] - rank[x], size[y] - rank[y]) >= need
        fits &= np.bitwise_count(m0[x] ^ m0[y]).astype(int) + np.bitwise_count(m1[x] ^ m1[y]) <= both - 2 * need
        yield x[fits], y[fits]


def _with_candidates(similarity: float):
    """A task that gives the sets of each run that have a candidate there."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "run"):
            found = np.zeros(rows.num_rows, bool)
            for pair in _candidates(rows, similarity):
                found[np.concatenate(pair)] = True
            yield pa.record_batch({"key": pa.array(np.unique(rows["key"].to_numpy()[found]))})

    return task


def _common(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many values the sets ``x`` and ``y`` of each pair share."""
    row = np.concatenate([x, y])
    ends = np.cumsum(sizes[row])
    at = np.arange(ends[-1]) + np.repeat(begins[row] - (ends - sizes[row]), sizes[row])
    pair = np.repeat(np.tile(np.arange(len(x)), 2), sizes[row])
    order = np.lexsort((values[at], pair))
    values, pair = values[at][order], pair[order]
    same = (values[1:] == values[:-1]) & (pair[1:] == pair[:-1])
    return np.bincount(pair[1:][same], minlength=len(x))


def _first_matches(similarity: float):
    """A task that gives a match of each open set of a run, if it has one there."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "run"):
            tokens = rows["tokens"].combine_chunks()
            values, begins = tokens.flatten().to_numpy(), np.concatenate([[0], np.cumsum(tokens.value_lengths().to_numpy())])
            match, how = np.full(rows.num_rows, -1), np.zeros(rows.num_rows)
            for x, y in _candidates(rows, similarity):
                x, y = x[match[y] < 0], y[match[y] < 0]
                if not len(x):
                    continue
                common = _common(values, begins, np.diff(begins), x, y)
                share = common / (np.diff(begins)[x] + np.diff(begins)[y] - common)
                near = share >= similarity - 1e-9
                match[y[near]], how[y[near]] = x[near], share[near]
            found = np.flatnonzero(match >= 0)
            first = rows["first"].combine_chunks().take(pa.array(match[found]))
            yield pa.record_batch([rows["key"].combine_chunks().take(pa.array(found)), first, pa.array(how[found])], ["key", "x", "similarity"])

    return task


def _tokens(asked: DataFrame, docs: DataFrame, common: np.ndarray, shingle: int) -> DataFrame:
    """All tokens of the sets whose ``first`` lines are given.

    The marks of texts and lines let few others through, so hardly more than the tokens asked for is exchanged.
    """
    asked = stored(asked.select("first.text_id", "first.line").distinct(), "asked-lines")
    lines = asked.select(F.col("text_id").bitwiseXOR(F.shiftleft(F.col("line").cast("long"), 8)))
    task = _tokens_of(_marked(asked.select("text_id")), _marked(lines), common, shingle)
    tokens = docs.select("text_id", "text").mapInArrow(task, "text_id long, line int, tokens array<long>")
    tokens = tokens.join(asked, ["text_id", "line"], "left_semi")
    return stored(tokens.dropDuplicates(["text_id", "line"]), "line-tokens")


def _leading(shared: DataFrame, similarity: float) -> DataFrame:
    """For each token, the earliest set that has it in its core, and the number ``n`` of all sets that have it."""
    first = F.min(F.expr(f"case when rank < {_core(similarity)} then struct(first, rank, size, m0, m1) end"))
    return stored(shared.groupBy("token").agg(first.alias("set"), F.count("*").alias("n")), "leading-sets")


def _near_leading(shared: DataFrame, leading: DataFrame, tokens_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Matches between each set and the leading sets of its tokens."""
    other = F.expr(f"{_may_match(similarity)} and x.first <> y.first")
    pairs = leading.select("token", "set.*").alias("x").join(shared.alias("y"), other)
    pairs = pairs.select(F.expr("least(x.first, y.first) as x"), F.expr("greatest(x.first, y.first) as y"))
    pairs = stored(pairs.distinct(), "line-pairs")
    tokens = tokens_of(pairs.select(F.col("x").alias("first")).union(pairs.select("y")))

    def side(name: str) -> DataFrame:
        return tokens.select(*(F.col(c).alias(f"{name}_{c}") for c in tokens.columns))

    def at(name: str) -> Column:
        return (F.col(f"{name}.text_id") == F.col(f"{name}_text_id")) & (F.col(f"{name}.line") == F.col(f"{name}_line"))

    both = pairs.join(side("x"), at("x")).join(side("y"), at("y"))
    both = both.withColumn("common", F.size(F.array_intersect("x_tokens", "y_tokens")))
    both = both.withColumn("similarity", F.expr("common / (size(x_tokens) + size(y_tokens) - common)"))
    near = both.where(F.col("similarity") >= similarity - 1e-9)
    return near.select(F.xxhash64("y").alias("key"), "x", "similarity")


def _near_any(
    shared: DataFrame, leading: DataFrame, near: DataFrame, tokens_of: Callable[[DataFrame], DataFrame], similarity: float
) -> DataFrame:
    """Matches of the sets that ``near`` doesn't name, among all sets that share a token with them.

    If a token has only two sets, one of them leads, and they have been compared.
    """
    settled = near.select("key", F.lit(False).alias("open")).distinct()
    rows = shared.join(leading.where("n > 2").select("token", "n"), "token").join(settled, "key", "left")
    rows = rows.withColumns({"bucket": F.col("token"), "item": F.col("key"), "open": F.col("open").isNull()}).drop("token")

    def runs(rows: DataFrame) -> DataFrame:
        return in_parts(rows).drop("bucket", "item").repartition("run").sortWithinPartitions("run", "first")

    keys = stored(runs(rows).mapInArrow(_with_candidates(similarity), "key long").distinct(), "open-sets")
    rows = stored(rows.join(keys, "key"), "open-tokens")
    tokens = tokens_of(rows.select("first").distinct())
    rows = rows.join(tokens, (F.col("first.text_id") == tokens["text_id"]) & (F.col("first.line") == tokens["line"]))
    first = shared.schema["first"].dataType.simpleString()
    return runs(rows.drop("text_id", "line")).mapInArrow(_first_matches(similarity), f"key long, x {first}, similarity double")


def repeated_lines(docs: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each line that an earlier line matches, with one such line.

    ``docs`` needs columns ``doc_id`` and ``text``; others are ignored. Returns
    ``doc_id``, ``text_id`` (a hash of the text), ``line`` (from zero), ``match_doc_id``,
    ``match_line`` and ``similarity``. Lines without a word match nothing, so null and
    empty texts give no rows. Rows that are equal in ``doc_id`` and ``text`` count as
    one document. An empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    common = commonness(slot_totals(docs.select("text"), 1 << SLOT_BITS, _word_slots))
    lines = stored(docs.mapInArrow(_describe(common, shingle, similarity), _LINES.format(id=kind)), "lines")

    place = F.struct("doc_id", "text_id", "line")
    payload = [F.min(c).alias(c) for c in ("size", "m0", "m1")]
    sets = lines.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n"), *payload)
    sets = stored(sets.withColumn("key", F.xxhash64("first")), "line-sets")
    shared = stored(_shared_tokens(lines, sets, similarity), "shared-rows")

    def tokens_of(asked: DataFrame) -> DataFrame:
        return _tokens(asked, docs, common, shingle)

    leading = _leading(shared, similarity)
    near = stored(_near_leading(shared, leading, tokens_of, similarity), "line-matches")
    near = near.union(_near_any(shared, leading, near, tokens_of, similarity))
    near = near.groupBy("key").agg(F.min(F.struct("x", "similarity")).alias("near"))

    # A set repeats an earlier set, or else all lines that have it repeat the first one.
    known = sets.select("a", "b", "first", "n", "key").join(near, "key", "left")
    known = stored(known.where("n > 1 or near is not null").drop("key", "n"), "repeated-sets")
    found = lines.drop("size", "m0", "m1", "rare").join(known, ["a", "b"])
    found = found.where(F.col("near").isNotNull() | ~place.eqNullSafe(F.col("first")))
    match = F.coalesce("near.x", "first")
    return found.select(
        "doc_id",
        "text_id",
        "line",
        match["doc_id"].alias("match_doc_id"),
        match["line"].alias("match_line"),
        F.coalesce("near.similarity", F.lit(1.0)).alias("similarity"),
    ).distinct()


def drop_repeated_lines(docs: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds; every row and column stays.

    A text that loses all its lines becomes empty. A null text stays null.
    """
    gone = repeated_lines(docs, shingle, similarity)
    gone = gone.groupBy("doc_id", "text_id").agg(F.collect_set("line").alias("gone"))
    gone = stored(gone, "repeated-lines").alias("g")
    rows = docs.alias("d")
    same = (F.xxhash64("d.text") == F.col("g.text_id")) & F.col("d.doc_id").eqNullSafe(F.col("g.doc_id"))
    kept = F.array_join(F.filter(F.split("d.text", "\n"), lambda _, i: ~F.array_contains("g.gone", i)), "\n")
    text = F.when(F.col("g.gone").isNull(), F.col("d.text")).otherwise(kept).alias("text")
    columns = [text if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    return rows.join(gone, same, "left").select(*columns)


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated line of the documents and an earlier line that it repeats."""
    return repeated_lines(table(spark, folder, "documents")).drop("text_id")
