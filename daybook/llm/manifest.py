"""A Merkle manifest of a dataset: digests that prove which rows it holds.

Every row is a leaf, and every two neighbouring nodes are hashed into one above them. Each
language has a tree of its own, ordered by ``doc_id``, and a last tree joins their roots.

Trees are stored as blocks: aligned subtrees of bounded height, whose roots are the leaves of the
blocks above. Inside a block, nodes lie in van Emde Boas order: the upper half of the
levels first, then each subtree below it, all split again in the same way. So nodes that are
near in the tree are near in storage at every scale, for any cache or page size, and
:func:`address` finds a node by arithmetic alone. Blocks are built and read in parallel, and
the number of steps grows with the logarithm of the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import stored, table

HEIGHT = 10
"""Levels above the leaves of a full block, which has up to 1024 leaves."""

SIZE = 32
"""Bytes of a digest."""

ABSENT = bytes(SIZE)
"""Stands in a block where the tree has no node."""


def address(height: int, level: int, index: int) -> int:
    """The place of node ``index`` of a level, counted from the root at level 0, in a block of this height."""
    if not height:
        return 0
    upper = (height + 1) // 2  # The number of levels in the upper part.
    if level < upper:
        return address(upper - 1, level, index)
    height, level = height - upper, level - upper
    subtree, inside = index >> level, index & ((1 << level) - 1)
    return (1 << upper) - 1 + subtree * ((2 << height) - 1) + address(height, level, inside)


@cache
def _offsets(height: int) -> list[list[int]]:
    """Byte offsets of the nodes of each level, the root's first."""
    return [[SIZE * address(height, level, i) for i in range(1 << level)] for level in range(height + 1)]


def parent(left: bytes, right: bytes) -> bytes:
    """The digest of a node from those of its children, the second of which may be absent."""
    return sha256((left.hex() + ("" if right == ABSENT else right.hex())).encode()).digest()


def built(leaves: list[bytes], height: int) -> bytes:
    """The nodes of a block, each at its address."""
    offsets = _offsets(height)
    block = bytearray(SIZE * ((2 << height) - 1))
    for at, leaf in zip(offsets[height], leaves, strict=False):
        block[at : at + SIZE] = leaf
    nodes = leaves
    for level in range(height - 1, -1, -1):
        nodes = [parent(nodes[i], nodes[i + 1] if i + 1 < len(nodes) else ABSENT) for i in range(0, len(nodes), 2)]
        for at, node in zip(offsets[level], nodes, strict=False):
            block[at : at + SIZE] = node
    return bytes(block)


def siblings(block: bytes, height: int, index: int) -> bytes:
    """The digests beside the path from leaf ``index`` to the root of its block, the lowest first."""
    path = []
    for level in range(height, 0, -1):
        at = _offsets(height)[level][index ^ 1]
        path.append(block[at : at + SIZE])
        index >>= 1
    return b"".join(path)


def folded(leaf: bytes, index: int, path: bytes) -> bytes:
    """The root that follows from a leaf, its index and the digests beside its path."""
    for at in range(0, len(path), SIZE):
        beside = path[at : at + SIZE]
        leaf = parent(beside, leaf) if index & 1 else parent(leaf, beside)
        index >>= 1
    return leaf


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows``, stored, with their ``index`` in the order of ``order`` within each ``tree``, and the tree's ``leaves``.

    The rows are sorted in ranges, so one tree may hold them all. Only a count for each
    tree and range is brought together.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumns({"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "leaves")
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = "partition by tree order by range rows between unbounded preceding and 1 preceding"
    counts = counts.select(
        "tree",
        "range",
        (F.coalesce(F.expr(f"sum(n) over ({before})"), F.lit(0)) - F.col("first")).alias("shift"),
        F.expr("sum(n) over (partition by tree)").alias("leaves"),
    )
    return ranged.join(counts, ["tree", "range"]).withColumn("index", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def _height(leaves: Column) -> Column:
    """The levels above the leaves of a tree."""
    return F.length(F.bin(leaves - 1)) - (leaves == 1).cast("int")


_BLOCKS = "tree string, block long, height int, above int, leaves long, nodes binary, root binary"


def _blocks(nodes: DataFrame, limit: int) -> DataFrame:
    """Blocks of the lowest level from ``tree``, ``index``, ``digest`` and the levels ``above``."""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("index")
        above = group["above"][0].as_py()
        height = min(limit, above)
        block = built(group["digest"].to_pylist(), height)
        row = {"tree": group["tree"][0].as_py(), "block": group["block"][0].as_py(), "height": height, "above": above - height}
        row |= {"leaves": group.num_rows, "nodes": block, "root": block[:SIZE]}
        return pa.Table.from_pylist([row], result)

    result = pa.schema(
        [("tree", pa.string()), ("block", pa.int64()), ("height", pa.int32()), ("above", pa.int32())]
        + [("leaves", pa.int64()), ("nodes", pa.binary()), ("root", pa.binary())]
    )
    nodes = nodes.select("tree", "index", "digest", "above", F.shiftright("index", limit).alias("block"))
    return stored(nodes.groupBy("tree", "block").applyInArrow(build, _BLOCKS), "tree-blocks")


def trees(leaves: DataFrame, limit: int = HEIGHT) -> list[DataFrame]:
    """The blocks of all trees, those over the leaves first, from numbered ``leaves`` with a ``digest``.

    Returns one table for each storey of blocks, with ``tree``, ``block`` (its number in the storey), ``height``, ``above``
    (levels over its root), ``leaves``, ``nodes`` in van Emde Boas order and ``root``.
    """
    storeys = [_blocks(leaves.withColumn("above", _height(F.col("leaves"))), limit)]
    while not (roots := storeys[-1].where("above > 0")).isEmpty():
        nodes = roots.select("tree", F.col("block").alias("index"), F.col("root").alias("digest"), "above")
        storeys.append(_blocks(nodes, limit))
    return storeys


def _beside(rows: pa.RecordBatch) -> list[bytes]:
    """The digests beside the path of each row, from its place in a block to the root of the tree."""
    columns = (rows.column(c).to_pylist() for c in ("nodes", "height", "index", "higher"))
    return [siblings(n, h, i & ((1 << h) - 1)) + higher for n, h, i, higher in zip(*columns, strict=True)]


def paths(storeys: list[DataFrame], limit: int = HEIGHT) -> DataFrame:
    """The lowest blocks with ``higher``, the digests beside the path from each one's root to the root of its tree.

    Goes from the top down, so every storey is read once.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["tree"], batch["index"], pa.array(_beside(batch), pa.binary())], ["tree", "block", "higher"])

    known = storeys[-1].withColumn("higher", F.lit(b""))
    for storey in reversed(storeys[:-1]):
        low = storey.select("tree", F.col("block").alias("index"), F.shiftright("block", limit).alias("block"))
        found = low.join(known, ["tree", "block"]).select("tree", "index", "nodes", "height", "higher")
        found = found.mapInArrow(task, "tree string, block long, higher binary")
        # Trees that ended on a lower storey have nothing above them.
        known = storey.join(found, ["tree", "block"], "left").withColumn("higher", F.coalesce("higher", F.lit(b"")))
        known = stored(known, "tree-paths")
    return known


def _field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value with its length before it, or a dash if it is null."""
    return F.unhex(F.sha2(F.concat(*map(_field, columns)), 256))


def _proofs(leaves: DataFrame, low: DataFrame, top: DataFrame, limit: int) -> DataFrame:
    """What each leaf's path through its own tree and the top one leads to."""

    def prove(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        out = []
        for index, leaf, other in zip(*(rows[c].to_pylist() for c in ("index", "digest", "tampered")), strict=True):
            own = siblings(block["nodes"], block["height"], index & ((1 << block["height"]) - 1)) + block["higher"]
            end = folded(folded(other or leaf, index, own), block["place"], block["over"])
            path = own + block["over"]
            beside = (path[at : at + SIZE] for at in range(0, len(path), SIZE))
            digest = sha256("".join(x.hex() for x in beside if x != ABSENT).encode())
            out.append((digest.hexdigest(), end.hex()))
        proof, end = zip(*out, strict=True)
        n = rows.num_rows
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "leaf": [x.hex() for x in rows["digest"].to_pylist()],
                "subroot": [block["subroot"].hex()] * n,
                "root": [block["top"].hex()] * n,
                "proof_sha256": proof,
                "folded_root": end,
                "verified": pa.array(np.array(end) == block["top"].hex()),
            }
        )

    leaves = leaves.withColumn("block", F.shiftright("index", limit))
    blocks = low.join(top, "tree").select("tree", "block", "nodes", "height", "higher", "place", "over", "subroot", "top")
    kind = leaves.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def verified(docs: DataFrame, tampered: Column, limit: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``docs`` and check every row against it.

    Where ``tampered`` is true, the row is checked with one more in ``n_chars``, as if it had been changed since. Returns
    ``doc_id``, its ``leaf``, the ``subroot`` of its language, the ``root``, ``proof_sha256`` (a digest of all digests beside its
    path), ``folded_root`` (the root that the row as checked leads to) and ``verified``, true if that is the root.

    Null values have a digest of their own, and rows without a ``doc_id`` or ``lang`` come first. Repeated rows are leaves of their
    own, side by side. Columns other than ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text`` don't count. An empty
    table gives no rows. Blocks have at most ``limit`` levels above their leaves.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [*fields[:3], F.col("n_chars") + 1, fields[4]]
    # The tree for no language comes first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    rows = docs.select(
        "doc_id", tree.alias("tree"), row_digest(*fields).alias("digest"), F.when(tampered, row_digest(*changed)).alias("tampered")
    )
    leaves = numbered(rows, "doc_id", "digest")
    storeys = trees(leaves, limit)
    low = paths(storeys, limit)
    roots = storeys[0].where("above = 0")
    for storey in storeys[1:]:
        roots = roots.union(storey.where("above = 0"))
    top = _top(roots.select(F.col("tree").alias("name"), F.col("root").alias("digest")), limit)
    return _proofs(leaves, low, top, limit)


def _top(roots: DataFrame, limit: int) -> DataFrame:
    """For each tree, its ``subroot``, ``place`` in the tree of all roots, the digests ``over`` it there, and the ``top`` root."""
    leaves = numbered(roots.withColumn("tree", F.lit("")), "name")
    storeys = trees(leaves, limit)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch["name"], batch["digest"], batch["index"], pa.array(_beside(batch), pa.binary()), batch["top"]]
            yield pa.record_batch(columns, ["tree", "subroot", "place", "over", "top"])

    low = paths(storeys, limit).join(storeys[-1].select("tree", F.col("root").alias("top")), "tree")
    rows = leaves.drop("leaves").withColumn("block", F.shiftright("index", limit)).join(low, ["tree", "block"])
    rows = rows.select("name", "digest", "index", "nodes", "height", "higher", "top")
    return stored(rows.mapInArrow(task, "tree string, subroot binary, place long, over binary, top binary"), "tree-roots")


def verify_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked after a change to every seventh or so."""
    return verified(table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 0)
