from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from daybook.llm import manifest


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, more: int = 0) -> str:
    values = [row.doc_id, row.source, row.lang, None if row.n_chars is None else row.n_chars + more, row.text]
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _beside(levels: list[list[str]], index: int) -> list[tuple[int, str | None]]:
    return [((index >> k) & 1, next(iter(level[(index >> k ^ 1) :]), None)) for k, level in enumerate(levels[:-1])]


def _expected(rows: list, tampered: int) -> list[tuple]:
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row.lang].append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, _leaf(r)))
        trees[lang] = _levels([_leaf(r) for r in by_lang[lang]])
    top = _levels([trees[lang][-1][0] for lang in langs])
    out = []
    for place, lang in enumerate(langs):
        for index, row in enumerate(by_lang[lang]):
            path = _beside(trees[lang], index) + _beside(top, place)
            node = _leaf(row, more=int(row.doc_id == tampered))
            for right, other in path:
                node = _h(node) if other is None else _h(other, node) if right else _h(node, other)
            proof = _h(*(x for _, x in path if x))
            root = top[-1][0]
            out.append((row.doc_id, _leaf(row), trees[lang][-1][0], root, proof, node, node == root))
    return out


def test_each_address_is_used_once_and_subtrees_lie_together():
    for height in range(8):
        nodes = [(level, i) for level in range(height + 1) for i in range(1 << level)]
        assert sorted(manifest.address(height, *node) for node in nodes) == list(range(len(nodes)))
    # Seven levels: three above with seven nodes, and below them eight subtrees of fifteen nodes each.
    below = [manifest.address(6, 3 + k, 2**k * 5 + i) for k in range(4) for i in range(1 << k)]
    assert sorted(below) == list(range(7 + 5 * 15, 7 + 6 * 15))


def test_manifest_equals_a_plain_tree(spark, docs, empty):
    """Blocks of two levels, so that trees have several storeys."""
    more = spark.createDataFrame([(i, f"text {i}", f"x{i % 9}", None, i) for i in range(100, 160)], "doc_id int, text string, lang string, source string, n_chars int")
    rows = docs.drop("score").unionByName(more)
    got = manifest.verified(rows, F.col("doc_id") == 110, 2).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _expected(rows.collect(), 110)))
    assert [r.doc_id for r in got if not r.verified] == [110]
    one = docs.where("doc_id = 1")
    assert [tuple(r) for r in manifest.verified(one, F.lit(False)).collect()] == _expected(one.collect(), 0)
    assert manifest.verified(empty, F.lit(False)).count() == 0
