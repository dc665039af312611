"""Recursions, fingerprints and token ids against plain versions that try or compare everything."""

from __future__ import annotations

import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import xxhash

from daybook.llm import chains, embedding_dedup, line_quality, packing, simhash_dedup


def _paths(emit, start, move):
    """Every path of states over one sequence with its joint probability."""
    for path in itertools.product(range(len(start)), repeat=len(emit)):
        chance = start[path[0]] * emit[0][path[0]]
        for k in range(1, len(path)):
            chance *= move[path[k - 1]][path[k]] * emit[k][path[k]]
        yield path, chance


def test_recursions_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(2)
    sizes = np.array([4, 1, 6, 4])
    begins = np.cumsum(sizes) - sizes
    start, move = rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3)
    by_class = rng.dirichlet(np.ones(5), 3)
    classes = rng.integers(0, 5, sizes.sum())
    emit = by_class.T[classes]

    log, given = 0.0, np.zeros_like(emit)
    starts, moves, classes_given = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5))
    for begin, size in zip(begins, sizes):
        paths = list(_paths(emit[begin : begin + size], start, move))
        total = sum(chance for _, chance in paths)
        log += np.log10(total)
        for path, chance in paths:
            starts[path[0]] += chance / total
            for k, state in enumerate(path):
                given[begin + k, state] += chance / total
                classes_given[state, classes[begin + k]] += chance / total
                if k:
                    moves[path[k - 1], state] += chance / total

    seen, chance = chains.forward(emit, start, move, begins, sizes)
    ahead = chains.backward(emit, move, chance, begins, sizes)
    assert np.log10(chance).sum() == pytest.approx(log)
    np.testing.assert_allclose(seen * ahead, given)
    np.testing.assert_allclose(chains.moves(emit, move, seen, chance, ahead, begins), moves)
    found = chains.expected(classes, begins, sizes, start, move, by_class)
    for got, wanted in zip(found, (starts, moves, classes_given, log)):
        np.testing.assert_allclose(got, wanted)


def test_good_share_equals_a_sum_over_all_labellings():
    texts = ["plain words here\nBUY!! NOW $$$\n\nmore plain words follow", None, "one line", "## ||\n" * 5]
    lines = line_quality.lines_of(pa.array(texts))
    rng = np.random.default_rng(4)
    field = line_quality.Field(rng.normal(size=lines.looks.shape[1]), np.exp(rng.normal(size=(2, 2))))
    emit = field._emit(lines.looks)
    share, at = field.share_good(lines), 0
    for n, got in zip(lines.per_text, share):
        if not n:
            assert np.isnan(got)
            continue
        chars = lines.chars[at : at + n]
        paths = list(_paths(emit[at : at + n], np.ones(2), field.move))
        good = sum(chance * (np.array(path) @ chars) for path, chance in paths)
        assert got == pytest.approx(good / sum(chance for _, chance in paths) / chars.sum())
        at += n


def _fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_all_pairs(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    # Made-up texts that differ in a single word, so that fingerprints differ in no, few or many bits.
    long = texts[8].split()[:200]
    texts |= {20 + k: " ".join([*long[: 10 * k], "other", *long[10 * k + 1 :]]) for k in range(20)}
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    groups = {i: i for i in texts}
    for _ in texts:
        for i, j in itertools.combinations(texts, 2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                groups[i] = groups[j] = min(groups[i], groups[j])
    got = simhash_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == groups
    assert 1 < len({groups[i] for i in range(20, 40)}) < 20


def test_vectors_are_found_by_longer_slices(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET", 2**-12)
    rng = np.random.default_rng(8)
    assert embedding_dedup.Slices.for_vectors(200, 0.93).signs == 20
    base = rng.normal(size=(100, 32))
    vectors = np.vstack([base, base + 0.3 * rng.normal(size=base.shape)])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.93).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_vectors(rows).collect()}
    assert [got[i] for i in range(200)] == links.tolist()
    assert 50 < links.sum() < 200


def test_pieces_hold_the_ids_of_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = tokenizers.Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = {i: np.array([*encoder.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    pieces = packing.pack(docs, path, packing.Limits(tokens=512)).collect()
    assert {r.doc_id for r in pieces} == set(ids)
    for r in pieces:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
