from __future__ import annotations

import re

import numpy as np
import pytest

from daybook.llm import line_dedup


def _repeats(rows: list[tuple[int, str]]) -> set[tuple[int, int]]:
    """Lines that match an earlier one, by comparing all pairs."""
    lines, found = [], set()
    for doc_id, text in sorted(rows):
        for number, part in enumerate(text.split("\n")):
            words = re.findall(r"[^\x20\x09-\x0D]+", part)
            if not words:
                continue
            shingles = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
            if any(len(shingles & other) >= 0.8 * len(shingles | other) - 1e-9 for other in lines):
                found.add((doc_id, number))
            lines.append(shingles)
    return found


@pytest.mark.parametrize(("words", "changes"), [(30, 1), (100, 1), (100, 2)])
def test_many_near_copies_equal_all_pairs(spark, words, changes):
    """Made-up copies of one line with other words in random places; few match the first of them when much is changed."""
    rng = np.random.default_rng(words + changes)
    base, rows = [f"word{i}" for i in range(words)], []
    for doc_id in range(300):
        copy = base[: words - int(rng.integers(5))]
        for place in rng.choice(len(copy), changes, replace=False):
            copy[place] = f"other{rng.integers(10**9)}"
        rows.append((doc_id, "\n".join([" ".join(copy), "a short line", f"line {doc_id} of its own"])))
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {(r.doc_id, r.line) for r in found.collect()} == _repeats(rows)
