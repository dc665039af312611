from __future__ import annotations

import pytest
from made_up import line

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string"


@pytest.fixture(scope="session")
def docs(spark):
    """Texts with nulls, repeats, near copies, odd white space and a clashing column; all made up for the test."""
    near = line(1, 100).split()
    near[50] = "changed"
    texts = [
        (1, line(1, 100) + "\n" + line(2)),
        (2, " ".join(near) + "\n" + line(3)),
        (3, line(2)),
        (4, None),
        (5, ""),
        (6, " \t two  words\x0b\n\n"),
        (7, "One. " * 40 + "\nOne."),
        (7, "One. " * 40 + "\nOne."),
        (8, line(4, 4000) + " é ß 漢字 <|endoftext|>"),
        (None, line(5)),
    ]
    rows = [(i, t, None if i == 3 else "en", "src0" if i else None, None if t is None else len(t), "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
