"""The lenient readers against a plain-Python statement of the same rules, on many random texts."""

from __future__ import annotations

import datetime
import math
import random
import re

from pyspark.sql import functions as F

from daybook.functions import read_date, read_double, read_int

BLANKS = "".join(chr(c) for c in range(0x21))


def _int_rule(text):
    if text is None:
        return None
    t = text.strip(BLANKS)
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", t)
    if not m or not re.search(r"[0-9.]", t):
        return None
    value = int((m.group(1) or "") + (m.group(2) or "0"))
    return value if -(2**31) <= value < 2**31 else None


def _double_rule(text):
    if text is None:
        return None
    t = text.strip(BLANKS)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def _date_rule(text):
    if text is None:
        return None
    t = text.strip(BLANKS)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?", t, re.S)
    if not m:
        return None
    try:
        return datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3) or 1))
    except ValueError:
        return None


def _texts(alphabet: str, n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))))
    return out


def _read(spark, texts, reader):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return {r.i: r.v for r in df.select("i", reader(F.col("t")).alias("v")).collect()}


def test_read_int_follows_the_rule(spark):
    # Random made-up texts built from digits, signs, dots, blanks and a few letters.
    texts = _texts("0123456789+-. \tex", 3000, 7) + ["2147483647", "2147483648", "-2147483648", "-2147483649"]
    got = _read(spark, texts, read_int)
    for i, t in enumerate(texts):
        assert got[i] == _int_rule(t), repr(t)


def test_read_double_follows_the_rule(spark):
    texts = _texts("0123456789+-. eE\tdN", 3000, 11)
    got = _read(spark, texts, read_double)
    for i, t in enumerate(texts):
        want = _double_rule(t)
        if want is None:
            assert got[i] is None, repr(t)
        else:
            assert got[i] is not None and math.isclose(got[i], want, rel_tol=1e-15), repr(t)


def test_read_date_follows_the_rule(spark):
    rng = random.Random(5)
    texts = [None]
    for _ in range(2000):
        y = rng.choice(["2008", "1999", "208", "20081"])
        m = rng.choice(["1", "01", "2", "02", "12", "13", "0", ""])
        d = rng.choice(["1", "01", "28", "29", "30", "31", "32", "", "0"])
        tail = rng.choice(["", " 10:00:00.000", "T23:59:59Z", "x", " ", "/1"])
        sep = rng.choice(["-", "/"])
        texts.append(f"{y}{sep}{m}" + (f"{sep}{d}" if d else "") + tail)
    got = _read(spark, texts, read_date)
    for i, t in enumerate(texts):
        assert got[i] == _date_rule(t), repr(t)
