"""Words of a text as column expressions, split at the same characters as in ``words``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The words between white space, in order; a null text has none."""
    # Spark splits at a single fixed character without a regular expression.
    spaced = reduce(lambda c, x: F.replace(c, F.lit(x), F.lit(" ")), "\t\n\x0b\f\r", F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")
