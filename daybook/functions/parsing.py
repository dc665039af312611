"""Lenient readers that turn extract text into typed values.

Extract text is dirty: padded numbers, ``12.0`` ids, the word ``NULL``, and
dates in several forms. Each reader returns NULL for text it cannot read and
never raises, whatever ``spark.sql.ansi.enabled`` says, so one bad value cannot
fail a daily run. All readers are built-in expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType

# ASCII white space and control characters, trimmed around numbers.
_BLANK = r"[\x00-\x20]"

# Optional sign, integer digits, optional dot and fraction digits.
INTEGER_TEXT = rf"^{_BLANK}*([+-]?)([0-9]*)(?:\.[0-9]*)?{_BLANK}*$"

# A decimal number with an optional exponent.
DECIMAL_TEXT = rf"^{_BLANK}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_BLANK}*$"

# yyyy-m-d, optionally followed by a time after a blank or 'T'; or yyyy-m alone.
DATE_TEXT = rf"^{_BLANK}*[0-9]{{4}}-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?{_BLANK}*$"

# yyyy-mm-dd with an optional time hh:mm:ss[.fff].
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_int(text: Column | str) -> Column:
    """32-bit integer from text: sign and whole part of a plain decimal number.

    ``' 12 '`` is 12, ``'12.7'`` is 12, ``'.5'`` is 0, ``'-12.7'`` is -12;
    ``'1e3'``, ``'NULL'``, ``''`` and values beyond 32 bits are NULL.
    """
    t = _col(text)
    # Plain integer text (the common case) needs no pattern matching.
    plain = t.try_cast(IntegerType())
    sign = F.regexp_extract(t, INTEGER_TEXT, 1)
    digits = F.regexp_extract(t, INTEGER_TEXT, 2)
    readable = t.rlike(INTEGER_TEXT) & t.rlike("[0-9.]")
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.coalesce(plain, F.when(readable, whole.try_cast(IntegerType())))


def read_double(text: Column | str) -> Column:
    """Double from text holding a decimal number with an optional exponent."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), F.trim(t).try_cast(DoubleType()))


def read_date(text: Column | str) -> Column:
    """Date from the text's leading yyyy-m-d; a following time is ignored.

    ``yyyy-mm`` alone is day 1. Other forms (``m/d/yyyy``, ``NULL``) and
    impossible dates (``2008-02-30``) are NULL.
    """
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def read_timestamp(text: Column | str) -> Column:
    """Wall-clock timestamp (no time zone) from ``yyyy-mm-dd[ hh:mm:ss[.fff]]``."""
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def read_as(text: Column | str, data_type: DataType) -> Column:
    """Read text as ``data_type``: lenient integers and doubles; strings as they are."""
    if isinstance(data_type, IntegerType):
        return read_int(text)
    if isinstance(data_type, DoubleType):
        return read_double(text)
    return _col(text).try_cast(data_type)
