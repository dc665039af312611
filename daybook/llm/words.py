"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All of these are single bytes in UTF-8, so the
bytes can be scanned without decoding. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000
"""Text scanned at a time; a longer single text forms a chunk of its own."""

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20220922)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[SPACE] = 0
_BASE = _rng.integers(1, 2**62, dtype=np.uint64) * np.uint64(4) + np.uint64(3)
_BLOCK = 1 << 19
"""Bytes whose words are hashed at a time; a longer word forms a block of its own."""


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of the hash base and their inverses."""
    tables = []
    for factor in (int(_BASE), pow(int(_BASE), -1, 2**64)):
        table = np.full(1 << bits, factor, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts.

    ``data`` holds the bytes of all texts, ``bounds`` the offset at which each
    text begins plus the end of the last, ``starts`` the offset of each word.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)

    @cached_property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        hashes = np.zeros(len(self.starts), np.uint64)
        first = 0
        while first < len(self.starts):
            begin = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.starts, begin + _BLOCK)))
            data = self.data[begin : self.starts[last] if last < len(self.starts) else len(self.data)]
            starts = self.starts[first:last] - begin
            powers, inverses = _powers(max(19, (len(data) - 1).bit_length()))
            # White space counts zero, so a word's sum may run on to the next one. Its inverse makes the hash the same at every place.
            hashes[first:last] = np.add.reduceat(_BYTE_CODES[data] * powers[: len(data)], starts) * inverses[starts]
            first = last
        return mix(hashes)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def words_of(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Find the words of texts given as bytes; ``lower`` turns A-Z into a-z first."""
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    begins[first] = inside[first]
    return Words(data, bounds, np.flatnonzero(begins))


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with at most ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = texts_of(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[begin] + size, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end
