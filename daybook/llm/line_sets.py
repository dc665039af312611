"""Token sets of text lines, ordered by rarity, for exact set-similarity joins.

A line's tokens are its distinct word shingles; a line shorter than a shingle
has one token, all of its words. A token is a 64-bit number: the upper 16 bits
grow with how common its words are in the corpus, the lower 48 are a hash. So
sorting tokens as numbers puts the rarest first, the same way in every line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from daybook.llm.words import Words, mix

SLOT_BITS = 16
"""Words are counted in 2^16 slots by hash, whatever the size of the corpus."""

_PLACES = np.random.default_rng(5).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def slots(hashes: np.ndarray) -> np.ndarray:
    """The count slot of each word hash."""
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def commonness(counts: np.ndarray) -> np.ndarray:
    """Log counts per slot, scaled so that the largest is 32767."""
    logs = np.log1p(counts)
    return (logs / max(logs.max(initial=0.0), 1e-9) * 32767).astype(np.float32)


@dataclass
class LineSets:
    """Token sets of the lines that have a word.

    ``text`` and ``line`` say which text and which of its lines (from zero) a
    set belongs to. ``tokens`` holds all sets one after the other, each sorted;
    ``begins`` and ``sizes`` delimit them.
    """

    text: np.ndarray
    line: np.ndarray
    tokens: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray


def _order(row: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The order by row, then token."""
    bits = int(row[-1]).bit_length()
    key = (row.astype(np.uint64) << np.uint64(64 - bits)) | (tokens >> np.uint64(bits)) if bits else tokens
    order = np.argsort(key)
    tied = key[order[1:]] == key[order[:-1]]
    if (tied & (tokens[order[1:]] != tokens[order[:-1]])).any():
        return np.lexsort((tokens, row))
    return order


def line_sets(words: Words, common: np.ndarray, width: int) -> LineSets:
    """The token sets of all lines, with shingles of ``width`` words."""
    n = len(words.starts)
    if not n:
        none = np.zeros(0, np.int64)
        return LineSets(none, none, np.zeros(0, np.uint64), none, none)
    begins_line = np.zeros(len(words.data), bool)
    begins_line[1:] = words.data[:-1] == 10
    begins_line[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    numbered = np.cumsum(begins_line, dtype=np.int32)
    of_word = numbered[words.starts]
    first = np.flatnonzero(np.diff(of_word, prepend=0))
    length = np.diff(first, append=n)
    row = np.repeat(np.arange(len(first)), length)
    left = np.repeat(first + length, length) - np.arange(n)

    hashed, logs = words.hashes, common[slots(words.hashes)]
    shingle, weight = hashed * _PLACES[0], logs.copy()
    for k in range(1, min(width, n)):
        inside = left[:-k] > k
        shingle[:-k] += hashed[k:] * _PLACES[k] * inside
        weight[:-k] += logs[k:] * inside
    weight /= np.repeat(np.minimum(length, width), length)
    tokens = (weight.astype(np.uint64) << np.uint64(48)) | (mix(shingle) >> np.uint64(16))
    whole = left >= width
    whole[first] = True
    tokens, row = tokens[whole], row[whole]

    order = _order(row, tokens)
    tokens, row = tokens[order], row[order]
    fresh = np.ones(len(tokens), bool)
    fresh[1:] = (tokens[1:] != tokens[:-1]) | (row[1:] != row[:-1])
    tokens, row = tokens[fresh], row[fresh]
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    text = words.text[first]
    # A text's first line is the one its first byte is in.
    opening = numbered[np.minimum(words.bounds[:-1], len(numbered) - 1)]
    return LineSets(text, of_word[first] - opening[text], tokens, begins, np.diff(begins, append=len(tokens)))
