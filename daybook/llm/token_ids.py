"""Token ids of many texts by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How a byte-level vocabulary splits texts before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONGEST = 100_000
"""Longer texts are encoded by the tokenizers library, which copes with runs of any length."""


def _ranks(vocabulary: dict) -> dict[bytes, int] | None:
    """The tokens of a byte-level vocabulary as bytes, with their ids; none if its ids don't follow the order of its merges."""
    model, split = vocabulary["model"], vocabulary["pre_tokenizer"] or {}
    usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if model["type"] != "BPE" or not usual or vocabulary["normalizer"]:
        return None
    # Such files write printable bytes as themselves and the others, in order, as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merged = np.array([model["vocab"].get("".join(pair), -1) for pair in pairs])
    if len(merged) + 256 != len(model["vocab"]) or merged.min(initial=256) < 256 or (np.diff(merged) <= 0).any():
        return None
    return {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items()}


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    The ids are those of the tokenizers library, which also finds special tokens that a text spells out. The
    tiktoken library finds the same ids several times faster for other texts and usual byte-level vocabularies.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = _ranks(json.loads(vocabulary))
        self.fast = ranks and tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> bytes:
        if self.fast and len(text) <= LONGEST and not any(token in text for token in self.added):
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        return [self._ids(text) if text else b"" for text in texts]


@cache
def encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(vocabulary)
