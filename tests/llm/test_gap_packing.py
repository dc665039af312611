from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from daybook.llm import gap_packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_go_where_squared_gap_counts_add_up_to_the_least():
    """Every placement equals that of a plain search over all open sequences."""
    lengths = sorted(np.random.default_rng(2).integers(1, 21, 400).tolist(), reverse=True)
    room, gaps = 20, []
    least = -(-sum(lengths) // room)
    for length, (sequence, offset) in zip(lengths, gap_packing.places(lengths, room), strict=True):

        def squares(at: int) -> int:
            after = [*gaps, room]
            after[at] -= length
            open_now = [g for k, g in enumerate(after) if g and (k < len(gaps) or k == at)]
            return sum(open_now.count(g) ** 2 for g in set(open_now))

        fits = [k for k, g in enumerate(gaps) if g >= length]
        if len(gaps) < least or not fits:
            fits.append(len(gaps))
        assert sequence in fits
        assert squares(sequence) == min(map(squares, fits))
        gaps += [room] if sequence == len(gaps) else []
        assert offset == room - gaps[sequence]
        gaps[sequence] -= length


def test_documents_are_packed_whole(docs, empty):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = []
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 256 or 256
        for piece, start in enumerate([0, *range(first, len(ids), 256)]):
            part = ids[start : start + 256] if piece else ids[:first]
            expected.append((row.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    pieces = gap_packing.pack_whole(docs, VOCABULARY, 256).collect()
    assert sorted((str(tuple(r)[:5]) for r in pieces)) == sorted(map(str, expected))
    ends = {}
    for row in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) == 256
    assert gap_packing.pack_whole(empty, VOCABULARY).count() == 0
