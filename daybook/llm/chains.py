"""Scaled forward and backward recursions over many sequences at once.

Sequences lie one after the other in arrays: ``begins`` and ``sizes`` delimit them. At each
step the recursions advance all sequences that are still going.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _steps(begins: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The positions of the first elements of all sequences, then of the second, and so on."""
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], -sizes[order]
    for step in range(-sizes[0] if len(sizes) else 0):
        yield begins[: np.searchsorted(sizes, -step, "left")] + step


def forward(
    emit: np.ndarray, start: np.ndarray, move: np.ndarray, begins: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities given the sequence so far, and each element's probability given those before it.

    ``emit`` has a row for each element: how likely each state gives it. ``move`` has the
    probability of each state after each other one.
    """
    seen = np.empty_like(emit)
    chance = np.empty(len(emit), emit.dtype)
    for step, at in enumerate(_steps(begins, sizes)):
        now = (seen[at - 1] @ move if step else start) * emit[at]
        total = now.sum(axis=1)
        chance[at] = total
        seen[at] = now / total[:, None]
    return seen, chance


def backward(emit: np.ndarray, move: np.ndarray, chance: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Factors that turn the result of :func:`forward` into probabilities given the whole sequence."""
    ahead = np.ones_like(emit)
    # The last elements keep one; counted from the end, all sequences are aligned again.
    ends = begins + sizes - 1
    back = move.T.copy()
    for step, offset in enumerate(_steps(np.zeros_like(begins), sizes)):
        if step:
            at = ends[np.argsort(-sizes, kind="stable")][: len(offset)] - step
            ahead[at] = (emit[at + 1] * ahead[at + 1] / chance[at + 1][:, None]) @ back
    return ahead


def moves(
    emit: np.ndarray, move: np.ndarray, seen: np.ndarray, chance: np.ndarray, ahead: np.ndarray, begins: np.ndarray
) -> np.ndarray:
    """The expected number of moves from each state to each other one."""
    inside = np.ones(len(emit), bool)
    inside[begins] = False
    to = np.flatnonzero(inside)
    return move * (seen[to - 1].T @ (emit[to] * ahead[to] / chance[to][:, None]))


def expected(
    classes: np.ndarray, begins: np.ndarray, sizes: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, moves and given classes of each state, and the log10 probability of all sequences.

    ``emit`` has a row for each state: how likely it gives each class. Elements are laid out step by step with the longest
    sequence first, so that each step reads and writes one stretch of memory for each state.
    """
    steps = list(_steps(begins, sizes))
    if not steps:
        return np.zeros(len(start)), np.zeros(move.shape), np.zeros(emit.shape), 0.0
    classes = classes[np.concatenate(steps)].astype(np.intp)
    ends = np.cumsum([len(at) for at in steps])
    parts = [slice(end - len(at), end) for at, end in zip(steps, ends, strict=True)]
    emitted = np.take(emit, classes, axis=1)
    seen, chance = np.empty_like(emitted), np.empty(len(classes), emit.dtype)
    to, ones = move.T.copy(), np.ones(len(start), emit.dtype)
    for step, part in enumerate(parts):
        n = part.stop - part.start
        before = parts[step - 1].start
        now = to @ seen[:, before : before + n] if step else start[:, None]
        now = now * emitted[:, part]
        np.matmul(ones, now, out=chance[part])
        np.divide(now, chance[part], out=seen[:, part])
    first, moved = seen[:, parts[0]], np.zeros(move.shape)
    for step in range(len(parts) - 1, 0, -1):
        part, before = parts[step], parts[step - 1].start
        # From here on, ``emitted`` holds what the later elements say about each state.
        later = emitted[:, part]
        later /= chance[part]
        if step + 1 < len(parts):
            n = parts[step + 1].stop - parts[step + 1].start
            later[:, :n] *= ahead
            seen[:, part.start : part.start + n] *= ahead
        earlier = seen[:, before : before + later.shape[1]]
        moved += earlier @ later.T
        ahead = move @ later
    if len(parts) > 1:
        first[:, : ahead.shape[1]] *= ahead
    given = np.stack([np.bincount(classes, weights=x, minlength=emit.shape[1]) for x in seen])
    return first.sum(axis=1), move * moved, given, float(np.log(chance).sum(dtype=float) / np.log(10))
