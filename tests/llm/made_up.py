"""Made-up texts for the tests of the corpus operators."""

from __future__ import annotations

import numpy as np

WORDS = "river stone lamp green quiet seven window paper orange metal garden winter cloud simple north".split()


def line(seed: int, n: int = 30) -> str:
    """A line of ``n`` words, the same for the same seed."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))
