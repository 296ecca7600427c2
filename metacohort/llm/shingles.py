"""Sets of hashed word shingles, for many texts at a time."""

from __future__ import annotations

import numpy as np

from metacohort.llm.words import hashed_words, mix

WORDS = 5
_random = np.random.default_rng(9)
_ODD = _random.integers(1, 2**62, 2 * WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of five words.

    A-Z count as a-z; words are split at ASCII white space. A text with fewer words has its whole
    sequence as one shingle, a text without words has none.
    """
    found = hashed_words([(text or "").encode("utf-8", "replace").lower() for text in texts])
    words, bounds = found.hashes, found.bounds.tolist()
    del found
    n = max(len(words) - WORDS + 1, 0)
    windows = np.zeros(n, np.uint64)
    for k in range(WORDS):
        windows += words[k : k + n] * _ODD[k]
    windows = mix(windows)
    out = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= WORDS:
            out.append(np.unique(windows[first : last - WORDS + 1]))
        else:
            few = (words[first:last] * _ODD[WORDS : WORDS + last - first]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(few) if last > first else np.zeros(0, np.uint64))
    return out
