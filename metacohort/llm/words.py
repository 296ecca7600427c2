"""Words of many texts as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SLICE_BYTES = 4 << 20
PIECE_BYTES = 1 << 18  # hashed at a time, so that the work stays in the processor's cache

_random = np.random.default_rng(12)
_BYTES = _random.integers(1, 2**63, 256, np.uint64)
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Parts of a binary column with about ``SLICE_BYTES``: the first row's number and the texts. A long text stays whole."""
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)) if len(texts) else np.zeros(0, int)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(sizes)] if len(sizes) else [0]
    for start, stop in zip(bounds[:-1], bounds[1:]):
        yield start, texts.slice(start, stop - start).to_pylist()


class Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word
    stops: np.ndarray  # the byte after it
    bounds: np.ndarray  # number of each text's first word, and of words in all
    data: np.ndarray  # the joined texts


def hashed_words(texts: list[bytes], gaps: np.ndarray = SPACES) -> Words:
    """All words of the texts.

    ``gaps`` tells for each byte value whether it separates words. Texts are joined by a line feed, which must.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = np.concatenate([[False], ~gaps[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + PIECE_BYTES)))
        begin, size = starts[first:last] - starts[first], stops[first:last] - starts[first:last]
        piece = data[starts[first] : stops[last - 1]]
        # Each byte counts by its value and its place in the word; bytes between words count nothing.
        place = np.arange(len(piece)) - np.repeat(begin, np.diff(begin, append=len(piece)))
        values = mix(_BYTES[piece] + place.astype(np.uint64) * _PLACE)
        values[gaps[piece]] = 0
        hashes[first:last] = mix(np.add.reduceat(values, begin) + size.astype(np.uint64))
        first = last
    ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(hashes, starts, stops, np.searchsorted(starts, ends), data)
