"""A bitmap of 64-bit hashes, built by Spark and asked in Python tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_BITS = 32768  # bits in one value of bitmap_construct_agg
BITS_PER_HASH = 64
MOST_PAGES = 1 << 14  # 64 MB


class HashFilter:
    """Says of a hash whether it may be in the set; never wrong about one that is.

    It takes at most ``MOST_PAGES`` pages. From about 10 million hashes on, it lets more and more others through, which
    costs its users time but no correctness.
    """

    def __init__(self, pages: np.ndarray):
        self.pages = pages

    @classmethod
    def of(cls, hashes: DataFrame, column: str) -> HashFilter:
        """The filter of a ``long`` column. The driver holds one bitmap at most."""
        n = max(1, min(MOST_PAGES, hashes.count() * BITS_PER_HASH // PAGE_BITS + 1))
        place = F.shiftrightunsigned(column, 1)
        pages = (
            hashes.select((F.shiftright(place, 15) % n).alias("page"), place.bitwiseAND(PAGE_BITS - 1).alias("bit"))
            .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
        )
        out = np.zeros((n, PAGE_BITS // 8), np.uint8)
        for row in pages.toLocalIterator():
            out[row.page] = np.frombuffer(row.bits, np.uint8)
        return cls(out)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(1)
        bit = place & np.uint64(PAGE_BITS - 1)
        byte = self.pages[(place >> np.uint64(15)) % np.uint64(len(self.pages)), bit >> np.uint64(3)]
        return (byte >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
