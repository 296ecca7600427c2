"""Periodic runs in texts: stretches of words that repeat one block, found by dyadic square catching.

A run is a stretch of consecutive words with a smallest period q, at least ``LEAST`` periods and
``SHORTEST`` words long, that no neighbouring word extends.

Once a block of 2^k words is complete, a catcher stands on it and looks for its copy among the blocks that
begin 2^k to 2^(k+1) - 1 words later. Each appended word thus meets one catcher per power of two. A copy at a
distance d is half of a square of period d; copies that follow each other at one distance merge into a
run, and comparing the words before and after gives its ends. Text inside a run of a shorter period is
skipped, since it would only show multiples of that period. The work is n log n for n words, also in a text
that repeats one word throughout.

All documents of a slice are searched at once, with marks between them that equal nothing. Rows are
independent: nulls count as empty texts, which have no runs; repeated rows get equal results. Other columns
are ignored. There is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.llm.common import pick, text_or_empty
from metacohort.llm.words import hashed_words, mix, text_slices

LEAST = 4  # periods in a run
SHORTEST = 6  # words in a run
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _chains(catcher: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring catchers that caught copies at one distance: first and last catcher, and the distance."""
    by = np.lexsort((catcher, distance))
    catcher, distance = catcher[by], distance[by]
    cut = np.ones(len(by), bool)
    cut[1:] = (distance[1:] != distance[:-1]) | (catcher[1:] != catcher[:-1] + 1)
    first = np.flatnonzero(cut)
    return catcher[first], catcher[np.append(first, len(by))[1:] - 1], distance[first]


def _inside(begin: np.ndarray, end: np.ndarray, found: list[tuple[int, int, int]]) -> np.ndarray:
    """Whether each stretch lies in one of the runs (start, length, period)."""
    if not found:
        return np.zeros(len(begin), bool)
    runs = np.array(sorted(found))
    reach = np.maximum.accumulate(runs[:, 0] + runs[:, 1])
    before = np.searchsorted(runs[:, 0], begin, "right") - 1
    return (before >= 0) & (reach[before] >= end)


def _whole(words: np.ndarray, begin: int, end: int, d: int, block: int) -> tuple[int, int]:
    """Extend ``words[begin:end]``, equal to the words ``d`` later, as far as that holds; less than a block either way."""
    low = max(begin - block, 0)
    differ = np.flatnonzero(words[low:begin] != words[low + d : begin + d])
    begin = low + int(differ[-1]) + 1 if len(differ) else low
    high = min(end + block, len(words) - d)
    differ = np.flatnonzero(words[end:high] != words[end + d : high + d])
    return begin, end + int(differ[0]) if len(differ) else high


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Start, length and period of every run, by start, then period. ``longest``: most words in one document."""
    found: list[tuple[int, int, int]] = []
    hashes, block = words, 1
    while LEAST * block <= (len(words) if longest is None else longest):
        catchers = hashes[::block]
        count = min(len(catchers), (len(hashes) - block) // block)  # catchers with all their copies in reach
        copies = hashes[block : block + count * block].reshape(count, block) == catchers[:count, None]
        catcher, over = np.nonzero(copies)
        rest = hashes[block + count * block :] == catchers[count] if count < len(catchers) else np.zeros(0, bool)
        over = np.concatenate([over, np.flatnonzero(rest)])
        catcher = np.concatenate([catcher, np.full(len(over) - len(catcher), count)])
        first, last, distance = _chains(catcher, over + block)
        # A run of the least length holds so many whole blocks besides its last period.
        needed = (np.maximum(SHORTEST, LEAST * distance) - distance + 1) // block - 1
        begin, end = first * block, (last + 1) * block
        wanted = (last - first + 1 >= needed) & ~_inside(begin, end + distance, found)
        for b, e, d in zip(begin[wanted].tolist(), end[wanted].tolist(), distance[wanted].tolist()):
            b, e = _whole(words, b, e, d, block)
            if e - b + d >= max(SHORTEST, LEAST * d):
                found.append((b, e - b + d, d))
        hashes, block = mix(hashes[:-block] * np.uint64(2 * block + 1) + hashes[block:]), 2 * block
    runs = np.array(sorted(found), np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, with one period left of every run."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's runs and what is left of its text with one period of each: ``<id_col>``, ``runs``, ``collapsed``.

    Runs have ``start`` (word number from 0), ``length`` and ``period`` in words, sorted by start, then period.
    """
    source = pick(docs, id=id_col, text=text_col).select("id", text_or_empty().cast("binary").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                words = hashed_words(texts)
                bounds = words.bounds
                # One mark after each text, different from every other.
                marked = np.insert(words.hashes, bounds[1:], np.arange(len(texts), dtype=np.uint64))
                runs = find_runs(marked, int(np.diff(bounds).max(initial=0)))
                origin = bounds[:-1] + np.arange(len(texts))
                offsets = np.searchsorted(runs[:, 0], np.append(origin, len(marked)))
                runs[:, 0] -= np.repeat(origin, np.diff(offsets))
                left = [collapse(text.split(), runs[a:b]) for text, a, b in zip(texts, offsets[:-1].tolist(), offsets[1:].tolist())]
                listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(RUN)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), listed, pa.array(left, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    kind = dict(source.dtypes)["id"]
    found = source.mapInArrow(find, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the shorter period. ``exponent_milli`` is the number of
    periods in thousandths, rounded down.
    """
    def more_periods(a, b):
        gain = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(gain > 0, -1).when(gain < 0, 1).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(F.signum(a["period"] - b["period"]).cast("int"))

    best = F.get(F.array_sort("runs", more_periods), F.lit(0))
    line = lambda run: F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period")))
    return found.withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"),
        *(F.col("best")[c].alias(c) for c in ("start", "length", "period")),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
