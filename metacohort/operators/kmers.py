"""Counting k-mers as 64-bit numbers, with neighbouring windows sent together.

Neighbouring windows of a read mostly share their minimizer, the smallest hash among the short words in them.
A stretch of such windows moves as one piece of the read instead of a row for each window. A word and its
reverse complement count as one, so a window's minimizer is that of its reverse complement too, and both strands of a
k-mer meet in one task. There the pieces are cut into packed k-mers and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = 11  # letters of the words that minimizers are taken from
LETTERS = np.frombuffer(b"ACGT", np.uint8)
CODES = np.full(256, 4, np.uint8)
CODES[LETTERS] = np.arange(4)
COUNTED_WINDOWS = 1 << 21  # k-mers that wait for being added up
FREE = np.uint64(2**64 - 1)  # no packed k-mer


def packed(codes: np.ndarray, k: int) -> np.ndarray:
    """Every window of ``k`` letters (at most 31) as a number of 2k bits, the lesser of both strands.

    The numbers sort like the letters. Windows with other letters have no meaning.
    """
    one, other, bits = (codes & 3).astype(np.uint64), (3 - (codes & 3)).astype(np.uint64), lambda n: np.uint64(2 * n)
    forward, back, have = one, other, 1
    for digit in bin(k)[3:]:
        forward, back = forward[:-have] << bits(have) | forward[have:], back[have:] << bits(have) | back[:-have]
        have *= 2
        if digit == "1":
            forward, back = forward[:-1] << bits(1) | one[have:], other[have:] << bits(have) | back[:-1]
            have += 1
    return np.minimum(forward, back)


def joined_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts with a mark after each, and where each begins."""
    raw = [text.encode() for text in texts.to_pylist()]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    return CODES[data], np.cumsum([0, *(len(r) + 1 for r in raw[:-1])])


def whole_windows(codes: np.ndarray, k: int) -> np.ndarray:
    """Whether each window of ``k`` letters has only A, C, G and T."""
    others = np.concatenate([[0], np.cumsum(codes == 4)])
    return others[k:] == others[:-k]


def _slot(kmers: np.ndarray, size: int) -> np.ndarray:
    return (kmers * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def lookup_table(kmers: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct packed k-mers and their values, each in the first free slot from its hash on. At least half of the slots stay free."""
    size = 1 << (2 * len(kmers) + 1).bit_length()
    slots, held, at = np.full(size, FREE), np.zeros(size, values.dtype), _slot(kmers, size)
    while len(kmers):
        free = slots[at] == FREE
        slots[at[free]] = kmers[free]
        placed = slots[at] == kmers
        held[at[placed]] = values[placed]
        kmers, values, at = kmers[~placed], values[~placed], (at[~placed] + 1) % size
    return slots, held


def look_up(kmers: np.ndarray, slots: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``kmers`` are in a :func:`lookup_table`, as positions, and their values."""
    at = _slot(kmers, len(slots))
    found = slots[at]
    hit = found == kmers
    left = np.flatnonzero(~hit & (found != FREE))
    while len(left):
        at[left] = (at[left] + 1) % len(slots)
        found = slots[at[left]]
        hit[left] = found == kmers[left]
        left = left[~hit[left] & (found != FREE)]
    where = np.flatnonzero(hit)
    return where, held[at[where]]


def pieces(codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and minimizer of every stretch of windows that share it."""
    word = min(WORD, k)
    if len(codes) < k:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    low = packed(codes, word) * np.uint64(0x9E3779B97F4A7C15)
    low, have, words = low ^ low >> np.uint64(32), 1, k - word + 1
    while have < words:
        step = min(have, words - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    whole = whole_windows(codes, k)
    first = whole & np.concatenate([[True], (low[1:] != low[:-1]) | ~whole[:-1]])
    last = whole & np.concatenate([first[1:] | ~whole[1:], [True]])
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + k, low[start]


def _pieces_of_reads(reads: DataFrame, k: int) -> DataFrame:
    """``run_accession, minimizer, bases, n``: equal pieces of a batch are one row."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, begins = joined_codes(batch.column(1))
            start, end, minimizer = pieces(codes, k)
            letters = LETTERS[codes & 3].tobytes().decode()
            read = np.searchsorted(begins, start, "right") - 1
            found = pa.table({
                "run_accession": batch.column(0).take(pa.array(read)), "minimizer": (minimizer >> np.uint64(33)).astype(np.int32),  # enough to deal them out
                "bases": pa.array([letters[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.string()), "n": np.ones(len(start), np.int64),
            })
            found = found.group_by(["run_accession", "minimizer", "bases"], use_threads=False).aggregate([("n", "sum")])
            yield from found.rename_columns(["run_accession", "minimizer", "bases", "n"]).combine_chunks().to_batches()

    return reads.select("run_accession", "seq").mapInArrow(cut, "run_accession string, minimizer int, bases string, n long")


def spelled(kmers: np.ndarray, k: int) -> pa.Array:
    """Packed k-mers as text."""
    shifts = np.arange(2 * (k - 1), -1, -2, dtype=np.uint64)
    letters = LETTERS[(kmers[:, None] >> shifts & np.uint64(3)).astype(np.uint8)]
    offsets = np.arange(len(kmers) + 1, dtype=np.int32) * k
    return pa.Array.from_buffers(pa.string(), len(kmers), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(letters.tobytes())])


def _added(run: np.ndarray, kmer: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per run and k-mer with the sum of ``n``."""
    by = np.lexsort((kmer, run))
    run, kmer = run[by], kmer[by]
    first = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (kmer[1:] != kmer[:-1])])) if len(by) else by
    return run[first], kmer[first], np.add.reduceat(n[by], first) if len(by) else n


def kmer_spectrum(reads: DataFrame, k: int = 21, min_count: int = 2) -> DataFrame:
    """Canonical k-mers that a run's reads hold ``min_count`` times or more: ``run_accession, kmer, count``.

    ``seq`` is upper case; windows with other letters than A, C, G and T are skipped. A task keeps the distinct
    k-mers of one run and minimizer, never all their copies.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        waiting, size, open_ = [], 0, None

        def written(run: np.ndarray, kmer: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            often = n >= min_count
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()).take(pa.array(run[often])), spelled(kmer[often], k), pa.array(n[often])], ["run_accession", "kmer", "count"])

        for batch in batches:
            minimizer, run = batch.column(1).to_numpy(), batch.column(0).to_pylist()
            new = np.array([True] + [a != b for a, b in zip(run, run[1:])])[: len(run)]
            if not len(run):
                continue
            new[0] = not names or names[-1] != run[0]
            code = len(names) - 1 + np.cumsum(new)
            names += [run[i] for i in np.flatnonzero(new)]
            codes, begins = joined_codes(batch.column(2))
            window = np.flatnonzero(whole_windows(codes, k))
            row = np.searchsorted(begins, window, "right") - 1
            counted = code[row], packed(codes, k)[window], batch.column(3).to_numpy()[row]
            # Rows are in order, so all before the last run and minimizer are complete.
            last = (code != code[-1]) | (minimizer != minimizer[-1])
            key = int(code[-1]), int(minimizer[-1])
            done = last[row] if key != open_ or last.any() else np.zeros(len(row), bool)
            if key != open_ or last.any():
                waiting.append(tuple(c[done] for c in counted))
                yield written(*_added(*map(np.concatenate, zip(*waiting))))
                waiting, size = [], 0
            waiting.append(tuple(c[~done] for c in counted))
            size, open_ = size + int((~done).sum()), key
            if size > COUNTED_WINDOWS:
                waiting = [_added(*map(np.concatenate, zip(*waiting)))]
                size = len(waiting[0][0]) // 2
        if waiting:
            yield written(*_added(*map(np.concatenate, zip(*waiting))))

    dealt = _pieces_of_reads(reads, k).repartition("run_accession", "minimizer").sortWithinPartitions("run_accession", "minimizer")
    return dealt.mapInArrow(count, "run_accession string, kmer string, count long")
