"""Suffix arrays by induced sorting, and permuted common prefixes, over whole arrays at a time."""

from __future__ import annotations

import numpy as np


def _sweep(order: np.ndarray, chars: np.ndarray, wanted: np.ndarray, free: np.ndarray) -> None:
    """Induce, from left to right, the place of each sorted suffix's wanted predecessor.

    ``free`` has the next free place of each character. A block of suffixes is taken at once; if a
    predecessor lands inside the block, the block ends before it.
    """
    at, step = 0, 1024
    while at < len(order):
        end = min(len(order), at + step)
        step = min(step * 2, 1 << 17)
        source = np.flatnonzero(order[at:end] > 0)
        before = order[at + source] - 1
        keep = wanted[before]
        source, before = source[keep], before[keep]
        if len(before):
            char = chars[before]
            by = np.argsort(char, kind="stable")
            ranked = char[by]
            starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
            place = np.empty(len(by), np.int64)
            place[by] = free[ranked] + np.arange(len(by)) - np.repeat(starts, np.diff(np.append(starts, len(by))))
            if (first := int(place.min())) < end:
                end, step = first, max(256, 2 * (first - at))
                n = np.searchsorted(source, end - at)
                before, char, place = before[:n], char[:n], place[:n]
            order[place] = before
            np.add.at(free, char, 1)
        at = end


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sort all suffixes from leftmost-smaller ones (``seeds``) that are in order."""
    n, ends = len(text), np.cumsum(sizes)
    order = np.full(n, -1, np.int64)
    char = text[seeds]
    from_end = np.searchsorted(char, char, "right") - np.arange(len(seeds))
    order[ends[char] - from_end] = seeds
    _sweep(order, text, ~small, ends - sizes)
    order[(order >= 0) & small[order]] = -1
    order[0] = n - 1
    # The same sweep from the right: mirror the places and the characters.
    _sweep(order[::-1], text.dtype.type(len(sizes) - 1) - text, small, (n - ends)[::-1].copy())
    return order


def _break_ties(text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order the suffixes where most numbers differ: ties go by the rank of what follows, ever further on."""
    index = np.arange(len(text))
    rank = (np.cumsum(sizes) - sizes)[text]
    tied, step = np.flatnonzero(sizes[text] > 1), 1
    while len(tied):
        after = rank[tied + step]
        by = np.lexsort((after, rank[tied]))
        tied, after, old = tied[by], after[by], rank[tied[by]]
        head = np.concatenate([[True], old[1:] != old[:-1]])
        new = head | np.concatenate([[True], after[1:] != after[:-1]])
        at = index[: len(tied)]
        rank[tied] = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(head, at, 0))
        tied = tied[~new | np.append(~new[1:], False)]
        step *= 2
    order = np.empty(len(text), np.int64)
    order[rank] = index
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order. Its last number must be 0 and the only 0."""
    n, sizes = len(text), np.bincount(text)
    # numpy sorts 16-bit numbers by counting.
    text = text.astype(np.int16 if len(sizes) < 2**15 else np.int32 if len(sizes) < 2**31 else np.int64)
    if len(sizes) > n // 2:
        return _break_ties(text, sizes)
    # A suffix is smaller than the next one if its first differing neighbour is larger.
    rises = np.sign(np.diff(text, append=text.dtype.type(-1)))
    at = np.where(rises != 0, np.arange(n), n - 1)
    small = rises[np.minimum.accumulate(at[::-1])[::-1]] > 0
    small[-1] = True
    leftmost = np.flatnonzero(small & ~np.concatenate([[True], small[:-1]]))
    if len(leftmost) < 2:
        return _induce(text, small, leftmost, sizes)
    order = _induce(text, small, leftmost[np.argsort(text[leftmost], kind="stable")], sizes)
    number = np.full(n, -1, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    ranked = number[order]
    ranked = ranked[ranked >= 0]
    # Number the leftmost-smaller substrings; equal ones share a number.
    length = np.diff(np.append(leftmost, n)) + 1
    length[-1] = 1
    a, b = ranked[:-1], ranked[1:]
    same = length[a] == length[b]
    left, step = np.flatnonzero(same), 0
    while len(left):
        equal = text[leftmost[a[left]] + step] == text[leftmost[b[left]] + step]
        same[left[~equal]] = False
        step += 1
        left = left[equal & (length[a[left]] > step)]
    names = np.empty(len(ranked), np.int64)
    names[ranked] = np.concatenate([[0], np.cumsum(~same)])
    return _induce(text, small, leftmost[suffix_array(names)], sizes)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, the characters its suffix shares with the one sorted before it, up to a 0.

    Only positions whose preceding characters differ are compared; each next position has one less.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[0]] = n - 1
    before[order[1:]] = order[:-1]
    compared = (text[np.arange(n) - 1] != text[before - 1]) | (text[np.arange(n) - 1] == 0) | (before == 0)
    compared[0] = True
    at = np.flatnonzero(compared)
    shared = np.zeros(n, np.int64)
    left, step = at, 0
    while len(left):
        char = text[np.minimum(left + step, n - 1)]
        left = left[(char == text[np.minimum(before[left] + step, n - 1)]) & (char != 0)]
        shared[left] += 1
        step += 1
    last = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return np.maximum(shared[last] - (np.arange(n) - last), 0)
