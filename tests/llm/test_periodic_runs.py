"""Periodic runs against a search of every period, on small texts made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from metacohort.llm import periodic_runs
from metacohort.llm.words import hashed_words


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end), q)
            start = max(end - q + 1, start + 1)
    return sorted((start, end - start, q) for (start, end), q in found.items())


def texts() -> list[str | None]:
    random = np.random.default_rng(3)
    out = [None, "", " \n", "a", "a a a a a", "a a a a a a", "to be " * 9, "one two", "é é\té é\né é é", "x" * 3000, "w " * 5000]
    for _ in range(400):
        block = random.choice(list("abc"), random.integers(1, 9)).tolist()
        words = random.choice(list("abc"), random.integers(0, 20)).tolist() + block * random.integers(1, 8) + block[: random.integers(0, len(block))]
        out.append(" ".join([*words, *random.choice(list("ab"), random.integers(0, 20)).tolist()]))
    return out


def test_runs_match_a_search_of_every_period():
    for text in texts():
        words = (text or "").split()
        hashes = hashed_words([(text or "").encode()]).hashes
        assert list(map(tuple, periodic_runs.find_runs(hashes).tolist())) == (all_runs(words) if len(words) < 5000 else [(0, 5000, 1)])


def test_a_long_text_of_long_periods():
    random = np.random.default_rng(5)
    block = random.integers(0, 2**60, 30_000, np.uint64)
    words = np.concatenate([random.integers(0, 2**60, 777, np.uint64), np.tile(block, 9), block[:5], np.zeros(200_000, np.uint64)])
    assert periodic_runs.find_runs(words).tolist() == [[777, 270_005, 30_000], [270_782, 200_000, 1]]


def test_documents(spark):
    rows = [(i, text, "clash") for i, text in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[6], (None, "z " * 7, "")], "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs.periodic_runs(docs)
    assert found.count() == len(rows) + 2
    for row in periodic_runs.run_digests(found).filter("doc_id is not null").collect():
        words = (rows[row.doc_id][1] or "").split()
        runs = all_runs(words) if len(words) < 5000 else [(0, 5000, 1)]
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
