"""Repeated word passages against a search of all windows, on texts made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from metacohort.llm import word_passages, words

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ner", "os") for b in ("ta", "vi", "rum", "el", "n", "sk", "da", "é")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def expected(texts: list[str | None]) -> list[tuple[int, int, str]]:
    seen, out = set(), []
    for text in texts:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def texts() -> list[str | None]:
    shared, long = prose(1, 50), prose(2, 9000)
    texts = [None, "", " \n\t", prose(3, 19), shared, shared.replace(" ", "\n"), "x " * 21, "x " * 20, "a b c " * 30, long, long[400:3000], prose(3, 19)]
    texts += [f"{prose(100 + i, 30 + i)} {shared} {prose(200 + i, 10)}" for i in range(60)]  # one passage in many contexts
    texts += [" ".join([shared] * 3), long[:900] + " new " + long[905:2000], "y " * 300 + "z " + "y " * 300, prose(4, 20), prose(4, 20) + " end"]
    random = np.random.default_rng(5)
    return texts + [" ".join(random.choice(["a", "b"], random.integers(15, 90))) for _ in range(60)]


def test_words_left(spark, monkeypatch):
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts())], "doc_id long, text string, part string")
    for frequent in (1000, 3):
        monkeypatch.setattr(word_passages, "LEAST_FREQUENT", frequent)
        rows = word_passages.remove_repeated_words(docs.repartition(5)).collect()
        assert [tuple(row)[1:] for row in sorted(rows)] == expected(texts())
    assert word_passages.remove_repeated_words(docs.limit(0)).count() == 0


def test_small_blocks_and_slices(spark, monkeypatch):
    hashes, anchors, doc, start = word_passages.windows([(text or "").encode() for text in texts()])
    monkeypatch.setattr(words, "SLICE_BYTES", 700)
    parts = [word_passages.windows(part) for _, part in words.text_slices(pa.array([(text or "").encode() for text in texts()]))]
    assert np.array_equal(np.concatenate([p[0] for p in parts]), hashes) and np.array_equal(np.concatenate([p[1] for p in parts]), anchors)


def test_rows_without_an_id_repeated_rows_and_sources(spark):
    shared = prose(7, 40)
    rows = [(None, shared), (None, shared), (5, shared + " " + prose(8, 30)), (5, shared + " " + prose(8, 30)), (3, prose(9, 25) + " " + shared)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = word_passages.remove_repeated_words(table).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in found) == [(0, 40), (0, 40), (3, 0), (5, 40), (5, 40)]
    spans = word_passages.repeated_spans(word_passages.placed_documents(table)).filter("doc = 5").distinct().collect()
    assert [(s.start, s.size, s.source_doc, s.source_start) for s in spans] == [(0, 40, 3, 25)]
