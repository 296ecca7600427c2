"""The corpus pipeline from end to end, on documents made up for the tests."""

from __future__ import annotations

import corpus_pipeline
import numpy as np

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents() -> list[tuple]:
    random = np.random.default_rng(2)
    letters = {"aa": list("abcdefg "), "bb": list("stuvwxyz ")}
    rows = []
    for i in range(120):
        lang = "aa" if i % 2 else "bb"
        rows.append(["".join(random.choice(letters[lang], 400)), lang, f"s{i % 3}"])
    rows[5][0], rows[7][0], rows[9][0], rows[11][0] = None, "", " \n", "123 456"
    rows[20][0] = rows[22][0] = rows[0][0]
    rows[24][0] = rows[2][0] + " sss"
    return [(i, text, lang, source, len(text or "")) for i, (text, lang, source) in enumerate(rows)]


def test_pipeline_on_odd_texts(spark, tmp_path):
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found and not {5, 7, 9, 11, 20, 22, 24} & found.keys()
    for doc_id, row in found.items():
        words = bytes(row.decoded).decode().split()
        assert row.n_tokens == len(row.ids) and words and set(words) <= set(rows[doc_id][1].split())


def test_pipeline_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
