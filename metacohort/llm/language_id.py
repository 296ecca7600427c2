"""Language identification with hyperdimensional letter profiles.

Each letter has a fixed random vector of +1 and -1. A run of three letters is bound into one vector
by multiplying the letters' vectors, each permuted by its place; a text is the sum of its runs'
vectors, and a language the sum of its texts' unit vectors. A text gets the language whose vector
has the largest cosine.

Texts are read whole, in lower case; anything but a letter is a word boundary. A null text, or one
without a letter, gets ``und`` and score 0. Ties go to the first language in code-point order.
Repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.llm.common import pick

SIZE = 1024
LETTERS = 64  # codes: 0 boundary, 1-26 a-z, the rest shared by all other letters
UNDETERMINED = "und"


@cache
def letter_codes() -> np.ndarray:
    """Code of every character."""
    codes = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(len(codes)) if chr(c).isalpha()])
    codes[letters] = 27 + letters * 31 % (LETTERS - 27)
    codes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return codes


@cache
def letter_vectors() -> list[np.ndarray]:
    """The letters' vectors as permuted for the first, second and third place of a run."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (LETTERS, SIZE))
    return [np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors]


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vector of each text, all zero where it has no letter."""
    joined = [f" {text.lower()} " if text else "  " for text in texts]
    codes = letter_codes()[np.frombuffer("".join(joined).encode("utf-32-le", "replace"), "<u4")].astype(np.int32)
    runs = (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]
    text_no = np.repeat(np.arange(len(texts)), [len(t) for t in joined])[1:-1]
    inside = codes[1:-1] > 0
    runs, text_no = runs[inside], text_no[inside]
    seen = np.zeros(LETTERS**3, bool)
    seen[runs] = True
    kinds = np.flatnonzero(seen)
    place = np.zeros(LETTERS**3, np.int32)
    place[kinds] = np.arange(len(kinds))
    counts = np.bincount(text_no * len(kinds) + place[runs], minlength=len(texts) * len(kinds)).reshape(len(texts), len(kinds))
    first, second, third = letter_vectors()
    bound = first[kinds // LETTERS**2] * second[kinds // LETTERS % LETTERS] * third[kinds % LETTERS]
    vectors = counts.astype(np.float32) @ bound
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _slices(batch: pd.DataFrame, texts: int = 64) -> Iterator[pd.DataFrame]:
    for start in range(0, len(batch), texts):
        yield batch.iloc[start : start + texts]


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit vector per language from all labelled texts; rows without text or language are ignored.

    Tasks return one sum per language, so the driver receives one vector per language.
    """
    rows = pick(labelled, text=text_col, lang=lang_col).dropna()

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in _slices(batch):
                vectors = text_vectors(part["text"].tolist())
                for lang, at in part.reset_index(drop=True).groupby("lang").groups.items():
                    sums[lang] = sums.get(lang, 0) + vectors[at].sum(axis=0, dtype=np.float64)
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(SIZE), "value": np.rint(vector * 2**20).astype(np.int64)})

    # Whole numbers add up to the same sum in any order.
    summed = (
        rows.mapInPandas(add, "lang string, place int, value long")
        .groupBy("lang", "place").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
    )
    found = {row.lang: np.array([x.value for x in row.vector], np.float64) for row in summed.collect()}
    return {lang: (v / max(np.linalg.norm(v), 1e-9)).astype(np.float32) for lang, v in sorted(found.items())}


def predict_languages(
    docs: DataFrame, languages: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``<id_col>``, ``lang_pred`` and ``score``, the cosine from 0 to 1. No shuffle."""
    source = pick(docs, id=id_col, text=text_col)
    guess = language_guesser(languages)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _slices(batch):
                yield pd.DataFrame({"id": part["id"].to_numpy(), **guess(part["text"].tolist())})

    kind = dict(source.dtypes)["id"]
    return source.mapInPandas(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def language_guesser(languages: dict[str, np.ndarray]):
    """A function from texts to their ``lang_pred`` and ``score``."""
    names = np.array([*languages, UNDETERMINED], object)
    known = np.stack(list(languages.values())) if languages else np.zeros((0, SIZE), np.float32)

    def guess(texts: list[str | None]) -> dict[str, np.ndarray]:
        vectors = text_vectors(texts)
        cosines = np.hstack([vectors @ known.T, np.full((len(texts), 1), -2, np.float32)])
        best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(languages))
        score = np.clip(cosines[np.arange(len(texts)), best], 0, 1).astype(np.float64)
        return {"lang_pred": names[best], "score": score}

    return guess


def keep_known_languages(
    docs: DataFrame, languages: dict[str, np.ndarray], least_score: float = 0.05, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Drop documents of no known language and set the others' language to the prediction.

    Dropped are texts without a letter and those whose cosine is at chance level with every language.
    """
    guess = language_guesser(languages)
    text, lang = docs.columns.index(text_col), docs.columns.index(lang_col)
    rows = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                found = guess(part.column(text).to_pylist())
                part = part.set_column(lang, part.schema.field(lang), pa.array(found["lang_pred"], pa.string()))
                yield part.filter(pa.array((found["lang_pred"] != UNDETERMINED) & (found["score"] >= least_score)))

    return rows.mapInArrow(keep, rows.schema).toDF(*docs.columns)
