"""Frequent phrases and how tightly their words belong together, mined with Toivonen's sampling method.

A phrase is 2 to ``MOST_WORDS`` consecutive words of one piece of text; pieces end at punctuation and line breaks. Everything
is counted per language, upper-case A-Z as lower-case.

1. A sample of the documents proposes phrases: those frequent in it, at a lowered threshold.
2. One pass over all documents counts the proposed phrases and their negative border, the phrases that were not
   proposed though both of their parts without the first and without the last word were. Counts are exact.
3. If a phrase of the border is frequent, the sample missed something. Another pass counts the phrases that have
   now come into reach, and so on until a pass finds nothing new. So the result does not depend on the sample.
4. The frequent phrases' texts are read back, and each phrase is scored by its weakest cut.

Phrases are counted by 64-bit hashes, combined within each task before the shuffle, so a phrase in every document makes
one row a task. Null texts count as empty, a null language as ``und``. Repeated rows count each. Ids and other columns are
not used. An empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.llm.common import pick, text_or_empty
from metacohort.llm.hash_filter import HashFilter
from metacohort.llm.words import Words, hashed_words, mix, text_slices
from metacohort.session import cut_lineage

MOST_WORDS = 5
SAMPLE = 1 / 16  # share of the documents that proposes phrases
LOWERED = 0.6  # of the threshold expected in the sample

PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAPS = PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))
_ODD = np.uint64(0xD6E8FEB86659FD93)


def phrase_hashes(texts: list[bytes], roots: np.ndarray) -> tuple[Words, list[np.ndarray], list[np.ndarray]]:
    """The words, and for each number of words from 0 on the hash of the phrase at every word, and whether it is in one piece.

    ``roots`` are the hashes of the empty phrase in the language of each text.
    """
    words = hashed_words([text.lower() for text in texts], GAPS)
    piece = np.cumsum(PIECE_ENDS[words.data], dtype=np.int32)[words.starts]
    n = len(piece)
    hashes, whole = [np.repeat(roots.view(np.uint64), np.diff(words.bounds))], [np.ones(n, bool)]
    for k in range(1, min(MOST_WORDS, n) + 1):
        hashes.append(mix(hashes[-1][: n - k + 1] * _ODD + words.hashes[k - 1 :]))
        whole.append(piece[: n - k + 1] == piece[k - 1 :])
    return words, hashes, whole


def _with_root(docs: DataFrame) -> DataFrame:
    return docs.select("lang", F.xxhash64("lang").alias("root"), F.col("text").cast("binary").alias("text"))


def _count(docs: DataFrame, known: HashFilter, before: list[HashFilter]) -> DataFrame:
    """Count the phrases whose two parts are ``known``, without those counted before: ``phrase``, ``n``.

    The first pass also counts all words, and as the empty phrase all words of a language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = shared.value
        for batch in batches:
            roots = batch.column(0).to_numpy()
            for row, texts in text_slices(batch.column(1)):
                _, hashes, whole = phrase_hashes(texts, roots[row : row + len(texts)])
                wanted = [] if before else hashes[:2]
                for k in range(2, len(hashes)):
                    at = np.flatnonzero(whole[k])
                    for filter_, counted in [(known, False), *((f, True) for f in before)]:
                        inside = filter_.holds(hashes[k - 1][at])
                        inside[inside] = filter_.holds(hashes[k - 1][at[inside] + 1])
                        at = at[inside != counted]
                    wanted.append(hashes[k][at])
                for phrases in wanted:
                    found, n = np.unique(phrases, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["phrase", "n"])

    return _with_root(docs).select("root", "text").mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int, proposed: HashFilter) -> DataFrame:
    """All phrases and words that occur ``least`` times or more, with exact counts: ``phrase`` (hash), ``n``."""
    known, before, found = proposed, [], None

    def missed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~known.holds(batch.column(0).to_numpy().view(np.uint64))))

    while True:
        counted = cut_lineage(_count(docs, known, before).filter(F.col("n") >= least))
        found = counted if found is None else found.unionByName(counted)
        if not counted.select("phrase").mapInArrow(missed, "phrase long").limit(1).count():
            return found
        before.append(known)
        known = HashFilter.of(found, "phrase")


def _texts(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """The frequent phrases in words: ``lang``, ``phrase``, ``size`` (words), ``a`` (count). The empty phrase has all words."""
    shared = docs.sparkSession.sparkContext.broadcast(HashFilter.of(frequent, "phrase"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            roots, langs = batch.column(1).to_numpy(), batch.column(0)
            for row, texts in text_slices(batch.column(2)):
                words, hashes, whole = phrase_hashes(texts, roots[row : row + len(texts)])
                raw = words.data.tobytes()
                for size, phrases in enumerate(hashes):
                    at = np.flatnonzero(whole[size])
                    found, first = np.unique(phrases[at[known.holds(phrases[at])]], return_index=True)
                    at = at[known.holds(phrases[at])][first]
                    if size:
                        spans = zip(words.starts[at].tolist(), words.stops[at + size - 1].tolist())
                        said = [b" ".join(raw[a:b].split()) for a, b in spans]
                    else:
                        said = [b""] * len(at)
                    text_no = np.searchsorted(words.bounds, at, "right") - 1 + row
                    columns = [pa.array(found.view(np.int64)), langs.take(pa.array(text_no)), pa.array(said, pa.binary()).cast(pa.string()), pa.array(np.full(len(at), size, np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["hash", "lang", "words", "size"])

    found = _with_root(docs).mapInArrow(read, "hash long, lang string, words string, size int").dropDuplicates(["hash"])
    return found.join(frequent, found.hash == frequent.phrase).select("lang", F.col("words").alias("phrase"), "size", F.col("n").alias("a"))


def collocations(
    docs: DataFrame, least: int = 100, text_col: str = "text", lang_col: str = "lang", sample: float = SAMPLE, seed: int = 13
) -> DataFrame:
    """Every phrase that occurs ``least`` times or more and in no longer one just as often, with its weakest cut.

    Cutting a phrase with count ``a`` in two parts with counts ``l`` and ``r``, in a language of ``n`` words, gives the
    score floor(1000 a n / (l r)). The lowest counts, of equal ones that after the fewest words.
    Columns: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    """
    rows = pick(docs, text=text_col, lang=lang_col).select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    sampled = cut_lineage(rows.sample(sample, seed))
    nothing = HashFilter(np.zeros((1, 1 << 12), np.uint8))
    proposed = frequent_phrases(sampled, max(2, round(least * sample * LOWERED)), nothing)
    known = cut_lineage(_texts(rows, frequent_phrases(rows, least, HashFilter.of(proposed, "phrase"))))
    phrases = known.filter("size > 1")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    # A phrase inside any longer one just as frequent is also inside one with a single word more.
    longer = (
        phrases.filter("size > 2").withColumn("words", words)
        .select("lang", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    )
    kept = phrases.join(longer, ["lang", "phrase"], "left").filter("inside is null or inside < a")
    count = lambda name, value: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(value))
    cuts = (
        kept.withColumn("words", words).withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size")).alias("right"))
        .join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"])
        .join(known.filter("size = 0").select("lang", F.col("a").alias("n")), "lang")
        .withColumn("score", F.expr("cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    )
    return (
        cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def strongest(found: DataFrame, most: int = 2000) -> DataFrame:
    """The first ``most`` collocations of each language by score, then count, then text, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
