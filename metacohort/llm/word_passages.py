"""Remove word passages that stand earlier in the corpus, found by relative Lempel-Ziv parsing.

A word is removed when ``WINDOW`` consecutive words around it also start earlier: in a document with a
smaller id, or before it in the same one. Windows are judged on the texts as they came in.

Parsing every document against the whole corpus would compare all with all. So the corpus is dealt into
reference blocks by content: a window's anchor, the smallest hash among the ``GRAM``-word strings in it, names
its block, and equal windows meet in one block.

1. Anchors are counted. Windows whose anchor occurs once are new text; a bitmap of the other anchors keeps
   them out of the shuffle.
2. The remaining stretches of windows go to their blocks. A block indexes its windows by their earliest
   place and factors each stretch against them: a factor goes on for as long as the text at its earliest place
   does. Windows over the boundary of two factors are looked up as well.
3. Factors, each at least ``WINDOW`` words long, are joined to the texts and cut out.

Within a slice of text, only the earliest of equal windows is sent on; the others are factors at once. So a
passage that most documents share reaches its block once a slice, not once a document. Anchors that are still
frequent, at the edges of such passages, have their windows dealt one by one by their own hashes.

A null text counts as empty. Repeated rows (equal id and text) are one place, so none is removed for the sake of its
twin. Different texts under one id are documents of their own, in the order of their hashes, and so is every row without an
id; those come last. Other columns are ignored. Windows are compared by 64-bit hashes within their anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.llm.hash_filter import HashFilter
from metacohort.llm.repeated_passages import placed_documents
from metacohort.llm.words import hashed_words, mix, text_slices
from metacohort.session import cut_lineage

WINDOW = 20
GRAM = 5
ANCHORED = WINDOW - GRAM + 1  # strings in a window, and most neighbouring windows with one place as their anchor
BLOCK_WINDOWS = 1 << 19  # windows that are indexed together, about
LEAST_FREQUENT = 1000
HOT_SHARE = 20  # an anchor is frequent if it holds over 1 / HOT_SHARE of a shuffle partition's share

SPAN = "doc long, part long, start long, size long, source_doc long, source_part long, source_start long"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and anchor of every window, the document it is in, and its first word there."""
    words, _, _, bounds, _ = hashed_words(texts)
    none = np.zeros(0, np.int64)
    n = len(words) - WINDOW + 1
    if n < 1:
        return none.view(np.uint64), none.view(np.uint64), none, none

    def joined(width: int) -> np.ndarray:
        """Hashes of ``width`` words, doubled from shorter ones."""
        out, have = words, 1
        while have < width:
            step = min(have, width - have)
            out, have = mix(out[:-step] * np.uint64(2 * have + 1) + out[step:]), have + step
        return out

    whole, low, have = joined(WINDOW), joined(GRAM), 1
    while have < ANCHORED:
        step = min(have, ANCHORED - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside = np.flatnonzero(doc[:n] == doc[WINDOW - 1 :])
    return whole[inside], low[inside], doc[inside], inside - bounds[doc[inside]]


def _ordered_slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Places (doc, part) and texts of slices of (doc, part, text), in the order of the corpus."""
    docs, parts = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    for row, texts in text_slices(batch.column(2)):
        doc, part = docs[row : row + len(texts)], parts[row : row + len(texts)]
        by = np.lexsort((part, doc))
        yield doc[by], part[by], [texts[i] for i in by.tolist()]


def earliest(hashes: np.ndarray) -> np.ndarray:
    """For every window, the number of the first one with its hash."""
    by = np.argsort(hashes, kind="stable")
    head = np.ones(len(by), bool)
    head[1:] = hashes[by[1:]] != hashes[by[:-1]]
    out = np.empty(len(by), np.int64)
    out[by] = by[np.maximum.accumulate(np.where(head, np.arange(len(by)), 0))]
    return out


def factors(hashes: np.ndarray, doc: np.ndarray, part: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parse windows, in the order of the corpus, against the earliest place of each.

    Returns first and last window of every factor, the window where its source begins, and which windows are new.
    Consecutive windows belong to one factor while their sources are consecutive too.
    """
    source = earliest(hashes)
    later = (doc != doc[source]) | (part != part[source]) | (start != start[source])
    follows = np.zeros(len(source), bool)
    follows[1:] = (doc[1:] == doc[:-1]) & (part[1:] == part[:-1]) & (start[1:] == start[:-1] + 1)
    onward = np.zeros(len(source), bool)
    onward[1:] = follows[1:] & later[1:] & later[:-1] & (source[1:] == source[:-1] + 1) & follows[source[1:]]
    first = np.flatnonzero(later & ~onward)
    stop = np.flatnonzero(later & ~np.append(onward[1:], False))
    return first, stop, source[first], source == np.arange(len(source))


def _spans(first: np.ndarray, last: np.ndarray, source: np.ndarray, *place: np.ndarray) -> list[np.ndarray]:
    """The columns of ``SPAN`` for factors."""
    doc, part, start = place
    return [doc[first], part[first], start[first], start[last] - start[first] + WINDOW, doc[source], part[source], start[source]]


def _anchor_counts(docs: DataFrame) -> DataFrame:
    """How many stretches each anchor has: ``anchor``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                hashes, anchor, doc, _ = windows(texts)
                begins, index = np.ones(len(anchor), bool), np.arange(len(anchor))
                begins[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
                # Equal windows can also lie in one stretch: close together, or in a long one.
                counted = (index - np.maximum.accumulate(np.where(begins, index, 0))) % ANCHORED == 0
                for step in range(1, ANCHORED):
                    counted[step:] |= hashes[step:] == hashes[:-step]
                found, n = np.unique(anchor[counted], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["anchor", "n"])

    return docs.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))


def _stretches(docs: DataFrame, repeated: HashFilter, frequent: np.ndarray) -> DataFrame:
    """Stretches of windows to compare, by block, and the factors found within a slice (``hashes`` is null)."""
    shared = docs.sparkSession.sparkContext.broadcast((repeated, frequent))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, frequent = shared.value
        for batch in batches:
            for docs, parts, texts in _ordered_slices(batch):
                hashes, anchor, row, start = windows(texts)
                wanted = repeated.holds(anchor)
                hashes, anchor, start, doc, part = hashes[wanted], anchor[wanted], start[wanted], docs[row[wanted]], parts[row[wanted]]
                if not len(hashes):
                    continue
                first, last, source, new = factors(hashes, doc, part, start)
                spans = _spans(first, last, source, doc, part, start)
                left = np.flatnonzero(new)
                alone = np.isin(anchor[left], frequent)
                cut = np.ones(len(left), bool)
                cut[1:] = (anchor[left[1:]] != anchor[left[:-1]]) | (left[1:] != left[:-1] + 1) | (start[left[1:]] != start[left[:-1]] + 1) | alone[1:]
                begin = np.flatnonzero(cut)
                offsets = np.append(begin, len(left)).astype(np.int32) * 8
                sent = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(hashes[left].tobytes())])
                begin = left[begin]
                block = np.where(np.isin(anchor[begin], frequent), hashes[begin], anchor[begin])
                none = pa.nulls(len(begin), pa.int64())
                # Factors pass the shuffle too; their places spread them evenly.
                columns = [
                    np.concatenate([block, mix(start[first].astype(np.uint64) + doc[first].astype(np.uint64))]).view(np.int64),
                    pa.chunked_array([sent, pa.nulls(len(first), pa.binary())]).combine_chunks(),
                    *(np.concatenate([c[begin], s]) for c, s in zip((doc, part, start), spans)),
                    *(pa.chunked_array([none, pa.array(s)]).combine_chunks() for s in spans[3:]),
                ]
                names = ["block", "hashes", "doc", "part", "start", "size", "source_doc", "source_part", "source_start"]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return docs.select("doc", "part", "text").mapInArrow(find, f"block long, hashes binary, {SPAN}")


def _factor_blocks(dealt: DataFrame) -> DataFrame:
    """Factor the stretches of every block; factors found before pass through."""
    names = [column.split()[0] for column in SPAN.split(", ")]

    def parse(rows: pa.Table) -> pa.RecordBatch:
        sent = rows["hashes"].to_pylist()
        sizes = np.array([len(h) for h in sent], np.int64) // 8
        doc, part, start = (np.repeat(rows[c].to_numpy(), sizes) for c in ("doc", "part", "start"))
        start = start + np.arange(len(start)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        by = np.lexsort((start, part, doc))
        doc, part, start = doc[by], part[by], start[by]
        first, last, source, _ = factors(np.frombuffer(b"".join(sent), np.uint64)[by], doc, part, start)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _spans(first, last, source, doc, part, start)], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            compared = rows["hashes"].is_valid()
            yield from rows.filter(pc.invert(compared)).select(names).combine_chunks().to_batches()
            rows = rows.filter(compared)
            waiting.append(rows)
            size += rows["hashes"].nbytes // 8
            if size < BLOCK_WINDOWS:
                continue
            rows = pa.concat_tables(waiting).combine_chunks()
            block = rows["block"].to_numpy()
            whole = int(np.searchsorted(block, block[-1]))  # the last block may go on
            if whole:
                yield parse(rows.slice(0, whole))
            waiting = [rows.slice(whole)]
            size = waiting[0]["hashes"].nbytes // 8
        if size:
            yield parse(pa.concat_tables(waiting))

    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(search, SPAN)


def repeated_spans(placed: DataFrame) -> DataFrame:
    """Factors of all documents: the words ``start`` to ``start + size`` of ``doc``, ``part`` also stand at the source.

    ``placed`` comes from ``placed_documents``. Spans of one document may overlap.
    """
    counts = cut_lineage(_anchor_counts(placed).filter("n > 1"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At most HOT_SHARE * partitions anchors can be so frequent.
    hot = counts.filter(F.col("n") > max(LEAST_FREQUENT, total // (HOT_SHARE * partitions))).select("anchor").toPandas()["anchor"]
    return _factor_blocks(_stretches(placed, HashFilter.of(counts, "anchor"), hot.to_numpy("int64").view(np.uint64)))


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without its repeated passages: ``<id_col>``, ``n_words``, ``n_removed``, ``kept`` (words joined by one space)."""
    placed = placed_documents(docs, id_col, text_col)
    packed = repeated_spans(placed).groupBy("doc", "part").agg(F.collect_list(F.struct("start", "size")).alias("spans")).select(
        "doc", "part", F.transform("spans", lambda s: s["start"]).alias("starts"), F.transform("spans", lambda s: s["size"]).alias("sizes")
    )
    joined = placed.join(packed, ["doc", "part"], "left").select("id", "text", "starts", "sizes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                part = batch.slice(row, len(texts))
                out = [without(text.split(), *spans) for text, *spans in zip(texts, part.column(2), part.column(3))]
                counts = [pa.array([row[k] for row in out], pa.int64()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, pa.array([row[2] for row in out], pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    kind = dict(placed.dtypes)["id"]
    return joined.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def without(words: list[bytes], starts: pa.Scalar, sizes: pa.Scalar) -> tuple[int, int, bytes]:
    """Number of words, number of removed ones, and the others joined by spaces."""
    if not starts.is_valid:
        return len(words), 0, b" ".join(words)
    begin, size = starts.values.to_numpy(), sizes.values.to_numpy()
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, begin, 1)
    np.add.at(depth, begin + size, -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])
