"""Remove passages that stand earlier in the corpus, found with suffix arrays.

A byte is removed when a string of ``LENGTH`` bytes around it also starts earlier: in a document with a
smaller id, or before it in the same one. Strings are judged on the texts as they came in.

Equal strings must meet in one suffix array without sorting the corpus in one place. Every string of
``LENGTH`` bytes has an anchor, the smallest hash of the ``GRAM``-byte strings in it, so equal strings
have equal anchors. Neighbouring strings with one anchor form a stretch.

1. Stretches are compared by anchor and content hash. A stretch whose whole content stands earlier is
   covered. Anchors with a single content are done.
2. The other anchors' stretches (around the edges of passages, or repeating themselves) are sent with their bytes to shards by
   anchor. Each shard builds a suffix array by induced sorting; neighbours that share ``LENGTH`` bytes
   are equal strings, and all but the earliest are covered.
3. The covered ranges are joined to the texts and cut out.

A null text counts as empty. Texts under ``LENGTH`` bytes stay whole. Rows that share an id and the text are judged
as one position, so a repeated row is not removed for the sake of its twin. Different texts under one id are
documents of their own, in the order of their hashes. So is every row without an id; those come last. Other
columns are ignored. Content hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.llm.common import pick, text_or_empty
from metacohort.llm.exact_dedup import BITMAP_BITS
from metacohort.llm.suffix_sort import common_prefixes, suffix_array
from metacohort.session import cut_lineage

LENGTH = 100
GRAM = 32
STRETCH = LENGTH - GRAM + 1  # most strings in a stretch
SLICE_BYTES = 1 << 20
SHARD_BYTES = 4 << 20
MOST_BITMAPS = 1 << 14  # 64 MB of anchors sent to the tasks
NO_ID = 2**63 - 1

_random = np.random.default_rng(5)
_BYTES = _random.integers(1, 2**63, 256, np.uint64)
_ODD = _random.integers(1, 2**62, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray, k: int) -> np.ndarray:
    x = x * _ODD[k]
    return x ^ (x >> np.uint64(29))


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, start and length in bytes of every stretch of the joined documents.

    Last come the hashes at every place.
    """
    none = np.zeros(0, np.int64)
    nothing = none.astype(np.uint64), none.astype(np.uint64), none, none, none.astype(np.uint64)
    if len(data) < LENGTH:
        return nothing
    grams, width = _BYTES[data], 1
    while width < GRAM:
        grams = _mix(grams[:-width], width.bit_length()) + grams[width:]
        width *= 2
    hashes = low = _mix(grams, 8)
    width = 1
    while width * 2 <= STRETCH:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(data) - LENGTH + 1], low[STRETCH - width :][: len(data) - LENGTH + 1])
    # A string must not reach over the end of its document.
    starts = np.concatenate([[0], ends[:-1]])
    edge = np.zeros(len(low) + 1, np.int64)
    np.add.at(edge, np.minimum(np.maximum(ends - LENGTH + 1, starts), len(low)), 1)
    np.add.at(edge, np.minimum(ends, len(low)), -1)
    whole = np.cumsum(edge[:-1]) == 0
    first = whole & np.concatenate([[True], (low[1:] != low[:-1]) | ~whole[:-1]])
    at = np.flatnonzero(first)
    if not len(at):
        return nothing
    stop = np.flatnonzero(whole & np.concatenate([first[1:] | ~whole[1:], [True]])) + 1
    # Texts that repeat a few bytes have one anchor for long; cut those stretches.
    pieces = -(-(stop - at) // STRETCH)
    begin = np.repeat(at, pieces) + STRETCH * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    size = np.minimum(np.repeat(stop, pieces) - begin, STRETCH) + LENGTH - 1
    content = size.astype(np.uint64)
    for k in range(-(-(STRETCH + LENGTH - 1) // GRAM)):
        content = _mix(content, 9) + grams[begin + np.minimum(GRAM * k, size - GRAM)]
    return low[begin], _mix(content, 10), begin, size, hashes


def anchored_twice(hashes: np.ndarray, anchor: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the anchor stands twice in a stretch, which can then repeat a string itself."""
    if not len(begin):
        return np.zeros(0, bool)
    inside = size - GRAM + 1
    offsets = np.cumsum(inside) - inside
    at = np.arange(inside.sum()) + np.repeat(begin - offsets, inside)
    return np.add.reduceat((hashes[at] == np.repeat(anchor, inside)).astype(np.int32), offsets) > 1


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys (documents and their parts), joined bytes and document ends of parts of a batch of (doc, part, text as binary)."""
    keys, texts = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]), batch.column(2)
    sizes = np.array([len(text) for text in texts.to_pylist()]) if len(texts) else np.zeros(0, int)
    part = np.cumsum(sizes) // SLICE_BYTES
    for start, stop in zip(*_runs(part)):
        data = np.frombuffer(b"".join(texts.slice(start, stop - start).to_pylist()), np.uint8)
        yield keys[:, start:stop], data, np.cumsum(sizes[start:stop])


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1 if len(values) else []
    bounds = [0, *cuts, len(values)] if len(values) else [0]
    return bounds[:-1], bounds[1:]


def _located(keys: np.ndarray, ends: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, its part and start of every place, and one number that sorts like the three."""
    row = np.searchsorted(ends, begin, "right")
    start = begin - np.concatenate([[0], ends[:-1]])[row]
    return keys[0, row], keys[1, row], start, _ranks(*keys)[row] * (int(ends[-1]) + 1) + start


def _ranks(doc: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Numbers from 0 in the order of ``doc`` and ``part``, equal for equal pairs."""
    by = np.lexsort((part, doc))
    ranks = np.zeros(len(by), np.int64)
    ranks[by[1:]] = np.cumsum((doc[by[1:]] != doc[by[:-1]]) | (part[by[1:]] != part[by[:-1]]))
    return ranks


def _anchored(docs: DataFrame) -> DataFrame:
    """Stretches by anchor; of equal ones in a slice only the earliest is to be compared further."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, data, ends in _slices(batch):
                anchor, content, begin, size, hashes = stretches(data, ends)
                twice = anchored_twice(hashes, anchor, begin, size)
                doc, part, start, place = _located(keys, ends, begin)
                by = np.lexsort((place, content))
                again = np.zeros(len(by), bool)
                again[by[1:]] = content[by[1:]] == content[by[:-1]]
                # An equal row of the same document and place is not an earlier one.
                twin = np.zeros(len(by), bool)
                twin[by[1:]] = again[by[1:]] & (place[by[1:]] == place[by[:-1]])
                # Covered rows need no partner; their place spreads them over the tasks.
                key = np.where(again & ~twin, _mix(begin.astype(np.uint64), 11), anchor).view(np.int64)
                columns = [key, content.view(np.int64), doc, part, start, size.astype(np.int32), again & ~twin, twice]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "doc", "part", "start", "size", "covered", "twice"])

    return docs.mapInArrow(find, "anchor long, content long, doc long, part long, start long, size int, covered boolean, twice boolean")


def _anchor_bitmaps(anchors: DataFrame) -> np.ndarray:
    """One bit per possible anchor hash, at most ``MOST_BITMAPS`` bitmaps; extra bits only cost time."""
    n = max(1, min(MOST_BITMAPS, anchors.count() * 128 // BITMAP_BITS + 1))
    bits = F.shiftrightunsigned("anchor", 1)
    found = anchors.select((F.shiftright(bits, 15) % n).alias("no"), bits.bitwiseAND(BITMAP_BITS - 1).alias("bit")).groupBy("no").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    out = np.zeros((n, BITMAP_BITS // 8), np.uint8)
    for row in found.toLocalIterator():
        out[row.no] = np.frombuffer(row.bitmap, np.uint8)
    return out


def _edge_stretches(docs: DataFrame, bitmaps: np.ndarray) -> DataFrame:
    """The stretches, with their bytes, whose anchor has several contents."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = shared.value
        for batch in batches:
            for keys, data, ends in _slices(batch):
                anchor, content, begin, size, hashes = stretches(data, ends)
                bit = anchor >> np.uint64(1)
                byte = bitmaps[(bit >> np.uint64(15)) % np.uint64(len(bitmaps)), (bit & np.uint64(BITMAP_BITS - 1)) >> np.uint64(3)]
                wanted = np.flatnonzero(byte >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                doc, part, start, place = _located(keys, ends, begin)
                by = np.lexsort((place[wanted], content[wanted]))
                kept = by[np.concatenate([[True], content[wanted][by[1:]] != content[wanted][by[:-1]]])] if len(by) else by
                kept = wanted[kept]
                twice = anchored_twice(hashes, anchor[kept], begin[kept], size[kept])
                raw = data.tobytes()
                texts = [raw[b : b + n] for b, n in zip(begin[kept].tolist(), size[kept].tolist())]
                columns = [anchor[kept].view(np.int64), doc[kept], part[kept], start[kept], pa.array(texts, pa.binary()), twice]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "doc", "part", "start", "bytes", "twice"])

    return docs.mapInArrow(find, "anchor long, doc long, part long, start long, bytes binary, twice boolean")


def repeated_strings(texts: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and size of the ranges whose strings of ``LENGTH`` bytes stand earlier in ``texts``."""
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes + 1)
    # Bytes are 2 to 257; 1 stands after each text and 0 after the last.
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 2
    joined[ends - 1] = 1
    joined[-1] = 0
    order = suffix_array(joined)
    shared = common_prefixes(np.where(joined == 1, 0, joined), order)[order] >= LENGTH
    member = shared | np.append(shared[1:], False)
    group, order = np.cumsum(~shared)[member], order[member]
    text_no = np.searchsorted(ends, order, "right")
    place = start[text_no] + order - (ends - sizes - 1)[text_no]
    by = np.lexsort((place, doc[text_no], group))
    group, owner, place = group[by], doc[text_no[by]], place[by]
    head = np.concatenate([[True], group[1:] != group[:-1]]) if len(by) else np.zeros(0, bool)
    origin = np.maximum.accumulate(np.where(head, np.arange(len(by)), 0)) if len(by) else by
    later = (owner != owner[origin]) | (place != place[origin])
    owner, place = owner[later], place[later]
    by = np.lexsort((place, owner))
    owner, place = owner[by], place[by]
    # Join neighbouring starts to one range.
    cut = np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] > place[:-1] + 1)]) if len(by) else head[:0]
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(by)) - 1 if len(by) else first
    return owner[first], place[first], place[last] - place[first] + LENGTH


def _sorted_shards(edges: DataFrame) -> DataFrame:
    """Build the suffix array of each shard: whole anchors, about ``SHARD_BYTES`` together."""
    placed = edges.repartition("anchor").sortWithinPartitions("anchor")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        size = 0

        def found(rows: pd.DataFrame) -> pd.DataFrame:
            # Later copies of a whole stretch are covered already.
            rows = rows.sort_values(["doc", "part", "start"]).drop_duplicates("bytes")
            rows = rows[rows["anchor"].duplicated(keep=False) | rows["twice"]]
            if not len(rows):
                return pd.DataFrame({"doc": [], "part": [], "start": [], "size": []}, dtype="int64")
            doc, part = rows["doc"].to_numpy(), rows["part"].to_numpy()
            ranks = _ranks(doc, part)
            rank, start, length = repeated_strings(rows["bytes"].tolist(), ranks, rows["start"].to_numpy())
            row = np.searchsorted(ranks, rank)  # the rows are in order
            return pd.DataFrame({"doc": doc[row], "part": part[row], "start": start, "size": length})

        for batch in batches:
            waiting.append(batch)
            size += int(batch["bytes"].map(len).sum())
            if size < SHARD_BYTES:
                continue
            rows = pd.concat(waiting, ignore_index=True)
            last = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1]))
            if last:
                yield found(rows.iloc[:last])
            waiting = [rows.iloc[last:]]
            size = int(waiting[0]["bytes"].map(len).sum())
        if size:
            yield found(pd.concat(waiting, ignore_index=True))

    return placed.mapInPandas(search, "doc long, part long, start long, size long")


def placed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` as binary, and the document's place in the corpus: ``doc``, then ``part``.

    Parts of known ids are hashes of the texts, below 0. Rows without an id are numbered from 0 in the order of
    their texts' hashes, and written, so that every later step sees the same numbers.
    """
    rows = pick(docs, id=id_col, text=text_col).select("id", F.col("id").cast("long").alias("doc"), text_or_empty().cast("binary").alias("text"))
    rows = rows.withColumn("part", F.xxhash64("text").bitwiseOR(F.lit(-(2**63))))
    number = F.monotonically_increasing_id()
    unknown = rows.filter("doc is null").withColumn("number", number).orderBy("part", "number").drop("number")
    return rows.filter("doc is not null").unionByName(cut_lineage(unknown.withColumn("part", number).withColumn("doc", F.lit(NO_ID))))


def covered_ranges(placed: DataFrame) -> DataFrame:
    """Ranges of bytes (``doc``, ``part``, ``start``, ``size``) whose strings stand earlier; they may overlap."""
    rows = placed.select("doc", "part", "text")
    by_anchor = Window.partitionBy("anchor").orderBy("content", "doc", "part", "start")
    place = F.struct("content", "doc", "part", "start")
    compared = (
        _anchored(rows)
        .withColumn("before", F.lag(place).over(by_anchor))
        .filter(F.col("covered") | F.col("twice") | F.col("before").isNotNull())
        .withColumn("again", F.coalesce(F.col("before.content") == F.col("content"), F.lit(False)))
        .select(
            "anchor", "doc", "part", "start", "size",
            (F.col("covered") | (F.col("again") & (F.col("before") != place))).alias("covered"),
            (~F.col("covered") & ~F.col("again") & (F.col("twice") | F.col("before").isNotNull())).alias("several"),
        )
    )
    compared = cut_lineage(compared.filter("covered or several"))
    bitmaps = _anchor_bitmaps(compared.filter("several").select("anchor"))
    sorted_ = _sorted_shards(_edge_stretches(rows, bitmaps))
    return compared.filter("covered").select("doc", "part", "start", F.col("size").cast("long").alias("size")).unionByName(sorted_)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without its repeated passages: ``<id_col>``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (binary)."""
    placed = placed_documents(docs, id_col, text_col)
    packed = covered_ranges(placed).groupBy("doc", "part").agg(F.collect_list(F.struct("start", "size")).alias("ranges")).select(
        "doc", "part", F.transform("ranges", lambda r: r["start"]).alias("starts"), F.transform("ranges", lambda r: r["size"]).alias("sizes")
    )
    joined = placed.join(packed, ["doc", "part"], "left").select("id", "text", "starts", "sizes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                out = [_cut(*(part.column(c)[i] for c in (1, 2, 3))) for i in range(len(part))]
                counts = [pa.array([row[k] for row in out], pa.int64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, pa.array([row[3] for row in out], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = dict(placed.dtypes)["id"]
    return joined.mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def _cut(text: pa.Scalar, starts: pa.Scalar, sizes: pa.Scalar) -> tuple[int, int, int, bytes]:
    raw = text.as_py()
    if not starts.is_valid:
        return len(raw), 0, 0, raw
    begin, size = starts.values.to_numpy(), sizes.values.to_numpy()
    depth = np.zeros(len(raw) + 1, np.int64)
    np.add.at(depth, begin, 1)
    np.add.at(depth, begin + size, -1)
    gone = np.cumsum(depth[:-1]) > 0
    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()
