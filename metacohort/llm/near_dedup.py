"""Near-duplicate documents: MinHash bands, odd sketches, and links confirmed on full shingle sets.

1. Every distinct shingle set gets 125 MinHash values in 25 bands of 5. Sets with a similarity of 0.85 share
   a band with probability 1 - 4e-7, sets with 0.80 with probability 1 - 5e-5.
2. It also gets an odd sketch: up to 1024 sampled minima are folded into 2048 parity bits. The bits in
   which two sketches differ tell how many samples differ, precise to about 0.01 at high similarity.
3. Within a band, sketches give the likely links. First only a spanning forest of the likeliest ones is compared
   on full sets, so a group of thousands of copies does not become millions of pairs. Then every
   likely link between groups still apart is compared inside its bucket.
4. Links join documents to components.

Equal sets count as one from the start. A bucket above ``PART`` sets is split into parts, and every pair of parts is compared
in a task of its own. A document without words is linked with nothing, and so is one with a null id. Rows
share an id are one document. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.llm.common import pick
from metacohort.llm.shingles import shingle_sets
from metacohort.llm.words import mix
from metacohort.session import cut_lineage

SIMILARITY = 85  # per cent, unless the caller asks for another
BANDS, ROWS = 25, 5
BINS, BITS = 1024, 2048
MARGIN = 0.05  # how far below the threshold an estimate may lie
PART = 4096
SLICE_CHARS = 1 << 20

_random = np.random.default_rng(3)
_FLIP = _random.integers(0, 2**32, BANDS * ROWS, np.uint32)
_ODD = _random.integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Parts of a batch with about ``SLICE_CHARS`` characters of ``text``."""
    part = batch["text"].str.len().fillna(0).cumsum() // SLICE_CHARS
    for _, rows in batch.groupby(part.to_numpy(), sort=False):
        yield rows


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key per band for each non-empty set."""
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for k in range(BANDS * ROWS):
        lowest = np.minimum.reduceat((hashes ^ _FLIP[k]) * _ODD[k], starts)
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + lowest + np.uint64(k + 1))
    return keys.view(np.int64)


def odd_sketch(values: np.ndarray) -> bytes:
    """Parity of the sampled minima by bit: the smallest hash of each of 1024 equal ranges."""
    bins = values >> np.uint64(54)
    sampled = values[np.concatenate([[True], bins[1:] != bins[:-1]])]
    parity = np.bincount((mix(sampled) >> np.uint64(53)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(parity.astype(np.uint8)).tobytes()


def similarity(differing: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, least: int) -> np.ndarray:
    """Estimated similarity of two sets from the number of bits in which their sketches differ, most precise near ``least``."""
    samples = lambda n: BINS * -np.expm1(-n / BINS)
    changed = -BITS / 2 * np.log(np.maximum(1 - 2 * differing / BITS, 1e-3))
    shared = (samples(n_a) + samples(n_b) - changed) / 2
    return shared / samples((n_a + n_b) / (1 + least / 100))


def _signatures(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in slices(batch):
                sets = shingle_sets(rows["text"].tolist())
                some = [s for s in sets if len(s)]
                keys = iter(band_keys(some)) if some else iter(())
                yield pd.DataFrame({
                    "id": rows["id"].to_numpy(), "n": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "bands": [next(keys) if len(s) else None for s in sets],
                    "sketch": [odd_sketch(s) if len(s) else None for s in sets],
                }).assign(short_bands=lambda d: [None if b is None else b.astype(np.uint32).tobytes() for b in d["bands"]])

    return docs.mapInPandas(sign, "id long, n long, digest binary, bands array<long>, sketch binary, short_bands binary")


def _buckets(classes: DataFrame) -> DataFrame:
    """Members of every band bucket with two sets or more, with their sketches."""
    bands = classes.select("id", F.posexplode("bands").alias("band", "value")).select("id", "band", F.xxhash64("band", "value").alias("bucket"))
    sizes = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = bands.join(sizes, "bucket").join(classes.select("id", "n", "sketch", "short_bands"), "id")
    parts = F.ceil(F.col("size") / PART)
    part = F.pmod(F.xxhash64("id"), parts)
    # Split buckets: each part meets every other one under the key of both.
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return (
        members.withColumn("part", part).withColumn("other", other)
        .select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"),
                "id", "band", "n", "sketch", "short_bands", "part", (F.col("part") == F.col("other")).alias("alone"), "size")
    )


def _likely(rows: pd.DataFrame, least: int, once: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows in one bucket but different groups whose sketches are close, and their similarity.

    With ``once``, a pair counts only in the first band that it shares.
    """
    bucket, group, part, split = (rows[c].to_numpy() for c in ("bucket", "grouped", "part", "size"))
    n, sketch = rows["n"].to_numpy(), np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
    alone = rows["alone"].to_numpy()
    band, bands = rows["band"].to_numpy(), np.frombuffer(b"".join(rows["short_bands"]), np.uint32).reshape(len(rows), BANDS)
    found = []
    for step in range(1, len(rows)):
        same = bucket[:-step] == bucket[step:]
        if not same.any():
            break
        # In a task for two parts, rows of one part have met elsewhere.
        a = np.flatnonzero(same & (group[:-step] != group[step:]) & ((split[:-step] <= PART) | (part[:-step] != part[step:]) | alone[:-step]))
        b = a + step
        small, large = np.minimum(n[a], n[b]), np.maximum(n[a], n[b])
        near = 100 * small >= least * large
        a, b = a[near], b[near]
        if once:
            first = (bands[a] == bands[b]).argmax(axis=1) == band[a]
            a, b = a[first], b[first]
        value = similarity(np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64), n[a], n[b], least)
        near = value >= least / 100 - MARGIN
        found.append((a[near], b[near], value[near]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def spanning_forest(a: np.ndarray, b: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
    """Indexes of the likeliest pairs that join what all pairs would join."""
    left, root, chosen = np.argsort(-value, kind="stable"), np.arange(count), []
    while len(left):
        head, left = left[:1024], left[1024:]
        for k, x, y in zip(head.tolist(), a[head].tolist(), b[head].tolist()):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                chosen.append(k)
        while (root[root] != root).any():
            root = root[root]
        left = left[root[a[left]] != root[b[left]]]
    return np.array(chosen, np.int64)


def _by_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order of ``bucket``, in parts that hold whole buckets."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = int(np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"].iloc[-1])) if len(rows) else 0
        if last:
            yield rows.iloc[:last]
        rest = rows.iloc[last:]
    if rest is not None and len(rest):
        yield rest


def _pairs(rows: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])}).drop_duplicates()


def _placed(buckets: DataFrame) -> DataFrame:
    return buckets.repartition("bucket").sortWithinPartitions("bucket", "id")


def _likely_links(buckets: DataFrame, least: int) -> DataFrame:
    """In each bucket, a spanning forest of the likely links, the likeliest first."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _by_bucket(batches):
            a, b, value = _likely(rows, least)
            kept = spanning_forest(a, b, value, len(rows))
            yield _pairs(rows, a[kept], b[kept])

    return _placed(buckets).mapInPandas(find, "a long, b long").distinct()


def _links_between_groups(buckets: DataFrame, docs: DataFrame, least: int) -> DataFrame:
    """Compare every likely link between different groups on full sets, within the buckets.

    Only members with such a link get their sets sent along; confirmed links alone come back.
    """

    def with_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _by_bucket(batches):
            a, b, _ = _likely(rows, least, once=True)
            yield rows.iloc[np.union1d(a, b)]

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _by_bucket(batches):
            a, b, value = _likely(rows, least, once=True)
            sets = [frozenset(s.tolist()) for s in rows["shingles"]]
            true = np.array([similar(sets[x], sets[y], least) for x, y in zip(a.tolist(), b.tolist())], bool)
            a, b, value = a[true], b[true], value[true]
            kept = spanning_forest(a, b, value, len(rows))
            yield _pairs(rows, a[kept], b[kept])

    members = cut_lineage(_placed(buckets).mapInPandas(with_links, buckets.schema))
    sets = _full_sets(docs, members.select("id").distinct())
    return cut_lineage(_placed(members.join(sets, "id")).mapInPandas(confirm, "a long, b long").distinct())


def similar(a: frozenset, b: frozenset, least: int) -> bool:
    shared = len(a & b)
    return 100 * shared >= least * (len(a) + len(b) - shared)


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the documents in ``wanted``: ``id``, ``shingles``."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in slices(batch):
                yield pd.DataFrame({"id": rows["id"], "shingles": [s.view(np.int64) for s in shingle_sets(rows["text"].tolist())]})

    return cut_lineage(docs.join(wanted, "id", "left_semi").mapInPandas(build, "id long, shingles array<long>"))


def _confirm(pairs: DataFrame, docs: DataFrame, least: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sets = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    both = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
    )
    return cut_lineage(both.filter(f"100 * shared >= {least} * (n_a + n_b - shared)").select("a", "b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id: ``id``, ``component``.

    Each round takes the smallest label among the neighbours, then the label of that label.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select("id", F.least("id", "m").alias("component")))
    while True:
        near = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        hooked = labels.join(near, "id").select("id", F.least("component", "near").alias("hook"), F.col("component").alias("was"))
        jump = labels.select(F.col("id").alias("hook"), F.col("component").alias("next"))
        moved = cut_lineage(hooked.join(jump, "hook", "left").select("id", F.least("hook", "next").alias("component"), "was"))
        labels = moved.select("id", "component")
        if not moved.filter("component != was").limit(1).count():
            return labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = SIMILARITY) -> DataFrame:
    """Every document's component of near duplicates: documents linked by a similarity of ``least`` per cent or more.

    Columns: ``<id_col>``, ``n_shingles``, ``component_id`` (its smallest id), ``kept`` (this is that document).
    """
    source = pick(docs, id=id_col, text=text_col).select(F.col("id").cast("long").alias("id"), "text")
    signed = cut_lineage(_signatures(source))
    distinct = signed.filter("id is not null and digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
    distinct = cut_lineage(distinct)
    first = distinct.select("digest", F.col("first").alias("id"))
    classes = signed.join(first, ["digest", "id"]).dropDuplicates(["digest"])
    buckets = cut_lineage(_buckets(classes))
    links = _confirm(cut_lineage(_likely_links(buckets.withColumn("grouped", F.col("id")), least)), source, least)
    groups = connected_components(links)
    apart = buckets.join(groups, "id", "left").withColumn("grouped", F.coalesce("component", "id")).drop("component")
    mixed = Window.partitionBy("bucket")
    apart = apart.withColumn("low", F.min("grouped").over(mixed)).withColumn("high", F.max("grouped").over(mixed)).filter("low != high").drop("low", "high")
    more = _links_between_groups(apart, source, least)
    if more.limit(1).count():
        groups = connected_components(links.union(more))
    members = distinct.join(groups.withColumnRenamed("id", "first"), "first", "left").select("digest", F.coalesce("component", "first").alias("found"))
    return (
        signed.select("id", "n", "digest").join(cut_lineage(members), "digest", "left")
        .select(
            F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("found", "id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = SIMILARITY) -> DataFrame:
    """The documents with one left of every component, all columns unchanged."""
    names = [f"_{i}" for i in range(len(docs.columns))]
    dropped = near_duplicates(docs, id_col, text_col, least).filter("not kept").select(F.col(id_col).alias("id")).distinct()
    rows = docs.toDF(*names)
    return rows.join(cut_lineage(dropped), rows[names[docs.columns.index(id_col)]] == F.col("id"), "left_anti").toDF(*docs.columns)
