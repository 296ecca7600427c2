"""Mix text sources to target weights in fixed-length blocks of words.

Each source's documents are joined in a fixed order and cut into blocks of ``BLOCK`` words. The
mix is a row of slots, grouped in shards. Every shard draws how many slots each source gets, without
replacement from what the sources still have to give, so the sources' totals are met exactly. A source's
slots go through a seeded permutation of its block numbers; once all blocks are used it starts over.
Slots and blocks are joined by block number, so no source is gathered in one task.

Sources in code-point order (null last) weigh 5, 2, 1, repeating, and share ``SHARE`` times the words
there are. A target stops at ``MOST`` times its source's words, and the excess goes to the others by
weight. If all sources are at that limit, the mix is smaller.

Words are runs of characters other than ASCII white space. A null or empty text has no words and is
never taken. Rows that share an id and a source count once, as the
largest of them. Rows without an id are documents of their own. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import gcd
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.llm.common import WORD, pick
from metacohort.session import cut_lineage

BLOCK = 128  # words in a block
SHARD_SLOTS = 65536  # slots in an output shard, more if there would be over MOST_SHARDS
MOST_SHARDS = 10000
DRAWN_SLOTS = 10**8  # slots that are drawn from together
PACK_ROWS = 2000  # documents joined by one task
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2


def targets(sizes: list[int], weights: list[float], total: float, most: float = MOST) -> list[float]:
    """Share ``total`` by weight, no source above ``most`` times its size."""
    out = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    while open_:
        scale = max(total, 0) / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * scale > most * sizes[i]]
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else weights[i] * scale
            total -= out[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def _pack(docs: DataFrame) -> tuple[DataFrame, list]:
    """Pieces of documents by source and block number, and each source's words and blocks.

    Documents are joined in groups of about ``PACK_ROWS``, so the last block of a group may be short.
    """
    groups = max(1, docs.count() // PACK_ROWS)
    packed = docs.filter("size > 0").withColumn("pack", F.pmod(F.xxhash64("id", "row"), F.lit(groups)))
    order = Window.partitionBy("source", "pack").orderBy("id", "size", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = packed.withColumn("end", F.sum("size").over(order)).withColumn("start", F.col("end") - F.col("size"))
    blocks = packed.groupBy("source", "pack").agg(F.sum("size").alias("words")).withColumn("n_blocks", F.ceil(F.col("words") / BLOCK))
    before = Window.partitionBy("source").orderBy("pack").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut_lineage(blocks.withColumn("first_block", F.coalesce(F.sum("n_blocks").over(before), F.lit(0))))
    pieces = (
        ends.join(blocks.select("source", "pack", "first_block").withColumnRenamed("source", "s").withColumnRenamed("pack", "p"),
                  F.col("source").eqNullSafe(F.col("s")) & (F.col("pack") == F.col("p")))
        .withColumn("b", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((F.col("end") - 1) / BLOCK))))
        .select(
            "source", (F.col("first_block") + F.col("b")).alias("block"), "id", "row",
            (F.greatest(F.col("b") * BLOCK, "start") - F.col("start")).alias("first_word"),
            (F.least((F.col("b") + 1) * BLOCK, "end") - F.greatest(F.col("b") * BLOCK, "start")).alias("n_words"),
        )
    )
    totals = blocks.groupBy("source").agg(F.sum("words").alias("words"), F.sum("n_blocks").alias("n_blocks")).collect()
    return pieces, totals


def _draw(slots: list[int], seed: int) -> Iterator[tuple[int, int, int, int]]:
    """(shard, source number, first and last slot of the source) for every shard, drawn without replacement.

    The draw is defined for fewer than a billion slots, so a larger mix is first split in proportion.
    """
    random, done, shard, total = np.random.default_rng(seed), np.zeros(len(slots), np.int64), 0, sum(slots)
    size, groups = max(SHARD_SLOTS, -(-total // MOST_SHARDS)), -(-total // DRAWN_SLOTS)
    for group in range(groups):
        left = np.array([n * (group + 1) // groups - n * group // groups for n in slots], np.int64)
        while left.sum():
            taken = random.multivariate_hypergeometric(left, min(size, int(left.sum())), method="marginals")
            yield from ((shard, i, int(done[i]), int(done[i] + n - 1)) for i, n in enumerate(taken) if n)
            left, done, shard = left - taken, done + taken, shard + 1


def permutation(n: int, seed: int) -> tuple[int, int]:
    """Factor and shift of ``(slot * factor + shift) % n``, which reaches each of ``n`` block numbers once."""
    random = np.random.default_rng([seed, n])
    most = min(n, 2**62 // n)  # the product stays within 64 bits
    factor = int(random.integers(most // 3, most)) + 1
    while gcd(factor, n) > 1:
        factor += 1
    return factor, int(random.integers(n))


class Mix(NamedTuple):
    documents: DataFrame  # id, row, source, size
    sources: DataFrame  # source, source_size, target
    pieces: DataFrame  # id, row, source, shard, pass, first_word, n_words: what the mix takes


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``row``: a number for every row without an ``id``, which is written so that it stays the same; null for others."""
    unknown = docs.filter("id is null").withColumn("row", F.monotonically_increasing_id())
    return docs.filter("id is not null").withColumn("row", F.lit(None).cast("long")).unionByName(cut_lineage(unknown))


def mix_sources(docs: DataFrame, seed: int = 11, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> Mix:
    """Decide which words of which documents the mix takes. The driver holds one row per source."""
    return _mix(_numbered(pick(docs, id=id_col, text=text_col, source=source_col)), seed)


def _mix(docs: DataFrame, seed: int) -> Mix:
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    documents = cut_lineage(
        docs.select("id", "row", "source", size.alias("size")).groupBy("id", "row", "source").agg(F.max("size").alias("size"))
    )
    pieces, totals = _pack(documents)
    totals.sort(key=lambda row: (row.source is None, row.source or ""))
    every = documents.select("source").distinct().collect()
    empty = {row.source for row in every} - {row.source for row in totals}
    names = sorted([*(row.source for row in totals), *empty], key=lambda name: (name is None, name or ""))
    found = {row.source: (row.words, row.n_blocks) for row in totals}
    words, blocks = ([found.get(name, (0, 0))[k] for name in names] for k in (0, 1))
    wanted = targets(words, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(names))], SHARE * sum(words))
    slots = [round(target * n / size) if size else 0 for target, n, size in zip(wanted, blocks, words)]
    maps = [permutation(n, seed + i) if n else (1, 0) for i, n in enumerate(blocks)]
    sources = spark.createDataFrame(
        [(name, i, w, t, n, *m) for i, (name, w, t, n, m) in enumerate(zip(names, words, wanted, blocks, maps))],
        "source string, source_no int, source_size long, target double, n_blocks long, factor long, shift long",
    )
    drawn = spark.createDataFrame(list(_draw(slots, seed)), "shard long, source_no int, first long, last long")
    chunk = 4096
    slot = (
        drawn.withColumn("from", F.explode(F.sequence("first", "last", F.lit(chunk).cast("long"))))
        .withColumn("slot", F.explode(F.sequence("from", F.least(F.col("from") + chunk - 1, "last"))))
        .join(sources.drop("source", "target", "source_size"), "source_no")
        .select(
            "source_no", "shard", F.floor(F.col("slot") / F.col("n_blocks")).alias("pass"),
            F.expr("(slot % n_blocks * factor + shift) % n_blocks").alias("block"),
        )
    )
    known = sources.select(F.col("source").alias("s"), "source_no")
    numbered = pieces.join(known, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    return Mix(documents, sources.select("source", "source_size", "target"), numbered.join(slot, ["source_no", "block"]).drop("source_no", "block"))


def taken_words(mix: Mix, id_col: str = "doc_id") -> DataFrame:
    """Every document's size, its source's size and target, and the words the mix takes from it."""
    taken = mix.pieces.groupBy(F.col("id").alias("i"), F.col("row").alias("r"), F.col("source").alias("s")).agg(F.sum("n_words").alias("taken"))
    sources = mix.sources.withColumnRenamed("source", "name")
    return (
        mix.documents.join(taken, F.col("id").eqNullSafe(F.col("i")) & F.col("row").eqNullSafe(F.col("r")) & F.col("source").eqNullSafe(F.col("s")), "left")
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_documents(docs: DataFrame, seed: int = 11, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents as the mix takes them, columns unchanged.

    A text becomes the words taken from it, in reading order, those taken again after a line feed.
    Documents that the mix does not take are left out. Repeated rows get equal texts.
    """
    names = [f"_{i}" for i in range(len(docs.columns))]
    id_, text, source = (names[docs.columns.index(c)] for c in (id_col, text_col, source_col))
    rows = _numbered(docs.toDF(*names).withColumn("id", F.col(id_)))
    mix = _mix(rows.select("id", "row", F.col(text).alias("text"), F.col(source).alias("source")), seed)
    parts = mix.pieces.groupBy(F.col("id").alias("i"), F.col("row").alias("r"), F.col("source").alias("of")).agg(F.sort_array(F.collect_list(F.struct("pass", "first_word", "n_words"))).alias("parts"))
    found = rows.join(parts, F.col("id").eqNullSafe(F.col("i")) & F.col("row").eqNullSafe(F.col("r")) & F.col(source).eqNullSafe(F.col("of")))

    @F.pandas_udf("string")
    def take(texts: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([taken_text(text, wanted) for text, wanted in zip(texts, parts)])

    return found.withColumn(text, take(text, "parts")).select(*names).toDF(*docs.columns)


def taken_text(text: str, parts: list[dict]) -> str:
    """The words that ``parts`` name; parts that follow each other keep the white space between them."""
    spans = [m.span() for m in re.finditer(WORD, text)]
    runs: list[list[int]] = []
    for part in parts:
        begin, n = part["first_word"], part["n_words"]
        if runs and runs[-1][0] == part["pass"] and runs[-1][2] == begin:
            runs[-1][2] += n
        else:
            runs.append([part["pass"], begin, begin + n])
    return "\n".join(text[spans[begin][0] : spans[min(end, len(spans)) - 1][1]] for _, begin, end in runs if begin < len(spans))
