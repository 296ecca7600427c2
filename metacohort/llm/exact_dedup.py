"""Exact deduplication with a two-pass Bloom filter, in DataFrame functions only.

The first pass sets two slots per text hash and keeps the slots that at least two rows set. The
second pass probes that filter: a row with a slot nobody else set is unique and passes straight
through; only the few possibly repeated rows are shuffled and grouped by their full digest.

The filter is a table of 4 KB bitmaps, sized at ``bits_per_row`` per row up to ``max_filter_mb``,
which bounds the broadcast. Beyond that size more unique rows take the shuffled path; the result
is the same.

Texts are equal when identical after each run of ASCII white space becomes one space. A null text
counts as empty. Rows that share an id and a text get the same result; a null id sorts last and
stays only where its whole group has none. Other columns are ignored or carried along.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metacohort.llm.common import SPACE, pick, text_or_empty
from metacohort.session import cut_lineage

BITMAP_BITS = 32768  # bits in one value of bitmap_construct_agg


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text with white-space runs replaced by one space."""
    return F.unhex(F.sha2(F.regexp_replace(text, SPACE, " "), 256))


def _slots(digest: Column, n_bitmaps: int) -> tuple[Column, Column, Column]:
    spread = F.xxhash64(digest)
    return (
        F.pmod(F.xxhash64(digest, F.lit(1)), F.lit(n_bitmaps)),
        spread.bitwiseAND(BITMAP_BITS - 1),
        F.shiftright(spread, 20).bitwiseAND(BITMAP_BITS - 1),
    )


def _bit(bitmap: Column, slot: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.shiftright(slot, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, slot.bitwiseAND(7).cast("int")) == 1


def repeated_filter(digests: DataFrame, n_bitmaps: int) -> DataFrame:
    """Bitmaps of the slots that two or more rows of ``digests`` set (``bitmap_no``, ``bitmap``)."""
    bitmap_no, first, second = _slots(F.col("digest"), n_bitmaps)
    return (
        digests.select(bitmap_no.alias("bitmap_no"), F.explode(F.array(first, second)).alias("slot"))
        .groupBy("bitmap_no", "slot")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .groupBy("bitmap_no")
        .agg(F.bitmap_construct_agg("slot").alias("bitmap"))
    )


def probe(rows: DataFrame, bitmaps: DataFrame, n_bitmaps: int) -> DataFrame:
    """Add ``maybe_repeated`` to rows with a ``digest``; false only where no other row is equal."""
    bitmap_no, first, second = _slots(F.col("digest"), n_bitmaps)
    found = F.coalesce(_bit(F.col("bitmap"), first) & _bit(F.col("bitmap"), second), F.lit(False))
    return (
        rows.withColumn("bitmap_no", bitmap_no)
        .join(F.broadcast(bitmaps), "bitmap_no", "left")
        .withColumn("maybe_repeated", found)
        .drop("bitmap_no", "bitmap")
    )


def repeated_groups(digests: DataFrame, bits_per_row: int = 16, max_filter_mb: int = 64) -> tuple[DataFrame, int, DataFrame]:
    """The filter, its number of bitmaps, and one row per ``digest`` that occurs more than once (``keep_id``, ``group_size``)."""
    most = max(1, max_filter_mb * 2**23 // BITMAP_BITS)
    n_bitmaps = min(most, ceil(digests.count() * bits_per_row / BITMAP_BITS) or 1)
    bitmaps = cut_lineage(repeated_filter(digests, n_bitmaps))
    groups = (
        probe(digests, bitmaps, n_bitmaps)
        .filter("maybe_repeated")
        .groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )
    return bitmaps, n_bitmaps, cut_lineage(groups)


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits_per_row: int = 16, max_filter_mb: int = 64
) -> DataFrame:
    """One row per document: its group's smallest id, the group's size, whether it stays, and the digest.

    Columns: ``<id_col>``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    digests = cut_lineage(pick(docs, id=id_col, text=text_col).select("id", text_digest(text_or_empty()).alias("digest")))
    bitmaps, n_bitmaps, groups = repeated_groups(digests, bits_per_row, max_filter_mb)
    rows = probe(digests, bitmaps, n_bitmaps)
    alone = rows.filter("not maybe_repeated").select("*", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    grouped = rows.filter("maybe_repeated").join(groups, "digest", "left").select(
        *rows.columns,
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits_per_row: int = 16, max_filter_mb: int = 64
) -> DataFrame:
    """The documents with one row left of every group of equal texts, all columns unchanged.

    Unique documents are never shuffled; the text of a possibly repeated one is moved once.
    """
    names = [f"_{i}" for i in range(len(docs.columns))]
    id_, text = (names[docs.columns.index(c)] for c in (id_col, text_col))
    rows = docs.toDF(*names).withColumn("digest", text_digest(text_or_empty(text)))
    digests = cut_lineage(rows.select(F.col(id_).alias("id"), "digest"))
    bitmaps, n_bitmaps, groups = repeated_groups(digests, bits_per_row, max_filter_mb)
    rows = probe(rows, bitmaps, n_bitmaps)
    alone = rows.filter("not maybe_repeated").select(*names)
    grouped = rows.filter("maybe_repeated").join(groups, "digest", "left")
    single = grouped.filter("group_size is null").select(*names)
    first = grouped.filter(F.col("group_size").isNotNull() & F.col(id_).eqNullSafe(F.col("keep_id"))).dropDuplicates(["digest"])
    return alone.unionByName(single).unionByName(first.select(*names)).toDF(*docs.columns)
