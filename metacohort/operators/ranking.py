"""Exact ranks and running totals inside large groups without a single-task window.

A window partitioned only by a group key puts the whole group in one task; a run that holds a
third of all reads would then sort terabytes in one place. Instead rows are split into buckets
of the ordering key, ranked inside each (group, bucket), and shifted by the number of rows in
the group's earlier buckets. The offsets table has one row per (group, bucket), which is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metacohort.operators.joins import broadcast_if_small
from metacohort.session import cut_lineage


def rank_in_buckets(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], bucket: Column) -> DataFrame:
    """Add ``_rank_bucket`` and ``_local_rank``, the 1-based row number within the group's bucket.

    ``bucket`` must be non-decreasing in the ordering (e.g. ``read_idx div 2^20`` or the top
    bits of a hash), so that every row of an earlier bucket sorts before every row of a later one.
    """
    window = Window.partitionBy(*group_cols, "_rank_bucket").orderBy(*order_cols)
    return df.withColumn("_rank_bucket", bucket).withColumn("_local_rank", F.row_number().over(window))


def rank_over_buckets(local: DataFrame, group_cols: Sequence[str], rank_col: str = "rank", written: bool = False) -> DataFrame:
    """Turn the ranks of :func:`rank_in_buckets` into ``rank_col``, the row number within the whole group.

    ``local`` is read twice: once to count the buckets and once for its rows. If it is a ``written`` table, its buckets are
    counted right away, and unless there are very many, its rows are not shuffled to meet the counts.
    """
    keys = [*group_cols, "_rank_bucket"]
    before = Window.partitionBy(*group_cols).orderBy("_rank_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if written:
        offsets = broadcast_if_small(cut_lineage(offsets), 500_000)
    ranked = local.join(offsets, keys).withColumn(rank_col, (F.col("_offset") + F.col("_local_rank")).cast("long"))
    return ranked.drop("_rank_bucket", "_local_rank", "_offset")


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    bucket: Column,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col`` = 1-based row number within ``group_cols`` ordered by ``order_cols``.

    For ``bucket`` see :func:`rank_in_buckets`. The plan of ``df`` runs twice; where that is
    costly, write the ranks within buckets before :func:`rank_over_buckets`.
    """
    return rank_over_buckets(rank_in_buckets(df, group_cols, order_cols, bucket), group_cols, rank_col)


def hash_order_key(seed: int | str, *cols: str) -> Column:
    """Seeded pseudo-random ordering key that does not depend on partitioning."""
    return F.xxhash64(F.lit(str(seed)), *[F.col(c) for c in cols])


def hash_bucket(key: Column, bits: int = 12) -> Column:
    """Top ``bits`` of a 64-bit hash: non-decreasing in the hash, so usable as a rank bucket."""
    return F.shiftright(key, 64 - bits)


def running_totals_desc(
    df: DataFrame, order_col: str, sum_cols: Sequence[str], bucket: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over the group's rows with ``order_col`` >= this row's value.

    ``df`` must have one row per group and distinct ``order_col`` (aggregate first). ``bucket`` must be
    non-increasing as ``order_col`` grows (e.g. ``-floor(score * 4096)``). The offsets table has
    one row per group and bucket; adaptive execution broadcasts it when it is small.
    """
    b = "_run_bucket"
    keyed = df.withColumn(b, bucket)
    within = Window.partitionBy(*group_cols, b).orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = keyed
    for c in sum_cols:
        local = local.withColumn(f"_loc_{c}", F.sum(c).over(within))
    before = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy(*group_cols, b).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    for c in sum_cols:
        offsets = offsets.withColumn(f"_off_{c}", F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)))
    offsets = offsets.select(*group_cols, b, *[f"_off_{c}" for c in sum_cols])
    out = local.join(offsets, on=[*group_cols, b])
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_loc_{c}"))
    return out.drop(b, *[f"_loc_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])
