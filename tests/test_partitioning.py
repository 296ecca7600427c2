"""Partitioning helpers change plans only where they should."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from metacohort.operators.joins import broadcast_if_small
from metacohort.operators.profiles import zero_fill
from metacohort.operators.stats import benjamini_hochberg
from metacohort.session import cut_lineage, ensure_parallel, spread


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_ensure_parallel_only_respreads_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    small = cut_lineage(spark.range(10).coalesce(1))
    assert ensure_parallel(small).rdd.getNumPartitions() == 2 * cores
    many = spark.range(0, 1000, numPartitions=4 * cores)
    assert ensure_parallel(many) is many


def test_spread_keeps_at_least_the_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "60")
        assert spread(spark.range(100), "id").rdd.getNumPartitions() >= 60
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_broadcast_only_under_the_counted_limit(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small, 100), "k"))
    assert broadcast_if_small(big, 100) is big


def test_zero_fill_broadcasts_neither_the_grid_nor_the_values(spark):
    values = cut_lineage(spark.createDataFrame([("r1", "a", 1.0), ("r2", "b", 2.0)], "run string, item string, share double"))
    dense = zero_fill(values, values.select("run").distinct(), "run", values, "item", "share")
    assert "Broadcast" not in _plan(dense)
    assert sorted(map(tuple, dense.collect())) == [("r1", "a", 1.0), ("r1", "b", 0.0), ("r2", "a", 0.0), ("r2", "b", 2.0)]


def test_adjusted_p_values_are_joined_by_sorting(spark):
    tests = cut_lineage(spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", None)], "item string, p_value double"))
    adjusted = benjamini_hochberg(tests)
    assert re.search(r"\w+Join", _plan(adjusted)).group() == "SortMergeJoin"
    assert dict(adjusted.select("item", "q_value").collect()) == {"a": 0.02, "b": 0.04, "c": None}
