"""Bucketed ranks and running totals agree with plain Python on skewed random data."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from metacohort.operators.ranking import hash_bucket, hash_order_key, rank_in_groups, running_totals_desc


def test_rank_in_groups_matches_sorted_ranks(spark):
    rng = random.Random(3)
    # One group holds most rows, as a run holding a large share of all reads would.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randrange(5)}", rng.randrange(1 << 24)) for _ in range(3000)]
    rows = list({(g, v): None for g, v in rows})
    df = spark.createDataFrame(rows, "grp string, v long").repartition(7)
    got = {(r["grp"], r["v"]): r["rank"] for r in rank_in_groups(df, ["grp"], ["v"], F.shiftright("v", 18)).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g), start=1):
            want[(g, v)] = i
    assert got == want


def test_hash_ranks_are_a_permutation(spark):
    df = spark.range(500).select(F.col("id").alias("k"), (F.col("id") % 3).alias("grp"))
    keyed = df.withColumn("h", hash_order_key(9, "k"))
    out = rank_in_groups(keyed, ["grp"], ["h", "k"], hash_bucket(F.col("h"), 6)).collect()
    for g in range(3):
        ranks = sorted(r["rank"] for r in out if r["grp"] == g)
        assert ranks == list(range(1, len(ranks) + 1))


def test_running_totals_desc(spark):
    rng = random.Random(5)
    scores = sorted({round(rng.random(), 4) for _ in range(400)})
    rows = [(s, rng.randrange(5), rng.randrange(5)) for s in scores]
    df = spark.createDataFrame(rows, "score double, pos long, neg long")
    got = {r["score"]: (r["cum_pos"], r["cum_neg"])
           for r in running_totals_desc(df, "score", ["pos", "neg"], -F.floor(F.col("score") * 64)).collect()}
    for s, _, _ in rows:
        want = (sum(p for t, p, _ in rows if t >= s), sum(n for t, _, n in rows if t >= s))
        assert got[s] == want and not math.isnan(got[s][0])
