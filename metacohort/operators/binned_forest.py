"""Random forests over rows that share their binned features.

A forest that sorts every feature into at most 64 bins cannot tell rows with equal bins apart. So rows are counted per
combination of bins and class first, and trees grow from these counts. Their number is bounded by the bins, not by the rows,
which makes this the way for features of few values; a wide table of measurements has a combination for every row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.session import cut_lineage, spread

TREES_PER_TASK = 25
# Shares of a leaf are added up as whole numbers of this unit, so that their sum does not depend on the order.
UNIT = 2.0**-40


def grow_tree(bins: np.ndarray, counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator, max_depth: int) -> np.ndarray | None:
    """Grow one tree and return the weighted share of each class in the leaf of every row of ``bins``.

    ``counts`` holds the training rows per class; rows of ``bins`` without any are only sorted into the leaves. Every training
    row is drawn a Poisson(1) number of times. Each node tries the square root of the features and takes the cut with the
    largest Gini gain. Sibling leaves that predict the same class are merged, as in MLlib. None if no row was drawn.
    """
    drawn = rng.poisson(counts.T).astype(float)  # by class and row
    if not drawn.any():
        return None
    n_features, width = bins.shape[1], int(bins.max()) + 1

    def purity(drawn: np.ndarray) -> np.ndarray:
        """Sum of squared class weights over their sum; the best cut has the largest total over both sides."""
        weighted = [n * w for n, w in zip(drawn, weights)]
        return sum(w * w for w in weighted) / np.maximum(sum(weighted), 1e-9)

    leaf = np.zeros(len(bins), np.int64)
    levels, parents = [drawn.sum(1)[:, None]], [np.zeros(1, np.int64)]
    cells, at = np.arange(len(bins)), np.zeros(len(bins), np.int64)  # cells in nodes of the last level, and which node
    first = 0  # number of the last level's first node
    for _ in range(max_depth):
        whole = levels[-1]
        n = whole.shape[1]
        nodes = np.arange(n)
        least = purity(whole) + 1e-9 * whole.sum(0)
        feature, cut, left = np.full(n, -1), np.zeros(n, np.int64), np.zeros_like(whole)
        for tried in rng.random((n, n_features)).argsort(1)[:, : math.ceil(math.sqrt(n_features))].T:
            slot = at * width + bins[cells, tried[at]]
            below = np.stack([np.bincount(slot, d, n * width).reshape(n, width) for d in drawn[:, cells]]).cumsum(2)
            # A cut with one side empty, like that after the last bin, gains nothing.
            totals = purity(below) + purity(whole[:, :, None] - below)
            best = totals.argmax(1)
            better = totals[nodes, best] > least
            least[better], feature[better], cut[better] = totals[nodes, best][better], tried[better], best[better]
            left[:, better] = below[:, nodes, best][:, better]
        split = feature >= 0
        if not split.any():
            break
        stays = split[at]
        cells, at = cells[stays], at[stays]
        right = bins[cells, feature[at]] > cut[at]
        at = 2 * (split.cumsum() - 1)[at] + right
        levels.append(np.stack([left[:, split], (whole - left)[:, split]], 2).reshape(len(whole), -1))
        parents.append(first + np.repeat(nodes[split], 2))
        first += n
        leaf[cells] = first + at
    shares = np.concatenate(levels, 1).T * weights
    predicted, mixed = shares.argmax(1), np.zeros(len(shares), bool)
    starts = np.cumsum([0, *map(len, parents)])
    for start, above in zip(starts[-2:0:-1], parents[:0:-1]):
        own = slice(start, start + len(above))
        mixed[above[mixed[own] | (predicted[own] != predicted[above])]] = True
    merged = np.arange(len(shares))
    for start, above in zip(starts[1:], parents[1:]):
        own = slice(start, start + len(above))
        merged[own] = np.where(mixed[above], merged[own], merged[above])
    shares = shares[merged[leaf]]
    return shares / shares.sum(1, keepdims=True)


def bin_features(rows: DataFrame, features: list[str], folds: int, max_bins: int) -> DataFrame:
    """``rows`` once per fold ``held_out``, features replaced by their bins among the rows of the other folds.

    A feature of up to about ``max_bins`` values has a bin for each, others have bins of equal size.
    """
    dealt = rows.withColumn("held_out", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    others = dealt.filter("fold != held_out").groupBy("held_out")
    values = others.agg(*[F.approx_count_distinct(c).alias(c) for c in features]).agg(*[F.max(c).alias(c) for c in features]).first()
    shares = [i / max_bins for i in range(1, max_bins)]
    cuts = others.agg(*[
        (F.percentile_approx(c, shares, 1_000_000) if (values[c] or 0) > max_bins else F.array_sort(F.collect_set(c))).alias(f"{c}_cuts")
        for c in features])

    def binned(c: str):
        passed = F.filter(F.array_distinct(f"{c}_cuts"), lambda cut: cut < F.col(c))
        return F.coalesce(F.when(passed.isNotNull(), F.size(passed)), F.lit(0)).cast("short").alias(c)

    return dealt.join(F.broadcast(cuts), "held_out", "left").select("held_out", "fold", "label", *map(binned, features))


def count_combinations(binned: DataFrame, features: list[str]) -> DataFrame:
    """Training rows of each class, ``n0`` and ``n1``, per held-out fold and combination of bins; ``asked`` if the fold has it too."""
    training = F.col("fold") != F.col("held_out")
    return binned.groupBy("held_out", *features).agg(
        F.count_if(training & (F.col("label") == 0)).alias("n0"), F.count_if(training & (F.col("label") == 1)).alias("n1"),
        F.bool_or(~training).alias("asked"))


def held_out_scores(rows: DataFrame, features: list[str], folds: int = 5, trees: int = 500, seed: int = 42,
                    max_depth: int = 12, max_bins: int = 64) -> DataFrame:
    """``label`` and ``score`` of every row: its chance of label 1 by a class-weighted forest fitted on the other folds only.

    ``rows`` carries ``fold``, from 0, and ``label``, 0 or 1. The score is NULL where the other folds are empty. Each task grows
    some trees of one fold's forest from the counts of all combinations of bins.
    """
    rows = cut_lineage(rows)
    binned = cut_lineage(bin_features(rows, features, folds, max_bins))
    cells = count_combinations(binned, features)
    blocks = F.explode(F.sequence(F.lit(0), F.lit((trees - 1) // TREES_PER_TASK)))

    def grow(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        held_out, block = map(int, key)
        group = group.sort_values(features)
        bins, counts, asked = group[features].to_numpy(np.int64), group[["n0", "n1"]].to_numpy(), group["asked"].to_numpy()
        per_class = counts.sum(0)
        weights = per_class.sum() / np.maximum(per_class, 1) / max(np.count_nonzero(per_class), 1)
        votes, voters = np.zeros(asked.sum(), np.int64), 0
        for tree in range(block * TREES_PER_TASK, min((block + 1) * TREES_PER_TASK, trees)):
            shares = grow_tree(bins, counts, weights, np.random.default_rng([seed, held_out, tree]), max_depth)
            if shares is not None:
                votes += np.rint(shares[asked, 1] / UNIT).astype(np.int64)
                voters += 1
        return group.loc[asked, ["held_out", *features]].assign(votes=votes, voters=voters)

    schema = ", ".join(["held_out int", *[f"{c} short" for c in features], "votes long", "voters long"])
    grown = spread(cells.withColumn("block", blocks), "held_out", "block").groupBy("held_out", "block").applyInPandas(grow, schema)
    scores = grown.groupBy("held_out", *features).agg(F.try_divide(F.sum("votes") * F.lit(UNIT), F.sum("voters")).alias("score"))
    return binned.filter("fold = held_out").join(scores, ["held_out", *features]).select("label", "score")
