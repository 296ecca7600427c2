"""Linear model, ANOVA and distribution tails against independent NumPy computations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from metacohort.functions.stats import f_upper_p, t_two_sided_p
from metacohort.operators import stats

SCHEMA = "run_accession string, sample_title string, species string, abundance double, log_abundance double"


def _table(spark, seed=7):
    rng = np.random.default_rng(seed)
    runs = [(f"r{i}", g) for i, g in enumerate(["A"] * 3 + ["B"] * 4 + ["C"] * 2)]
    species = ["s__a", "s__b.x[1]", "s__c", "s__d"]
    rows = []
    for r, g in runs:
        for s in species:
            y = float(rng.random()) + (0.5 if g == "C" else 0.0)
            rows.append((r, g, s, y, y))
    return spark.createDataFrame(rows, SCHEMA), rows, runs, species


def test_linear_model_matches_least_squares(spark):
    df, rows, runs, species = _table(spark)
    terms = {r["term"]: r for r in stats.linear_model_terms(spark, stats.fit_additive_model(df)).collect()}
    groups = sorted({g for _, g in runs})
    names = ["Intercept"] + [f"sample_title[T.{g}]" for g in groups[1:]] + [f"Species[T.{s}]" for s in sorted(species)[1:]]
    X = np.array([[1.0] + [float(g == x) for x in groups[1:]] + [float(s == x) for x in sorted(species)[1:]]
                  for _, g, s, _, _ in rows])
    y = np.array([r[4] for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    dof = len(y) - X.shape[1]
    cov = resid @ resid / dof * np.linalg.inv(X.T @ X)
    assert set(terms) == set(names)
    for i, name in enumerate(names):
        assert math.isclose(terms[name]["estimate"], beta[i], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(terms[name]["std_err"], math.sqrt(cov[i, i]), rel_tol=1e-9)
    assert terms["Species[T.s__b.x[1]]"]["level"] == "s__b.x[1]"
    assert terms["Intercept"]["factor"] is None


def test_model_summary_matches_least_squares(spark):
    df, rows, runs, species = _table(spark, seed=3)
    s = stats.model_summary(spark, stats.fit_additive_model(df)).first()
    y = np.array([r[4] for r in rows])
    assert s["n_obs"] == len(y)
    assert s["df_model"] == (3 - 1) + (4 - 1)
    assert s["df_resid"] == len(y) - 6
    assert 0 <= s["r_squared"] <= 1
    assert math.isclose(s["aic"], -2 * s["log_likelihood"] + 2 * 6, rel_tol=1e-12)


def test_t_and_f_tails(spark):
    # Published pairs (t, p) for 5,898 residual degrees of freedom.
    row = spark.range(1).select(
        t_two_sided_p(F.lit(2.1029), F.lit(5898)).alias("p1"),
        t_two_sided_p(F.lit(11.9581), F.lit(5898)).alias("p2"),
        f_upper_p(F.lit(5.143253), F.lit(2), F.lit(6)).alias("f05"),
    ).first()
    assert math.isclose(row["p1"], 0.035517, rel_tol=1e-3)
    assert math.isclose(row["p2"], 1.39907e-32, rel_tol=1e-3)
    assert math.isclose(row["f05"], 0.05, rel_tol=1e-4)


def test_anova_matches_numpy(spark):
    df, rows, runs, species = _table(spark, seed=11)
    out = {r["species"]: r for r in stats.species_anova(df).collect()}
    for s in species:
        groups = {}
        for _, g, sp, a, _ in rows:
            if sp == s:
                groups.setdefault(g, []).append(a)
        allv = np.concatenate([np.array(v) for v in groups.values()])
        ssb = sum(len(v) * (np.mean(v) - allv.mean()) ** 2 for v in groups.values())
        ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in groups.values())
        f = (ssb / 2) / (ssw / (len(allv) - 3))
        assert out[s]["df_between"] == 2 and out[s]["df_within"] == len(allv) - 3
        assert math.isclose(out[s]["f_value"], f, rel_tol=1e-9)
        assert 0 <= out[s]["p_value"] <= 1


def test_anova_null_when_no_within_variance(spark):
    rows = [(f"r{i}", g, "s__x", 0.0, 0.0) for i, g in enumerate("AABB")]
    r = stats.species_anova(spark.createDataFrame(rows, SCHEMA)).first()
    assert r["f_value"] is None and r["p_value"] is None
