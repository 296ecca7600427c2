"""The model on abundance itself and the means of significant species, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from metacohort.operators import stats
from metacohort.plans import profiles


def test_abundance_model_is_the_least_squares_solution(spark, sf0001):
    rows = profiles.species_abundance_table(spark, sf0001).collect()
    groups, species = sorted({r.sample_title for r in rows}), sorted({r.species for r in rows})
    design = np.array([[1.0, *(r.sample_title == g for g in groups[1:]), *(r.species == s for s in species[1:])] for r in rows])
    solved = np.linalg.lstsq(design, np.array([r.abundance for r in rows]), rcond=None)[0]
    names = [None, *groups[1:], *species[1:]]
    found = {r.level: r.estimate for r in profiles.abundance_linear_model(spark, sf0001).collect()}
    assert np.allclose([found[name] for name in names], solved, atol=1e-9)


def test_means_of_significant_species(spark, sf0001):
    wanted = {r.species for r in profiles.significant_species(spark, sf0001).collect()}
    values: dict[tuple, list] = {}
    for r in profiles.species_abundance_table(spark, sf0001).collect():
        if r.species in wanted:
            values.setdefault((r.species, r.sample_title), []).append(r.abundance)
    found = profiles.significant_species_means(spark, sf0001).collect()
    assert {(r.species, r.sample_title) for r in found} == set(values)
    for r in found:
        own = values[r.species, r.sample_title]
        assert r.n_runs == len(own) and np.isclose(r.mean_abundance, np.mean(own))
        assert r.sd_abundance is None if len(own) == 1 else np.isclose(r.sd_abundance, np.std(own, ddof=1))


def test_model_of_a_table_with_missing_cells(spark, sf0001):
    """A third of the cells is gone, and some responses are unknown; errors and fit are those of the full design matrix."""
    table = profiles.species_abundance_table(spark, sf0001)
    lot = F.abs(F.hash("run_accession", "species")) % 10
    table = table.filter(lot > 2).withColumn("log_abundance", F.when(lot != 3, F.col("log_abundance"))).cache()
    rows = [r for r in table.collect() if r.log_abundance is not None]
    groups, species = sorted({r.sample_title for r in rows}), sorted({r.species for r in rows})
    design = np.array([[1.0, *(r.sample_title == g for g in groups[1:]), *(r.species == s for s in species[1:])] for r in rows])
    y = np.array([r.log_abundance for r in rows])
    solved = np.linalg.lstsq(design, y, rcond=None)[0]
    rss, df = float(((y - design @ solved) ** 2).sum()), len(rows) - design.shape[1]
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss / df)
    fit = stats.fit_additive_model(table)
    assert (fit.n_obs, fit.df_resid) == (len(rows), df) and fit.rss == pytest.approx(rss)
    found = {r.level: r for r in stats.linear_model_terms(spark, fit).collect()}
    names = [None, *groups[1:], *species[1:]]
    assert np.allclose([found[name].estimate for name in names], solved, atol=1e-9)
    assert np.allclose([found[name].std_err for name in names], errors, rtol=1e-6)


def test_model_refuses_what_it_cannot_tell_apart(spark):
    schema = "sample_title string, species string, log_abundance double"
    apart = spark.createDataFrame([("a", "s1", 1.0), ("a", "s1", 2.0), ("b", "s2", 3.0)], schema)
    with pytest.raises(ValueError, match="share too few species"):
        stats.fit_additive_model(apart)
    with pytest.raises(ValueError, match="no rows"):
        stats.fit_additive_model(apart.limit(0))


def test_model_without_residual_freedom_has_no_errors(spark):
    table = spark.createDataFrame([("a", "s1", 1.0), ("a", "s2", 3.0)], "sample_title string, species string, log_abundance double")
    terms = {r.term: r for r in stats.linear_model_terms(spark, stats.fit_additive_model(table)).collect()}
    assert terms["Intercept"].estimate == 1 and terms["Species[T.s2]"].estimate == 2
    assert all((r.std_err, r.t_value, r.p_value) == (None, None, None) for r in terms.values())
