"""Laws of the variant forests, which hold for any learner; few trees keep the tests short."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from metacohort.operators import binned_forest
from metacohort.plans import profiles, variants
from metacohort.sources.tables import read_table


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setattr(variants, "fit_forest", partial(variants.fit_forest, trees=15))


def test_scores_repeat_and_cover_placed_variants(spark, sf0001):
    first, again = (sorted(map(tuple, variants.score_variants(spark, sf0001).collect())) for _ in range(2))
    assert first == again
    placed = variants.variant_features(spark, sf0001).filter("chromosome_code IS NOT NULL").count()
    assert len(first) == placed
    assert all(0 <= p <= 1 and prediction == (p > 0.5) for *_, p, prediction in first)


def test_uncertain_variants_are_scored_by_their_features(spark, sf0001):
    rows = variants.classify_uncertain_variants(spark, sf0001).collect()
    raw = read_table(spark, sf0001, "variants").dropDuplicates(["AlleleID", "Assembly"]).collect()
    uncertain = {(r.AlleleID, r.Assembly): r for r in raw if r.ClinicalSignificance == "Uncertain significance"
                 and r.Type == "single nucleotide variant" and r.OriginSimple in ("germline", "germline/somatic", "not applicable") and r.Chromosome != "na"}
    assert {(r.AlleleID, r.Assembly) for r in rows} == set(uncertain) and len(rows) == len(uncertain) > 0
    by_features = defaultdict(set)
    for r in rows:
        v = uncertain[r.AlleleID, r.Assembly]
        assert r.GeneSymbol == v.GeneSymbol and r.prediction == (r.probability > 0.5)
        by_features[v.Chromosome, v.PositionVCF, v.PhenotypeList, v.Oncogenicity].add(r.probability)
    assert all(len(p) == 1 for p in by_features.values())


def test_importances_sum_to_one(spark, sf0001):
    totals = defaultdict(float)
    for r in variants.forest_feature_importance(spark, sf0001).collect():
        assert r.importance >= 0
        totals[r.feature_set] += r.importance
    assert totals == {1: pytest.approx(1), 4: pytest.approx(1)}


def test_sweep_has_a_row_per_size(spark, sf0001):
    rows = variants.tree_count_sweep(spark, sf0001, [2, 5]).collect()
    assert sorted(r.n_trees for r in rows) == [2, 5]
    assert all(0 <= r.mean_auc <= 1 and r.sd_auc >= 0 for r in rows)


def test_groups_are_predicted_by_the_other_folds(spark, sf001):
    rows = profiles.predict_disease_group(spark, sf001, trees=15).collect()
    runs = {(r.run_accession, r.sample_title) for r in profiles.species_abundance_table(spark, sf001).collect()}
    assert {(r.run_accession, r.sample_title) for r in rows} == runs and len(rows) == len(runs)
    sizes = defaultdict(lambda: [0] * 5)
    for r in rows:
        sizes[r.sample_title][r.fold] += 1
        chances = {"Stool sample from advanced adenoma": r.p_advanced_adenoma, "Stool sample from carcinoma": r.p_carcinoma, "Stool sample from controls": r.p_controls}
        assert sum(chances.values()) == pytest.approx(1) and r.prediction == max(chances, key=chances.get)
    assert all(s == sorted(s, reverse=True) and s[0] - s[-1] <= 1 for s in sizes.values())


def test_validation_on_new_genes(spark, sf0001):
    rows = variants.validate_on_new_genes(spark, sf0001, trees=15).collect()
    genes = {r.GeneSymbol for r in variants.variants.modelling_rows(read_table(spark, sf0001, "variants")).collect()}
    assert [r.feature_set for r in rows] == [1, 2, 3, 4] and rows[0].genes == len(genes)
    assert rows[0].rows == variants.variant_features(spark, sf0001).count()
    assert all(0 <= a <= 1 for r in rows for a in (r.auc_new_genes, r.auc_mixed_genes))


def test_more_rows_add_no_combinations(spark):
    rows = spark.range(600).select(
        (F.col("id") % 5).cast("int").alias("fold"), (F.col("id") % 2).cast("int").alias("label"), (F.col("id") % 3).alias("code"), F.col("id").alias("place"))
    many = rows.crossJoin(spark.range(20).withColumnRenamed("id", "copy")).withColumn("place", F.col("place") + F.col("copy") / 20).drop("copy")
    counted = binned_forest.count_combinations(binned_forest.bin_features(many, ["code", "place"], 5, 64), ["code", "place"]).collect()
    assert sum(r.n0 + r.n1 for r in counted) == 4 * many.count() and len(counted) <= 5 * 3 * 64


def test_scores_without_other_folds_are_null(spark):
    rows = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0)], "fold int, label int, x double")
    assert [tuple(r) for r in binned_forest.held_out_scores(rows, ["x"], trees=3).orderBy("label").collect()] == [(0, None), (1, None)]
    assert binned_forest.held_out_scores(rows.limit(0), ["x"], trees=3).count() == 0
