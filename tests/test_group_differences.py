"""Comparisons between disease groups and links between gene functions, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from metacohort.operators import genes, stats
from metacohort.plans import genes as gene_jobs
from metacohort.plans import profiles

STAGES = {"Stool sample from controls": "controls", "Stool sample from advanced adenoma": "advanced adenoma", "Stool sample from carcinoma": "carcinoma"}


def adjusted(values: list[float]) -> dict[float, float]:
    """Benjamini-Hochberg by its definition: the least n p / rank over all p-values at least as large."""
    ranks = {p: sum(v <= p for v in values) for p in values}
    return {p: min(1.0, *(len(values) * v / ranks[v] for v in values if v >= p)) for p in values}


def test_adjusted_p_values(spark):
    rng = np.random.default_rng(5)
    values = [*(rng.random(150) ** 4).tolist(), 0.0, 0.0, 1.0, 1.0, 1e-310, 0.03, 0.03, 0.03]
    tests = spark.createDataFrame([(i, v) for i, v in enumerate([*values, None, None])], "i int, p_value double")
    found = stats.benjamini_hochberg(tests).collect()
    expected = adjusted(values)
    assert len(found) == len(values) + 2
    for r in found:
        if r.p_value is None:
            assert r.q_value is None
        else:
            assert r.q_value == pytest.approx(expected[r.p_value], rel=1e-12) and r.p_value <= r.q_value <= 1
    assert stats.benjamini_hochberg(tests.filter("p_value IS NULL")).count() == 2


def two_sided(t: float, freedom: float) -> float:
    """Tail of Student's t by numeric integration, with x = tan(angle)."""
    angle = (np.arange(400_000) + 0.5) * (np.pi / 2 / 400_000)
    density = (1 + np.tan(angle) ** 2 / freedom) ** (-(freedom + 1) / 2) / np.cos(angle) ** 2
    return float(density[np.tan(angle) > abs(t)].sum() / density.sum())


def test_changes_between_stages(spark, sf0001):
    values = defaultdict(list)
    for r in profiles.species_abundance_table(spark, sf0001).collect():
        values[r.species, STAGES[r.sample_title]].append((r.abundance, r.log_abundance))
    found = profiles.species_stage_changes(spark, sf0001).collect()
    names, species = list(STAGES.values()), {s for s, _ in values}
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    assert {(r.species, r.stage_from, r.stage_to) for r in found} == {(s, a, b) for s in species for a, b in pairs if (s, a) in values and (s, b) in values}
    for i, r in enumerate(sorted(found, key=lambda r: (r.species, r.stage_from, r.stage_to))):
        one, two = (np.array(values[r.species, stage]) for stage in (r.stage_from, r.stage_to))
        assert r.change == pytest.approx(two[:, 0].mean() - one[:, 0].mean(), abs=1e-12)
        if min(len(one), len(two)) < 2 or max(one[:, 1].var(), two[:, 1].var()) == 0:
            assert r.t_value is None and r.p_value is None and r.q_value is None
            continue
        a, b = one[:, 1].var(ddof=1) / len(one), two[:, 1].var(ddof=1) / len(two)
        t = (two[:, 1].mean() - one[:, 1].mean()) / (a + b) ** 0.5
        assert r.t_value == pytest.approx(t)
        if i % 20 == 0:
            freedom = (a + b) ** 2 / (a**2 / (len(one) - 1) + b**2 / (len(two) - 1))
            assert r.p_value == pytest.approx(two_sided(t, freedom), abs=1e-4)
    expected = adjusted([r.p_value for r in found if r.p_value is not None])
    assert all(r.q_value == pytest.approx(expected[r.p_value]) for r in found if r.p_value is not None)


def test_functions_linked_by_contigs(spark):
    rows = [("r1", "c1", "B"), ("r1", "c1", "A"), ("r1", "c1", "A"), ("r1", "c1", "C"), ("r1", "c2", "A"), ("r1", "c2", "B"),
            ("r2", "c1", "B"), ("r2", "c1", "A"), ("r2", "c1", None), ("r2", "c9", "C")]
    links = genes.function_links(spark.createDataFrame(rows, "run_accession string, contig_id string, ortholog_group string"))
    assert {tuple(r) for r in links.collect()} == {("A", "B", 3, 2), ("A", "C", 1, 1), ("B", "C", 1, 1)}


def test_function_jobs_follow_the_annotations(spark, sf0001):
    annotated = [r for r in gene_jobs.annotate_assemblies(spark, sf0001).collect() if r.ortholog_group is not None]
    on_contig = defaultdict(set)
    for r in annotated:
        on_contig[r.run_accession, r.contig_id].add(r.ortholog_group)
    contigs = defaultdict(set)
    for place, groups in on_contig.items():
        for a in groups:
            for b in groups:
                if a < b:
                    contigs[a, b].add(place)
    links = {(r.ortholog_a, r.ortholog_b): (r.contigs, r.runs) for r in gene_jobs.function_network(spark, sf0001).collect()}
    assert links == {pair: (len(places), len({run for run, _ in places})) for pair, places in contigs.items()}

    titles = {r.run_accession: r.group_title for r in gene_jobs.run_status_report(spark, sf0001).collect() if r.group_title}
    counts = defaultdict(lambda: defaultdict(int))
    for r in annotated:
        if r.run_accession in titles:
            counts[r.run_accession][r.ortholog_group] += 1
    found = gene_jobs.differential_functions(spark, sf0001).collect()
    assert {r.ortholog_group for r in found} == {g for run in counts.values() for g in run}
    for column, title in (("mean_controls", "Controls"), ("mean_advanced_adenoma", "Advanced Adenoma"), ("mean_carcinoma", "Carcinoma")):
        runs = [run for run in counts if titles[run] == title]
        for r in found:
            shares = [counts[run][r.ortholog_group] / sum(counts[run].values()) for run in runs]
            assert r[column] == (pytest.approx(np.mean(shares)) if runs else None)


def mean_ranks(values: list[float]) -> np.ndarray:
    return np.array([sum(w < v for w in values) + (sum(w == v for w in values) + 1) / 2 for v in values])


def test_rank_correlations(spark):
    random = np.random.default_rng(8)
    runs = [f"r{i:02}" for i in range(12)]
    left = {f"a{i}": random.integers(0, 5, 12).astype(float).tolist() for i in range(9)} | {"flat": [1.0] * 12, "up": list(map(float, range(12)))}
    right = {f"b{i}": random.random(12).tolist() for i in range(7)} | {"down": [-v**3 for v in left["up"]], "even": [abs(v - 5.5) for v in left["up"]]}

    def ranked(side):
        rows = [(item, run, v) for item, values in side.items() for run, v in zip(runs, values)]
        return stats.centred_ranks(spark.createDataFrame(rows, "item string, run_accession string, v double"), "item", "v")

    one, two = ranked(left).withColumnRenamed("item", "a"), ranked(right).withColumnRenamed("item", "b")
    found = {(r.a, r.b): r for r in stats.rank_correlations(one, two, ("a", "b"), block_size=4).collect()}
    assert set(found) == {(a, b) for a in left if a != "flat" for b in right}
    for (a, b), r in found.items():
        rho = np.corrcoef(mean_ranks(left[a]), mean_ranks(right[b]))[0, 1]
        assert r.runs == 12 and r.rho == pytest.approx(rho, abs=1e-12) and r.p_value <= r.q_value <= 1
        if abs(rho) < 0.99:
            assert r.p_value == pytest.approx(two_sided(rho * (10 / (1 - rho**2)) ** 0.5, 10), abs=1e-4)
    assert (found["up", "down"].rho, found["up", "down"].p_value) == (-1, 0) and (found["up", "even"].rho, found["up", "even"].p_value) == (0, 1)
    assert stats.rank_correlations(one, two.limit(0), ("a", "b")).count() == 0


def test_species_are_linked_with_functions(spark, sf0001):
    found = gene_jobs.species_function_links(spark, sf0001).collect()
    assert len({(r.species, r.ortholog_group) for r in found}) == len(found)
    assert all(-1 <= r.rho <= 1 and (r.p_value is None if r.runs < 3 else 0 <= r.p_value <= r.q_value <= 1) for r in found)
