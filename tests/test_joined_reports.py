"""Reports that join several jobs, recomputed in plain Python from the jobs or tables they join."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest

from metacohort.plans import genes, profiles, reads


def test_species_matrix_holds_every_abundance_once(spark, sf0001):
    long = {(r.run_accession, r.species): r.abundance for r in profiles.species_abundance_table(spark, sf0001).collect()}
    wide = profiles.pivot_species_matrix(spark, sf0001).collect()
    cells = {(row["run_accession"], name): value for row in wide for name, value in row.asDict().items() if name.startswith("s__")}
    assert len(wide) == len({run for run, _ in long})
    assert {key: value for key, value in cells.items() if value is not None} == long


def test_group_report_joins_means_anova_and_model(spark, sf0001):
    means = {(r.species, r.sample_title): r.mean_abundance for r in profiles.species_group_means(spark, sf0001).collect()}
    anova = {r.species: r.p_value for r in profiles.species_anova(spark, sf0001).collect()}
    terms = {r.level: r for r in profiles.species_linear_model(spark, sf0001).collect()}
    report = profiles.species_group_report(spark, sf0001).collect()
    assert sorted(r.species for r in report) == sorted({species for species, _ in means})
    for r in report:
        assert r.mean_controls == pytest.approx(means.get((r.species, "Stool sample from controls")))
        assert r.mean_carcinoma == pytest.approx(means.get((r.species, "Stool sample from carcinoma")))
        assert r.anova_p == pytest.approx(anova.get(r.species), nan_ok=True)
        term = terms.get(r.species)
        assert r.model_estimate == (pytest.approx(term.estimate) if term else None)
    assert sum(r.model_estimate is None for r in report) == 1  # the baseline species


def test_read_profiles_are_shares_of_runs_with_reads(spark, sf0001):
    rows = reads.profile_reads(spark, sf0001).collect()
    totals = Counter()
    for r in rows:
        assert r.abundance > 0 and r.species.startswith("s__")
        totals[r.run_accession] += r.abundance
    assert len({(r.run_accession, r.species) for r in rows}) == len(rows) > 0
    # Each of the seven ranks sums to the same total, so species hold a seventh.
    assert all(total == pytest.approx(1 / 7) for total in totals.values())


def test_functions_by_group_count_the_annotations(spark, sf0001):
    annotated = genes.annotate_assemblies(spark, sf0001).collect()
    assert len({(r.run_accession, r.protein_id) for r in annotated}) == len(annotated) > 0
    assert all((r.seed_id is None) == (r.score is None) for r in annotated)
    found = defaultdict(Counter)
    for r in annotated:
        if r.ortholog_group is not None:
            found[r.ortholog_group][r.run_accession] += 1
    status = genes.run_status_report(spark, sf0001).collect()
    title = {r.run_accession: f"Stool sample from {r.group_title.lower()}" for r in status if r.group_title and r.contigs}
    sizes, want = Counter(title.values()), {}
    for group, runs in found.items():
        for name in sizes:
            counts = [n for run, n in runs.items() if title.get(run) == name]
            if counts:
                want[group, name] = (sum(counts), len(counts), sizes[name])
    got = genes.function_by_group(spark, sf0001).collect()
    assert {(r.ortholog_group, r.sample_title): (r.proteins, r.runs_with_group, r.runs_in_group) for r in got} == want


def test_status_report_lists_every_run(spark, sf0001):
    def runs(table: str, column: str) -> Counter:
        path = f"{sf0001}/{table}.parquet"
        return Counter(dict(duckdb.sql(f"SELECT {column}, count(*) FROM (SELECT DISTINCT * FROM '{path}') GROUP BY 1").fetchall()))

    manifest, raw = runs("runs", "run_accession"), runs("reads", "run_accession")
    lines, contigs = runs("chunk_profiles", "split_part(file_name, '_chunk_', 1)"), runs("contigs", "split_part(file_name, '/', 1)")
    report = {r.run_accession: r for r in genes.run_status_report(spark, sf0001).collect()}
    assert set(report) == set(manifest) | set(raw) | set(lines) | set(contigs)
    for run, r in report.items():
        assert r.in_manifest == (run in manifest)
        assert r.valid_reads <= raw[run] and r.contigs <= contigs[run]
        assert (r.profile_chunks > 0) == (run in lines)
