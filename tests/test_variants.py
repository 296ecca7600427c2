"""Variant encoding, splits, weights and the exact metric operators."""

from __future__ import annotations

import math

from metacohort.operators import variants
from metacohort.plans import variants as jobs
from metacohort.sources.tables import read_table


def test_feature_encoding(spark, sf001):
    raw = read_table(spark, sf001, "variants").limit(5)
    base = raw.first().asDict()
    # Variant rows made up for the test from one real row with the encoded fields replaced.
    cases = [("7", "A", "na", "Kabuki syndrome", "Oncogenic"), ("X", "C", "G", "Kabuki syndrome 1", "Likely oncogenic"),
             ("Y", "na", "T", None, "-"), ("MT", "T", "A", "x", "-"), ("na", "G", "C", "x", "-")]
    rows = []
    for i, (chrom, alt, ref, pheno, onc) in enumerate(cases):
        r = dict(base, AlleleID=i + 1, Assembly="GRCh38", ClinicalSignificance="Pathogenic" if i % 2 else "Benign",
                 OriginSimple="germline", Type="single nucleotide variant", Chromosome=chrom,
                 AlternateAlleleVCF=alt, ReferenceAlleleVCF=ref, PhenotypeList=pheno, Oncogenicity=onc)
        rows.append(r)
    df = spark.createDataFrame(rows, raw.schema)
    out = {r["AlleleID"]: r for r in variants.variant_features(df).collect()}
    assert [out[i]["chromosome_code"] for i in range(1, 6)] == [7, 23, 24, 25, None]
    assert (out[1]["alt_a"], out[1]["ref_a"], out[1]["ref_t"]) == (1, 0, 0)
    assert sum(out[3][f] for f in variants.ALLELE_FLAGS if f.startswith("alt")) == 0
    assert [out[i]["phenotype_flag"] for i in (1, 2, 3)] == [1, 0, 0]
    assert [out[i]["oncogenicity_code"] for i in (1, 2, 3)] == [2, 1, 0]
    assert [out[i]["label"] for i in (1, 2)] == [0, 1]


def _feature_rows(spark, n=203):
    return spark.createDataFrame([(i, "GRCh38", int(i % 3 == 0)) for i in range(n)], "AlleleID long, Assembly string, label int")


def test_release_is_applied_once(spark, tmp_path):
    columns = "AlleleID long, Assembly string, GeneSymbol string, ClinicalSignificance string"
    old = spark.createDataFrame([(1, "A", "G1", "Benign"), (2, "A", "G1", "Benign"), (3, "A", "G2", "Benign"), (3, "A", "G2", "Benign")], columns)
    new = spark.createDataFrame([(2, "A", "G1", "Pathogenic"), (3, "A", "G2", "Benign"), (4, "B", None, "Benign"), (4, "B", None, "Benign")], columns)
    table = str(tmp_path / "variants")
    assert {r.change for r in jobs.apply_release(spark, table, old).collect()} == {"added"}
    assert {tuple(r) for r in jobs.apply_release(spark, table, new).collect()} == {
        (1, "A", "G1", "withdrawn", "Benign", None), (2, "A", "G1", "reclassified", "Benign", "Pathogenic"), (4, "B", None, "added", None, "Benign")}
    assert jobs.apply_release(spark, table, new).count() == 0
