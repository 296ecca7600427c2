"""Contigs, open reading frames, translation, annotation and FASTA files."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

from metacohort.functions.sequence import revcomp
from metacohort.operators import genes

CONTIG = "run_accession string, contig_id string, length int, seq string"


def _contigs(spark, seqs):
    return spark.createDataFrame([("r", f"c{i}", len(s), s) for i, s in enumerate(seqs)], CONTIG)


def test_single_orf(spark):
    orfs = genes.translate_orfs(genes.find_orfs(_contigs(spark, ["ATGATGAAATAA"]), min_nt=9)).collect()
    assert [(o["strand"], o["start"], o["end"], o["protein"], o["protein_id"]) for o in orfs] == [("+", 1, 12, "MMK", "c0_1")]


def test_unknown_codon_and_no_stop(spark):
    orfs = genes.translate_orfs(genes.find_orfs(_contigs(spark, ["ATGNNNTAACCATGAAA"]), min_nt=6)).collect()
    assert [(o["start"], o["end"], o["protein"]) for o in orfs if o["strand"] == "+"] == [(1, 9, "MX")]


def test_reverse_complement_swaps_strands(spark):
    rng = np.random.default_rng(5)
    seq = "".join(rng.choice(list("ACGT"), 3000))
    fwd = _contigs(spark, [seq])
    rev = fwd.select("run_accession", "contig_id", "length", revcomp("seq").alias("seq"))
    n = len(seq)

    def orf_set(df, flip):
        out = set()
        for o in genes.find_orfs(df, 90).collect():
            if flip:
                out.add(({"+": "-", "-": "+"}[o["strand"]], n - o["end"] + 1, n - o["start"] + 1, o["protein"]))
            else:
                out.add((o["strand"], o["start"], o["end"], o["protein"]))
        return out

    a, b = orf_set(fwd, False), orf_set(rev, True)
    assert a == b and len(a) > 0
    assert all(p.startswith("M") and (e - s + 1) // 3 - 1 == len(p) for _, s, e, p in a)


def test_annotation_best_seed_and_unmatched(spark):
    proteins = spark.createDataFrame(
        [("r", "p1", "MKKLLAAGGHH"), ("r", "p2", "WWWWWWWW")], "run_accession string, protein_id string, protein string")
    orth = spark.createDataFrame(
        [("s2", "MKKLLAAGG", "OG1", "desc1", "C", None), ("s1", "MKKLLAAGG", "OG2", "desc2", "E", "abc"),
         ("s3", "KKLLA", "OG3", "desc3", "K", None)],
        "seed_id string, protein string, ortholog_group string, description string, cog_category string, preferred_name string")
    out = {r["protein_id"]: r for r in genes.annotate_proteins(proteins, orth, 5).collect()}
    assert (out["p1"]["seed_id"], out["p1"]["score"], out["p1"]["ortholog_group"]) == ("s1", 5, "OG2")
    assert out["p2"]["seed_id"] is None and out["p2"]["score"] is None


def test_bounded_search_finds_the_same_references(spark):
    """Few letters, so that many k-mers are common to most references, and references made of pieces of the proteins."""
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(list("ACDE"), size)) for size in random.integers(6, 150, 60)]
    pieces = [t[random.integers(0, len(t) // 2):] + "".join(random.choice(list("ACDEF"), 20)) for t in texts for _ in range(3)]
    proteins = spark.createDataFrame([("r", f"p{i}", t) for i, t in enumerate([*texts, "WWWWWW", "ACDX", ""])], "run_accession string, protein_id string, protein string")
    references = spark.createDataFrame(
        [(f"s{i:03}", t, f"OG{i % 9}", "", "C", None) for i, t in enumerate([*pieces, *pieces[:20]])],
        "seed_id string, protein string, ortholog_group string, description string, cog_category string, preferred_name string")
    whole, bounded = (sorted(map(tuple, genes.annotate_proteins(proteins, references, 4, rows).collect())) for rows in (10**6, 0))
    assert bounded == whole and len(whole) == 63
    kmers = proteins.select("run_accession", "protein_id", F.explode(genes.peptide_kmers("protein", 4)).alias("kmer"))
    index = genes.reference_kmers(references, 4)
    assert sorted(genes.best_reference(genes.leading_scores(kmers, index, probes=1, list_part=7)).collect()) == sorted(
        genes.best_reference(genes.shared_kmers(kmers, index)).collect())


def test_assembly_stats_n50(spark):
    rows = [("S/final.contigs.fa", f"k141_{i} flag=0 multi=1.5 len=0", "A" * n) for i, n in enumerate((100, 200, 300, 400, 1000))]
    r = genes.assembly_stats(spark.createDataFrame(rows, "file_name string, header string, seq string")).first()
    assert (r["contigs"], r["total_length"], r["max_length"], r["n50"], r["contigs_500"]) == (5, 2000, 1000, 1000, 1)
