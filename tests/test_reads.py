"""Read validation, trimming, chunking, k-mers and the FASTQ round trip."""

from __future__ import annotations

import gzip
import os
import tempfile
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metacohort.functions.sequence import revcomp
from metacohort.operators import kmers, taxa
from metacohort.operators import reads as ops
from metacohort.operators.ranking import rank_in_buckets
from metacohort.plans import reads as jobs

SCHEMA = "run_accession string, read_idx long, header string, seq string, qual string"


def test_validation_reasons(spark):
    # Records made up for the test, one per failure kind plus a repeated valid record.
    rows = [
        ("r1", 0, "@r1.1 1", "ACGTN", "IIIII"),
        ("r1", 0, "@r1.1 1", "ACGTN", "IIIII"),
        ("r1", 1, "@r1.2 2", "acgx", "IIII"),
        ("r1", 2, "@r1.3 3", "ACGT", None),
        ("r1", 3, "@r1.4 4", "ACGT", "III"),
        ("r1", 4, "r1.5 5", "ACGT", "IIII"),
        ("r1", 5, "@r1.6 6", "", ""),
    ]
    c = {r["read_idx"]: r["reason"] for r in ops.classify_records(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert c == {0: None, 1: "empty or bad sequence", 2: "missing quality", 3: "length mismatch",
                 4: "bad header", 5: "empty or bad sequence"}
    clean = ops.valid_reads(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["read_id"], r["seq"], r["length"]) for r in clean] == [("r1.1", "ACGTN", 5)]
    lenient = ops.valid_reads(spark.createDataFrame(rows, SCHEMA), require_header=False)
    assert lenient.count() == 2


def test_trim_adapter_and_low_quality_tail(spark):
    adapter = "AGATCGGAAGAGC"
    seq = "ACGTACGTACGTACGTACGT" + adapter + "TTTT"
    qual = "I" * 17 + "###" + "I" * 17
    rows = [("r", 0, "@x", seq, qual), ("r", 1, "@y", "ACGTACGTAC", "IIIIIIIIII")]
    out = {r["read_idx"]: r for r in ops.trim_reads(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[0]["seq"] == "ACGTACGTACGTACGTA" and out[0]["qual"] == "I" * 17
    assert out[0]["keep"] is True
    assert out[1]["keep"] is False  # only 10 bases


def test_trimming_cuts_each_quality_string_once(spark):
    kept = ops.trim_reads(spark.createDataFrame([], SCHEMA)).filter("keep").select("seq", "qual")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 1


def test_records_are_shuffled_once_for_copies_and_ranks(spark, tmp_path):
    # Records made up for the test; each is there twice.
    rows = [(run, i, "@h", "ACGT", "IIII") for run in "ab" for i in (5, 0, 1 << 20, 3 << 20)] * 2
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "reads"))
    valid = ops.valid_reads(ops.clustered_in_blocks(spark.read.parquet(str(tmp_path / "reads"))))
    ranked = rank_in_buckets(valid, ["run_accession"], ["read_idx"], F.col(ops.BLOCK))
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = ops.assign_chunks(valid.select("run_accession", "read_idx", ops.BLOCK), 3)
    assert sorted(map(tuple, found.collect())) == [(run, i, n) for run in "ab" for i, n in ((0, 0), (5, 0), (1 << 20, 0), (3 << 20, 1))]


def test_packed_kmers_are_looked_up():
    held = np.array(Random(5).sample(range(1 << 42), 3000), np.uint64)
    table = kmers.lookup_table(held[:2000], np.arange(2000, dtype=np.int32))
    where, values = kmers.look_up(held[1000:], *table)
    assert where.tolist() == list(range(1000)) and values.tolist() == list(range(1000, 2000))
    assert not len(kmers.look_up(held, *kmers.lookup_table(held[:0], np.zeros(0, np.int32)))[0])


def test_chunks_are_consecutive_ranks(spark):
    five = [("a", i, "@h", "A", "I") for i in (0, 3, 1 << 20, (1 << 21) + 7, 5 << 20)]
    four = [("b", i, "@h", "A", "I") for i in range(4)]
    df = spark.createDataFrame(five + four, SCHEMA).repartition(3)
    got = {(r["run_accession"], r["read_idx"]): r["chunk_idx"] for r in ops.assign_chunks(df, 2).collect()}
    assert [got[("a", i)] for i in (0, 3, 1 << 20, (1 << 21) + 7, 5 << 20)] == [0, 0, 1, 1, 2]
    assert [got[("b", i)] for i in range(4)] == [0, 0, 1, 1]


def test_kmer_counts_invariant_under_reverse_complement(spark):
    seq = "ACGTTGCAAGGCTTACGATCGATCGGCTAAGCTTNACGTAGCTAGCTAGGATCCAT"
    df = spark.createDataFrame([("r", 0, "@x", seq, "I" * len(seq))], SCHEMA)
    rc = df.select("run_accession", "read_idx", "header", revcomp("seq").alias("seq"), "qual")
    a = {(r["kmer"], r["count"]) for r in kmers.kmer_spectrum(df, 21, 1).collect()}
    b = {(r["kmer"], r["count"]) for r in kmers.kmer_spectrum(rc, 21, 1).collect()}
    assert a == b and len(a) > 0
    assert all("N" not in k for k, _ in a)


def test_position_qc_quartiles(spark):
    # Phred 10, 20, 30, 40 at position 1 over four reads.
    rows = [("r", i, "@h", "ACGT"[i], chr(33 + q)) for i, q in enumerate((10, 20, 30, 40))]
    r = ops.position_qc(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r["n_bases"], r["q1"], r["median"], r["q3"]) == (4, 10, 20, 30)
    assert r["mean_quality"] == 25.0
    assert abs(r["a_share"] + r["c_share"] + r["g_share"] + r["t_share"] + r["n_share"] - 1) < 1e-12


def test_qc_report_counts(spark):
    rows = [("r", 0, "@a", "GGCCAATTNN", "IIIII#####"), ("r", 1, "@b", "GGCCAATTNN", "IIIIIIIIII")]
    r = ops.read_qc_report(ops.valid_reads(spark.createDataFrame(rows, SCHEMA))).first()
    assert (r["reads"], r["bases"], r["min_length"], r["max_length"]) == (2, 20, 10, 10)
    assert r["gc_share"] == 0.5 and r["n_share"] == 0.2
    assert r["duplicate_share"] == 0.5
    assert r["q30_share"] == 15 / 20
    assert r["passing_reads"] == 0  # 10 bases is too short
    assert ops.read_qc_report(ops.valid_reads(spark.createDataFrame(rows, SCHEMA))).filter(F.col("reads") > 0).count() == 1


def test_kmer_counts_match_plain_counting(spark, monkeypatch):
    random = Random(4)
    common = "ACGTTGCAAGGCTTAACCGTAAGCTTGACCA"
    rows = [(f"r{i % 3}", i, "@x", random.choice([common, "A" * 60, "", "ACG", "".join(random.choices("ACGTN", [9, 9, 9, 9, 1], k=90))]), "") for i in range(900)]
    flip = str.maketrans("ACGT", "TGCA")
    expected = Counter()
    for run, _, _, seq, _ in rows:
        windows = [seq[i : i + 21] for i in range(len(seq) - 20)]
        expected.update((run, min(w, w.translate(flip)[::-1])) for w in windows if "N" not in w)
    for waiting in (1 << 21, 10):
        monkeypatch.setattr(kmers, "COUNTED_WINDOWS", waiting)
        found = kmers.kmer_spectrum(spark.createDataFrame(rows, SCHEMA).repartition(3), 21, 2).collect()
        assert {(r.run_accession, r["kmer"]): r["count"] for r in found} == {key: n for key, n in expected.items() if n > 1}
        assert len(found) == len({(r.run_accession, r["kmer"]) for r in found})


def test_accuracy_of_assigned_reads(spark):
    random = Random(7)
    genes = {name: "".join(random.choices("ACGT", k=300)) for name in ("m1", "m2", "m3")}
    species = {"m1": "k__A|s__b", "m2": "k__A|s__a", "m3": "k__A|s__a"}
    markers = spark.createDataFrame([(m, species[m], 1, "f", seq) for m, seq in genes.items()], "marker_id string, clade_name string, tax_id long, gene_family string, seq string")
    reads = [("r", 0, genes["m1"][:80]), ("r", 1, genes["m2"][40:90]), ("r", 2, genes["m3"][:60]), ("r", 3, "A" * 50), ("r", 4, genes["m1"][9:70]), ("q", 0, "ACGT"), ("q", 1, genes["m1"][:50])]
    origins = [("r", 0, "m1"), ("r", 0, "m1"), ("r", 1, "m3"), ("r", 2, "m1"), ("r", 3, "m2"), ("r", 4, "gone"), ("q", 0, "m2")]
    found = taxa.assignment_accuracy(
        spark.createDataFrame(reads, "run_accession string, read_idx long, seq string"), spark.createDataFrame(origins, "run_accession string, read_idx long, marker_id string"),
        markers, taxa.informative_kmers(markers))
    assert {tuple(row) for row in found.collect()} == {("r", 4, 3, 2, 0.5, 2 / 3), ("q", 1, 0, 0, 0.0, None)}


@pytest.mark.parametrize("bins_per_limit", [0.01, 4])
def test_frequent_sequences_are_counted_exactly(spark, bins_per_limit):
    """2,000 reads of a run, some sequences right at and above the limit of 1%; with few bins, nearly all are full."""
    copies = {"AA": 20, "AC": 21, "AG": 300, "AT": 1}
    rows = [("r1", seq) for seq, n in copies.items() for _ in range(n)]
    rows += [("r1", f"C{i}") for i in range(2000 - len(rows))] + [("r2", "AA")] * 3 + [("r2", "GG")]
    reads = spark.createDataFrame(rows, "run_accession string, seq string")
    found = ops.frequent_sequences(reads, 0.01, bins_per_limit).collect()
    assert {tuple(r) for r in found} == {("r1", "AC", 21, 2000), ("r1", "AG", 300, 2000), ("r2", "AA", 3, 4), ("r2", "GG", 1, 4)}
    assert ops.overrepresented_sequences(reads, 0.01).count() == 3


def _made_up_reads(spark, runs: int = 6, each: int = 40):
    random = Random(11)
    genes = {f"k__A|p__B|c__C|o__D|f__E|g__F|s__{name}": "".join(random.choices("ACGT", k=400)) for name in "xyz"}
    markers = spark.createDataFrame([(f"m{i}", clade, i, "f", seq) for i, (clade, seq) in enumerate(genes.items())],
                                    "marker_id string, clade_name string, tax_id long, gene_family string, seq string")
    cut = lambda seq, start: seq[start : start + 70] + "N" + seq[start + 90 : start + 120]
    rows = [(f"r{run}", i, "@x", cut(random.choice([*genes.values(), "ACGGT" * 80]), random.randrange(250)), "I" * 101) for run in range(runs) for i in range(each)]
    return spark.createDataFrame(rows, SCHEMA), markers


def test_reads_are_assigned_where_they_lie(spark):
    reads, markers = _made_up_reads(spark)
    index, keys = taxa.informative_kmers(markers), ("run_accession", "read_idx")
    looked_up, joined = (taxa.assign_reads(reads, index, 21, keys, lookup_rows=most) for most in (2_000_000, 0))
    assert "Exchange" not in looked_up._jdf.queryExecution().toString()
    assert 0 < looked_up.count() < reads.count()
    assert sorted(map(tuple, looked_up.collect())) == sorted(map(tuple, joined.collect()))


def test_accuracy_needs_no_second_join_of_the_reads(spark):
    reads, markers = _made_up_reads(spark)
    origins = reads.select("run_accession", "read_idx", F.lit("m1").alias("marker_id"))
    index = taxa.informative_kmers(markers)
    found = taxa.assignment_accuracy(reads, origins, markers, index)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 3
    assert found.agg(F.sum("reads")).first()[0] == reads.count()


def test_each_run_is_written_by_few_tasks(spark, tmp_path):
    reads, markers = _made_up_reads(spark)
    jobs.chunk_profiles_of(reads, markers, str(tmp_path / "clean"))
    files = [len([f for f in os.listdir(tmp_path / "clean" / run) if f.endswith(".parquet")]) for run in os.listdir(tmp_path / "clean") if run.startswith("run_")]
    assert len(files) == 6 and max(files) <= 2


def test_position_quality_counts_each_run_in_few_tasks(spark, tmp_path):
    _made_up_reads(spark)[0].write.parquet(str(tmp_path / "reads.parquet"))
    report = jobs.position_qc(spark, str(tmp_path))
    assert "rangepartitioning(run_accession" in report._jdf.queryExecution().toString()
    assert report.filter("n_bases = 40").count() == 6 * 101
