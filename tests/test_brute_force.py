"""Jobs without reference SQL, checked against plain-Python brute force on small inputs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from metacohort.operators import genes, taxa
from metacohort.operators import reads as ops
from metacohort.sources.tables import read_table

COMP = str.maketrans("ACGT", "TGCA")
CODE = {a + b + c: aa for (a, b, c), aa in zip(
    [(x, y, z) for x in "TCAG" for y in "TCAG" for z in "TCAG"],
    "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG")}


def rc(s):
    return s.translate(COMP)[::-1]


def brute_orfs(seq, min_nt):
    out = set()
    n = len(seq)
    for strand, s in (("+", seq), ("-", rc(seq))):
        for f in range(3):
            start = None
            for i in range(f, n - 2, 3):
                c = s[i:i + 3]
                if start is None and c == "ATG":
                    start = i
                if c in ("TAA", "TAG", "TGA"):
                    if start is not None and i + 3 - start >= min_nt:
                        a, b = start + 1, i + 3
                        prot = "".join(CODE.get(s[j:j + 3], "X") for j in range(start, i, 3))
                        out.add((strand, a, b, prot) if strand == "+" else (strand, n - b + 1, n - a + 1, prot))
                    start = None
    return out


def test_orfs_match_brute_force(spark):
    rng = np.random.default_rng(17)
    seqs = ["".join(rng.choice(list("ACGTN"), p=[0.24, 0.24, 0.24, 0.24, 0.04], size=int(rng.integers(50, 900))))
            for _ in range(25)]
    df = spark.createDataFrame([("r", f"c{i}", len(s), s) for i, s in enumerate(seqs)],
                               "run_accession string, contig_id string, length int, seq string")
    got = {}
    for o in genes.find_orfs(df, 30).collect():
        got.setdefault(o["contig_id"], set()).add((o["strand"], o["start"], o["end"], o["protein"]))
    for i, s in enumerate(seqs):
        assert got.get(f"c{i}", set()) == brute_orfs(s, 30)


def brute_profile(reads, markers, k):
    owners = {}
    for clade, seq in markers:
        seq = seq.upper()
        for i in range(len(seq) - k + 1):
            w = seq[i:i + k]
            if "N" not in w:
                owners.setdefault(min(w, rc(w)), set()).add(clade)
    informative = {km: next(iter(c)) for km, c in owners.items() if len(c) == 1}
    length = Counter()
    for clade, seq in markers:
        length[clade] += len(seq)
    assigned = Counter()
    for chunk, seq in reads:
        hits = Counter()
        for i in range(len(seq) - k + 1):
            w = seq[i:i + k]
            if "N" not in w and min(w, rc(w)) in informative:
                hits[informative[min(w, rc(w))]] += 1
        if hits:
            best = sorted(hits.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
            assigned[(chunk, best)] += 1
    out = {}
    for chunk in {c for c, _ in assigned}:
        w = {cl: n / length[cl] for (c, cl), n in assigned.items() if c == chunk}
        tot = sum(w.values())
        for cl, v in w.items():
            parts = cl.split("|")
            for d in range(1, len(parts) + 1):
                key = (chunk, "|".join(parts[:d]))
                out[key] = out.get(key, 0.0) + 100 * v / tot
    return out


def test_profile_taxa_matches_brute_force(spark, sf001):
    markers = read_table(spark, sf001, "markers").orderBy("marker_id").limit(40).cache()
    raw = read_table(spark, sf001, "reads").orderBy("run_accession", "read_idx").limit(300)
    reads = ops.valid_reads(raw).filter(F.col("run_accession") == raw.first()["run_accession"])
    reads = reads.withColumn("chunk_idx", (F.col("read_idx") % 2).cast("int")).cache()
    k = 11
    got = {(r["chunk_idx"], r["clade_name"]): r["relative_abundance"]
           for r in taxa.profile_taxa(reads, markers, k).collect()}
    want = brute_profile([(r["chunk_idx"], r["seq"]) for r in reads.collect()],
                         [(r["clade_name"], r["seq"]) for r in markers.collect()], k)
    assert set(got) == set(want) and len(want) > 0
    for key, v in want.items():
        assert math.isclose(got[key], v, rel_tol=1e-9)


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return ops.valid_reads(read_table(spark, sf001, "reads")).cache()


def test_kmer_cardinality_within_five_percent(clean):
    est = {r["run_accession"]: r for r in ops.kmer_cardinality(clean).collect()}
    exact = {r["run_accession"]: r for r in ops.explode_kmers(clean, "seq", 21, ["run_accession"]).groupBy("run_accession").agg(
        F.count_distinct("kmer").alias("d"), F.count(F.lit(1)).alias("w")).collect()}
    for run, r in est.items():
        assert r["total_windows"] == exact[run]["w"]
        assert abs(r["distinct_kmers_estimate"] - exact[run]["d"]) <= 0.05 * exact[run]["d"]


def test_quality_quantiles_ranks(clean):
    phred = {}
    for r in clean.select("run_accession", "qual").collect():
        phred.setdefault(r[0], []).extend(ord(c) - 33 for c in r[1])
    for r in ops.quality_quantiles(clean).collect():
        vals = sorted(phred[r["run_accession"]])
        n = len(vals)
        assert r["bases"] == n
        for name, p in (("q10", 0.1), ("q50", 0.5), ("q90", 0.9)):
            lo, hi = np.searchsorted(vals, r[name], "left"), np.searchsorted(vals, r[name], "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
        assert r["q10"] <= r["q50"] <= r["q90"]


def test_frequent_sequences_bounds(clean):
    counts = Counter((r[0], r[1]) for r in clean.select("run_accession", "seq").collect())
    totals = Counter(r[0] for r in clean.select("run_accession").collect())
    got = {(r["run_accession"], r["seq"]): r["count"] for r in ops.frequent_sequences(clean).collect()}
    for (run, seq), c in counts.items():
        if c > 0.001 * totals[run]:
            assert abs(got[(run, seq)] - c) <= 0.0005 * totals[run]
    assert all(counts[key] > 0.0005 * totals[key[0]] for key in got)
