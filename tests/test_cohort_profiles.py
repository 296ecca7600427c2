"""Title rule, sample sheet, manifest merges and profile parsing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from metacohort.functions.titles import title_condition
from metacohort.operators import cohort, profiles
from metacohort.sources.tables import read_table

PROFILE = "file_name string, clade_name string, ncbi_tax_id string, relative_abundance string, additional_species string"


def test_title_rule(spark):
    titles = [" Stool sample from carcinoma ", "stool  sample from Controls", "Stool sample from adenoma",
              None, "Stool sample from advanced adenoma"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert [r[0] for r in df.select(title_condition("t")).collect()] == [
        "carcinoma", "controls", None, None, "advanced adenoma"]


def test_sample_sheet_is_repeatable_and_bounded(spark, sf001):
    runs = read_table(spark, sf001, "runs")
    a = sorted(tuple(r) for r in cohort.build_sample_sheet(runs, 5, 7).collect())
    b = sorted(tuple(r) for r in cohort.build_sample_sheet(runs.repartition(4), 5, 7).collect())
    assert a == b
    per = {}
    for r in a:
        per[r[2]] = per.get(r[2], 0) + 1
        assert r[3].startswith("https://") and r[3].endswith(r[4])
    assert all(v <= 5 for v in per.values())
    assert cohort.build_sample_sheet(runs, 1, 7).groupBy("group_title").count().filter("count > 1").count() == 0


def test_download_plan_splits_paths(spark):
    df = spark.createDataFrame([("R1", "h/a/R1_1.fq.gz;h/a/R1_2.fq.gz;"), ("R2", "h/b/R2.fq.gz")], "run_accession string, fastq_ftp string")
    out = sorted((r["url"], r["target_path"]) for r in cohort.download_plan(df).collect())
    assert out == [("https://h/a/R1_1.fq.gz", "ena_fastq/R1_1.fq.gz"), ("https://h/a/R1_2.fq.gz", "ena_fastq/R1_2.fq.gz"),
                   ("https://h/b/R2.fq.gz", "ena_fastq/R2.fq.gz")]


def test_manifest_merge_is_order_free(spark, sf001):
    runs = read_table(spark, sf001, "runs")
    whole = sorted(tuple(r) for r in cohort.merge_snapshots(None, runs).collect())
    late_first = runs.orderBy(F.col("fetched_at").desc())
    first, second = late_first.limit(6), late_first.subtract(late_first.limit(6))
    step = cohort.merge_snapshots(cohort.merge_snapshots(None, first), second)
    again = cohort.merge_snapshots(step, runs)
    assert sorted(tuple(r) for r in step.collect()) == whole
    assert sorted(tuple(r) for r in again.collect()) == whole


def test_profile_values_and_chunk_means(spark):
    rows = [
        ("S_chunk_0_profile.txt", "#mpa_vX", None, None, None),
        ("S_chunk_0_profile.txt", "k__Bacteria", "2", "90.0", None),
        ("S_chunk_0_profile.txt", "k__Archaea", "2157", " 10.0 ", None),
        ("S_chunk_0_profile.txt", "k__Archaea|p__X", "2157|1", "30", None),
        ("S_chunk_1_profile.txt", "k__Bacteria", "2", "1e2", None),
        ("S_chunk_1_profile.txt", "k__Archaea", "2157", "NA", None),
        ("S_chunk_1_profile.txt", "k__Archaea|p__Y", "2157|9", "1.5d", None),
        ("S_chunk_1_profile.txt", "k__Bacteria", "2", "1e2", None),
    ]
    out = {r["clade_name"]: r for r in profiles.merge_chunk_profiles(spark.createDataFrame(rows, PROFILE)).collect()}
    assert set(out) == {"k__Bacteria", "k__Archaea", "k__Archaea|p__X"}
    assert (out["k__Bacteria"]["relative_abundance"], out["k__Bacteria"]["n_chunks"]) == (95.0, 2)
    assert (out["k__Archaea"]["relative_abundance"], out["k__Archaea"]["n_chunks"]) == (10.0, 1)
    assert out["k__Archaea|p__X"]["relative_abundance"] == 30.0


def test_rank_shares_and_lineage_split(spark, sf001):
    merged = profiles.merge_chunk_profiles(read_table(spark, sf001, "chunk_profiles"))
    sums = profiles.rank_normalized_profiles(merged).groupBy("run_accession", "depth").agg(F.sum("share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    lin = profiles.split_lineage(spark.createDataFrame([("f", "k__A|p__B|c__C", None, None, None)], PROFILE)).first()
    assert (lin["depth"], lin["class_rank"], lin["order_rank"], lin["species"]) == (3, "c__C", None, None)


def test_missing_chunks_counted_as_zero(spark):
    rows = [("S_chunk_0_profile.txt", "k__A", "1", "30", None), ("S_chunk_1_profile.txt", "k__B", "2", "50", None)]
    df = spark.createDataFrame(rows, PROFILE)
    skip = {r["clade_name"]: r["relative_abundance"] for r in profiles.merge_chunk_profiles(df).collect()}
    zero = {r["clade_name"]: r["relative_abundance"] for r in profiles.merge_chunk_profiles(df, "zero").collect()}
    assert skip == {"k__A": 30.0, "k__B": 50.0}
    assert zero == {"k__A": 15.0, "k__B": 25.0}


def test_sample_profile_files(spark):
    merged = spark.createDataFrame(
        [("ERR1", "k__A", "2", 60.0, 1), ("ERR1", "k__A|p__B", "2|5", 40.0, 1), ("ERR2", "k__C", "7", 100.0, 2)],
        "run_accession string, clade_name string, ncbi_tax_id string, relative_abundance double, n_chunks int")
    path = tempfile.mkdtemp(prefix="sample-profiles-") + "/out"
    profiles.write_sample_profiles(merged, path)
    assert sorted(f for f in os.listdir(path) if not f.startswith((".", "_"))) == ["ERR1_profile.txt", "ERR2_profile.txt"]
    lines = open(os.path.join(path, "ERR1_profile.txt")).read().splitlines()
    assert all(line.startswith("#") for line in lines[:4]) and lines[2] == "#SampleID\tERR1"
    assert lines[4:] == ["k__A\t0\t60.0", "k__A|p__B\t0\t40.0"]
