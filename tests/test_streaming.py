"""Streaming jobs: stopping and restarting at any point, and re-delivered files, give the batch result."""

from __future__ import annotations

import glob
import shutil
import tempfile

from pyspark.sql import functions as F

from metacohort.operators import cohort, profiles
from metacohort.operators import reads as read_ops
from metacohort.plans import streams
from metacohort.sources.tables import read_table
from tests.compare import assert_same_rows


def _split_files(df, n, order_col):
    """Write ``df`` as ``n`` parquet files (``part<i>.parquet``) in a fresh folder, by ``order_col`` ranges."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    staged = tempfile.mkdtemp(prefix="stream-stage-")
    df.repartitionByRange(n, order_col).write.mode("overwrite").parquet(staged + "/all")
    files = sorted(glob.glob(staged + "/all/*.parquet"))
    return src, files


def _deliver(files, src, names):
    for f, name in zip(files, names):
        shutil.copy(f, f"{src}/{name}")


def test_manifest_stream_restart_and_late_snapshots(spark, sf001):
    runs = read_table(spark, sf001, "runs")
    src, files = _split_files(runs.orderBy(F.col("fetched_at").desc()), 3, F.col("fetched_at").desc())
    _deliver(files[:1], src, ["runs_a.parquet"])
    streams.stream_manifest_upsert(spark, src, "runs_*.parquet", 1).collect()
    _deliver(files[1:], src, ["runs_b.parquet", "runs_c.parquet"])
    got = streams.stream_manifest_upsert(spark, src, "runs_*.parquet", 1).collect()
    want = cohort.merge_snapshots(None, runs).select(
        "run_accession", "sample_title", "read_count", "fastq_ftp", "last_updated", "fetched_at").collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_read_qc_stream_restart_and_redelivery(spark, sf001):
    raw = read_table(spark, sf001, "reads")
    src, files = _split_files(raw, 3, "read_idx")
    _deliver(files[:2], src, ["reads_1.parquet", "reads_2.parquet"])
    streams.stream_read_qc(spark, src, "reads_*.parquet", 1).collect()
    _deliver(files[1:], src, ["reads_2_again.parquet", "reads_3.parquet"])
    got = streams.stream_read_qc(spark, src, "reads_*.parquet", 1).collect()
    want = read_ops.read_qc_report(read_ops.valid_reads(raw)).select(
        "run_accession", "reads", "bases", "gc_share", "q30_share").collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_chunk_profile_stream_redelivered_file(spark, sf001):
    raw = read_table(spark, sf001, "chunk_profiles")
    src, files = _split_files(raw, 2, "file_name")
    _deliver(files, src, ["cp_1.parquet", "cp_2.parquet"])
    streams.stream_chunk_profiles(spark, src, "cp_*.parquet", 1).collect()
    _deliver(files[:1], src, ["cp_1_again.parquet"])
    got = streams.stream_chunk_profiles(spark, src, "cp_*.parquet", 1).collect()
    want = profiles.merge_chunk_profiles(raw).select("run_accession", "clade_name", "relative_abundance", "n_chunks").collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])
