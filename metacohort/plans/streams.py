"""Streaming jobs over a data folder: each runs until the folder's files are consumed
(``availableNow``) and returns the committed table. Running again resumes from the
checkpoint, so only new files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metacohort.operators.cohort import RUN_COLUMNS, merge_snapshots
from metacohort.plans.profiles import MERGED_PROFILES_CTE
from metacohort.plans.reads import read_qc_sql
from metacohort.session import job_path
from metacohort.sources import versioned
from metacohort.sources.tables import CHUNK_PROFILES, READS, RUNS, read_table
from metacohort.streaming import jobs
from metacohort.streaming.common import run_to_table, table_stream, use_rocksdb_state


# Bumped whenever a stream's stateful plan changes, so an old checkpoint is never resumed by a
# plan it cannot serve.
STATE_LAYOUT = "state-v1"


def _run(spark: SparkSession, job: str, data_dir: str, stream: DataFrame, mode: str, merge) -> DataFrame:
    root = job_path(spark, job, data_dir, STATE_LAYOUT, "table")
    checkpoint = job_path(spark, job, data_dir, STATE_LAYOUT, "checkpoint")
    run_to_table(stream, root, checkpoint, mode, merge).awaitTermination()
    table = versioned.read_current(spark, root)
    if table is None:
        raise RuntimeError(f"{job}: the stream committed no batch")
    return table


def stream_read_qc(spark: SparkSession, data_dir: str, file_glob: str = "reads.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    use_rocksdb_state(spark)
    s = table_stream(spark, data_dir, READS, file_glob, max_files_per_trigger)
    table = _run(spark, "stream_read_qc", data_dir, jobs.read_qc_updates(s), "update", jobs.REPLACE_BY_RUN)
    return jobs.read_qc_result(table)


def stream_chunk_profiles(spark: SparkSession, data_dir: str, file_glob: str = "chunk_profiles.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    use_rocksdb_state(spark)
    s = table_stream(spark, data_dir, CHUNK_PROFILES, file_glob, max_files_per_trigger)
    table = _run(spark, "stream_chunk_profiles", data_dir, jobs.chunk_profile_updates(s), "update",
                 jobs.REPLACE_BY_RUN_CLADE)
    return jobs.chunk_profile_result(table)


def stream_manifest_upsert(spark: SparkSession, data_dir: str, file_glob: str = "runs.parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    s = table_stream(spark, data_dir, RUNS, file_glob, max_files_per_trigger)
    table = _run(spark, "stream_manifest_upsert", data_dir, s, "append", jobs.merge_run_table)
    return table.select("run_accession", "sample_title", "read_count", "fastq_ftp", "last_updated", "fetched_at")


def upsert_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch merge of all snapshots into the current run table (same rule as the stream)."""
    root = job_path(spark, "upsert_run_manifest", data_dir, "table")
    table = versioned.upsert(spark, root, read_table(spark, data_dir, "runs"), merge_snapshots)
    return table.select(*RUN_COLUMNS)


# Reference SQL (DuckDB) over the input tables, used by the tests.
_LATEST_RUNS = """
WITH latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_accession ORDER BY last_updated DESC, fetched_at DESC) AS _rn
    FROM runs) WHERE _rn = 1)"""

UPSERT_RUN_MANIFEST_SQL = _LATEST_RUNS + "\nSELECT * FROM latest"

STREAM_MANIFEST_UPSERT_SQL = _LATEST_RUNS + """
SELECT run_accession, sample_title, read_count, fastq_ftp, last_updated, fetched_at FROM latest"""

# The stream's final table equals the batch report over the same (ingestion-valid) records.
STREAM_READ_QC_SQL = read_qc_sql("clean_reads", full=False)

STREAM_CHUNK_PROFILES_SQL = "WITH" + MERGED_PROFILES_CTE + """
SELECT run_accession, clade_name, relative_abundance, n_chunks FROM merged"""
