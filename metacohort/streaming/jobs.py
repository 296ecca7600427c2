"""The three incremental jobs, as functions from a stream to a streaming DataFrame plus a
finishing projection over the committed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.functions.sequence import count_of, phred_at_least
from metacohort.operators.cohort import RUN_COLUMNS, merge_snapshots
from metacohort.operators.profiles import parse_chunk_profiles
from metacohort.operators.reads import clean_reads, invalid_reason
from metacohort.sources.versioned import replace_by_key


def read_qc_updates(reads: DataFrame) -> DataFrame:
    """Running per-run sums over valid records; a record repeated across batches counts once."""
    once = reads.dropDuplicates(["run_accession", "read_idx"])
    valid = clean_reads(once.withColumn("reason", invalid_reason(require_header=True)))
    return valid.groupBy("run_accession").agg(
        F.count(F.lit(1)).alias("reads"),
        F.sum("length").alias("bases"),
        F.sum(count_of("seq", "GC")).alias("gc"),
        F.sum(count_of("seq", "ACGT")).alias("acgt"),
        F.sum(phred_at_least("qual", 30)).alias("q30"),
    )


def read_qc_result(table: DataFrame) -> DataFrame:
    return table.select(
        "run_accession", F.col("reads").cast("long"), F.col("bases").cast("long"),
        F.when(F.col("acgt") > 0, F.col("gc") / F.col("acgt")).alias("gc_share"),
        F.when(F.col("bases") > 0, F.col("q30") / F.col("bases")).alias("q30_share"),
    )


def chunk_profile_updates(lines: DataFrame) -> DataFrame:
    """Running per-(run, clade) sums over parsed chunk values; a re-delivered file counts once."""
    parsed = parse_chunk_profiles(lines).dropDuplicates(["file_name", "clade_name"])
    return parsed.groupBy("run_accession", "clade_name").agg(
        F.max("ncbi_tax_id").alias("ncbi_tax_id"),
        F.sum("value").alias("value_sum"),
        F.count("value").alias("n_chunks"),
    )


def chunk_profile_result(table: DataFrame) -> DataFrame:
    return table.select(
        "run_accession", "clade_name", (F.col("value_sum") / F.col("n_chunks")).alias("relative_abundance"),
        F.col("n_chunks").cast("int"),
    )


def merge_run_table(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    return merge_snapshots(current, batch.select(*RUN_COLUMNS))


REPLACE_BY_RUN = replace_by_key(["run_accession"])
REPLACE_BY_RUN_CLADE = replace_by_key(["run_accession", "clade_name"])
