"""Jobs over the run manifest: sample sheet and download plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metacohort.operators import cohort
from metacohort.session import job_path
from metacohort.sources.tables import read_table


def _sheet(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    return cohort.build_sample_sheet(read_table(spark, data_dir, "runs"), n, seed)


def build_sample_sheet(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Choose runs per disease group and write the sample sheet as CSV with a header."""
    sheet = _sheet(spark, data_dir, n, seed)
    path = job_path(spark, "build_sample_sheet", data_dir, "sample_sheet")
    sheet.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema(sheet.schema).option("header", True).csv(path)


def download_plan(spark: SparkSession, data_dir: str, out_dir: str = "ena_fastq") -> DataFrame:
    runs = cohort.latest_snapshots(read_table(spark, data_dir, "runs")).select("run_accession", "fastq_ftp")
    chosen = _sheet(spark, data_dir).select("run_accession").join(runs, "run_accession")
    return cohort.download_plan(chosen, out_dir)
