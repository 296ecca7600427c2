"""Run manifest operators: current snapshot per run, sample sheet, download plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.functions.titles import canonical_title, group_title, title_condition
from metacohort.operators.ranking import hash_order_key

RUN_COLUMNS = [
    "run_accession", "study_accession", "sample_accession", "sample_title", "instrument_model",
    "library_layout", "read_count", "base_count", "fastq_ftp", "fastq_md5", "submitted_ftp",
    "first_public", "last_updated", "fetched_at",
]


def latest_snapshots(runs: DataFrame, key: str = "run_accession",
                     order: tuple[str, ...] = ("last_updated", "fetched_at")) -> DataFrame:
    """One row per run: the snapshot with the greatest ``last_updated``, then ``fetched_at``.

    A ``max`` over a struct led by the ordering columns is a hash aggregate with map-side
    partial results, so late or repeated snapshots cost no sort and no window. Exact copies
    collapse on their own; the result does not depend on arrival order.
    """
    others = [c for c in runs.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_s")
    return runs.groupBy(key).agg(best).select(key, *[F.col(f"_s.{c}").alias(c) for c in runs.columns if c != key])


def merge_snapshots(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new snapshots into a current run table (same columns); idempotent and order-free."""
    updates = updates.select(*RUN_COLUMNS)
    combined = updates if current is None else current.select(*RUN_COLUMNS).unionByName(updates)
    return latest_snapshots(combined).select(*RUN_COLUMNS)


def with_condition(runs: DataFrame) -> DataFrame:
    """Add ``condition`` (controls / advanced adenoma / carcinoma or NULL) from the title rule."""
    return runs.withColumn("condition", title_condition("sample_title"))


def single_end(runs: DataFrame, pattern: str = "clean.single") -> DataFrame:
    """Runs whose submitted file names match the regular expression (the dot matches any character)."""
    return runs.filter(F.col("submitted_ftp").rlike(pattern))


def sample_per_group(runs: DataFrame, group_col: str, n: int, seed: int, key: str = "run_accession") -> DataFrame:
    """Up to ``n`` rows per group, a seeded uniform draw without replacement.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before the shuffle,
    so at most ``n`` rows per group and partition move.
    """
    w = Window.partitionBy(group_col).orderBy(hash_order_key(seed, key), F.col(key))
    return runs.withColumn("_draw", F.row_number().over(w)).filter(F.col("_draw") <= n).drop("_draw")


def build_sample_sheet(runs: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Choose up to ``n`` eligible single-end runs per disease group from the manifest snapshots."""
    needed = ["run_accession", "sample_title", "fastq_ftp", "submitted_ftp", "last_updated", "fetched_at"]
    current = with_condition(latest_snapshots(runs.select(*needed)))
    eligible = single_end(current).filter(F.col("fastq_ftp").isNotNull() & F.col("condition").isNotNull())
    chosen = sample_per_group(eligible, "condition", n, seed)
    return chosen.select(
        "run_accession",
        canonical_title("condition").alias("sample_title"),
        group_title("condition").alias("group_title"),
        F.concat(F.lit("https://"), F.col("fastq_ftp")).alias("fastq_url"),
        F.substring_index("fastq_ftp", "/", -1).alias("file_name"),
    )


def download_plan(sheet_runs: DataFrame, out_dir: str = "ena_fastq") -> DataFrame:
    """One download per archive path of each chosen run (``fastq_ftp`` may list several with ';')."""
    paths = sheet_runs.select("run_accession", F.explode(F.split("fastq_ftp", ";")).alias("path"))
    paths = paths.withColumn("path", F.trim("path")).filter(F.col("path") != "")
    file_name = F.substring_index("path", "/", -1)
    return paths.select(
        "run_accession",
        F.concat(F.lit("https://"), F.col("path")).alias("url"),
        file_name.alias("file_name"),
        F.concat(F.lit(out_dir.rstrip("/") + "/"), file_name).alias("target_path"),
    )


def included_runs(runs: DataFrame, with_data: DataFrame) -> DataFrame:
    """Runs present in ``with_data`` whose current snapshot passes the title rule.

    Returns ``run_accession, sample_title`` (canonical title). The manifest is small, so the
    semi join against the data's distinct runs is cheap.
    """
    current = with_condition(latest_snapshots(runs.select("run_accession", "sample_title", "last_updated", "fetched_at")))
    present = with_data.select("run_accession").distinct()
    return (
        current.filter(F.col("condition").isNotNull())
        .join(present, "run_accession", "left_semi")
        .select("run_accession", canonical_title("condition").alias("sample_title"))
    )
