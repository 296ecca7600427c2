"""The long species abundance table and the summaries drawn from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.operators.cohort import included_runs
from metacohort.operators.profiles import species_rows, zero_fill

SPECIES_COLUMNS = ["run_accession", "sample_title", "species", "abundance", "log_abundance"]


def species_abundance_table(merged: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_accession, sample_title, species, abundance, log_abundance``, zero-filled.

    Each merged value is divided by its run's total over all ranks (UNKNOWN included), so the
    species of a run sum to well below 1. Runs are those with merged values whose current
    manifest snapshot passes the title rule; every included run gets every species seen in
    any included run. ``merged`` is read several times; pass a materialized table.
    """
    runs_in = included_runs(runs, merged)
    kept = merged.join(runs_in.select("run_accession"), "run_accession", "left_semi")
    totals = kept.groupBy("run_accession").agg(F.sum("relative_abundance").alias("_total"))
    species = (
        species_rows(kept)
        .join(totals, "run_accession")
        .groupBy("run_accession", "species")
        .agg(F.sum(F.try_divide(F.col("relative_abundance"), F.when(F.col("_total") != 0, F.col("_total")))).alias("abundance"))
    )
    dense = zero_fill(species, runs_in, "run_accession", species, "species", "abundance")
    return dense.select(
        "run_accession", "sample_title", "species", "abundance",
        F.log1p("abundance").alias("log_abundance"),
    )


def species_group_means(table: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of abundance per species and group, zeros included."""
    return table.groupBy("species", "sample_title").agg(
        F.avg("abundance").alias("mean_abundance"),
        F.stddev_samp("abundance").alias("sd_abundance"),
        F.count(F.lit(1)).alias("n_runs"),
    ).withColumn("sd_abundance", F.when(F.col("n_runs") > 1, F.col("sd_abundance")))


def species_prevalence(table: DataFrame, min_abundance: float = 0.0) -> DataFrame:
    """Share of a group's runs in which each species exceeds ``min_abundance``."""
    return (
        table.groupBy("species", "sample_title")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("abundance") > min_abundance).alias("detected"),
        )
        .withColumn("prevalence", F.col("detected") / F.col("runs"))
    )


def heatmap_table(table: DataFrame, vmin: float = 0.003, vmax: float = 0.05) -> DataFrame:
    """Species x run cells with the run's column position and the colour value clipped to the range.

    Run order is computed on the small run dimension and joined back.
    """
    runs = table.select("run_accession", "sample_title").distinct()
    order = runs.withColumn(
        "column_order", F.row_number().over(Window.orderBy("sample_title", "run_accession")).cast("int")
    )
    return table.join(order.select("run_accession", "column_order"), "run_accession").select(
        "species", "run_accession", "sample_title", "column_order", "abundance",
        F.least(F.greatest(F.col("abundance"), F.lit(vmin)), F.lit(vmax)).alias("colour_value"),
    )


def rank_group_means(shares: DataFrame, runs_in: DataFrame, depth: int = 2) -> DataFrame:
    """Mean and sample standard deviation of each clade's within-rank share per disease group.

    ``shares`` holds ``run_accession, clade_name, depth, share`` (rank-normalized profiles);
    ``runs_in`` holds the included ``run_accession, sample_title``. Runs lacking a clade count 0.
    """
    level = shares.filter(F.col("depth") == depth).join(runs_in.select("run_accession"), "run_accession", "left_semi")
    level = level.select("run_accession", "clade_name", F.coalesce(F.col("share"), F.lit(0.0)).alias("share"))
    dense = zero_fill(level, runs_in, "run_accession", level, "clade_name", "share")
    return dense.groupBy("clade_name", "sample_title").agg(
        F.avg("share").alias("mean_share"),
        F.stddev_samp("share").alias("sd_share"),
        F.count(F.lit(1)).alias("n_runs"),
    ).withColumn("sd_share", F.when(F.col("n_runs") > 1, F.col("sd_share")))
