"""Whole jobs that start from files: a cohort's reads and manifest, and a variant release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.operators import abundance, classify, profiles, variants
from metacohort.operators.cohort import included_runs
from metacohort.plans.reads import chunk_profiles_of
from metacohort.plans.variants import FEATURE_SETS, set_rows
from metacohort.session import cut_lineage, job_path
from metacohort.sources.files import read_fastq, read_profile_files, read_run_manifest, read_variants, write_profile_files

CLASS_NAMES = {"0": "Benign", "1": "Pathogenic"}


def cohort_from_files(spark: SparkSession, manifest: str, fastq: str, markers: DataFrame) -> DataFrame:
    """Mean abundance of every species per disease group, from a run manifest and the runs' FASTQ files.

    Reads are trimmed, filtered, profiled in chunks and merged per run; each run's abundances sum to one over all
    clades. Runs count whose current manifest record names a disease group; a species they lack counts as 0.
    Cleaned reads, the per-chunk profile files and the species table are kept in the job's output folder.
    """
    out = lambda part: job_path(spark, "cohort_from_files", fastq, part)
    per_chunk = chunk_profiles_of(read_fastq(spark, fastq), markers, out("clean_reads"))
    name = F.concat("run_accession", F.lit("_chunk_"), "chunk_idx", F.lit("_profile.txt"))
    lines = per_chunk.select(
        name.alias("file_name"), "clade_name", F.lit(None).cast("string").alias("ncbi_tax_id"),
        F.col("relative_abundance").cast("string").alias("relative_abundance"), F.lit(None).cast("string").alias("additional_species"),
    )
    write_profile_files(lines, out("chunk_profiles"))
    merged = cut_lineage(profiles.merge_chunk_profiles(read_profile_files(spark, out("chunk_profiles"))))
    totals = merged.groupBy("run_accession").agg(F.sum("relative_abundance").alias("total"))
    species = profiles.species_rows(merged).join(totals, "run_accession").select("run_accession", "species", (F.col("relative_abundance") / F.col("total")).alias("abundance"))
    runs = cut_lineage(included_runs(read_run_manifest(spark, manifest), merged))
    found = cut_lineage(species.filter("abundance > 0").join(runs.select("run_accession"), "run_accession", "left_semi"))
    table = profiles.zero_fill(found, runs, "run_accession", found, "species", "abundance")
    table.write.mode("overwrite").parquet(out("species_table"))
    return abundance.species_group_means(spark.read.parquet(out("species_table"))).select("species", "sample_title", "mean_abundance", "sd_abundance", "n_runs")


def variant_classifier_from_file(spark: SparkSession, path: str, trees: int = 500) -> DataFrame:
    """Precision, recall and F1 of a forest on each feature set, fitted and tested on a variant release file.

    The models and the report are kept in the job's output folder.
    """
    features = cut_lineage(variants.variant_features(read_variants(spark, path)))
    reports = None
    names = F.create_map(*[F.lit(text) for pair in CLASS_NAMES.items() for text in pair])
    for number, columns in FEATURE_SETS.items():
        split = cut_lineage(classify.stratified_split(set_rows(features, number)))
        train = split.filter("split = 'train'")
        model = classify.forest(columns, trees=trees).fit(classify.with_weights(train, classify.class_weights(train)))
        model.write().overwrite().save(job_path(spark, "variant_classifier_from_file", path, f"forest-{number}"))
        report = classify.classification_report(classify.predict(model, split.filter("split = 'test'"), ["label"]))
        report = report.withColumn("class_name", F.coalesce(names[F.col("class_name")], "class_name")).select(F.lit(number).alias("feature_set"), *report.columns)
        reports = report if reports is None else reports.unionByName(report)
    table = job_path(spark, "variant_classifier_from_file", path, "report")
    reports.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
