"""Gene-function jobs: contigs to ORFs, proteins and ortholog annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.functions.titles import CONDITIONS, TITLE_PREFIX
from metacohort.functions.titles import group_title as _group_title
from metacohort.operators import cohort, genes, stats
from metacohort.operators import reads as read_ops
from metacohort.operators.profiles import profile_chunk_counts
from metacohort.plans.profiles import species_table
from metacohort.session import cut_lineage, job_path, write_partitioned
from metacohort.sources.tables import read_table

ANNOTATION_COLUMNS = [
    "run_accession", "protein_id", "contig_id", "strand", "start", "end", "aa_length", "seed_id", "score",
    "ortholog_group", "description",
]


def _contigs(spark: SparkSession, data_dir: str, min_length: int = 500) -> DataFrame:
    return genes.load_contigs(read_table(spark, data_dir, "contigs"), min_length)


def load_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    path = job_path(spark, "load_contigs", data_dir, "contigs")
    contigs = _contigs(spark, data_dir).repartitionByRange("run_accession", "contig_id")
    return write_partitioned(contigs, path, "run_accession").select("run_accession", "contig_id", "coverage", "length", "seq")


def assembly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return genes.assembly_stats(read_table(spark, data_dir, "contigs"))


def find_orfs(spark: SparkSession, data_dir: str) -> DataFrame:
    return genes.find_orfs(_contigs(spark, data_dir)).select("run_accession", "contig_id", "strand", "start", "end", "length")


def _proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    return genes.translate_orfs(genes.find_orfs(_contigs(spark, data_dir)))


def translate_orfs(spark: SparkSession, data_dir: str) -> DataFrame:
    proteins = cut_lineage(_proteins(spark, data_dir))
    genes.write_fasta(proteins, "protein_id", "protein", job_path(spark, "translate_orfs", data_dir, "faa"), suffix="_proteins.faa")
    return proteins


def annotate_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    return genes.annotate_proteins(cut_lineage(_proteins(spark, data_dir)), read_table(spark, data_dir, "orthologs"))


def _annotations(spark: SparkSession, data_dir: str, write: bool) -> DataFrame:
    contigs = cut_lineage(_contigs(spark, data_dir))
    proteins = cut_lineage(genes.translate_orfs(genes.find_orfs(contigs)))
    annotated = genes.annotate_proteins(proteins, read_table(spark, data_dir, "orthologs"))
    out = proteins.join(annotated, ["run_accession", "protein_id"]).select(*ANNOTATION_COLUMNS)
    if write:
        contigs.write.mode("overwrite").partitionBy("run_accession").parquet(job_path(spark, "annotate_assemblies", data_dir, "contigs"))
        genes.write_fasta(proteins, "protein_id", "protein", job_path(spark, "annotate_assemblies", data_dir, "faa"), suffix="_proteins.faa")
        path = job_path(spark, "annotate_assemblies", data_dir, "annotations")
        written = write_partitioned(out.repartitionByRange("run_accession", "protein_id"), path, "run_accession")
        missing = read_ops.runs_without_contigs(read_ops.valid_reads(read_table(spark, data_dir, "reads")), contigs)
        missing.write.mode("overwrite").parquet(job_path(spark, "annotate_assemblies", data_dir, "runs_without_contigs"))
        return written.select(*ANNOTATION_COLUMNS)
    return out


def annotate_assemblies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contigs -> ORFs -> proteins -> annotations; runs without contigs are reported and skipped."""
    return _annotations(spark, data_dir, write=True)


def function_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ortholog groups linked by lying on the same contig, written as a table of edges."""
    path = job_path(spark, "function_network", data_dir, "edges")
    genes.function_links(_annotations(spark, data_dir, write=False)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _function_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = cohort.included_runs(read_table(spark, data_dir, "runs"), _contigs(spark, data_dir))
    return cut_lineage(genes.function_shares(cut_lineage(_annotations(spark, data_dir, write=False)), runs))


def differential_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which gene functions differ between the disease groups, by their share of a run's annotated proteins."""
    shares = _function_shares(spark, data_dir)
    return genes.function_differences(shares, {TITLE_PREFIX + c: "mean_" + c.replace(" ", "_") for c in CONDITIONS})


def species_function_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which gene functions rise and fall with which species over the runs that have both profiles and annotated proteins."""
    shares, species = _function_shares(spark, data_dir), species_table(spark, data_dir)
    both = cut_lineage(shares.select("run_accession").distinct().join(species.select("run_accession").distinct(), "run_accession"))
    one = cut_lineage(stats.centred_ranks(species.join(both, "run_accession"), "species", "abundance"))
    two = cut_lineage(stats.centred_ranks(shares.join(both, "run_accession"), "ortholog_group", "share"))
    return stats.rank_correlations(one, two, ("species", "ortholog_group"))


def function_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each ortholog group is annotated in the runs of each disease group."""
    annotations = _annotations(spark, data_dir, write=False).filter(F.col("ortholog_group").isNotNull())
    runs = cohort.included_runs(read_table(spark, data_dir, "runs"), _contigs(spark, data_dir))
    group_sizes = runs.groupBy("sample_title").agg(F.count(F.lit(1)).alias("runs_in_group"))
    per = annotations.join(runs, "run_accession").groupBy("ortholog_group", "sample_title").agg(
        F.count(F.lit(1)).alias("proteins"), F.count_distinct("run_accession").alias("runs_with_group")
    )
    return per.join(group_sizes, "sample_title").select(
        "ortholog_group", "sample_title", "proteins", "runs_with_group", "runs_in_group",
        (F.col("proteins") / F.col("runs_in_group")).alias("mean_per_run"),
    )


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stages produced output for each run, and how much."""
    runs = cohort.with_condition(cohort.latest_snapshots(read_table(spark, data_dir, "runs")))
    manifest = runs.select("run_accession", F.lit(True).alias("in_manifest"),
                           F.when(F.col("condition").isNotNull(), _group_title(F.col("condition"))).alias("group_title"))
    reads = read_ops.valid_reads(read_table(spark, data_dir, "reads")).groupBy("run_accession").agg(
        F.count(F.lit(1)).alias("valid_reads"))
    raw_reads = read_table(spark, data_dir, "reads").select("run_accession").distinct()
    chunks = profile_chunk_counts(read_table(spark, data_dir, "chunk_profiles"))
    raw_profiles = read_table(spark, data_dir, "chunk_profiles").select(
        F.substring_index("file_name", "_chunk_", 1).alias("run_accession")).distinct()
    contig_counts = _contigs(spark, data_dir).groupBy("run_accession").agg(F.count(F.lit(1)).alias("contigs"))
    raw_contigs = read_table(spark, data_dir, "contigs").select(F.substring_index("file_name", "/", 1).alias("run_accession")).distinct()
    ids = (manifest.select("run_accession").unionByName(raw_reads).unionByName(raw_profiles).unionByName(raw_contigs)).distinct()
    return (
        ids.join(manifest, "run_accession", "left")
        .join(reads, "run_accession", "left")
        .join(chunks, "run_accession", "left")
        .join(contig_counts, "run_accession", "left")
        .select(
            "run_accession",
            F.coalesce(F.col("in_manifest"), F.lit(False)).alias("in_manifest"),
            "group_title",
            F.coalesce(F.col("valid_reads"), F.lit(0)).cast("long").alias("valid_reads"),
            F.coalesce(F.col("profile_chunks"), F.lit(0)).cast("long").alias("profile_chunks"),
            F.coalesce(F.col("contigs"), F.lit(0)).cast("long").alias("contigs"),
        )
    )


# Reference SQL (DuckDB) over the input tables, used by the tests.
CONTIGS_CTE = r"""
parsed_contigs AS (
  SELECT split_part(file_name, '/', 1) AS run_accession, regexp_extract(header, '^>?(\S+)', 1) AS contig_id,
         TRY_CAST(regexp_extract(header, 'multi=(\S+)', 1) AS DOUBLE) AS coverage,
         CAST(length(seq) AS INTEGER) AS length, upper(seq) AS seq
  FROM (SELECT DISTINCT * FROM contigs))"""

LOAD_CONTIGS_SQL = "WITH" + CONTIGS_CTE + """
SELECT run_accession, contig_id, coverage, length, seq FROM parsed_contigs WHERE length >= 500"""

ASSEMBLY_STATS_SQL = "WITH" + CONTIGS_CTE + """,
base AS (
  SELECT run_accession, count(*) AS contigs, CAST(sum(length) AS BIGINT) AS total_length, max(length) AS max_length,
         CAST(count_if(length >= 500) AS BIGINT) AS contigs_500,
         CAST(sum(length(seq) - length(replace(seq, 'N', ''))) AS DOUBLE) / NULLIF(sum(length), 0) AS n_share
  FROM parsed_contigs GROUP BY run_accession),
cum AS (
  SELECT run_accession, length, sum(length) OVER (PARTITION BY run_accession ORDER BY length DESC
                                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS held
  FROM parsed_contigs),
n50 AS (
  SELECT c.run_accession, max(c.length) AS n50 FROM cum c JOIN base b USING (run_accession)
  WHERE 2 * c.held >= b.total_length GROUP BY c.run_accession)
SELECT run_accession, contigs, total_length, max_length, CAST(n50 AS INTEGER) AS n50, contigs_500, n_share
FROM base LEFT JOIN n50 USING (run_accession)"""
