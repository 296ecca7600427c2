"""Jobs over the per-chunk taxonomic profiles and the run manifest."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.functions.titles import CONDITIONS, TITLE_PREFIX
from metacohort.operators import abundance, classify, profiles, stats
from metacohort.operators.cohort import included_runs
from metacohort.session import cut_lineage, job_path
from metacohort.sources.files import read_abundance_table
from metacohort.sources import versioned
from metacohort.sources.tables import read_table, table_path


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.merge_chunk_profiles(read_table(spark, data_dir, "chunk_profiles"))


def merge_chunk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each clade over a run's chunks and write one text profile per run."""
    merged = cut_lineage(_merged(spark, data_dir))
    profiles.write_sample_profiles(merged, job_path(spark, "merge_chunk_profiles", data_dir, "profiles"))
    return merged.select("run_accession", "clade_name", "ncbi_tax_id", "relative_abundance", "n_chunks")


def species_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Fingerprint of the inputs of the species table (profiles and manifest)."""
    return versioned.input_fingerprint(spark, [table_path(data_dir, "chunk_profiles"), table_path(data_dir, "runs")])


def species_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete species table, persisted once per state of its inputs.

    Every statistic branches from it, so it is written under a folder named by the inputs'
    fingerprint and read back by later jobs; changed input files lead to a new table.
    """
    fingerprint = species_fingerprint(spark, data_dir)

    def build() -> DataFrame:
        runs = read_table(spark, data_dir, "runs")
        merged = cut_lineage(_merged(spark, data_dir))
        return abundance.species_abundance_table(merged, runs)

    return versioned.reuse_or_build(spark, job_path(spark, "species_abundance_table", data_dir, fingerprint), build)


def species_abundance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_table(spark, data_dir)


def species_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return abundance.species_group_means(species_table(spark, data_dir))


def species_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return abundance.species_prevalence(species_table(spark, data_dir))


def heatmap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return abundance.heatmap_table(species_table(spark, data_dir))


def rank_normalized_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.rank_normalized_profiles(_merged(spark, data_dir))


def phylum_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of each phylum among a run's phyla, per disease group (absent phyla count 0)."""
    merged = cut_lineage(_merged(spark, data_dir))
    runs_in = included_runs(read_table(spark, data_dir, "runs"), merged)
    out = abundance.rank_group_means(profiles.rank_normalized_profiles(merged), runs_in, depth=2)
    return out.select(F.col("clade_name").alias("phylum"), "sample_title", "mean_share", "sd_share", "n_runs")


def split_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.split_lineage(read_table(spark, data_dir, "chunk_profiles"))


def merge_sample_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs aligned on clade with 0 for absent clades; also writes the wide table."""
    merged = cut_lineage(_merged(spark, data_dir))
    profiles.write_abundance_table(merged, job_path(spark, "merge_sample_profiles", data_dir, "wide"))
    runs = merged.select("run_accession").distinct()
    dense = profiles.zero_fill(merged, runs, "run_accession", merged, "clade_name", "relative_abundance")
    return dense.select("run_accession", "clade_name", "relative_abundance")


def melt_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table, read it back as text and melt it to long form."""
    path = job_path(spark, "melt_abundance", data_dir, "wide")
    profiles.write_abundance_table(cut_lineage(_merged(spark, data_dir)), path)
    return profiles.melt_abundance(read_abundance_table(spark, path))


def pivot_species_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run x species matrix with one abundance column per species."""
    table = species_table(spark, data_dir)
    species = profiles.run_values(table, "species")
    return profiles.pivot_wide(table, ["run_accession", "sample_title"], "species", "abundance", species)


def species_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.linear_model_terms(spark, stats.fit_additive_model(species_table(spark, data_dir)))


def significant_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.significant_species(species_linear_model(spark, data_dir))


def abundance_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additive model on abundance itself, to set beside the one on its logarithm."""
    return stats.linear_model_terms(spark, stats.fit_additive_model(species_table(spark, data_dir), "abundance"))


def significant_species_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and standard deviation per disease group of the significant species."""
    found = significant_species(spark, data_dir).select("species")
    return abundance.species_group_means(species_table(spark, data_dir).join(found, "species", "left_semi"))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.model_summary(spark, stats.fit_additive_model(species_table(spark, data_dir)))


def species_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.species_anova(species_table(spark, data_dir))


def species_stage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which species change between disease stages, in which direction, and how surely after correction for many tests."""
    return stats.stage_changes(species_table(spark, data_dir), {TITLE_PREFIX + stage: stage for stage in CONDITIONS})


def predict_disease_group(spark: SparkSession, data_dir: str, trees: int = 500) -> DataFrame:
    """Each run's disease group as predicted from its species by a forest fitted on the runs of the other four folds."""
    table = species_table(spark, data_dir)
    titles = sorted(TITLE_PREFIX + c for c in CONDITIONS)
    # Every run has a row for every species, so the lists agree in length and order.
    values = F.sort_array(F.collect_list(F.struct("species", "abundance"))).getField("abundance")
    runs = table.groupBy("run_accession", "sample_title").agg(array_to_vector(values).alias("species_values")).withColumn(
        "label", F.array_position(F.array(*map(F.lit, titles)), F.col("sample_title")).cast("int") - 1)
    folded = cut_lineage(classify.stratified_folds(cut_lineage(runs), keys=["run_accession"]))
    p = F.col("probabilities")
    return classify.held_out_probabilities(folded, titles, ["species_values"], trees).select(
        "run_accession", "sample_title", "fold",
        *[p[titles.index(TITLE_PREFIX + c)].alias("p_" + c.replace(" ", "_")) for c in CONDITIONS],
        F.get(F.array(*map(F.lit, titles)), (F.array_position(p, F.array_max(p)) - 1).cast("int")).alias("prediction"),
    )


def species_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = species_table(spark, data_dir)
    terms = stats.linear_model_terms(spark, stats.fit_additive_model(table))
    return stats.species_group_report(
        abundance.species_group_means(table), stats.species_anova(table), terms
    )


# Reference SQL (DuckDB) over the input tables, used by the tests.
MERGED_PROFILES_CTE = r"""
parsed AS (
  SELECT DISTINCT split_part(file_name, '_chunk_', 1) AS run_accession,
         TRY_CAST(regexp_extract(file_name, '_chunk_([0-9]+)', 1) AS INTEGER) AS chunk_idx,
         file_name, clade_name, ncbi_tax_id, TRY_CAST(trim(relative_abundance) AS DOUBLE) AS value
  FROM chunk_profiles
  WHERE clade_name IS NOT NULL AND NOT starts_with(clade_name, '#')
    AND regexp_full_match(trim(relative_abundance), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')),
merged AS (
  SELECT run_accession, clade_name, max(ncbi_tax_id) AS ncbi_tax_id, avg(value) AS relative_abundance,
         CAST(count(value) AS INTEGER) AS n_chunks
  FROM parsed GROUP BY run_accession, clade_name)"""

CURRENT_RUNS_CTE = r"""
latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_accession ORDER BY last_updated DESC, fetched_at DESC) AS _rn
    FROM runs) WHERE _rn = 1),
titled AS (
  SELECT * EXCLUDE (_t),
         CASE WHEN regexp_full_match(_t, 'stool sample from (controls|advanced adenoma|carcinoma)')
              THEN substr(_t, 19) END AS condition
  FROM (SELECT *, lower(regexp_replace(regexp_replace(replace(sample_title, chr(160), ' '), ' {2,}', ' ', 'g'),
                                       '^\s+|\s+$', '', 'g')) AS _t FROM latest))"""

SPECIES_TABLE_CTE = r"""
included AS (
  SELECT run_accession, 'Stool sample from ' || condition AS sample_title FROM titled
  WHERE condition IS NOT NULL AND run_accession IN (SELECT run_accession FROM merged)),
run_totals AS (
  SELECT run_accession, sum(relative_abundance) AS total FROM merged
  WHERE run_accession IN (SELECT run_accession FROM included) GROUP BY run_accession),
species_values AS (
  SELECT m.run_accession, split_part(m.clade_name, '|', 7) AS species,
         sum(m.relative_abundance / NULLIF(t.total, 0)) AS abundance
  FROM merged m JOIN run_totals t USING (run_accession)
  WHERE len(string_split(m.clade_name, '|')) = 7 AND starts_with(split_part(m.clade_name, '|', 7), 's__')
  GROUP BY 1, 2),
species_table AS (
  SELECT i.run_accession, i.sample_title, s.species, coalesce(v.abundance, 0.0) AS abundance,
         ln(1 + coalesce(v.abundance, 0.0)) AS log_abundance
  FROM included i CROSS JOIN (SELECT DISTINCT species FROM species_values) s
  LEFT JOIN species_values v ON v.run_accession = i.run_accession AND v.species = s.species)"""

SPECIES_CTES = ",".join([MERGED_PROFILES_CTE, CURRENT_RUNS_CTE, SPECIES_TABLE_CTE])

MERGE_CHUNK_PROFILES_SQL = "WITH" + MERGED_PROFILES_CTE + """
SELECT run_accession, clade_name, ncbi_tax_id, relative_abundance, n_chunks FROM merged"""

SPECIES_ABUNDANCE_TABLE_SQL = "WITH" + SPECIES_CTES + """
SELECT run_accession, sample_title, species, abundance, log_abundance FROM species_table"""

SPECIES_GROUP_MEANS_SQL = "WITH" + SPECIES_CTES + """
SELECT species, sample_title, avg(abundance) AS mean_abundance,
       CASE WHEN count(*) > 1 THEN stddev_samp(abundance) END AS sd_abundance, count(*) AS n_runs
FROM species_table GROUP BY species, sample_title"""

SPECIES_PREVALENCE_SQL = "WITH" + SPECIES_CTES + """
SELECT species, sample_title, count(*) AS runs, CAST(count_if(abundance > 0) AS BIGINT) AS detected,
       count_if(abundance > 0) / count(*) AS prevalence
FROM species_table GROUP BY species, sample_title"""

HEATMAP_TABLE_SQL = "WITH" + SPECIES_CTES + """,
run_order AS (
  SELECT run_accession, CAST(row_number() OVER (ORDER BY sample_title, run_accession) AS INTEGER) AS column_order
  FROM (SELECT DISTINCT run_accession, sample_title FROM species_table))
SELECT species, run_accession, sample_title, column_order, abundance,
       least(greatest(abundance, 0.003), 0.05) AS colour_value
FROM species_table JOIN run_order USING (run_accession)"""

RANK_NORMALIZED_PROFILES_SQL = "WITH" + MERGED_PROFILES_CTE + """,
known AS (SELECT *, CAST(len(string_split(clade_name, '|')) AS INTEGER) AS depth FROM merged WHERE clade_name <> 'UNKNOWN')
SELECT run_accession, clade_name, depth,
       relative_abundance / NULLIF(sum(relative_abundance) OVER (PARTITION BY run_accession, depth), 0) AS share
FROM known"""

SPLIT_LINEAGE_SQL = """
WITH c AS (SELECT DISTINCT clade_name FROM chunk_profiles WHERE clade_name IS NOT NULL AND NOT starts_with(clade_name, '#')),
p AS (SELECT clade_name, string_split(clade_name, '|') AS parts FROM c)
SELECT clade_name, CAST(len(parts) AS INTEGER) AS depth, parts[1] AS domain, parts[2] AS phylum, parts[3] AS class_rank,
       parts[4] AS order_rank, parts[5] AS family, parts[6] AS genus, parts[7] AS species
FROM p"""

PHYLUM_GROUP_MEANS_SQL = "WITH" + SPECIES_CTES + """,
phyla AS (
  SELECT m.run_accession, m.clade_name AS phylum,
         coalesce(m.relative_abundance / NULLIF(sum(m.relative_abundance) OVER (PARTITION BY m.run_accession), 0), 0.0) AS share
  FROM merged m
  WHERE m.clade_name <> 'UNKNOWN' AND len(string_split(m.clade_name, '|')) = 2
    AND m.run_accession IN (SELECT run_accession FROM included)),
grid AS (
  SELECT i.run_accession, i.sample_title, p.phylum, coalesce(v.share, 0.0) AS share
  FROM included i CROSS JOIN (SELECT DISTINCT phylum FROM phyla) p
  LEFT JOIN phyla v ON v.run_accession = i.run_accession AND v.phylum = p.phylum)
SELECT phylum, sample_title, avg(share) AS mean_share,
       CASE WHEN count(*) > 1 THEN stddev_samp(share) END AS sd_share, count(*) AS n_runs
FROM grid GROUP BY phylum, sample_title"""

MERGE_SAMPLE_PROFILES_SQL = "WITH" + MERGED_PROFILES_CTE + """
SELECT r.run_accession, c.clade_name, coalesce(m.relative_abundance, 0.0) AS relative_abundance
FROM (SELECT DISTINCT run_accession FROM merged) r CROSS JOIN (SELECT DISTINCT clade_name FROM merged) c
LEFT JOIN merged m ON m.run_accession = r.run_accession AND m.clade_name = c.clade_name"""

MELT_ABUNDANCE_SQL = "WITH" + MERGED_PROFILES_CTE + """
SELECT c.clade_name, r.run_accession, coalesce(m.relative_abundance, 0.0) AS value
FROM (SELECT DISTINCT run_accession FROM merged) r CROSS JOIN (SELECT DISTINCT clade_name FROM merged) c
LEFT JOIN merged m ON m.run_accession = r.run_accession AND m.clade_name = c.clade_name"""
