"""Jobs over raw FASTQ records: ingestion, quality reports, trimming, chunking, k-mers, taxa."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.operators import profiles as profile_ops
from metacohort.operators import reads as ops
from metacohort.operators import kmers, taxa
from metacohort.operators import genes as gene_ops
from metacohort.session import cut_lineage, ensure_parallel, job_path, write_partitioned
from metacohort.sources.tables import read_table

INGEST_COLUMNS = ["run_accession", "read_idx", "read_id", "seq", "qual", "length"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reads")


def clean_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct records as ingestion defines them (header must start with '@')."""
    return ops.valid_reads(_raw(spark, data_dir), require_header=True)


def ingest_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, quarantine, de-duplicate and write the clean read table partitioned by run.

    Every distinct record is written once, into ``status=clean/run_accession=<run>`` or
    ``status=quarantine``, with its reason; the counts are computed from the written table.
    Writes overwrite the job's folder, so re-running after a stop gives the same table.
    """
    raw = _raw(spark, data_dir)
    classified = ops.classify_records(ops.clustered_by_run(raw), require_header=True)
    clean = ops.clean_reads(classified).select(*INGEST_COLUMNS, F.lit("clean").alias("status"), F.lit(None).cast("string").alias("reason"))
    bad = ops.quarantine(classified).select(
        "run_accession", "read_idx", F.lit(None).cast("string").alias("read_id"), "seq", "qual",
        F.length("seq").alias("length"), F.lit("quarantine").alias("status"), "reason")
    path = job_path(spark, "ingest_reads", data_dir, "records")
    written = write_partitioned(clean.unionByName(bad), path, "status", "run_accession")
    counts = written.groupBy("run_accession").agg(
        F.count_if(F.col("status") == "clean").alias("valid"), F.count_if(F.col("status") == "quarantine").alias("invalid"),
        F.count(F.lit(1)).alias("distinct_records"))
    totals = raw.groupBy("run_accession").agg(F.count(F.lit(1)).alias("records"))
    counts.join(totals, "run_accession").select(
        "run_accession", "valid", "invalid", (F.col("records") - F.col("distinct_records")).alias("repeated")
    ).write.mode("overwrite").parquet(job_path(spark, "ingest_reads", data_dir, "counts"))
    return written.filter(F.col("status") == "clean").select(*INGEST_COLUMNS)


def read_qc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = ops.read_qc_report(ops.valid_reads(_raw(spark, data_dir), require_header=False))
    path = job_path(spark, "read_qc_report", data_dir, "report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trim_and_filter_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and filter valid reads; kept and dropped reads are written once, under ``status``."""
    trimmed = ops.trim_reads(ops.valid_reads(ops.clustered_by_run(_raw(spark, data_dir)), require_header=False))
    status = F.when(F.col("keep"), "kept").otherwise("dropped").alias("status")
    path = job_path(spark, "trim_and_filter_reads", data_dir, "reads")
    written = write_partitioned(trimmed.select("run_accession", "read_idx", "seq", "qual", "length", status), path,
                                "status", "run_accession")
    written.groupBy("run_accession").agg(
        F.count_if(F.col("status") == "kept").alias("kept"), F.count_if(F.col("status") == "dropped").alias("dropped")
    ).write.mode("overwrite").parquet(job_path(spark, "trim_and_filter_reads", data_dir, "counts"))
    return written.filter(F.col("status") == "kept").select("run_accession", "read_idx", "seq", "qual", "length")


def chunk_reads(spark: SparkSession, data_dir: str, reads_per_chunk: int = 1_000_000) -> DataFrame:
    """Number every run's valid reads in chunks and write one FASTQ file per chunk."""
    reads = ops.valid_reads(ops.clustered_in_blocks(_raw(spark, data_dir)), require_header=False)
    chunked = ops.assign_chunks(reads.select("run_accession", "read_idx", "header", "seq", "qual", ops.BLOCK), reads_per_chunk)
    ops.write_fastq_chunks(chunked, job_path(spark, "chunk_reads", data_dir, "fastq"))
    chunked.groupBy("run_accession").agg(F.count_distinct("chunk_idx").alias("chunks")).write.mode("overwrite").parquet(
        job_path(spark, "chunk_reads", data_dir, "chunk_counts"))
    return chunked.select("run_accession", "read_idx", "chunk_idx")


def position_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and composition per run and position; each task counts the reads of few runs, so little is left to shuffle."""
    return ops.position_qc(ops.valid_reads(ops.clustered_by_run(_raw(spark, data_dir))))


def read_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.read_distributions(clean_reads(spark, data_dir))


def _clean_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(clean_reads(spark, data_dir).select("run_accession", "seq"))


def overrepresented_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.overrepresented_sequences(_clean_sequences(spark, data_dir))


def approx_overrepresented(spark: SparkSession, data_dir: str) -> DataFrame:
    frequent = ops.frequent_sequences(_clean_sequences(spark, data_dir))
    return frequent.select("run_accession", "seq", F.col("count").alias("count_estimate"))


def kmer_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmers.kmer_spectrum(clean_reads(spark, data_dir))


def approx_kmer_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.kmer_cardinality(clean_reads(spark, data_dir))


def approx_quality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quality_quantiles(clean_reads(spark, data_dir))


def profile_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker k-mer profile per run and chunk; chunks numbered over all valid records.

    One de-duplication serves both rules: chunks are numbered over valid records, and the
    records that also pass the ingestion header rule are profiled.
    """
    valid = ops.valid_reads(ops.clustered_in_blocks(_raw(spark, data_dir)), require_header=False)
    chunked = ops.assign_chunks(valid.select("run_accession", "read_idx", "seq", F.col("header").startswith("@").alias("ingested"), ops.BLOCK))
    reads = ensure_parallel(cut_lineage(chunked.filter("ingested").drop("ingested")))
    return taxa.profile_taxa(reads, read_table(spark, data_dir, "markers"), index=_marker_index(spark, data_dir))


def kmer_profile_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the profiler gives simulated reads the species they come from."""
    reads = ensure_parallel(cut_lineage(clean_reads(spark, data_dir).select("run_accession", "read_idx", "seq")))
    origins, markers = (read_table(spark, data_dir, name) for name in ("read_origins", "markers"))
    return taxa.assignment_accuracy(reads, origins, markers, _marker_index(spark, data_dir))


def _marker_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Informative marker k-mers, written once per job run."""
    return cut_lineage(taxa.informative_kmers(read_table(spark, data_dir, "markers")))


def chunk_profiles_of(raw: DataFrame, markers: DataFrame, clean_path: str, reads_per_chunk: int = 1_000_000) -> DataFrame:
    """Trim and filter reads, write the kept ones to ``clean_path``, and profile each chunk of them."""
    trimmed = ops.trim_reads(ops.valid_reads(ops.clustered_in_blocks(raw), require_header=False))
    chunked = cut_lineage(ops.assign_chunks(trimmed.filter("keep").select("run_accession", "read_idx", "seq", "qual", ops.BLOCK), reads_per_chunk))
    # Each block of a run still lies together, so a run's folder gets the files of few tasks.
    by_run = chunked.select("run_accession", "read_idx", "chunk_idx", "seq", "qual")
    by_run.write.mode("overwrite").partitionBy("run_accession").parquet(clean_path)
    kept = ensure_parallel(chunked)
    return cut_lineage(taxa.profile_taxa(kept, markers, index=cut_lineage(taxa.informative_kmers(markers))))


def profile_reads(spark: SparkSession, data_dir: str, reads_per_chunk: int = 1_000_000) -> DataFrame:
    """Trim and filter, chunk the kept reads, profile each chunk, merge chunks, normalize per run.

    Writes the cleaned reads, the per-chunk profiles and the per-run profiles.
    """
    clean = job_path(spark, "profile_reads", data_dir, "clean_reads")
    per_chunk = chunk_profiles_of(_raw(spark, data_dir), read_table(spark, data_dir, "markers"), clean, reads_per_chunk)
    per_chunk.write.mode("overwrite").parquet(job_path(spark, "profile_reads", data_dir, "chunk_profiles"))
    merged = per_chunk.groupBy("run_accession", "clade_name").agg(F.avg("relative_abundance").alias("relative_abundance"))
    totals = merged.groupBy("run_accession").agg(F.sum("relative_abundance").alias("_total"))
    normalized = cut_lineage(merged.join(totals, "run_accession").withColumn("abundance", F.col("relative_abundance") / F.col("_total")))
    normalized.select("run_accession", "clade_name", "abundance").repartitionByRange("run_accession", "clade_name").write.mode("overwrite").partitionBy(
        "run_accession").parquet(job_path(spark, "profile_reads", data_dir, "run_profiles"))
    return profile_ops.species_rows(normalized).filter(F.col("abundance") > 0).select("run_accession", "species", "abundance")


def runs_without_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.runs_without_contigs(clean_reads(spark, data_dir), gene_ops.load_contigs(read_table(spark, data_dir, "contigs")))


# Reference SQL (DuckDB) over the input tables, used by the tests.
VALID_READS_CTE = r"""
distinct_reads AS (SELECT DISTINCT * FROM reads),
valid_reads AS (
  SELECT run_accession, read_idx, header, upper(seq) AS seq, qual, CAST(length(seq) AS INTEGER) AS length
  FROM distinct_reads
  WHERE seq IS NOT NULL AND regexp_full_match(upper(seq), '[ACGTN]+') AND qual IS NOT NULL
    AND length(qual) = length(seq)),
clean_reads AS (SELECT * FROM valid_reads WHERE header IS NOT NULL AND starts_with(header, '@'))"""


def _phred_count(expr: str, test: str) -> str:
    return f"len(list_filter(string_split({expr}, ''), lambda x: ascii(x) - 33 {test}))"


def _count_of(expr: str, letters: str) -> str:
    stripped = expr
    for ch in letters:
        stripped = f"replace({stripped}, '{ch}', '')"
    return f"(length({expr}) - length({stripped}))"


def read_qc_sql(source: str, full: bool) -> str:
    """Per-run QC report over ``valid_reads`` or ``clean_reads`` (``full`` adds all report columns)."""
    cols = [
        "count(*) AS reads", "CAST(sum(length) AS BIGINT) AS bases",
    ]
    if full:
        cols += ["min(length) AS min_length", "max(length) AS max_length"]
    cols += ["CAST(sum(gc) AS DOUBLE) / NULLIF(sum(acgt), 0) AS gc_share"]
    if full:
        cols += ["CAST(sum(n) AS DOUBLE) / NULLIF(sum(length), 0) AS n_share",
                 "CAST(sum(q20) AS DOUBLE) / NULLIF(sum(length), 0) AS q20_share"]
    cols += ["CAST(sum(q30) AS DOUBLE) / NULLIF(sum(length), 0) AS q30_share"]
    if full:
        cols += ["1 - count(DISTINCT seq) / count(*) AS duplicate_share",
                 "CAST(count_if(length >= 15 AND n <= 5 AND low <= 0.4 * length) AS BIGINT) AS passing_reads"]
    return "WITH" + VALID_READS_CTE + f""",
per_read AS (
  SELECT run_accession, seq, length, {_count_of('seq', 'GC')} AS gc, {_count_of('seq', 'ACGT')} AS acgt,
         {_count_of('seq', 'N')} AS n, {_phred_count('qual', '>= 20')} AS q20,
         {_phred_count('qual', '>= 30')} AS q30, {_phred_count('qual', '< 15')} AS low
  FROM {source})
SELECT run_accession, {', '.join(cols)} FROM per_read GROUP BY run_accession"""


READ_QC_REPORT_SQL = read_qc_sql("valid_reads", full=True)

INGEST_READS_SQL = "WITH" + VALID_READS_CTE + r"""
SELECT run_accession, read_idx, regexp_extract(header, '^@?(\S*)', 1) AS read_id, seq, qual, length
FROM clean_reads"""

TRIM_AND_FILTER_READS_SQL = "WITH" + VALID_READS_CTE + f""",
cut AS (
  SELECT run_accession, read_idx, seq, qual,
         CASE WHEN instr(seq, 'AGATCGGAAGAGC') > 0 THEN instr(seq, 'AGATCGGAAGAGC') - 1 ELSE length(seq) END AS keep_len
  FROM valid_reads),
tail AS (
  SELECT run_accession, read_idx, left(seq, keep_len) AS s1,
         regexp_replace(left(qual, keep_len), '[\\x00-/]+$', '') AS q2
  FROM cut),
trimmed AS (SELECT run_accession, read_idx, left(s1, length(q2)) AS seq, q2 AS qual, CAST(length(q2) AS INTEGER) AS length FROM tail)
SELECT run_accession, read_idx, seq, qual, length FROM trimmed
WHERE length >= 15 AND {_count_of('seq', 'N')} <= 5 AND {_phred_count('qual', '< 15')} <= 0.4 * length"""

CHUNK_READS_SQL = "WITH" + VALID_READS_CTE + """
SELECT run_accession, read_idx,
       CAST((row_number() OVER (PARTITION BY run_accession ORDER BY read_idx) - 1) // 1000000 AS INTEGER) AS chunk_idx
FROM valid_reads"""

POSITION_QC_SQL = "WITH" + VALID_READS_CTE + """,
bases AS (
  SELECT run_accession, p AS position, substr(seq, p, 1) AS base, ascii(substr(qual, p, 1)) - 33 AS phred
  FROM (SELECT run_accession, seq, qual, unnest(range(1, length(seq) + 1)) AS p FROM clean_reads)),
hist AS (SELECT run_accession, position, phred, count(*) AS c FROM bases GROUP BY ALL),
cum AS (
  SELECT *, sum(c) OVER (PARTITION BY run_accession, position ORDER BY phred) AS cum,
         sum(c) OVER (PARTITION BY run_accession, position) AS tot
  FROM hist),
quart AS (
  SELECT run_accession, position, min(phred) FILTER (WHERE cum >= 0.25 * tot) AS q1,
         min(phred) FILTER (WHERE cum >= 0.5 * tot) AS median, min(phred) FILTER (WHERE cum >= 0.75 * tot) AS q3
  FROM cum GROUP BY ALL),
comp AS (
  SELECT run_accession, CAST(position AS INTEGER) AS position, count(*) AS n_bases, avg(phred) AS mean_quality,
         count_if(base = 'A') / count(*) AS a_share, count_if(base = 'C') / count(*) AS c_share,
         count_if(base = 'G') / count(*) AS g_share, count_if(base = 'T') / count(*) AS t_share,
         count_if(base = 'N') / count(*) AS n_share
  FROM bases GROUP BY ALL)
SELECT comp.run_accession, comp.position, n_bases, mean_quality, CAST(q1 AS INTEGER) AS q1,
       CAST(median AS INTEGER) AS median, CAST(q3 AS INTEGER) AS q3, a_share, c_share, g_share, t_share, n_share
FROM comp JOIN quart ON comp.run_accession = quart.run_accession AND comp.position = quart.position"""

READ_DISTRIBUTIONS_SQL = "WITH" + VALID_READS_CTE + f""",
per_read AS (
  SELECT run_accession, length, {_count_of('seq', 'GC')} AS gc, {_count_of('seq', 'ACGT')} AS acgt,
         list_sum(list_transform(string_split(qual, ''), lambda x: ascii(x) - 33)) AS qsum
  FROM clean_reads),
bins AS (
  SELECT run_accession, 'length' AS metric, length AS bin FROM per_read
  UNION ALL SELECT run_accession, 'gc_percent', CAST(floor(100 * gc / acgt) AS INTEGER) FROM per_read WHERE acgt > 0
  UNION ALL SELECT run_accession, 'mean_quality', CAST(floor(qsum / length) AS INTEGER) FROM per_read)
SELECT run_accession, metric, CAST(bin AS INTEGER) AS bin, count(*) AS reads FROM bins GROUP BY ALL"""

_SEQ_COUNTS_CTE = """,
counts AS (SELECT run_accession, seq, count(*) AS count FROM clean_reads GROUP BY ALL),
totals AS (SELECT run_accession, count(*) AS run_reads FROM clean_reads GROUP BY ALL)"""

OVERREPRESENTED_SEQUENCES_SQL = "WITH" + VALID_READS_CTE + _SEQ_COUNTS_CTE + """
SELECT run_accession, seq, count, count / run_reads AS share, instr(seq, 'AGATCGGAAGAGC') > 0 AS has_adapter
FROM counts JOIN totals USING (run_accession)
WHERE count >= 2 AND count / run_reads > 0.001"""

APPROX_OVERREPRESENTED_SQL = "WITH" + VALID_READS_CTE + _SEQ_COUNTS_CTE + """
SELECT run_accession, seq, count AS count_estimate
FROM counts JOIN totals USING (run_accession) WHERE count > run_reads * 0.001"""

KMER_SPECTRUM_SQL = "WITH" + VALID_READS_CTE + """,
windows AS (
  SELECT run_accession, substr(seq, i, 21) AS w
  FROM (SELECT run_accession, seq, unnest(range(1, length(seq) - 19)) AS i FROM clean_reads WHERE length(seq) >= 21)),
canon AS (
  SELECT run_accession, least(w, reverse(translate(w, 'ACGT', 'TGCA'))) AS kmer FROM windows WHERE instr(w, 'N') = 0)
SELECT run_accession, kmer, count(*) AS count FROM canon GROUP BY ALL HAVING count(*) >= 2"""

RUNS_WITHOUT_CONTIGS_SQL = "WITH" + VALID_READS_CTE + r""",
with_contigs AS (
  SELECT DISTINCT split_part(file_name, '/', 1) AS run_accession FROM (SELECT DISTINCT * FROM contigs)
  WHERE length(seq) >= 500)
SELECT run_accession, count(*) AS reads FROM clean_reads
WHERE run_accession NOT IN (SELECT run_accession FROM with_contigs) GROUP BY run_accession"""
