"""Explicit schemas of the input tables and a reader for a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RUNS = _schema(
    ("run_accession", S), ("study_accession", S), ("sample_accession", S), ("sample_title", S),
    ("instrument_model", S), ("library_layout", S), ("read_count", L), ("base_count", L),
    ("fastq_ftp", S), ("fastq_md5", S), ("submitted_ftp", S), ("first_public", T.DateType()),
    ("last_updated", T.TimestampType()), ("fetched_at", T.TimestampType()),
)

READS = _schema(("run_accession", S), ("read_idx", L), ("header", S), ("seq", S), ("qual", S))

READ_ORIGINS = _schema(("run_accession", S), ("read_idx", L), ("marker_id", S))

CHUNK_PROFILES = _schema(
    ("file_name", S), ("clade_name", S), ("ncbi_tax_id", S), ("relative_abundance", S),
    ("additional_species", S),
)

MARKERS = _schema(("marker_id", S), ("clade_name", S), ("tax_id", L), ("gene_family", S), ("seq", S))

CONTIGS = _schema(("file_name", S), ("header", S), ("seq", S))

ORTHOLOGS = _schema(
    ("seed_id", S), ("protein", S), ("ortholog_group", S), ("description", S),
    ("cog_category", S), ("preferred_name", S),
)

# Variant summary columns in source order.
VARIANTS = _schema(
    ("AlleleID", L), ("Type", S), ("Name", S), ("GeneID", L), ("GeneSymbol", S), ("HGNC_ID", S),
    ("ClinicalSignificance", S), ("ClinSigSimple", I), ("LastEvaluated", S), ("RS_dbSNP", L),
    ("RCVaccession", S), ("PhenotypeIDS", S), ("PhenotypeList", S), ("Origin", S),
    ("OriginSimple", S), ("Assembly", S), ("ChromosomeAccession", S), ("Chromosome", S),
    ("Start", L), ("Stop", L), ("ReferenceAllele", S), ("AlternateAllele", S), ("Cytogenetic", S),
    ("ReviewStatus", S), ("NumberSubmitters", I), ("Guidelines", S), ("TestedInGTR", S),
    ("OtherIDs", S), ("SubmitterCategories", I), ("VariationID", L), ("PositionVCF", L),
    ("ReferenceAlleleVCF", S), ("AlternateAlleleVCF", S), ("SomaticClinicalImpact", S),
    ("Oncogenicity", S), ("ReviewStatusOncogenicity", S),
    ("SCVsForAggregateGermlineClassification", S), ("SCVsForAggregateOncogenicityClassification", S),
)

SCHEMAS = {
    "runs": RUNS,
    "reads": READS,
    "read_origins": READ_ORIGINS,
    "chunk_profiles": CHUNK_PROFILES,
    "markers": MARKERS,
    "contigs": CONTIGS,
    "orthologs": ORTHOLOGS,
    "variants": VARIANTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
