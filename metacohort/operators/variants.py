"""Variant-summary operators: validation, the modelling subset, profiles and feature encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VARIANT_KEY = ["AlleleID", "Assembly"]
# Chromosome names accepted by validation.
CHROMOSOMES = [str(i) for i in range(1, 23)] + ["X", "Y", "MT", "na"]
# Modelling classes and the germline origins the model keeps.
CLASSES = ["Benign", "Pathogenic"]
ORIGINS = ["germline", "germline/somatic", "not applicable"]
SNV = "single nucleotide variant"
ALLELE_FLAGS = ["alt_a", "alt_t", "alt_g", "alt_c", "ref_a", "ref_t", "ref_g", "ref_c"]
FEATURE_COLUMNS = ["label", *ALLELE_FLAGS, "phenotype_flag", "chromosome_code", "position", "oncogenicity_code"]


def invalid_reason():
    return (
        F.when(F.col("AlleleID").isNull() | (F.col("AlleleID") <= 0), "bad AlleleID")
        .when(F.col("Assembly").isNull(), "missing Assembly")
        .when(F.col("ClinicalSignificance").isNull(), "missing ClinicalSignificance")
        .when(F.col("Chromosome").isNull() | ~F.col("Chromosome").isin(CHROMOSOMES), "bad Chromosome")
    )


def classify_variants(raw: DataFrame) -> DataFrame:
    """Distinct rows with ``reason`` (NULL when valid) and ``last_evaluated`` parsed as a date."""
    once = raw.dropDuplicates()
    return once.withColumn("reason", invalid_reason()).withColumn(
        "last_evaluated", F.try_to_date(F.col("LastEvaluated"), "MMM d, yyyy")
    )


def modelling_rows(raw: DataFrame, classes: list[str] = CLASSES) -> DataFrame:
    """Germline single-nucleotide variants, Benign or Pathogenic unless other classes are named, allele placeholders dropped."""
    return raw.filter(
        F.col("ClinicalSignificance").isin(classes)
        & F.col("OriginSimple").isin(ORIGINS)
        & (F.col("Type") == SNV)
    ).drop("ReferenceAllele", "AlternateAllele")


def variant_subset(raw: DataFrame, n: int = 1000) -> DataFrame:
    """First ``n`` Pathogenic then first ``n`` other rows in (AlleleID, Assembly) order.

    ``row_number() <= n`` per class becomes a per-partition group limit before the shuffle,
    so only ``n`` rows per class and partition travel.
    """
    rows = modelling_rows(raw).withColumn("_cls", (F.col("ClinicalSignificance") != "Pathogenic").cast("int"))
    head = rows.withColumn("_rn", F.row_number().over(Window.partitionBy("_cls").orderBy(*VARIANT_KEY))).filter(
        F.col("_rn") <= n
    )
    numbered = head.withColumn("row_id", (F.row_number().over(Window.orderBy("_cls", "_rn")) - 1).cast("long"))
    return numbered.select("row_id", *[c for c in rows.columns if c != "_cls"])


def column_profile(df: DataFrame, sentinel: str = "na") -> DataFrame:
    """Distinct values (NULL counted as one) and occurrences of ``sentinel`` per column."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns
    ])).alias("c")).select("c.*")
    return cells.groupBy("column_name").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"),
        F.count_if(F.col("value") == sentinel).alias("na_count"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """NULL values per column, from a single aggregation."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("long").alias("nulls")) for c in df.columns
    ])).alias("c")).select("c.*")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency and rank of each non-null value of each listed column."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("c")).select("c.*").filter(F.col("value").isNotNull())
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def row_counts(df: DataFrame, label: str = "Benign") -> DataFrame:
    """How often each complete, NULL-free row of one class occurs."""
    rows = df.filter(F.col("ClinicalSignificance") == label).na.drop()
    return rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("rows")).select("AlleleID", "Assembly", "rows")


def table_summary(df: DataFrame) -> DataFrame:
    cs = F.col("ClinicalSignificance")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.count_if(cs == "Pathogenic").alias("pathogenic_rows"),
        F.count_if(cs == "Benign").alias("benign_rows"),
    )


def chromosome_code(c):
    return (
        F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))
        .when(c == "X", F.lit(23)).when(c == "Y", F.lit(24)).when(c == "MT", F.lit(25))
    )


def encode_features(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Label and model features per (AlleleID, Assembly), with the columns in ``keep`` as they are."""
    alt, ref = F.col("AlternateAlleleVCF"), F.col("ReferenceAlleleVCF")
    flags = [(alt == b).cast("int").alias(f"alt_{b.lower()}") for b in "ATGC"] + [
        (ref == b).cast("int").alias(f"ref_{b.lower()}") for b in "ATGC"
    ]
    onc = F.col("Oncogenicity")
    return rows.dropDuplicates(VARIANT_KEY).select(
        *VARIANT_KEY, *keep,
        (F.col("ClinicalSignificance") == "Pathogenic").cast("int").alias("label"),
        *flags,
        F.coalesce(F.col("PhenotypeList").eqNullSafe("Kabuki syndrome").cast("int"), F.lit(0)).alias("phenotype_flag"),
        chromosome_code(F.col("Chromosome")).cast("int").alias("chromosome_code"),
        F.col("PositionVCF").alias("position"),
        F.when(onc == "Oncogenic", 2).when(onc == "Likely oncogenic", 1).otherwise(0).cast("int").alias("oncogenicity_code"),
    ).fillna(0, ALLELE_FLAGS)


def variant_features(raw: DataFrame) -> DataFrame:
    return encode_features(modelling_rows(raw))


def class_by_chromosome(features: DataFrame) -> DataFrame:
    return features.groupBy("chromosome_code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("pathogenic")
    ).withColumn("share", F.col("pathogenic") / F.col("rows"))


def phenotype_enrichment(rows: DataFrame) -> DataFrame:
    """How much more often than all rows those with a phenotype are pathogenic.

    ``rows`` holds ``label`` and ``PhenotypeList``, names separated by '|'. A name counts once per row; empty names are
    skipped. ``enrichment`` is the phenotype's pathogenic share over that of all rows, those without a list included.
    """
    share = rows.agg(F.avg("label")).scalar()
    names = F.transform(F.split("PhenotypeList", "[|]"), lambda name: F.regexp_replace(name, r"^\s+|\s+$", ""))
    listed = rows.select("label", F.explode(F.array_distinct(names)).alias("phenotype")).filter(F.col("phenotype") != "")
    return listed.groupBy("phenotype").agg(
        F.count_if(F.col("label") == 1).alias("pathogenic"), F.count_if(F.col("label") == 0).alias("benign"),
        F.avg("label").alias("pathogenic_share"),
    ).withColumn("enrichment", F.try_divide(F.col("pathogenic_share"), share))


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Variants 'added', 'withdrawn' or 'reclassified' from one release to the next, one row per (AlleleID, Assembly) that differs.

    Repeated rows count once. A significance is NULL where the release lacks the variant.
    """
    def known(release: DataFrame, side: str) -> DataFrame:
        return release.dropDuplicates(VARIANT_KEY).select(
            *VARIANT_KEY, F.col("GeneSymbol").alias(f"{side}_gene"), F.col("ClinicalSignificance").alias(f"{side}_significance"), F.lit(True).alias(f"in_{side}"))

    change = (
        F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "withdrawn")
        .when(~F.col("old_significance").eqNullSafe(F.col("new_significance")), "reclassified")
    )
    both = known(old, "old").join(known(new, "new"), VARIANT_KEY, "full")
    return both.select(
        *VARIANT_KEY, F.coalesce("new_gene", "old_gene").alias("GeneSymbol"), change.alias("change"), "old_significance", "new_significance",
    ).filter(F.col("change").isNotNull())
