"""Jobs over the clinical variant summary: ingestion, exploration, features and forests."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.operators import classify, variants
from metacohort.operators.binned_forest import held_out_scores
from metacohort.session import cut_lineage, job_path, write_partitioned
from metacohort.sources import versioned
from metacohort.sources.tables import VARIANTS, read_table, table_path

INGEST_COLUMNS = [
    "AlleleID", "Assembly", "VariationID", "Type", "GeneID", "ClinicalSignificance", "OriginSimple", "Chromosome",
    "PositionVCF", "ReferenceAlleleVCF", "AlternateAlleleVCF", "PhenotypeList", "Oncogenicity", "last_evaluated",
]
# Feature sets compared by the classifier.
FEATURE_SETS = {
    1: variants.ALLELE_FLAGS,
    2: ["phenotype_flag", "chromosome_code", "position"],
    3: [*variants.ALLELE_FLAGS, "phenotype_flag", "chromosome_code", "position"],
    4: ["chromosome_code", "position", "phenotype_flag", "oncogenicity_code"],
}
TREE_GRID = [10, *range(50, 501, 50), 1000]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "variants")


def ingest_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, quarantine and upsert the variant table by (AlleleID, Assembly)."""
    classified = cut_lineage(variants.classify_variants(_raw(spark, data_dir)))
    classified.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        job_path(spark, "ingest_variants", data_dir, "quarantine"))
    valid = classified.filter(F.col("reason").isNull()).drop("reason")
    table = versioned.upsert(spark, job_path(spark, "ingest_variants", data_dir, "table"), valid,
                             versioned.replace_by_key(variants.VARIANT_KEY))
    return table.select(*INGEST_COLUMNS)


def apply_release(spark: SparkSession, table: str, release: DataFrame) -> DataFrame:
    """Bring the stored variant table at ``table`` to ``release`` and return what changed.

    The release becomes the table's new version as a whole, so withdrawn variants go and readers of the version before are not
    disturbed. Applying it again reports nothing. Without a stored table every variant is added.
    """
    before = versioned.committed_versions(spark, table)
    written = versioned.commit(spark, table, release.dropDuplicates(variants.VARIANT_KEY))
    new = spark.read.parquet(versioned.version_path(table, written))
    old = spark.read.parquet(versioned.version_path(table, before[-1])) if before else new.limit(0)
    return variants.release_changes(old, new)


def variant_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    subset = cut_lineage(variants.variant_subset(_raw(spark, data_dir)))
    subset.drop("row_id").coalesce(1).write.mode("overwrite").option("header", True).csv(job_path(spark, "variant_subset", data_dir, "csv"))
    return subset


def variant_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.column_profile(variants.variant_subset(_raw(spark, data_dir)))


def variant_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.null_counts(_raw(spark, data_dir))


def variant_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.value_counts(_raw(spark, data_dir), ["ClinicalSignificance", "Type", "OriginSimple", "Oncogenicity"])


def variant_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.row_counts(_raw(spark, data_dir))


def variant_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.table_summary(_raw(spark, data_dir))


PREVIEW_COLUMNS = ["row_id", "AlleleID", "ClinicalSignificance", "Chromosome", "PositionVCF"]


def preview_variants(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the modelling subset, shown by their identifying columns."""
    return variants.variant_subset(_raw(spark, data_dir)).orderBy("row_id").limit(n).select(*PREVIEW_COLUMNS)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.variant_features(_raw(spark, data_dir))


def variant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    path = job_path(spark, "variant_features", data_dir, "features")
    features(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def variant_class_by_chromosome(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.class_by_chromosome(features(spark, data_dir))


def set_rows(feats: DataFrame, feature_set: int) -> DataFrame:
    return feats if feature_set == 1 else feats.filter(F.col("chromosome_code").isNotNull())


def split_rows(spark: SparkSession, data_dir: str, feature_set: int = 1) -> DataFrame:
    return cut_lineage(classify.stratified_split(set_rows(features(spark, data_dir), feature_set)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("AlleleID", "Assembly", "label", "split")


def _train(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.stratified_folds(_train(split_rows(spark, data_dir))).select("AlleleID", "Assembly", "label", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.class_weights(_train(split_rows(spark, data_dir)))


def fit_forest(spark: SparkSession, data_dir: str, feature_set: int = 1, trees: int = 500, seed: int = 42):
    """Split, weight and fit one forest, or load it if this input and these parameters were fitted.

    Models are saved under a folder named by the variant table's fingerprint, the feature set
    and the forest parameters, so a changed input or setting never reuses an old model.
    """
    split = split_rows(spark, data_dir, feature_set)
    fingerprint = versioned.input_fingerprint(spark, [table_path(data_dir, "variants")])
    path = job_path(spark, "train_variant_forest", data_dir, fingerprint, f"set{feature_set}-trees{trees}-seed{seed}")
    fs, p, jvm = versioned.hadoop_path(spark, path)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "metadata/_SUCCESS")):
        return PipelineModel.load(path), split, path
    train = _train(split)
    weighted = classify.with_weights(train, classify.class_weights(train))
    model = classify.forest(FEATURE_SETS[feature_set], trees=trees, seed=seed).fit(weighted)
    model.write().overwrite().save(path)
    return model, split, path


def train_variant_forest(spark: SparkSession, data_dir: str, feature_set: int = 1) -> DataFrame:
    model, split, _ = fit_forest(spark, data_dir, feature_set)
    test = split.filter(F.col("split") == "test")
    return classify.predict(model, test, ["AlleleID", "Assembly", "label"])


def score_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with a saved four-feature forest; write scores by chromosome."""
    _, _, path = fit_forest(spark, data_dir, feature_set=4)
    model = PipelineModel.load(path)  # the saved model, as a separate scoring job would use it
    rows = set_rows(features(spark, data_dir), 4)
    scored = classify.predict(model, rows, ["AlleleID", "Assembly", "label", "chromosome_code"])
    out = job_path(spark, "score_variants", data_dir, "scores")
    written = write_partitioned(scored, out, "chromosome_code")
    return written.select("AlleleID", "Assembly", "label", "probability", "prediction")


def classify_uncertain_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score variants of uncertain significance with the saved four-feature forest, and write the scores."""
    _, _, path = fit_forest(spark, data_dir, feature_set=4)
    uncertain = variants.modelling_rows(_raw(spark, data_dir), ["Uncertain significance"])
    rows = set_rows(variants.encode_features(uncertain, ["GeneSymbol"]), 4)
    scored = classify.predict(PipelineModel.load(path), rows, ["AlleleID", "Assembly", "GeneSymbol"])
    out = job_path(spark, "classify_uncertain_variants", data_dir, "scores")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def phenotype_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which phenotypes go with pathogenic variants, to choose phenotype features."""
    rows = variants.encode_features(variants.modelling_rows(_raw(spark, data_dir)), ["PhenotypeList"])
    return variants.phenotype_enrichment(cut_lineage(rows.select("label", "PhenotypeList")))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for fs in (1, 4):
        model, _, _ = fit_forest(spark, data_dir, fs)
        rows += [(fs, f, v) for f, v in classify.feature_importance(model, FEATURE_SETS[fs])]
    return spark.createDataFrame(rows, "feature_set int, feature string, importance double")


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with exact metric answers: ``floor(position / 1e6) / 250`` on placed variants."""
    f = features(spark, data_dir).filter(F.col("chromosome_code").isNotNull() & (F.col("position") > 0))
    score = F.floor(F.col("position") / 1_000_000) / 250.0
    return f.select("AlleleID", "Assembly", "label", score.alias("score"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = stand_in_scores(spark, data_dir).withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
    return classify.classification_report(scored)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.roc_curve(stand_in_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.roc_auc(stand_in_scores(spark, data_dir))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points and AUC of the forest on each of the four feature sets, stacked."""
    parts = []
    for fs, cols in FEATURE_SETS.items():
        model, split, _ = fit_forest(spark, data_dir, fs)
        test = cut_lineage(classify.predict(model, split.filter(F.col("split") == "test"), ["label"]))
        auc = classify.roc_auc(test, "probability").first()["auc"]
        curve = classify.roc_curve(test, "probability")
        parts.append(curve.select(
            F.lit(fs).alias("feature_set"), F.lit(",".join(cols)).alias("features"), "threshold", "fpr", "tpr",
            F.lit(auc).cast("double").alias("auc"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_on_new_genes(spark: SparkSession, data_dir: str, trees: int = 500) -> DataFrame:
    """Area under the ROC curve on genes the forest has never seen, beside that on a random test set, per feature set.

    All variants of a gene are in one of five folds, and each fold is scored by a forest fitted on the others.
    """
    known = cut_lineage(variants.encode_features(variants.modelling_rows(_raw(spark, data_dir)), ["GeneSymbol"]).fillna("", ["GeneSymbol"]))

    def on_new_genes(feature_set: int) -> tuple[int, int, float | None]:
        columns, rows = FEATURE_SETS[feature_set], set_rows(known, feature_set)
        symbols = rows.groupBy("GeneSymbol").agg(F.count(F.lit(1)).alias("rows"), F.lit(0).alias("label"))
        genes = cut_lineage(classify.stratified_folds(symbols, keys=["GeneSymbol"]).drop("label"))
        dealt = rows.join(genes.drop("rows"), "GeneSymbol").select("label", "fold", *columns)
        scored = cut_lineage(held_out_scores(dealt, columns, trees=trees).filter("score IS NOT NULL"))
        sizes = genes.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("genes"))
        return *sizes.first(), classify.roc_auc(scored).first()["auc"]

    def on_mixed_genes(feature_set: int) -> float | None:
        return classify.roc_auc(cut_lineage(train_variant_forest(spark, data_dir, feature_set)), "probability").first()["auc"]

    with ThreadPoolExecutor(max_workers=2 * len(FEATURE_SETS)) as pool:  # a fit alone leaves most cores idle
        mixed, new = pool.map(on_mixed_genes, FEATURE_SETS), pool.map(on_new_genes, FEATURE_SETS)
        results = [(feature_set, *found, auc) for feature_set, found, auc in zip(FEATURE_SETS, new, mixed)]
    return spark.createDataFrame(results, "feature_set int, rows long, genes long, auc_new_genes double, auc_mixed_genes double")


def tree_count_sweep(spark: SparkSession, data_dir: str, grid: list[int] | None = None) -> DataFrame:
    train = _train(split_rows(spark, data_dir))
    folds = classify.stratified_folds(train)
    weighted = cut_lineage(classify.with_weights(folds, classify.class_weights(train)))
    return classify.tree_count_sweep(weighted, FEATURE_SETS[1], grid or TREE_GRID, seed=123)


# Reference SQL (DuckDB) over the input tables, used by the tests.
_ALL_VARIANT_COLUMNS = [f.name for f in VARIANTS]
_SUBSET_COLUMNS = [c for c in _ALL_VARIANT_COLUMNS if c not in ("ReferenceAllele", "AlternateAllele")]

MODELLING_ROWS_CTE = """
modelling AS (
  SELECT * EXCLUDE (ReferenceAllele, AlternateAllele) FROM variants
  WHERE ClinicalSignificance IN ('Benign', 'Pathogenic')
    AND OriginSimple IN ('germline', 'germline/somatic', 'not applicable')
    AND Type = 'single nucleotide variant')"""

SUBSET_CTE = MODELLING_ROWS_CTE + """,
heads AS (
  SELECT *, CASE WHEN ClinicalSignificance = 'Pathogenic' THEN 0 ELSE 1 END AS _cls,
         row_number() OVER (PARTITION BY ClinicalSignificance = 'Pathogenic' ORDER BY AlleleID, Assembly) AS _rn
  FROM modelling),
subset AS (
  SELECT CAST(row_number() OVER (ORDER BY _cls, _rn) - 1 AS BIGINT) AS row_id, * EXCLUDE (_cls, _rn)
  FROM heads WHERE _rn <= 1000)"""

FEATURES_CTE = MODELLING_ROWS_CTE + """,
once AS (SELECT DISTINCT * FROM modelling),
features AS (
  SELECT AlleleID, Assembly, CAST(ClinicalSignificance = 'Pathogenic' AS INTEGER) AS label,
         CAST(AlternateAlleleVCF = 'A' AS INTEGER) AS alt_a, CAST(AlternateAlleleVCF = 'T' AS INTEGER) AS alt_t,
         CAST(AlternateAlleleVCF = 'G' AS INTEGER) AS alt_g, CAST(AlternateAlleleVCF = 'C' AS INTEGER) AS alt_c,
         CAST(ReferenceAlleleVCF = 'A' AS INTEGER) AS ref_a, CAST(ReferenceAlleleVCF = 'T' AS INTEGER) AS ref_t,
         CAST(ReferenceAlleleVCF = 'G' AS INTEGER) AS ref_g, CAST(ReferenceAlleleVCF = 'C' AS INTEGER) AS ref_c,
         CAST(coalesce(PhenotypeList = 'Kabuki syndrome', false) AS INTEGER) AS phenotype_flag,
         CAST(CASE WHEN regexp_full_match(Chromosome, '[0-9]+') THEN TRY_CAST(Chromosome AS INTEGER)
                   WHEN Chromosome = 'X' THEN 23 WHEN Chromosome = 'Y' THEN 24 WHEN Chromosome = 'MT' THEN 25 END
              AS INTEGER) AS chromosome_code,
         PositionVCF AS position,
         CAST(CASE Oncogenicity WHEN 'Oncogenic' THEN 2 WHEN 'Likely oncogenic' THEN 1 ELSE 0 END AS INTEGER)
              AS oncogenicity_code
  FROM once)"""

STAND_IN_CTE = FEATURES_CTE + """,
scored AS (
  SELECT label, floor(position / 1000000) / 250.0 AS score FROM features
  WHERE chromosome_code IS NOT NULL AND position > 0)"""

INGEST_VARIANTS_SQL = """
WITH once AS (SELECT DISTINCT * FROM variants)
SELECT AlleleID, Assembly, VariationID, Type, GeneID, ClinicalSignificance, OriginSimple, Chromosome, PositionVCF,
       ReferenceAlleleVCF, AlternateAlleleVCF, PhenotypeList, Oncogenicity,
       CAST(try_strptime(LastEvaluated, '%b %d, %Y') AS DATE) AS last_evaluated
FROM once
WHERE AlleleID > 0 AND Assembly IS NOT NULL AND ClinicalSignificance IS NOT NULL
  AND Chromosome IN (""" + ", ".join(f"'{c}'" for c in variants.CHROMOSOMES) + ")"

VARIANT_SUBSET_SQL = "WITH" + SUBSET_CTE + "\nSELECT * FROM subset"

PREVIEW_VARIANTS_SQL = "WITH" + SUBSET_CTE + """
SELECT row_id, AlleleID, ClinicalSignificance, Chromosome, PositionVCF FROM subset WHERE row_id < 5"""

VARIANT_COLUMN_PROFILE_SQL = "WITH" + SUBSET_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT CAST(\"{c}\" AS VARCHAR)) + max(CAST(\"{c}\" IS NULL AS INTEGER)) "
    f"AS distinct_values, CAST(count_if(CAST(\"{c}\" AS VARCHAR) = 'na') AS BIGINT) AS na_count FROM subset"
    for c in ["row_id", *_SUBSET_COLUMNS]
)

VARIANT_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if(\"{c}\" IS NULL) AS BIGINT) AS nulls FROM variants" for c in _ALL_VARIANT_COLUMNS
)

VARIANT_VALUE_COUNTS_SQL = """
WITH cells AS (
  SELECT 'ClinicalSignificance' AS column_name, ClinicalSignificance AS value FROM variants
  UNION ALL SELECT 'Type', Type FROM variants
  UNION ALL SELECT 'OriginSimple', OriginSimple FROM variants
  UNION ALL SELECT 'Oncogenicity', Oncogenicity FROM variants),
counts AS (SELECT column_name, value, count(*) AS rows FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM counts"""

VARIANT_ROW_COUNTS_SQL = """
SELECT AlleleID, Assembly, count(*) AS rows FROM variants
WHERE ClinicalSignificance = 'Benign' AND """ + " AND ".join(f"\"{c}\" IS NOT NULL" for c in _ALL_VARIANT_COLUMNS) + """
GROUP BY ALL"""

VARIANT_TABLE_SUMMARY_SQL = """
SELECT count(*) AS rows, 38 AS columns, CAST(count_if(ClinicalSignificance = 'Pathogenic') AS BIGINT) AS pathogenic_rows,
       CAST(count_if(ClinicalSignificance = 'Benign') AS BIGINT) AS benign_rows
FROM variants"""

VARIANT_FEATURES_SQL = "WITH" + FEATURES_CTE + "\nSELECT * FROM features"

VARIANT_CLASS_BY_CHROMOSOME_SQL = "WITH" + FEATURES_CTE + """
SELECT chromosome_code, count(*) AS rows, CAST(sum(label) AS BIGINT) AS pathogenic, sum(label) / count(*) AS share
FROM features GROUP BY chromosome_code"""

PHENOTYPE_ENRICHMENT_SQL = "WITH" + MODELLING_ROWS_CTE + r""",
once AS (SELECT DISTINCT * FROM modelling),
labelled AS (SELECT AlleleID, Assembly, CAST(ClinicalSignificance = 'Pathogenic' AS INTEGER) AS label, PhenotypeList FROM once),
names AS (
  SELECT DISTINCT AlleleID, Assembly, label, regexp_replace(name, '^\s+|\s+$', '', 'g') AS phenotype
  FROM (SELECT *, unnest(string_split(PhenotypeList, '|')) AS name FROM labelled))
SELECT phenotype, CAST(count_if(label = 1) AS BIGINT) AS pathogenic, CAST(count_if(label = 0) AS BIGINT) AS benign,
       avg(label) AS pathogenic_share, avg(label) / NULLIF((SELECT avg(label) FROM labelled), 0) AS enrichment
FROM names WHERE phenotype <> '' GROUP BY phenotype"""

CLASSIFICATION_REPORT_SQL = "WITH" + STAND_IN_CTE + """,
c AS (
  SELECT CAST(count_if(label = 1 AND score >= 0.5) AS BIGINT) AS tp, CAST(count_if(label = 0 AND score >= 0.5) AS BIGINT) AS fp,
         CAST(count_if(label = 0 AND score < 0.5) AS BIGINT) AS tn, CAST(count_if(label = 1 AND score < 0.5) AS BIGINT) AS fn FROM scored),
m AS (
  SELECT *, tp + fn AS s1, tn + fp AS s0, tp + tn + fp + fn AS n,
         coalesce(tp / NULLIF(tp + fp, 0), 0) AS p1, coalesce(tp / NULLIF(tp + fn, 0), 0) AS r1,
         coalesce(tn / NULLIF(tn + fn, 0), 0) AS p0, coalesce(tn / NULLIF(tn + fp, 0), 0) AS r0 FROM c),
f AS (
  SELECT *, coalesce(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1,
         coalesce((tp + tn) / NULLIF(n, 0), 0) AS acc FROM m)
SELECT '0' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / NULLIF(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / NULLIF(n, 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / NULLIF(n, 0), 0), n FROM f"""

ROC_CURVE_SQL = "WITH" + STAND_IN_CTE + """,
g AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored GROUP BY score),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM g),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn FROM g)
SELECT CAST(NULL AS DOUBLE) AS threshold, CASE WHEN n > 0 THEN 0.0 END AS fpr, CASE WHEN p > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT score, cn / NULLIF(n, 0), cp / NULLIF(p, 0) FROM c, t"""

ROC_AUC_SQL = "WITH" + STAND_IN_CTE + """,
g AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored GROUP BY score),
c AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS cp FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (cp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM c"""
