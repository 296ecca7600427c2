"""Read-level operators: validation, quality reports, trimming, chunking and k-mer counts.

Reads arrive one FASTQ record per row (``run_accession, read_idx, header, seq, qual``).
A record is valid when its bases are only A, C, G, T or N (any case), it has a quality string
as long as its sequence and, for ingestion, a header starting with ``@``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.functions.sequence import (
    ADAPTER, canonical, count_of, is_valid_bases, phred_at_least, phred_below, phred_sum,
    phred_values, strip_low_quality_tail, windows,
)
from metacohort.operators.joins import broadcast_if_small
from metacohort.operators.ranking import rank_in_buckets, rank_over_buckets
from metacohort.session import cut_lineage
from metacohort.sources.named_files import write_text_files

READ_KEY = ["run_accession", "read_idx"]
BLOCK = "_rank_bucket"  # 2^20 consecutive indices of a run


def _block(reads: DataFrame) -> list[str]:
    return [BLOCK] if BLOCK in reads.columns else []


def distinct_records(raw: DataFrame) -> DataFrame:
    """Repeated records count once (records sharing run and index are exact copies)."""
    return raw.dropDuplicates(["run_accession", *_block(raw), "read_idx"])


def clustered_in_blocks(raw: DataFrame) -> DataFrame:
    """Bring each run's blocks of 2^20 consecutive indices together, before records are de-duplicated and numbered.

    Both steps then work on the same sorted rows, so the records are shuffled once. The block stays a column up
    to :func:`assign_chunks`. A run of any size is spread over as many tasks as it has blocks.
    """
    return raw.withColumn(BLOCK, F.shiftright("read_idx", 20)).repartition("run_accession", BLOCK)


def clustered_by_run(raw: DataFrame) -> DataFrame:
    """Range-partition records on (run, index) before de-duplicating and writing by run.

    The de-duplication reuses this partitioning (no second exchange), every task then holds a
    contiguous slice of few runs, so a table partitioned by run gets few files per run, and a
    run holding a large share of the reads is spread over many tasks.
    """
    return raw.repartitionByRange("run_accession", "read_idx")


def invalid_reason(require_header: bool = True):
    seq, qual, header = F.col("seq"), F.col("qual"), F.col("header")
    reason = F.when(seq.isNull() | ~is_valid_bases(seq), "empty or bad sequence").when(
        qual.isNull(), "missing quality"
    ).when(F.length(qual) != F.length(seq), "length mismatch")
    if require_header:
        reason = reason.when(header.isNull() | ~header.startswith("@"), "bad header")
    return reason


def classify_records(raw: DataFrame, require_header: bool = True) -> DataFrame:
    """Distinct records with ``reason`` (NULL for a valid record)."""
    return distinct_records(raw).withColumn("reason", invalid_reason(require_header))


def clean_reads(classified: DataFrame) -> DataFrame:
    """Valid records: ``run_accession, read_idx, read_id, header, seq (upper), qual, length``."""
    return classified.filter(F.col("reason").isNull()).select(
        "run_accession", "read_idx",
        F.regexp_extract("header", r"^@?(\S*)", 1).alias("read_id"),
        "header",
        F.upper("seq").alias("seq"),
        "qual",
        F.length("seq").alias("length"),
        *_block(classified),
    )


def valid_reads(raw: DataFrame, require_header: bool = True) -> DataFrame:
    return clean_reads(classify_records(raw, require_header))


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull())


def _passing(length, n_count, low):
    return (length >= 15) & (n_count <= 5) & (low <= 0.4 * length)


def read_qc_report(reads: DataFrame) -> DataFrame:
    """Per-run counts, lengths, composition, quality shares, duplication and passing reads.

    Per-read figures are summed per (run, sequence) first, so the second aggregation per run
    also yields the number of distinct sequences without a separate distinct count.
    """
    per_read = reads.select(
        "run_accession", "seq",
        F.col("length"),
        count_of("seq", "GC").alias("gc"),
        count_of("seq", "ACGT").alias("acgt"),
        count_of("seq", "N").alias("n"),
        phred_at_least("qual", 20).alias("q20"),
        phred_at_least("qual", 30).alias("q30"),
        phred_below("qual", 15).alias("low"),
    )
    passing = _passing(F.col("length"), F.col("n"), F.col("low"))
    by_seq = per_read.groupBy("run_accession", "seq").agg(
        F.count(F.lit(1)).alias("reads"),
        F.sum("length").alias("bases"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.sum("gc").alias("gc"), F.sum("acgt").alias("acgt"), F.sum("n").alias("n"),
        F.sum("q20").alias("q20"), F.sum("q30").alias("q30"),
        F.count_if(passing).alias("passing"),
    )
    r = by_seq.groupBy("run_accession").agg(
        F.sum("reads").alias("reads"), F.sum("bases").alias("bases"),
        F.min("min_length").alias("min_length"), F.max("max_length").alias("max_length"),
        F.sum("gc").alias("gc"), F.sum("acgt").alias("acgt"), F.sum("n").alias("n"),
        F.sum("q20").alias("q20"), F.sum("q30").alias("q30"),
        F.count(F.lit(1)).alias("distinct_seqs"), F.sum("passing").alias("passing_reads"),
    )

    def share(num, den):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    return r.select(
        "run_accession", F.col("reads").cast("long"), F.col("bases").cast("long"),
        F.col("min_length").cast("int"), F.col("max_length").cast("int"),
        share("gc", "acgt").alias("gc_share"),
        share("n", "bases").alias("n_share"),
        share("q20", "bases").alias("q20_share"),
        share("q30", "bases").alias("q30_share"),
        F.when(F.col("reads") > 0, 1 - F.col("distinct_seqs") / F.col("reads")).alias("duplicate_share"),
        F.col("passing_reads").cast("long"),
    )


def trim_reads(reads: DataFrame, adapter: str = ADAPTER, min_q: int = 15) -> DataFrame:
    """Cut at the first full adapter occurrence, then drop the 3' tail of bases below ``min_q``.

    Adds ``keep`` (at least 15 bases, at most 5 N, at most 40% of bases below Phred 15).
    """
    columns = list(dict.fromkeys([*reads.columns, "length"]))
    others = [name for name in columns if name not in ("seq", "qual", "length")]

    def once(rows: DataFrame, *cols) -> DataFrame:
        # A generator's columns are computed a single time; the filter on ``keep`` would repeat a projection's for each of its terms.
        return rows.select(*others, F.inline(F.array(F.struct(*cols))))

    cut = once(reads, F.substring_index(F.upper("seq"), adapter, 1).alias("_cut"), "qual")
    trimmed = once(cut, "_cut", strip_low_quality_tail(F.substring("qual", F.lit(1), F.length("_cut")), min_q).alias("qual"))
    trimmed = trimmed.withColumn("length", F.length("qual")).withColumn("seq", F.substring("_cut", F.lit(1), F.col("length")))
    keep = _passing(F.col("length"), count_of("seq", "N"), phred_below("qual", 15))
    return trimmed.select(*columns, keep.alias("keep"))


def assign_chunks(reads: DataFrame, reads_per_chunk: int = 1_000_000) -> DataFrame:
    """``chunk_idx = (rank - 1) div reads_per_chunk`` with rank by ``read_idx`` within the run.

    Reads are ranked within blocks of 2^20 consecutive indices, so a run holding a large share
    of all reads is ranked by many tasks. They are written once with these ranks, and the blocks
    are counted from the written table. Pass only the columns that are needed, and the block of
    :func:`clustered_in_blocks` if there is one.
    """
    block = F.col(BLOCK) if _block(reads) else F.shiftright("read_idx", 20)
    blocks = rank_in_buckets(reads, ["run_accession"], ["read_idx"], block)
    ranked = rank_over_buckets(cut_lineage(blocks), ["run_accession"], "_rank", written=True)
    return ranked.withColumn("chunk_idx", ((F.col("_rank") - 1) / reads_per_chunk).cast("int")).drop("_rank")


def write_fastq_chunks(chunked: DataFrame, path: str) -> None:
    """One gzip FASTQ file ``<path>/<run>_chunk_<i>.fastq.gz`` per run and chunk, records in ``read_idx`` order.

    Each (run, chunk) is written by one task; a chunk holds at most ``reads_per_chunk``
    records, which bounds the task.
    """
    header = F.when(F.col("header").startswith("@"), F.col("header")).otherwise(F.concat(F.lit("@"), F.col("header")))
    records = chunked.select(
        F.concat("run_accession", F.lit("_chunk_"), "chunk_idx", F.lit(".fastq.gz")).alias("file"), "read_idx",
        F.concat_ws("\n", header, F.col("seq"), F.lit("+"), F.col("qual")).alias("value"),
    )
    write_text_files(records.repartition("file").sortWithinPartitions("file", "read_idx"), path)


def _bases(reads: DataFrame) -> DataFrame:
    """One row per base: ``run_accession, position (1-based), base, phred``."""
    pairs = F.zip_with(F.split("seq", ""), phred_values("qual"), lambda b, q: F.struct(b.alias("base"), q.alias("phred")))
    return reads.select("run_accession", F.posexplode(pairs).alias("pos", "bq")).select(
        "run_accession", (F.col("pos") + 1).cast("int").alias("position"), "bq.base", "bq.phred"
    )


def _summarize_histogram(hist: DataFrame, keys: list[str], value: str, count: str, probs: dict[str, float],
                         extra: list | None = None) -> DataFrame:
    """Per group: total count and the smallest value whose cumulative share reaches each probability.

    ``hist`` has one row per (group, value); running and total counts are windows over the
    group, and one aggregation reads them, so the histogram is consumed once.
    """
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum(count).over(running)).withColumn("_tot", F.sum(count).over(Window.partitionBy(*keys)))
    return cum.groupBy(*keys).agg(
        F.sum(count).alias("_total"),
        *[F.min(F.when(F.col("_cum") >= F.col("_tot") * p, F.col(value))).alias(name) for name, p in probs.items()],
        *(extra or []),
    )


def position_qc(reads: DataFrame) -> DataFrame:
    """Per run and position: base count, mean Phred, quartiles and base composition.

    Bases are counted per (run, position, Phred) with one conditional count per base letter;
    a single pass over that histogram gives everything else.
    """
    cells = _bases(reads).groupBy("run_accession", "position", "phred").agg(
        F.count(F.lit(1)).alias("c"), *[F.count_if(F.col("base") == b).alias(f"_base_{b}") for b in "ACGTN"]
    )
    extra = [F.sum(F.col("phred") * F.col("c")).alias("_qsum")] + [F.sum(f"_base_{b}").alias(f"_base_{b}") for b in "ACGTN"]
    out = _summarize_histogram(cells, ["run_accession", "position"], "phred", "c",
                               {"q1": 0.25, "median": 0.5, "q3": 0.75}, extra)
    return out.select(
        "run_accession", "position", F.col("_total").cast("long").alias("n_bases"),
        (F.col("_qsum") / F.col("_total")).alias("mean_quality"),
        F.col("q1").cast("int"), F.col("median").cast("int"), F.col("q3").cast("int"),
        *[(F.col(f"_base_{b}") / F.col("_total")).alias(f"{b.lower()}_share") for b in "ACGTN"],
    )


def quality_quantiles(reads: DataFrame, probs: dict[str, float] | None = None) -> DataFrame:
    """Per-run Phred quantiles over all bases from an exact per-run histogram (at most 94 values)."""
    probs = probs or {"q10": 0.1, "q50": 0.5, "q90": 0.9}
    hist = reads.select("run_accession", F.explode(phred_values("qual")).alias("phred")).groupBy(
        "run_accession", "phred").agg(F.count(F.lit(1)).alias("c"))
    out = _summarize_histogram(hist, ["run_accession"], "phred", "c", probs)
    return out.select("run_accession", F.col("_total").cast("long").alias("bases"), *[F.col(k).cast("int") for k in probs])


def read_distributions(reads: DataFrame) -> DataFrame:
    """Per-run histograms of read length, GC percent and mean quality."""
    gc, acgt = count_of("seq", "GC"), count_of("seq", "ACGT")
    per_read = reads.select(
        "run_accession",
        F.col("length").alias("length"),
        F.when(acgt > 0, F.floor(gc * 100 / acgt)).alias("gc_percent"),
        F.when(F.col("length") > 0, F.floor(phred_sum("qual") / F.col("length"))).alias("mean_quality"),
    )
    metrics = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("int").alias("bin")) for m in ("length", "gc_percent", "mean_quality")
    ]))
    return (
        per_read.select("run_accession", metrics.alias("m"))
        .select("run_accession", "m.metric", "m.bin")
        .filter(F.col("bin").isNotNull())
        .groupBy("run_accession", "metric", "bin")
        .agg(F.count(F.lit(1)).alias("reads"))
    )


def frequent_sequences(reads: DataFrame, min_share: float = 0.001, bins_per_limit: int = 4) -> DataFrame:
    """``run_accession, seq, count, run_reads`` of the sequences above ``min_share`` of their run's reads, counted exactly.

    Reads are first counted in hashed bins, ``bins_per_limit / min_share`` of them for a run of any size. No sequence is more
    frequent than its bin, so only sequences of bins above the limit are counted themselves; all others are
    dropped where they are read. ``reads`` is read twice; pass a written table.
    """
    in_bins = reads.select("run_accession", "seq", F.pmod(F.xxhash64("seq"), F.lit(math.ceil(bins_per_limit / min_share))).alias("_bin"))
    bins = cut_lineage(in_bins.groupBy("run_accession", "_bin").agg(F.count(F.lit(1)).alias("_n")))
    totals = bins.groupBy("run_accession").agg(F.sum("_n").alias("run_reads"))
    # The margin keeps rounding from losing a sequence right at the limit.
    full = bins.join(totals, "run_accession").filter(F.col("_n") > F.col("run_reads") * (min_share * (1 - 1e-9))).drop("_n")
    candidates = in_bins.join(broadcast_if_small(cut_lineage(full)), ["run_accession", "_bin"])
    counts = candidates.groupBy("run_accession", "seq", "run_reads").agg(F.count(F.lit(1)).alias("count"))
    return counts.filter(F.col("count") / F.col("run_reads") > min_share).select("run_accession", "seq", "count", "run_reads")


def overrepresented_sequences(reads: DataFrame, min_share: float = 0.001, adapter: str = ADAPTER) -> DataFrame:
    """Frequent sequences with at least two reads, their share, and whether they hold the adapter."""
    return frequent_sequences(reads, min_share).filter(F.col("count") >= 2).select(
        "run_accession", "seq", "count", (F.col("count") / F.col("run_reads")).alias("share"),
        (F.instr("seq", adapter) > 0).alias("has_adapter"),
    )


def explode_kmers(df: DataFrame, seq: str, k: int, keep: list[str]) -> DataFrame:
    """One row per canonical k-mer window (windows holding N skipped): ``keep`` columns + ``kmer``.

    Windows are exploded first and canonicalized row by row, which keeps the per-window work
    in generated code.
    """
    w = df.select(*keep, F.explode(windows(seq, k)).alias("_w")).filter(F.instr("_w", "N") == 0)
    return w.select(*keep, canonical("_w").alias("kmer"))


def kmer_cardinality(reads: DataFrame, k: int = 21, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct canonical k-mers per run, and the exact window count.

    Runs whose reads hold no N-free window keep a row with zeros (outer explode, NULL k-mers).
    """
    w = reads.select("run_accession", F.explode_outer(windows("seq", k)).alias("_w"))
    kmer = F.when(F.instr("_w", "N") == 0, canonical("_w"))
    return w.select("run_accession", kmer.alias("kmer")).groupBy("run_accession").agg(
        F.approx_count_distinct("kmer", rsd).cast("long").alias("distinct_kmers_estimate"),
        F.count("kmer").alias("total_windows"),
    )


def runs_without_contigs(reads: DataFrame, contigs: DataFrame) -> DataFrame:
    per_run = reads.groupBy("run_accession").agg(F.count(F.lit(1)).alias("reads"))
    return per_run.join(contigs.select("run_accession").distinct(), "run_accession", "left_anti")
