"""Gene-function operators: contigs, open reading frames, translation and annotation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metacohort.functions.sequence import codons, count_of, revcomp
from metacohort.operators.joins import broadcast_if_small
from metacohort.operators.profiles import zero_fill
from metacohort.operators.stats import benjamini_hochberg, species_anova
from metacohort.session import cut_lineage, spread
from metacohort.sources.named_files import write_text_files

PROTEIN = ["run_accession", "protein_id"]
# Standard genetic code (NCBI table 1): amino acids for codons in TCAG order, '*' = stop.
_BASES = "TCAG"
_AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
CODON_TABLE = {"".join(c): aa for c, aa in zip(product(_BASES, repeat=3), _AMINO_ACIDS)}


def codon_map():
    return F.create_map(*[F.lit(x) for kv in sorted(CODON_TABLE.items()) for x in kv])


def parse_contigs(raw: DataFrame) -> DataFrame:
    """``run_accession, contig_id, coverage, length, seq`` for every distinct FASTA record."""
    once = raw.dropDuplicates(["file_name", "header"])
    return once.select(
        F.substring_index("file_name", "/", 1).alias("run_accession"),
        F.regexp_extract("header", r"^>?(\S+)", 1).alias("contig_id"),
        F.regexp_extract("header", r"multi=(\S+)", 1).try_cast("double").alias("coverage"),
        F.length("seq").cast("int").alias("length"),
        F.upper("seq").alias("seq"),
    )


def load_contigs(raw: DataFrame, min_length: int = 500) -> DataFrame:
    return parse_contigs(raw).filter(F.col("length") >= min_length)


def assembly_stats(raw: DataFrame, min_length: int = 500) -> DataFrame:
    """Per-run contig count, total and longest length, N50, long contigs and N share.

    N50 is found from a per-run histogram of lengths, so the ordered pass touches one row per
    distinct length rather than one per contig.
    """
    contigs = parse_contigs(raw)
    base = contigs.groupBy("run_accession").agg(
        F.count(F.lit(1)).alias("contigs"),
        F.sum("length").alias("total_length"),
        F.max("length").alias("max_length"),
        F.count_if(F.col("length") >= min_length).alias("contigs_500"),
        F.sum(count_of("seq", "N")).alias("n_bases"),
    )
    hist = contigs.groupBy("run_accession", "length").agg(F.sum("length").alias("held"))
    w = Window.partitionBy("run_accession").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("held").over(w)).join(base.select("run_accession", "total_length"), "run_accession")
    n50 = cum.filter(F.col("cum") * 2 >= F.col("total_length")).groupBy("run_accession").agg(F.max("length").alias("n50"))
    return base.join(n50, "run_accession", "left").select(
        "run_accession", "contigs", F.col("total_length").cast("long"), F.col("max_length").cast("int"),
        F.col("n50").cast("int"), "contigs_500",
        F.when(F.col("total_length") > 0, F.col("n_bases") / F.col("total_length")).alias("n_share"),
    )


def find_orfs(contigs: DataFrame, min_nt: int = 90) -> DataFrame:
    """ORFs on both strands: first ATG after the previous stop through the next stop.

    Each of the six frames is translated in one pass (codons split by a regex, looked up in a
    64-entry map, unknown codons -> 'X'). Splitting the translation at stops gives the
    segments; a segment with an 'M' and a closing stop is an ORF. Segment offsets are running
    sums of segment lengths within the contig's frame.
    Returns forward-strand 1-based coordinates and the protein (stop omitted).
    """
    cmap = codon_map()
    L = F.col("length")
    strands = F.explode(F.array(
        F.struct(F.lit("+").alias("strand"), F.col("seq").alias("s")),
        F.struct(F.lit("-").alias("strand"), revcomp("seq").alias("s")),
    ))
    frames = spread(contigs, "run_accession", "contig_id").select(
        "run_accession", "contig_id", "length", strands.alias("st")).select(
        "run_accession", "contig_id", "length", "st.strand", "st.s", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("frame")
    )
    prot = F.array_join(F.transform(codons("s", "frame"), lambda c: F.coalesce(F.element_at(cmap, c), F.lit("X"))), "")
    segs = frames.select("run_accession", "contig_id", "length", "strand", "frame", F.split(prot, "[*]", -1).alias("segs"))
    exploded = segs.select(
        "run_accession", "contig_id", "length", "strand", "frame", F.size("segs").alias("n_segs"),
        F.posexplode("segs").alias("j", "seg"),
    )
    # Codon offset of each segment: the lengths (plus one stop) of the segments before it. The
    # contigs are hash-partitioned by (run, contig), so this window adds no shuffle.
    before = Window.partitionBy("run_accession", "contig_id", "strand", "frame").orderBy("j").rowsBetween(
        Window.unboundedPreceding, -1)
    exploded = exploded.withColumn("off", F.coalesce(F.sum(F.length("seg") + 1).over(before), F.lit(0)))
    exploded = exploded.filter((F.col("j") < F.col("n_segs") - 1) & (F.instr("seg", "M") > 0)).select(
        "run_accession", "contig_id", "length", "strand", "frame", F.struct("seg", "off").alias("z"))
    m = F.instr("z.seg", "M")
    start_codon = F.col("z.off") + m - 1
    stop_codon = F.col("z.off") + F.length("z.seg")
    local_start = F.col("frame") + start_codon * 3 + 1
    local_end = F.col("frame") + stop_codon * 3 + 3
    orfs = exploded.select(
        "run_accession", "contig_id", "strand",
        F.when(F.col("strand") == "+", local_start).otherwise(L - local_end + 1).cast("int").alias("start"),
        F.when(F.col("strand") == "+", local_end).otherwise(L - local_start + 1).cast("int").alias("end"),
        F.substring("z.seg", m, 1 << 30).alias("protein"),
    ).withColumn("length", (F.col("end") - F.col("start") + 1).cast("int"))
    return orfs.filter(F.col("length") >= min_nt)


def translate_orfs(orfs: DataFrame) -> DataFrame:
    """Protein per ORF with ``protein_id = contig_id_<rank by start, '+' first>``."""
    w = Window.partitionBy("run_accession", "contig_id").orderBy("start", "strand")
    return orfs.withColumn("_rank", F.row_number().over(w)).select(
        "run_accession",
        F.concat_ws("_", "contig_id", F.col("_rank").cast("string")).alias("protein_id"),
        "contig_id", "strand", "start", "end", "protein",
        F.length("protein").cast("int").alias("aa_length"),
    )


def peptide_kmers(protein: str, k: int = 5):
    """Distinct k-letter substrings of a protein that contain no 'X'."""
    w = F.regexp_extract_all(F.col(protein), F.lit("(?=(.{%d}))" % k), 1)
    return F.array_distinct(F.filter(w, lambda x: F.instr(x, "X") == 0))


def reference_kmers(orthologs: DataFrame, k: int = 5) -> DataFrame:
    """``seed_id, kmer``: distinct peptide k-mers of each reference protein."""
    return spread(orthologs, "seed_id").select("seed_id", F.explode(peptide_kmers("protein", k)).alias("kmer"))


def shared_kmers(kmers: DataFrame, index: DataFrame, on: Sequence[str] = ("kmer",)) -> DataFrame:
    """``score`` of every protein and reference that share a k-mer: the number they share."""
    return kmers.join(index, list(on)).groupBy(*PROTEIN, "seed_id").agg(F.count(F.lit(1)).alias("score"))


def leading_scores(kmers: DataFrame, index: DataFrame, probes: int = 16, list_part: int = 1000) -> DataFrame:
    """As :func:`shared_kmers`, but only for references that may be a protein's best, without reading its most common k-mers.

    The references of a protein's ``probes`` rarest k-mers give one with a known score s. A better one shares at least
    s - s // 2 k-mers outside the protein's s // 2 most common, so those are looked up only in the references found without
    them. A k-mer's list of references is joined in parts of about ``list_part``, so no common k-mer is one large key.
    """
    # At most (letters of the alphabet) ** k rows.
    sizes = broadcast_if_small(cut_lineage(index.groupBy("kmer").agg(F.count(F.lit(1)).alias("references"))), 5_000_000)
    parts = F.ceil(F.col("references") / list_part)
    lists = cut_lineage(index.join(sizes, "kmer").select("kmer", "seed_id", F.pmod(F.xxhash64("seed_id"), parts).alias("part")))
    references = cut_lineage(index.groupBy("seed_id").agg(F.collect_list("kmer").alias("seed_kmers")))
    rare_first = F.sort_array(F.collect_list(F.struct("references", "kmer", parts.alias("parts"))))
    known = cut_lineage(kmers.join(sizes, "kmer").groupBy(*PROTEIN).agg(rare_first.alias("kmers")))

    def found(proteins: DataFrame, read: Column) -> DataFrame:
        rows = proteins.select(*PROTEIN, F.explode(read).alias("k")).select(
            *PROTEIN, "k.kmer", F.explode(F.sequence(F.lit(0).cast("long"), F.col("k.parts") - 1)).alias("part"))
        return shared_kmers(rows, lists, ["kmer", "part"])

    first = best_reference(found(known, F.slice("kmers", 1, probes))).drop("score")
    score = F.size(F.array_intersect(F.col("kmers.kmer"), F.col("seed_kmers")))
    bounded = cut_lineage(first.join(known, PROTEIN).join(references, "seed_id").select(*PROTEIN, "kmers", score.alias("least")))
    skipped = F.floor(F.col("least") / 2).cast("int")
    read = F.size("kmers") - skipped
    candidates = found(bounded, F.slice("kmers", F.lit(1), read)).join(
        bounded.select(*PROTEIN, (F.col("least") - skipped).alias("enough"), F.slice(F.col("kmers.kmer"), read + 1, skipped).alias("common")), PROTEIN)
    return candidates.filter(F.col("score") >= F.col("enough")).join(references, "seed_id").select(
        *PROTEIN, "seed_id", (F.col("score") + F.size(F.array_intersect("common", "seed_kmers"))).alias("score"))


def best_reference(scores: DataFrame) -> DataFrame:
    """The reference with the highest ``score`` for each protein, ties to the smaller ``seed_id``."""
    best = scores.groupBy(*PROTEIN).agg(F.min(F.struct((-F.col("score")).alias("neg_score"), "seed_id")).alias("b"))
    return best.select(*PROTEIN, "b.seed_id", (-F.col("b.neg_score")).alias("score"))


def annotate_proteins(proteins: DataFrame, orthologs: DataFrame, k: int = 5, broadcast_rows: int = 2_000_000) -> DataFrame:
    """Best reference protein per predicted protein by shared distinct peptide k-mers.

    Score = distinct shared k-mers; best = highest score, ties to the smaller ``seed_id``.
    Proteins without any shared k-mer keep NULL annotation. References with more than ``broadcast_rows`` k-mers
    together are searched by :func:`leading_scores`. ``proteins`` is read twice; pass a written table.
    """
    kmers = spread(proteins, *PROTEIN).select(*PROTEIN, F.explode(peptide_kmers("protein", k)).alias("kmer"))
    index = cut_lineage(reference_kmers(orthologs, k))
    scores = shared_kmers(kmers, F.broadcast(index)) if index.count() <= broadcast_rows else leading_scores(kmers, index)
    annotated = best_reference(scores).join(
        orthologs.select("seed_id", "ortholog_group", "description", "cog_category", "preferred_name"), "seed_id", "left"
    )
    return proteins.select(*PROTEIN).join(annotated, PROTEIN, "left").select(
        *PROTEIN, "seed_id", F.col("score").cast("long"), "ortholog_group", "description", "cog_category", "preferred_name",
    )


def write_fasta(df: DataFrame, id_col: str, seq_col: str, path: str, partition_col: str = "run_accession",
                suffix: str = ".fa", records_per_file: int = 1_000_000) -> None:
    """Write ``>id`` + sequence records to ``<path>/<value><suffix>`` for each value of ``partition_col``.

    A value with more than ``records_per_file`` records gets several files, the further ones named
    ``<value>_part_<i><suffix>``, so that no task has to write an unusually large one alone.
    """
    parts = df.groupBy(F.col(partition_col).alias("_value")).agg(F.ceil(F.count(F.lit(1)) / records_per_file).alias("_parts"))
    part = F.pmod(F.xxhash64(id_col), F.col("_parts"))
    name = F.concat(partition_col, F.when(part > 0, F.concat(F.lit("_part_"), part)).otherwise(""), F.lit(suffix))
    records = df.join(parts, F.col(partition_col) == F.col("_value")).select(
        name.alias("file"), F.col(id_col).alias("_id"), F.concat(F.lit(">"), F.col(id_col), F.lit("\n"), F.col(seq_col)).alias("value")
    )
    write_text_files(records.repartition("file").sortWithinPartitions("file", "_id"), path)


def function_links(annotations: DataFrame) -> DataFrame:
    """Ortholog groups that lie together on contigs: ``ortholog_a < ortholog_b``, the contigs and runs where they do.

    Several proteins of one group on a contig count once. Pairs are formed within a contig only and counted per run first.
    """
    found = annotations.filter(F.col("ortholog_group").isNotNull()).groupBy("run_accession", "contig_id").agg(
        F.sort_array(F.collect_set("ortholog_group")).alias("groups"))
    first = found.select("run_accession", "groups", F.posexplode("groups").alias("i", "ortholog_a"))
    pairs = first.select("run_accession", "ortholog_a", F.explode(F.slice("groups", F.col("i") + 2, F.size("groups"))).alias("ortholog_b"))
    per_run = pairs.groupBy("ortholog_a", "ortholog_b", "run_accession").agg(F.count(F.lit(1)).alias("contigs"))
    return per_run.groupBy("ortholog_a", "ortholog_b").agg(F.sum("contigs").alias("contigs"), F.count(F.lit(1)).alias("runs"))


def function_shares(annotations: DataFrame, runs_in: DataFrame) -> DataFrame:
    """``run_accession, sample_title, ortholog_group, share``: each group's share of a run's annotated proteins, 0 where absent.

    Runs without an annotated protein are left out. ``annotations`` is read several times; pass a written table.
    """
    counts = annotations.filter(F.col("ortholog_group").isNotNull()).groupBy("run_accession", "ortholog_group").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts.hint("merge").join(runs_in, "run_accession"))
    totals = counts.groupBy("run_accession", "sample_title").agg(F.sum("n").alias("total"))
    shares = counts.join(totals.drop("sample_title"), "run_accession").select(
        "run_accession", "ortholog_group", (F.col("n") / F.col("total")).alias("share"))
    return zero_fill(shares, totals.drop("total"), "run_accession", shares, "ortholog_group", "share")


def function_differences(shares: DataFrame, titles: dict[str, str]) -> DataFrame:
    """Analysis of variance of each ortholog group's shares across the disease groups, adjusted for the number of tests.

    ``titles`` maps ``sample_title`` to the name of the column with that group's mean share, NULL if it has no run.
    """
    means = shares.groupBy("ortholog_group").agg(
        *[F.avg(F.when(F.col("sample_title") == title, F.col("share"))).alias(name) for title, name in titles.items()])
    tests = species_anova(shares, "share", item="ortholog_group", least_within=1e-12).select("ortholog_group", "f_value", "p_value")
    return benjamini_hochberg(cut_lineage(means.join(tests, "ortholog_group")))
