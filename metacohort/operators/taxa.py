"""Marker-based taxonomic profiling of reads.

A canonical k-mer is informative when it occurs in the markers of exactly one species. Each
read goes to the species with most informative hits (ties to the smaller clade name); the
per-chunk read counts, divided by each species' total marker length and scaled to 100, are
summed up every prefix of the lineage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from metacohort.operators.kmers import joined_codes, look_up, lookup_table, packed, whole_windows
from metacohort.operators.reads import explode_kmers
from metacohort.session import spread


def numbered_species(markers: DataFrame) -> DataFrame:
    """``clade_name, species_no``: the species of a marker set, numbered in the order of their names.

    Hits carry the number in place of the lineage, which is some hundred letters long.
    """
    return markers.select("clade_name").distinct().withColumn("species_no", F.row_number().over(Window.orderBy("clade_name")))


def informative_kmers(markers: DataFrame, k: int = 21) -> DataFrame:
    """``kmer, species_no`` for k-mers found in the markers of exactly one species.

    The marker table is spread over tasks by ``marker_id`` before its k-mers are exploded (a
    reference database often arrives as a few large files).
    """
    numbered = markers.join(numbered_species(markers), "clade_name")
    km = explode_kmers(spread(numbered, "marker_id").withColumn("seq", F.upper("seq")), "seq", k, ["species_no"])
    return km.groupBy("kmer").agg(
        F.min("species_no").alias("species_no"), F.max("species_no").alias("_other")
    ).filter(F.col("species_no") == F.col("_other")).drop("_other")


def marker_lengths(markers: DataFrame) -> DataFrame:
    """``clade_name, marker_length, species_no`` of every species."""
    return markers.groupBy("clade_name").agg(F.sum(F.length("seq")).alias("marker_length")).join(numbered_species(markers), "clade_name")


def assignment_accuracy(reads: DataFrame, origins: DataFrame, markers: DataFrame, informative: DataFrame, k: int = 21) -> DataFrame:
    """Per run, how many reads of known origin are assigned to a species, and to the right one.

    ``origins`` names the marker that each read was cut from (``run_accession, read_idx, marker_id``). Reads that
    are not assigned count as wrong in ``accuracy`` and are left out of ``assigned_accuracy``.
    """
    key = ["run_accession", "read_idx"]
    species = markers.select("marker_id", "clade_name").distinct().join(numbered_species(markers), "clade_name")
    truth = origins.select(*key, "marker_id").distinct().join(species, "marker_id").select(*key, F.col("species_no").alias("true_no"))
    found = assign_reads(reads.join(truth, key), informative, k, (*key, "true_no"), unassigned=True)
    per_run = found.groupBy("run_accession").agg(
        F.count(F.lit(1)).alias("reads"), F.count("species_no").alias("assigned"), F.count_if(F.col("species_no") == F.col("true_no")).alias("correct")
    )
    return per_run.withColumn("accuracy", F.col("correct") / F.col("reads")).withColumn("assigned_accuracy", F.try_divide("correct", "assigned"))


def assign_reads(reads: DataFrame, informative: DataFrame, k: int = 21, keys: tuple[str, ...] = ("run_accession", "chunk_idx", "read_idx"),
                 unassigned: bool = False, lookup_rows: int = 2_000_000) -> DataFrame:
    """Best ``species_no`` per read: most informative k-mer positions, ties to the smaller clade name.

    ``keys`` name a read, whose ``seq`` is upper case. With ``unassigned``, reads without an informative k-mer have NULL. Up to
    ``lookup_rows`` informative k-mers go to every task as a hash table of numbers, and reads are not shuffled; more are joined.
    """
    if k <= 31:
        table = _packed_index(informative, k).limit(lookup_rows + 1).toPandas()
        if len(table) <= lookup_rows:
            found = _look_up(reads, table["kmer"].to_numpy(np.uint64), table["species_no"].to_numpy(np.int32), k, keys)
            return found if unassigned else found.filter("species_no IS NOT NULL")
    hits = explode_kmers(reads, "seq", k, list(keys)).join(informative, "kmer")
    per_species = hits.groupBy(*keys, "species_no").agg(F.count(F.lit(1)).alias("hits"))
    best = per_species.groupBy(*keys).agg(F.min(F.struct((-F.col("hits")).alias("neg_hits"), F.col("species_no").alias("species_no"))).alias("b"))
    best = best.select(*keys, F.col("b.species_no").alias("species_no"))
    return reads.select(*keys).join(best, list(keys), "left") if unassigned else best


def _packed_index(informative: DataFrame, k: int) -> DataFrame:
    """``kmer, species_no`` with k-mers as packed numbers; those with other letters than A, C, G and T are left out."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, begins = joined_codes(batch.column(0))
            if len(begins) and len(codes) >= k:
                known = whole_windows(codes, k)[begins]
                kmers = packed(codes, k)[begins[known]].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(kmers), batch.column(1).filter(pa.array(known))], ["kmer", "species_no"])

    return informative.select("kmer", "species_no").mapInArrow(pack, "kmer long, species_no int")


def _look_up(reads: DataFrame, kmers: np.ndarray, species: np.ndarray, k: int, keys: tuple[str, ...], at_once: int = 2000) -> DataFrame:
    """``keys`` and the best ``species_no`` of every read, NULL without a hit."""
    shared = reads.sparkSession.sparkContext.broadcast(lookup_table(kmers, species))

    def best(texts: pa.Array) -> pa.Array:
        codes, begins = joined_codes(texts)
        found = np.full(len(texts), -1, np.int32)
        window = np.flatnonzero(whole_windows(codes, k)) if len(codes) >= k else np.zeros(0, int)
        if len(window):
            hit, species = look_up(packed(codes, k)[window], *shared.value)
            read = np.searchsorted(begins, window[hit], "right") - 1
            pairs, n = np.unique(read << 32 | species, return_counts=True)
            # The last entry of a read wins: most hits, then the smallest number.
            rank = np.lexsort((-pairs, n, pairs >> 32))
            found[pairs[rank] >> 32] = pairs[rank] & 0xFFFFFFFF
        return pa.array(found, mask=found < 0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], best(part.column(len(keys)))], [*keys, "species_no"])

    chosen = reads.select(*keys, F.coalesce("seq", F.lit("")).alias("seq"))
    return chosen.mapInArrow(assign, StructType(chosen.schema.fields[:-1]).add("species_no", IntegerType()))


def lineage_prefixes(clade: str = "clade_name"):
    """ARRAY of every prefix of a lineage: one to all of its ranks."""
    parts = F.split(F.col(clade), "[|]")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda d: F.array_join(F.slice(parts, 1, d), "|"))


def chunk_profiles(assigned: DataFrame, lengths: DataFrame) -> DataFrame:
    """Relative abundance (percent) of every clade per run and chunk. ``lengths`` come from :func:`marker_lengths`."""
    counts = assigned.groupBy("run_accession", "chunk_idx", "species_no").agg(F.count(F.lit(1)).alias("n"))
    w = counts.join(lengths, "species_no").withColumn("w", F.col("n") / F.col("marker_length"))
    totals = w.groupBy("run_accession", "chunk_idx").agg(F.sum("w").alias("_tot"))
    scaled = w.join(totals, ["run_accession", "chunk_idx"]).withColumn("pct", 100 * F.col("w") / F.col("_tot"))
    return (
        scaled.select("run_accession", "chunk_idx", F.explode(lineage_prefixes()).alias("clade_name"), "pct")
        .groupBy("run_accession", "chunk_idx", "clade_name")
        .agg(F.sum("pct").alias("relative_abundance"))
        .filter(F.col("relative_abundance") > 0)
    )


def profile_taxa(reads_with_chunks: DataFrame, markers: DataFrame, k: int = 21,
                 index: DataFrame | None = None) -> DataFrame:
    """Per-chunk clade profile; ``index`` is a prebuilt :func:`informative_kmers` table if given."""
    informative = index if index is not None else informative_kmers(markers, k)
    assigned = assign_reads(reads_with_chunks, informative, k)
    return chunk_profiles(assigned, marker_lengths(markers))
