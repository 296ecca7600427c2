"""Taxonomic profile operators: parse per-chunk profiler lines, merge chunks, reshape.

A profile row is a clade (a '|'-separated lineage such as ``k__Bacteria|p__...|s__...``)
with its relative abundance in percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.sources.named_files import write_text_files

# A decimal number, plain or scientific; anything else ("", "NA", "nan", "1.5d") is missing.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
RANKS = ["domain", "phylum", "class_rank", "order_rank", "family", "genus", "species"]


def lineage_parts(clade: str = "clade_name"):
    return F.split(F.col(clade), "[|]")


def lineage_depth(clade: str = "clade_name"):
    return F.size(lineage_parts(clade))


def profile_lines(raw: DataFrame) -> DataFrame:
    """Profile lines -> ``run_accession, chunk_idx, file_name, clade_name, ncbi_tax_id, value, additional_species``.

    Comment lines (``#...``) are dropped, the run is the file name before ``_chunk_`` and the
    chunk the integer after it. Values that are not decimals are missing.
    """
    text = F.trim(F.col("relative_abundance"))
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return (
        raw.filter(F.col("clade_name").isNotNull() & ~F.col("clade_name").startswith("#"))
        .select(
            F.substring_index("file_name", "_chunk_", 1).alias("run_accession"),
            F.regexp_extract("file_name", r"_chunk_([0-9]+)", 1).try_cast("int").alias("chunk_idx"),
            "file_name",
            "clade_name",
            "ncbi_tax_id",
            value.alias("value"),
            "additional_species",
        )
    )


def parse_chunk_profiles(raw: DataFrame) -> DataFrame:
    """The profile lines that have a value."""
    return profile_lines(raw).filter(F.col("value").isNotNull() & ~F.isnan("value"))


def merge_chunk_profiles(raw: DataFrame, missing: str = "skip") -> DataFrame:
    """Mean relative abundance of each clade over the chunks of its run.

    ``missing="skip"`` averages over the chunks that report the clade; ``missing="zero"``
    counts a chunk without the clade as 0 (mean over all the run's chunks). Rows repeated
    within a file count once. The data is hash-partitioned once on (run, clade); both the
    de-duplication and the mean then run without another shuffle.
    """
    parsed = parse_chunk_profiles(raw).repartition("run_accession", "clade_name")
    once = parsed.groupBy("run_accession", "clade_name", "file_name", "chunk_idx").agg(
        F.max("value").alias("value"), F.max("ncbi_tax_id").alias("ncbi_tax_id")
    )
    merged = once.groupBy("run_accession", "clade_name").agg(
        F.max("ncbi_tax_id").alias("ncbi_tax_id"),
        F.avg("value").alias("relative_abundance"),
        F.sum("value").alias("_sum"),
        F.count("value").cast("int").alias("n_chunks"),
    )
    if missing == "zero":
        chunks = parse_chunk_profiles(raw).groupBy("run_accession").agg(F.count_distinct("chunk_idx").alias("_chunks"))
        merged = merged.join(chunks, "run_accession").withColumn("relative_abundance", F.col("_sum") / F.col("_chunks")).drop("_chunks")
    elif missing != "skip":
        raise ValueError("missing must be 'skip' or 'zero'")
    return merged.drop("_sum")


def profile_chunk_counts(raw: DataFrame) -> DataFrame:
    """Distinct chunks with at least one parsed value, per run."""
    return (
        parse_chunk_profiles(raw)
        .groupBy("run_accession")
        .agg(F.count_distinct("chunk_idx").alias("profile_chunks"))
    )


def rank_normalized_profiles(merged: DataFrame) -> DataFrame:
    """Share of each clade among the run's clades of the same depth (UNKNOWN left out)."""
    known = merged.filter(F.col("clade_name") != "UNKNOWN").withColumn("depth", lineage_depth().cast("int"))
    totals = known.groupBy("run_accession", "depth").agg(F.sum("relative_abundance").alias("_total"))
    return known.join(totals, ["run_accession", "depth"]).select(
        "run_accession", "clade_name", "depth",
        F.try_divide(F.col("relative_abundance"), F.when(F.col("_total") != 0, F.col("_total"))).alias("share"),
    )


def split_lineage(clades: DataFrame) -> DataFrame:
    """Seven rank columns per distinct clade, prefixes kept, NULL below the clade's depth."""
    distinct = clades.filter(F.col("clade_name").isNotNull() & ~F.col("clade_name").startswith("#")).select("clade_name").distinct()
    parts = lineage_parts()
    return distinct.select(
        "clade_name",
        F.size(parts).cast("int").alias("depth"),
        *[F.get(parts, i).alias(name) for i, name in enumerate(RANKS)],
    )


def species_rows(merged: DataFrame) -> DataFrame:
    """Clades of exactly seven ranks ending in a species (``s__``); adds ``species``."""
    parts = lineage_parts()
    return merged.filter((F.size(parts) == 7) & F.get(parts, 6).startswith("s__")).withColumn(
        "species", F.get(parts, 6)
    )


def write_sample_profiles(merged: DataFrame, path: str) -> None:
    """Write one text profile ``<path>/<run>_profile.txt`` per run: four comment lines, then ``clade, 0, abundance`` rows.

    Each run's lines are sorted by a key so the comment lines come first.
    """
    header_lines = [
        "#merged taxonomic profile",
        "#mean relative abundance over the run's chunks",
        None,  # sample line, filled per run
        "#clade_name\tNCBI_tax_id\trelative_abundance",
    ]
    runs = merged.select("run_accession").distinct()
    headers = runs.select(
        "run_accession",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_k"),
                        F.lit("").alias("_clade"),
                        (F.concat(F.lit("#SampleID\t"), F.col("run_accession")) if line is None else F.lit(line)).alias("value"),
                    )
                    for i, line in enumerate(header_lines)
                ]
            )
        ).alias("h"),
    ).select("run_accession", "h.*")
    body = merged.select(
        "run_accession",
        F.lit(len(header_lines)).alias("_k"),
        F.col("clade_name").alias("_clade"),
        F.concat_ws("\t", "clade_name", F.lit("0"), F.col("relative_abundance").cast("string")).alias("value"),
    )
    lines = headers.unionByName(body).withColumn("file", F.concat("run_accession", F.lit("_profile.txt")))
    write_text_files(lines.repartition("file").sortWithinPartitions("file", "_k", "_clade"), path)


def run_values(df: DataFrame, column: str = "run_accession") -> list[str]:
    """Sorted distinct run ids for use as pivot columns."""
    return [r[0] for r in df.select(column).distinct().orderBy(column).collect()]


def pivot_wide(long: DataFrame, index: list[str], column: str, value: str, values: list[str],
               suffix: str = "") -> DataFrame:
    """Long -> wide with the pivot values passed explicitly (no extra job to discover them)."""
    wide = long.groupBy(*index).pivot(column, values).agg(F.first(value))
    return wide.select(*index, *[F.col(f"`{v}`").alias(f"{v}{suffix}") for v in values])


def write_abundance_table(merged: DataFrame, path: str, suffix: str = "_profile", cells_per_file: int = 20_000_000) -> None:
    """Write merged profiles as a wide table: ``clade_name``, ``NCBI_tax_id``, then one ``<run><suffix>`` column per run.

    Tab-separated files, each with the header; the number of files follows the number of cells. A clade is one
    line, put together from its present runs in order, with 0.0 for each run between them. So only measured cells are
    shuffled, and no DataFrame has a column per run. Tabs and line breaks inside names become spaces.
    """
    def field(text):
        return F.coalesce(F.regexp_replace(text, "[\t\r\n]", " "), F.lit(""))

    merged = merged.filter(F.col("run_accession").isNotNull())
    sizes = merged.agg(F.count_distinct("run_accession").alias("runs"), F.count_distinct("clade_name").alias("clades")).first()
    n_files = max(1, -(-sizes["runs"] * sizes["clades"] // cells_per_file))
    runs = dense_index(merged, "run_accession")

    names = F.transform(F.sort_array("_runs"), lambda run: F.concat(F.lit("\t"), field(run), F.lit(suffix)))
    header = merged.agg(F.collect_set("run_accession").alias("_runs")).select(
        F.explode(F.sequence(F.lit(0), F.lit(n_files - 1))).alias("_file"), F.lit(None).cast("string").alias("clade_name"),
        F.concat(F.lit("clade_name\tNCBI_tax_id"), F.array_join(names, "")).alias("value"),
    )

    clades = merged.join(runs, "run_accession").groupBy("clade_name").agg(
        F.max("ncbi_tax_id").alias("_tax"),
        F.sort_array(F.collect_list(F.struct("_ci", F.coalesce("relative_abundance", F.lit(0.0)).alias("value")))).alias("_cells"),
    )

    def with_gap(cell, i):
        before = F.coalesce(F.get("_cells", i - 1)["_ci"], F.lit(-1))
        return F.concat(F.repeat(F.lit("\t0.0"), cell["_ci"] - before - 1), F.lit("\t"), cell["value"].cast("string"))

    rest = F.repeat(F.lit("\t0.0"), F.lit(sizes["runs"] - 1) - F.element_at("_cells", -1)["_ci"])
    lines = clades.select(
        F.pmod(F.xxhash64("clade_name"), F.lit(n_files)).cast("int").alias("_file"), "clade_name",
        F.concat(field("clade_name"), F.lit("\t"), field("_tax"), F.array_join(F.transform("_cells", with_gap), ""), rest).alias("value"),
    )
    table = header.unionByName(lines).withColumn("file", F.format_string("part-%05d.tsv", "_file"))
    write_text_files(table.repartition("file").sortWithinPartitions("file", F.asc_nulls_first("clade_name")), path)


def melt_abundance(table: DataFrame, suffix: str = "_profile") -> DataFrame:
    """Lines of a wide table (``columns``, ``cells``) -> ``clade_name, run_accession, value``, a row per run column.

    Empty cells and cells that are no numbers are NULL.
    """
    cell = F.explode(F.arrays_zip("columns", "cells")).alias("cell")
    name = F.col("cell.columns")
    return table.select(F.get("cells", F.array_position("columns", "clade_name").cast("int") - 1).alias("clade_name"), cell).filter(
        name.endswith(suffix)
    ).select(
        "clade_name",
        F.expr(f"left(cell.columns, length(cell.columns) - {len(suffix)})").alias("run_accession"),
        F.col("cell.cells").try_cast("double").alias("value"),
    )


def dense_index(keys: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` numbered 0..m-1 in byte order (the key dimension is small)."""
    distinct = keys.select(column).distinct()
    return distinct.withColumn("_ci", (F.row_number().over(Window.orderBy(column)) - 1).cast("int"))


def zero_fill(values: DataFrame, rows: DataFrame, row_key: str, col_keys: DataFrame, col_key: str,
              value_col: str) -> DataFrame:
    """Every (row, column) cell, with ``value_col`` 0 where ``values`` has no entry.

    The distinct columns are one array (a scalar subquery, so no separate job runs), which is exploded for each row; the
    sparse values are then left-joined. The size is the product the caller asked for: rows x distinct columns. Files of
    sparse values are far smaller than their rows in memory, so the join always sorts and never broadcasts.
    """
    columns = col_keys.select(F.struct(col_key).alias("_c")).distinct().agg(F.collect_list("_c")).scalar()
    grid = rows.withColumn("_c", F.explode(columns)).withColumn(col_key, F.col(f"_c.{col_key}")).drop("_c")
    return grid.join(values.select(row_key, col_key, value_col).hint("merge"), [row_key, col_key], "left").fillna(0.0, [value_col])
