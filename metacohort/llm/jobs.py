"""Corpus jobs over a folder of parquet tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.llm import byte_bpe, collocations, exact_dedup, language_id, near_dedup, quality_rules, repeated_passages, source_mix, token_files, warc_archive, word_passages
from metacohort.llm.common import read


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, and which row of each stays."""
    return exact_dedup.exact_copies(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements of every document and the verdict of the current policy."""
    ledger = quality_rules.quality_ledger(read(spark, data_dir, "documents"))
    base = quality_rules.mask(("few_words", "repeated_words"))
    return quality_rules.apply_policy(ledger).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(base) != 0).alias("base_failed"), "kept", "failures",
    )


def tokenizer_folder() -> str:
    """Folder of the vocabulary files, from TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, with digests of the ids and of the decoded text."""
    return byte_bpe.token_digests(read(spark, data_dir, "documents"), f"{tokenizer_folder()}/byte_bpe_multi_50k.tiktoken")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the written token files, and the checksum of its ids."""
    return token_files.token_file_index(read(spark, data_dir, "documents"), f"{tokenizer_folder()}/word_bpe_49k.json")


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents that the language profiles never see."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from profiles of the documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    languages = language_id.fit_languages(docs.filter(~F.coalesce(held_out(), F.lit(False))))
    return language_id.predict_languages(docs, languages).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return source_mix.taken_words(source_mix.mix_sources(read(spark, data_dir, "documents")))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list their captures by URL and time, read back."""
    pages = read(spark, data_dir, "pages")
    captures = warc_archive.capture_histories(warc_archive.write_archives(pages), warc_archive.range_bounds(pages))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus."""
    cut = repeated_passages.remove_repeated_passages(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents, and which document of each stays."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"), least=85)


def words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the word passages that stand earlier in the corpus."""
    cut = word_passages.remove_repeated_words(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.strongest(collocations.collocations(read(spark, data_dir, "documents")))
