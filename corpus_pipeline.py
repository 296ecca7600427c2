"""From raw documents to token ids: language, exact copies, near copies, source mix, tokens.

Each stage takes the documents its predecessor kept and returns documents; the last one returns tokens.
Between stages the documents are written to the shared checkpoint folder and read again, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.llm import byte_bpe, exact_dedup, language_id, near_dedup, source_mix
from metacohort.llm.common import send_small_batches
from metacohort.session import cut_lineage


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents know; null texts and texts without a letter go."""
    send_small_batches(spark)
    return language_id.keep_known_languages(docs, language_id.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of every group of equal texts. Null and empty texts are one group."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of every component of near duplicates, linked from a similarity of 80 per cent.

    Texts without words have no duplicates and stay.
    """
    send_small_batches(spark)
    return near_dedup.drop_near_duplicates(docs, least=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take words from every source up to its target. Texts without words are never taken."""
    send_small_batches(spark)
    return source_mix.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they stand for: ``doc_id``, ``n_tokens``, ``ids``, ``decoded``.

    A null text has no tokens.
    """
    send_small_batches(spark)
    rank_file = os.environ["TOKENIZER_DIR"] + "/byte_bpe_multi_50k.tiktoken"
    return byte_bpe.encode_documents(docs, rank_file, decode=True).select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
