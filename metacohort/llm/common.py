"""Column selection and text patterns shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Select columns by exact name under new names, e.g. ``pick(docs, id="doc_id")``.

    Columns are addressed by position, so names that differ only in case or equal an operator's
    own columns never clash.
    """
    by_position = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return by_position.select(*[F.col(f"_{df.columns.index(old)}").alias(new) for new, old in columns.items()])


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def send_small_batches(spark: SparkSession, megabytes: int = 4) -> None:
    """Bound what Spark sends to a Python worker at once, so that its memory does not depend on how long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", megabytes << 20)
