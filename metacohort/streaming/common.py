"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metacohort.sources import versioned

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (e.g. every read key seen) off the JVM heap, unless configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def table_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table: ``file_glob`` selects files, or folders of part files, inside ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may match a single file too.
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob[:-1]}[{file_glob[-1]}]")


def run_to_table(stream: DataFrame, table_root: str, checkpoint: str, output_mode: str,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame], available_now: bool = True):
    """Commit each micro-batch into the versioned table ``table_root`` (version = batch id + 1)."""
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        versioned.upsert(spark, table_root, batch, merge, version=batch_id + 1)

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(commit_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
