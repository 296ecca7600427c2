"""File readers keep every record in place. The file contents are made up for the tests."""

from __future__ import annotations

import gzip

import pytest
from metacohort.streaming.common import table_stream


def test_a_table_folder_can_be_streamed(spark, tmp_path):
    source = spark.range(10)
    source.repartition(3).write.parquet(str(tmp_path / "t.parquet"))
    query = table_stream(spark, str(tmp_path), source.schema, "t.parquet").writeStream.format("memory").queryName("streamed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("streamed").count() == 10
