"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(index: DataFrame, limit_rows: int = 2_000_000) -> DataFrame:
    """Mark a lookup table for broadcast when its counted size is within ``limit_rows``.

    A broadcast keeps the large side in its current partitioning, so aggregations keyed like
    that side need no further shuffle. Above the limit the join stays a shuffle join. The table
    is counted and then joined, so pass a materialized one.
    """
    return F.broadcast(index) if index.count() <= limit_rows else index
