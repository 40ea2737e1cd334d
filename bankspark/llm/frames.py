"""Helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankspark.sources.tables import workspace

#: Rows of at most a few dozen bytes that a broadcast may hold.
BROADCAST_ROWS = 500_000


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage with files that survive lost executors, and lets
    several consumers share one computation.
    """
    path = workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``BROADCAST_ROWS`` rows.

    A larger frame comes back as it is, and the join shuffles. ``df`` should be
    cheap to count, for example a materialised table of narrow rows.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= BROADCAST_ROWS else df
