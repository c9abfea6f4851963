"""Intermediate tables in shared storage, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import fresh_location

BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    This cuts the lineage at a table that every executor can read, so a lost
    executor costs only the tasks that ran on it.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hinted(keys: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Narrow key rows with a broadcast hint if they are few; else a shuffled join is left to Spark."""
    return F.broadcast(keys) if keys.limit(most_rows + 1).count() <= most_rows else keys


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column; Spark compares names without case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
