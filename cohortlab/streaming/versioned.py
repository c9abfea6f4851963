"""Versioned tables: each update writes a new version and then moves a small pointer.

A reader always sees a complete version; a job stopped mid-write leaves the
pointer at the last complete version, and rerunning the step rewrites the
same version path, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pointer(spark: SparkSession, root: str) -> dict | None:
    """The newest complete pointer, or None.  Each has its own folder and number."""
    try:
        rows = spark.read.option("recursiveFileLookup", "true").text(f"{root.rstrip('/')}/_pointer").collect()
    except AnalysisException:
        return None
    return max((json.loads(r[0]) for r in rows), key=lambda p: p.get("number", 0), default=None)


def write_version(df: DataFrame, root: str, version: int, info: dict | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version`` and point readers at it."""
    path = f"{root.rstrip('/')}/v={version}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_pointer(df.sparkSession, root, dict(info or {}, version=version, path=path))
    return path


def write_pointer(spark: SparkSession, root: str, payload: dict) -> None:
    """Tell readers which complete version to read.

    Earlier pointers stay, so a stop at any moment leaves the last complete one in force.
    """
    number = (read_pointer(spark, root) or {}).get("number", 0) + 1
    spark.createDataFrame([(json.dumps(dict(payload, number=number), sort_keys=True),)], "value string") \
        .coalesce(1).write.text(f"{root.rstrip('/')}/_pointer/{number:08d}-{uuid.uuid4().hex[:8]}")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    pointer = read_pointer(spark, root)
    return spark.read.parquet(pointer["path"]) if pointer else None


def upsert(current: DataFrame | None, incoming: DataFrame, keys: list[str],
           newer: str | None = None) -> DataFrame:
    """Rows of ``incoming`` replace rows of ``current`` with the same keys.

    With ``newer`` (an ordering column), a row only replaces a stored row
    that is not newer than it, and among several incoming rows of one key
    the newest wins, so replaying an old batch is a no-op and a batch may
    span several periods.  The merge is an aggregation by key whose partial
    (map-side) half already keeps one row per key and partition, so no
    key's rows meet in one task beyond one row per input partition.
    """
    if newer is None:
        if current is None:
            return incoming
        return current.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)
    both = incoming.withColumn("__src", F.lit(1))
    if current is not None:
        both = current.withColumn("__src", F.lit(0)).unionByName(both)
    winner = both.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in both.columns if c not in keys]),
                 F.struct(F.col(newer), F.col("__src"))).alias("__row"))
    cols = [c for c in (current if current is not None else incoming).columns if c not in keys]
    return winner.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in cols])
