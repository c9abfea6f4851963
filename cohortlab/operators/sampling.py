"""Seeded, reproducible samples: whole cohorts, and capped per-group review sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols) -> F.Column:
    """A 64-bit hash of the seed and key columns: a reproducible random order."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_periods(df: DataFrame, n: int = 5, seed: int = 42, period: str = "year") -> DataFrame:
    """All rows of min(n, distinct periods) periods chosen by a seeded hash order."""
    periods = df.select(period).distinct()
    chosen = periods.orderBy(seeded_hash(seed, period), period).limit(n)
    return df.join(F.broadcast(chosen), period, "left_semi")


def capped_group_sample(df: DataFrame, group: str = "position_group", per_group: int = 500,
                        total: int = 1000, min_group: int = 30, seed: int = 42,
                        keys=("player_id", "year")) -> DataFrame:
    """At most ``per_group`` rows of each group with at least ``min_group`` rows (null groups
    skipped), then at most ``total`` overall, all chosen by a seeded hash order.

    The per-group cut is a rank filter that Spark applies per partition before
    the shuffle, and the overall cut is a top-k, so no group is gathered whole.
    """
    keys = list(keys)
    rows = df.where(F.col(group).isNotNull()).withColumn("__h", seeded_hash(seed, *keys))
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_group)
    w = Window.partitionBy(group).orderBy("__h", *keys)
    capped = rows.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= per_group)
    kept = capped.join(sizes.select(group), group, "left_semi")
    return kept.orderBy("__h", *keys).limit(total).drop("__h", "__r")
