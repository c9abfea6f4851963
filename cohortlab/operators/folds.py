"""Seeded fold assignment with exact balance, without a window over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.ordering import running_totals


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str | None = None,
                 keys=("player_id", "year")) -> DataFrame:
    """Adds ``fold`` in 0..k-1: rows are ordered by a seeded hash of their keys and dealt
    round-robin, within each label when ``label`` is given, so fold sizes per
    label differ by at most one.

    The position of a row among its label is a running count over the hash
    order, computed in range buckets (see ``running_totals``).
    """
    keys = list(keys)
    hashed = df.withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in keys]).cast("double"))
    if label is None:
        hashed = hashed.withColumn("__one", F.lit(1))
        ranked = running_totals(hashed, "__h", ["__one"], tie_cols=keys)
        pos = F.col("cum___one")
        out = ranked.withColumn("fold", ((pos - 1) % k).cast("int"))
        return out.drop("__h", "__one", "cum___one")
    hashed = hashed.withColumns({"__l1": (F.col(label) == 1).cast("long"),
                                 "__l0": (F.col(label) != 1).cast("long")})
    ranked = running_totals(hashed, "__h", ["__l1", "__l0"], tie_cols=keys)
    pos = F.when(F.col(label) == 1, F.col("cum___l1")).otherwise(F.col("cum___l0"))
    out = ranked.withColumn("fold", ((pos - 1) % k).cast("int"))
    return out.drop("__h", "__l1", "__l0", "cum___l1", "cum___l0")
