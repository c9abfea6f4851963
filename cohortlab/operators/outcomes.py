"""Career outcome targets: latest state, peak rating, award counts, entry state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import presets


def latest_row(df: DataFrame, key: str, order_col: str, cols: list[str]) -> DataFrame:
    """Per key, the values of ``cols`` on the row with the greatest ``order_col``.

    The row wins even when some of its values are null.  ``max_by`` is an
    ordinary aggregate, so it combines map-side and never holds a key's rows in
    one place.  Copies of a row don't change the result.  Numbers are aggregated
    without a sort, which they would need if they were packed into a struct.
    """
    return df.groupBy(key).agg(F.max(order_col).alias(order_col), *[F.max_by(c, order_col).alias(c) for c in cols])


def earliest_row(df: DataFrame, key: str, order_col: str, cols: list[str]) -> DataFrame:
    """Per key, the values of ``cols`` on the row with the smallest ``order_col``."""
    return df.groupBy(key).agg(F.min(order_col).alias(order_col), *[F.min_by(c, order_col).alias(c) for c in cols])


CAREER_OUTCOMES = ["career_games_played", "number_of_seasons", "championship_rings",
                   "hall_of_fame_flag"]


def career_outcomes(info: DataFrame, outcomes=CAREER_OUTCOMES) -> DataFrame:
    """Each player's outcomes from its latest snapshot row (purged players included), null as 0."""
    last = latest_row(info, "player_id", "year", list(outcomes))
    return last.select("player_id", F.col("year").alias("last_year"),
                       *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in outcomes])


def peak_rating(ratings: DataFrame, k: int = 3, stage: str = "Exhibition") -> DataFrame:
    """Mean of each player's k highest ratings of one scouting stage (all if fewer).

    ``ratings`` holds one row per (player_id, scouting, year).  The rank filter
    becomes a per-partition group limit before the shuffle.
    """
    rows = ratings.where((F.col("scouting") == F.lit(stage)) & F.col("current_overall").isNotNull())
    w = Window.partitionBy("player_id").orderBy(F.desc("current_overall"), "year")
    ranked = rows.select("player_id", F.col("current_overall").cast("double").alias("v"),
                         F.row_number().over(w).alias("__rn"))
    return ranked.groupBy("player_id").agg(
        F.avg(F.when(F.col("__rn") <= k, F.col("v"))).alias("peak_overall"),
        F.count(F.lit(1)).alias("ratings"))


def award_counts(awards: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Awards per person over the whole history: count and first and last year.

    ``names`` None counts every award; an empty list counts none.  ``awards``
    holds one row per (award, person_id, year).
    """
    rows = awards
    if names is not None:
        rows = rows.where(F.col("award").isin(*names)) if names else rows.where(F.lit(False))
    return rows.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("award_count"),
        F.min("year").cast("smallint").alias("first_year"),
        F.max("year").cast("smallint").alias("last_year"))


def round_band(col: str = "draft_round", bands=presets.ROUND_BANDS,
               default: str = presets.ROUND_BAND_DEFAULT):
    expr = None
    for label, rounds in bands:
        cond = F.col(col).isin(*rounds)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def position_family(col: str = "position", families=presets.POSITION_FAMILIES,
                    default: str = presets.POSITION_FAMILY_DEFAULT):
    expr = None
    for label, codes in families.items():
        cond = F.col(col).isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
