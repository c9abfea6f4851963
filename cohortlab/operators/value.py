"""Season production scores, replacement baselines and career value.

A baseline ("replacement level") is computed per peer group, here
(period, position_group), and each season's value over baseline is its score
less that level.  Every baseline reduces a group to one number (or, for the
hybrid rule, one rate), so the per-group tables are bounded by
periods x groups and are broadcast back onto the seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import presets
from cohortlab.functions.ordering import (group_median, null_safe_join, running_totals,
                                          value_at_position)

GROUP_KEYS = ["year", "position_group"]


def season_score_expr(weights=presets.SEASON_SCORE_WEIGHTS,
                      lineman_groups=presets.LINEMAN_GROUPS,
                      start_points=presets.LINEMAN_START_POINTS):
    """Weighted production of one season; statistics with null count as 0."""
    def z(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    total = F.lit(0.0)
    for weight, cols in weights:
        for c in cols:
            total = total + F.lit(weight) * z(c)
    total = total + F.lit(presets.MISSED_FIELD_GOAL_WEIGHT) * (
        z("s_field_goals_attempted") - z("s_field_goals_made"))
    bonus = F.when(F.col("position_group").isin(*lineman_groups),
                   F.lit(start_points) * z("s_games_started")).otherwise(F.lit(0.0))
    return total + bonus


def season_scores(records: DataFrame) -> DataFrame:
    """One row per (player_id, year) record with its position_group and score."""
    return records.select("player_id", "year", "position_group",
                          season_score_expr().alias("score"))


def _apply_constant_baseline(seasons: DataFrame, levels: DataFrame) -> DataFrame:
    out = null_safe_join(seasons, levels, GROUP_KEYS, "left", broadcast_right=True)
    out = out.withColumn("replacement", F.coalesce(F.col("replacement"), F.lit(0.0)))
    return out.withColumn("vorp", F.col("score") - F.col("replacement"))


def quantile_levels(seasons: DataFrame, q: float = 0.25) -> DataFrame:
    """Per group: the nearest-rank q-quantile of positive scores."""
    positive = seasons.where(F.col("score") > 0).select(*GROUP_KEYS, "score")
    sizes = positive.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("n"))
    positions = sizes.select(*GROUP_KEYS, (F.floor((F.col("n") - 1) * F.lit(q) + F.lit(0.5)) + 1)
                             .cast("long").alias("pos"))
    found = value_at_position(positive, GROUP_KEYS, "score", positions, "pos", "replacement")
    return found.select(*GROUP_KEYS, "replacement")


def nth_levels(seasons: DataFrame, starters=presets.STARTERS, teams: int = presets.TEAMS) -> DataFrame:
    """Per group: the positive score at descending position min(teams x starters + 1, n)."""
    positive = seasons.where(F.col("score") > 0).select(*GROUP_KEYS, "score")
    sizes = positive.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("n"))
    slots = F.lit(1)
    for group, count in starters.items():
        slots = F.when(F.col("position_group") == F.lit(group), F.lit(count)).otherwise(slots)
    desc_pos = F.least(F.lit(teams) * slots + F.lit(1), F.col("n"))
    positions = sizes.select(*GROUP_KEYS, (F.col("n") - desc_pos + 1).cast("long").alias("pos"))
    found = value_at_position(positive, GROUP_KEYS, "score", positions, "pos", "replacement")
    return found.select(*GROUP_KEYS, "replacement")


def baseline_quantile(seasons: DataFrame, q: float = 0.25) -> DataFrame:
    return _apply_constant_baseline(seasons, quantile_levels(seasons, q))


def baseline_nth(seasons: DataFrame) -> DataFrame:
    return _apply_constant_baseline(seasons, nth_levels(seasons))


def exposure_expr(special_groups=presets.SPECIAL_TEAMS_GROUPS):
    plays = (F.coalesce(F.col("s_pass_plays"), F.lit(0)).cast("long")
             + F.coalesce(F.col("s_run_plays"), F.lit(0)).cast("long"))
    special = F.coalesce(F.col("s_special_teams_plays"), F.lit(0)).cast("long")
    return F.when(F.col("position_group").isin(*special_groups), special).otherwise(plays)


def hybrid_rates(seasons: DataFrame, low_groups=presets.LOW_SCORER_GROUPS,
                 min_exposure: int = 10, share_of_max: float = 0.25, marginal_count: int = 5,
                 rank_band=(0.05, 0.25)) -> DataFrame:
    """Per group: the median per-play rate of its marginal players.

    ``seasons`` carries score and exposure.  For ``low_groups`` the marginal
    players are the ``marginal_count`` lowest scorers among regulars (exposure
    above ``share_of_max`` of the group's largest); for other groups those
    whose ascending min-rank of exposure over n lies in ``rank_band``.
    """
    rated = seasons.withColumn(
        "rate", F.when(F.col("exposure") >= min_exposure,
                       F.greatest(F.col("score") / F.col("exposure"), F.lit(0.0)))
        .otherwise(F.lit(0.0)))
    is_low = F.coalesce(F.col("position_group").isin(*low_groups), F.lit(False))
    played = rated.where(F.col("exposure") > 0)

    group_max = rated.groupBy(*GROUP_KEYS).agg(F.max("exposure").alias("max_exposure"))
    regulars = null_safe_join(played.where(is_low), group_max, GROUP_KEYS, "inner",
                              broadcast_right=True) \
        .where(F.col("exposure") > F.lit(share_of_max) * F.col("max_exposure"))
    w_low = Window.partitionBy(*GROUP_KEYS).orderBy("score", "player_id")
    low_candidates = regulars.withColumn("__rn", F.row_number().over(w_low)) \
        .where(F.col("__rn") <= marginal_count).select(*GROUP_KEYS, "rate")

    others = played.where(~is_low)
    exposure_counts = others.groupBy(*GROUP_KEYS, "exposure").agg(F.count(F.lit(1)).alias("__c"))
    sizes = exposure_counts.groupBy(*GROUP_KEYS).agg(F.sum("__c").alias("__n"))
    # Ascending min-rank of each distinct exposure: running counts in range buckets.
    cum = running_totals(exposure_counts, "exposure", ["__c"], partition_cols=GROUP_KEYS)
    ranked = null_safe_join(cum, sizes, GROUP_KEYS, "inner") \
        .withColumn("__r", F.col("cum___c") - F.col("__c") + 1)
    frac = F.col("__r") / F.col("__n")
    band = ranked.where((frac > rank_band[0]) & (frac <= rank_band[1])) \
        .select(*GROUP_KEYS, "exposure")
    other_candidates = null_safe_join(others, band, GROUP_KEYS + ["exposure"], "left_semi") \
        .select(*GROUP_KEYS, "rate")

    candidates = low_candidates.unionByName(other_candidates)
    return group_median(candidates, GROUP_KEYS, "rate", "marginal_rate")


def baseline_hybrid(seasons: DataFrame) -> DataFrame:
    """Replacement = own exposure x the group's marginal rate (0 without candidates)."""
    rates = hybrid_rates(seasons)
    out = null_safe_join(seasons, rates, GROUP_KEYS, "left", broadcast_right=True)
    out = out.withColumn("replacement",
                         F.col("exposure").cast("double") * F.coalesce(F.col("marginal_rate"), F.lit(0.0)))
    return out.drop("marginal_rate").withColumn("vorp", F.col("score") - F.col("replacement"))


STRATEGIES = {"quantile": baseline_quantile, "nth": baseline_nth, "hybrid": baseline_hybrid}


def apply_strategy(seasons: DataFrame, strategy: str) -> DataFrame:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown baseline strategy {strategy!r}; use one of {sorted(STRATEGIES)}")
    return STRATEGIES[strategy](seasons)


def season_table(records: DataFrame) -> DataFrame:
    """Seasons with score and exposure, ready for any baseline."""
    return records.select("player_id", "year", "position_group",
                          season_score_expr().alias("score"), exposure_expr().alias("exposure"))


def lifetime_value(seasons: DataFrame, strategy: str = "hybrid") -> DataFrame:
    valued = apply_strategy(seasons, strategy)
    return valued.groupBy("player_id").agg(F.sum("score").alias("career_score"),
                                           F.sum("vorp").alias("career_vorp"))


def all_strategies(seasons: DataFrame) -> DataFrame:
    """Seasons with vorp under each rule, in one pass over the season table."""
    q = quantile_levels(seasons).withColumnRenamed("replacement", "rep_quantile")
    n = nth_levels(seasons).withColumnRenamed("replacement", "rep_nth")
    h = hybrid_rates(seasons)
    out = null_safe_join(seasons, q, GROUP_KEYS, "left", broadcast_right=True)
    out = null_safe_join(out, n, GROUP_KEYS, "left", broadcast_right=True)
    out = null_safe_join(out, h, GROUP_KEYS, "left", broadcast_right=True)
    return out.select(
        "player_id", "year", "position_group", "score",
        (F.col("score") - F.coalesce(F.col("rep_quantile"), F.lit(0.0))).alias("vorp_quantile"),
        (F.col("score") - F.coalesce(F.col("rep_nth"), F.lit(0.0))).alias("vorp_nth"),
        (F.col("score") - F.col("exposure").cast("double")
         * F.coalesce(F.col("marginal_rate"), F.lit(0.0))).alias("vorp_hybrid"))


def career_summary(valued: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Per player: sums of season columns and the position group of the latest season."""
    return valued.groupBy("player_id").agg(
        *[F.sum(src).alias(dst) for dst, src in sums.items()],
        F.max_by("position_group", "year").alias("position_group"))
