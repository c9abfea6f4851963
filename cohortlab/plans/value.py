"""Jobs over season production: scores, replacement baselines, career value reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.ordering import null_safe_join
from cohortlab.operators import value
from cohortlab.session import ensure_checkpoint_dir
from cohortlab.sources.tables import load

STAT_COLUMNS = [
    "position_group", "s_games_started", "s_pass_plays", "s_run_plays", "s_special_teams_plays",
    "s_passing_yards", "s_touchdown_passes", "s_intercepted", "s_sacked", "s_rushing_yards",
    "s_rushing_touchdowns", "s_receiving_yards", "s_receiving_touchdowns", "s_fumbles",
    "s_tackles", "s_assists", "s_sacks_x10", "s_interceptions", "s_passes_defensed",
    "s_fumbles_forced", "s_fumbles_recovered", "s_key_run_blocks", "s_pancake_blocks",
    "s_sacks_allowed", "s_field_goals_made", "s_field_goals_attempted", "s_punts_inside_20",
    "s_punt_returns_touchdowns", "s_kick_return_touchdowns"]

OUT = ["player_id", "year", "position_group", "score", "replacement", "vorp"]


def seasons(spark: SparkSession, base_dir: str, materialise: bool = True) -> DataFrame:
    """One narrow row per distinct player season (score, exposure), materialised once.

    Every baseline reads this table several times (group sizes, value counts,
    range bounds, rates, the join back); without the checkpoint each branch
    would re-read and re-de-duplicate the wide record table with its own
    column projection, which Spark cannot share between branches.  Jobs that
    read it once pass ``materialise=False``.
    """
    table = value.season_table(load(spark, base_dir, "player_record", STAT_COLUMNS))
    if not materialise:
        return table
    ensure_checkpoint_dir(spark)
    return table.checkpoint()


def season_value_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted production score of each player season."""
    return seasons(spark, base_dir, materialise=False).select("player_id", "year", "position_group",
                                                              "score")


def baseline_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value over the lower quartile of positive scores per (period, group)."""
    return value.baseline_quantile(seasons(spark, base_dir)).select(*OUT)


def baseline_nth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value over the first score past the league's starters per (period, group)."""
    return value.baseline_nth(seasons(spark, base_dir)).select(*OUT)


def baseline_hybrid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value over own exposure x the median rate of marginal peers."""
    return value.baseline_hybrid(seasons(spark, base_dir)).select(*OUT)


def lifetime_value(spark: SparkSession, base_dir: str, strategy: str = "hybrid") -> DataFrame:
    """Career totals of season score and of value over the chosen baseline."""
    return value.lifetime_value(seasons(spark, base_dir), strategy)


def baseline_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career value over replacement under the three rules side by side."""
    valued = value.all_strategies(seasons(spark, base_dir))
    career = valued.groupBy("player_id").agg(
        F.sum("score").alias("career_score"), F.sum("vorp_quantile").alias("vorp_quantile"),
        F.sum("vorp_nth").alias("vorp_nth"), F.sum("vorp_hybrid").alias("vorp_hybrid"))
    vs = [F.col("vorp_quantile"), F.col("vorp_nth"), F.col("vorp_hybrid")]
    return career.withColumn("max_gap", F.greatest(*vs) - F.least(*vs))


def baseline_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean replacement level per (period, group) under each rule.

    The quantile and n-th rules give one level per group, so the mean over
    the group's seasons is that level (0 without one); the hybrid rule gives
    exposure x the group's rate, so its mean is the rate x the group's mean
    exposure.  Everything is per-group aggregates (periods x groups rows);
    no level is joined back onto the seasons.
    """
    s = seasons(spark, base_dir)
    keys = value.GROUP_KEYS
    groups = s.groupBy(*keys).agg(F.avg(F.col("exposure").cast("double")).alias("__exposure"))
    levels = {"quantile": value.quantile_levels(s), "nth": value.nth_levels(s)}
    parts = [null_safe_join(groups, lv, keys, "left").select(
        *keys, F.coalesce(F.col("replacement"), F.lit(0.0)).alias("mean_replacement"),
        F.lit(name).alias("strategy")) for name, lv in levels.items()]
    hybrid = null_safe_join(groups, value.hybrid_rates(s), keys, "left").select(
        *keys, (F.col("__exposure") * F.coalesce(F.col("marginal_rate"), F.lit(0.0)))
        .alias("mean_replacement"), F.lit("hybrid").alias("strategy"))
    return parts[0].unionByName(parts[1]).unionByName(hybrid)


def dispersion(spark: SparkSession, base_dir: str, limit: float = 1.2) -> DataFrame:
    """Variance-to-mean ratio of career score per latest position group."""
    career = value.career_summary(seasons(spark, base_dir, materialise=False),
                                  {"career_score": "score"})
    stats = career.groupBy("position_group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("career_score").alias("mean"),
        F.var_pop("career_score").alias("variance"))
    ratio = F.try_divide(F.col("variance"), F.col("mean"))
    return stats.select("position_group", "n", "mean", "variance", ratio.alias("ratio"),
                        F.coalesce(ratio > F.lit(limit), F.lit(False)).alias("overdispersed"))


def peer_outliers(spark: SparkSession, base_dir: str, z_min: float = 3.0, top: int = 15) -> DataFrame:
    """Players whose career value over replacement stands far above their group."""
    valued = value.baseline_hybrid(seasons(spark, base_dir))
    # Read twice (group statistics, then the join back): one narrow row per player.
    career = value.career_summary(valued, {"career_vorp": "vorp"}).checkpoint()
    stats = career.groupBy("position_group").agg(F.avg("career_vorp").alias("__mean"),
                                                 F.stddev_samp("career_vorp").alias("__std"))
    joined = null_safe_join(career, stats, ["position_group"], "inner", broadcast_right=True)
    std = F.when(F.col("__std").isNull() | (F.col("__std") == 0), F.lit(1.0)).otherwise(F.col("__std"))
    scored = joined.withColumn("z", (F.col("career_vorp") - F.col("__mean")) / std) \
        .where(F.col("z") > z_min)
    top_rows = scored.orderBy(F.desc("z"), "player_id").limit(top)
    w = Window.orderBy(F.desc("z"), "player_id")
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "player_id",
                           "position_group", "career_vorp", "z")


SEASONS_SQL = """
with r as (select distinct * from player_record),
s as (
  select player_id, year, position_group,
    0.04 * coalesce(s_passing_yards, 0) + 0.1 * (coalesce(s_rushing_yards, 0) + coalesce(s_receiving_yards, 0))
    + 0.4 * coalesce(s_sacks_x10, 0) + 0.5 * (coalesce(s_assists, 0) + coalesce(s_key_run_blocks, 0))
    + coalesce(s_tackles, 0) + coalesce(s_passes_defensed, 0) + coalesce(s_pancake_blocks, 0)
    + coalesce(s_punts_inside_20, 0)
    + 3 * (coalesce(s_fumbles_forced, 0) + coalesce(s_fumbles_recovered, 0) + coalesce(s_field_goals_made, 0))
    + 4 * coalesce(s_touchdown_passes, 0) + 5 * coalesce(s_interceptions, 0)
    + 6 * (coalesce(s_rushing_touchdowns, 0) + coalesce(s_receiving_touchdowns, 0)
           + coalesce(s_punt_returns_touchdowns, 0) + coalesce(s_kick_return_touchdowns, 0))
    - coalesce(s_sacked, 0)
    - 2 * (coalesce(s_intercepted, 0) + coalesce(s_fumbles, 0)
           + coalesce(s_field_goals_attempted, 0) - coalesce(s_field_goals_made, 0))
    - 3 * coalesce(s_sacks_allowed, 0)
    + case when position_group in ('C', 'G', 'T') then 2.5 * coalesce(s_games_started, 0) else 0 end
    as score,
    case when position_group in ('K', 'P', 'LS') then coalesce(s_special_teams_plays, 0)::bigint
         else coalesce(s_pass_plays, 0)::bigint + coalesce(s_run_plays, 0)::bigint end as exposure
  from r),
pos as (select *, row_number() over (partition by year, position_group order by score) as rn,
               count(*) over (partition by year, position_group) as n
        from s where score > 0),
q as (select year, position_group, score as rep from pos
      where rn = floor((n - 1) * 0.25 + 0.5) + 1),
nth as (select year, position_group, score as rep from pos
        where n - rn + 1 = least(32 * case position_group when 'WR' then 3
                                   when 'T' then 2 when 'G' then 2 when 'DE' then 2 when 'DT' then 2
                                   when 'OLB' then 2 when 'CB' then 2 when 'S' then 2 else 1 end + 1, n)),
rated as (select *, case when exposure >= 10 then greatest(score / exposure, 0) else 0 end as rate,
                 max(exposure) over (partition by year, position_group) as max_exp
          from s),
low as (select year, position_group, rate from (
          select *, row_number() over (partition by year, position_group order by score, player_id) rn
          from rated where position_group in ('QB', 'C', 'G', 'T', 'K', 'P', 'LS')
            and exposure > 0 and exposure > 0.25 * max_exp) where rn <= 5),
oth as (select year, position_group, rate from (
          select *, rank() over (partition by year, position_group order by exposure) r,
                 count(*) over (partition by year, position_group) nn
          from rated where coalesce(position_group in ('QB', 'C', 'G', 'T', 'K', 'P', 'LS'), false) = false
            and exposure > 0)
        where r / nn > 0.05 and r / nn <= 0.25),
h as (select year, position_group, median(rate) as m from (select * from low union all select * from oth)
      group by year, position_group),
v as (
  select s.player_id, s.year, s.position_group, s.score, s.exposure,
         coalesce(q.rep, 0) as rep_q, coalesce(nth.rep, 0) as rep_n,
         s.exposure * coalesce(h.m, 0) as rep_h
  from s
  left join q on s.year = q.year and s.position_group is not distinct from q.position_group
  left join nth on s.year = nth.year and s.position_group is not distinct from nth.position_group
  left join h on s.year = h.year and s.position_group is not distinct from h.position_group)
"""

SEASON_VALUE_SCORE_SQL = SEASONS_SQL + """
select player_id, year, position_group, score::double as score from v
"""


def _baseline_sql(col):
    return SEASONS_SQL + f"""
select player_id, year, position_group, score::double as score, {col}::double as replacement,
       (score - {col})::double as vorp from v
"""


BASELINE_QUANTILE_SQL = _baseline_sql("rep_q")
BASELINE_NTH_SQL = _baseline_sql("rep_n")
BASELINE_HYBRID_SQL = _baseline_sql("rep_h")

LIFETIME_VALUE_SQL = SEASONS_SQL + """
select player_id, sum(score)::double as career_score, sum(score - rep_h)::double as career_vorp
from v group by player_id
"""

BASELINE_COMPARISON_SQL = SEASONS_SQL + """
select player_id, sum(score)::double as career_score, sum(score - rep_q)::double as vorp_quantile,
       sum(score - rep_n)::double as vorp_nth, sum(score - rep_h)::double as vorp_hybrid,
       (greatest(sum(score - rep_q), sum(score - rep_n), sum(score - rep_h))
        - least(sum(score - rep_q), sum(score - rep_n), sum(score - rep_h)))::double as max_gap
from v group by player_id
"""

DISPERSION_SQL = SEASONS_SQL + """,
lastg as (select player_id, position_group from (
  select player_id, position_group, row_number() over (partition by player_id order by year desc) rn
  from v) where rn = 1),
c as (select v.player_id, sum(score) as career_score, any_value(lastg.position_group) as position_group
      from v join lastg on v.player_id = lastg.player_id group by v.player_id),
g as (select position_group, count(*)::bigint as n, avg(career_score)::double as mean,
             var_pop(career_score)::double as variance from c group by position_group)
select position_group, n, mean, variance,
       case when mean = 0 then null else variance / mean end as ratio,
       coalesce(case when mean = 0 then null else variance / mean end > 1.2, false) as overdispersed
from g
"""

PEER_OUTLIERS_SQL = SEASONS_SQL + """,
lastg as (select player_id, position_group from (
  select player_id, position_group, row_number() over (partition by player_id order by year desc) rn
  from v) where rn = 1),
c as (select v.player_id, sum(score - rep_h) as career_vorp, any_value(lastg.position_group) as position_group
      from v join lastg on v.player_id = lastg.player_id group by v.player_id),
z as (select player_id, position_group, career_vorp,
             (career_vorp - avg(career_vorp) over (partition by position_group))
             / coalesce(nullif(stddev_samp(career_vorp) over (partition by position_group), 0), 1) as z
      from c)
select cast(row_number() over (order by z desc, player_id) as integer) as rank,
       player_id, position_group, career_vorp::double as career_vorp, z::double as z
from z where z > 3 order by z desc, player_id limit 15
"""
