"""Career reports: trajectories, histories, honours, pay tiers and surplus distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.ordering import group_quantiles, null_safe_join, running_totals
from cohortlab.operators import finance, outcomes
from cohortlab.plans import finance as finance_jobs
from cohortlab.sources.tables import load


def entrant_first_rows(rookies: DataFrame) -> DataFrame:
    """Per player: cohort (smallest rookies year) and the position group of that row."""
    first = outcomes.earliest_row(rookies, "player_id", "year", ["position_group"])
    return first.select("player_id", F.col("year").alias("cohort"), "position_group")


def tenure_panel(spark: SparkSession, base_dir: str, max_tenure: int = 25) -> DataFrame:
    """Every season of every entrant with tenure since entry, rating, pay and games."""
    records = load(spark, base_dir, "player_record", ["salary_year_1", "s_games_played"])
    ratings = load(spark, base_dir, "ratings", ["current_overall"]) \
        .where(F.col("scouting") == "Exhibition").select("player_id", "year", "current_overall")
    entrants = entrant_first_rows(load(spark, base_dir, "rookies", ["position_group"]))
    rated = records.join(ratings, ["player_id", "year"], "left")
    panel = rated.join(entrants, "player_id", "inner") \
        .withColumn("tenure", (F.col("year") - F.col("cohort") + 1).cast("int")) \
        .where(F.col("tenure").between(1, max_tenure))
    return panel.select("player_id", "year", "cohort", "position_group", "tenure",
                        F.col("current_overall").cast("double").alias("current_overall"),
                        F.col("salary_year_1").alias("salary"), F.col("s_games_played").alias("games"))


def entity_history(spark: SparkSession, base_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Season-by-season history of chosen players with team name and cap share.

    Without ``ids`` the players are the ten career cap-share leaders, chosen by
    a semi-join so no id list passes through the driver.
    """
    records = load(spark, base_dir, "player_record", ["team", "status", "salary_year_1",
                                                      "bonus_year_1"])
    if ids is None:
        chosen = records.join(finance_jobs.leaders(spark, base_dir).select("player_id"),
                              "player_id", "left_semi")
    else:
        chosen = records.where(F.col("player_id").isin(*ids))
    teams = load(spark, base_dir, "team_information", ["team_name"])
    shares = finance.indexed_share(chosen, finance_jobs.caps(spark, base_dir))
    # team_information has one row per team of the league: a fixed-size dimension.
    named = shares.join(F.broadcast(teams), "team", "left")
    return named.select("player_id", "year", "team", "team_name", "share", "status") \
        .orderBy("player_id", "year")


def late_bloomers(spark: SparkSession, base_dir: str, max_starts: int = 10,
                  min_rating: float = 60.0, early_years: int = 2) -> DataFrame:
    """Players with few early starts who later reached a high exhibition rating."""
    records = load(spark, base_dir, "player_record", ["experience", "s_games_started"])
    early = records.groupBy("player_id").agg(F.coalesce(F.sum(
        F.when(F.col("experience") <= early_years, F.col("s_games_started"))), F.lit(0))
        .cast("bigint").alias("early_starts"))
    ratings = load(spark, base_dir, "ratings", ["current_overall"]) \
        .where(F.col("scouting") == "Exhibition")
    top = ratings.groupBy("player_id").agg(F.max("current_overall").cast("double").alias("top_rating"))
    return early.join(top, "player_id", "inner") \
        .where((F.col("early_starts") <= max_starts) & (F.col("top_rating") >= min_rating))


def peak_and_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's highest honour points and most recent position group."""
    records = load(spark, base_dir, "player_record", ["hall_of_fame_points", "position_group"])
    out = records.groupBy("player_id").agg(
        F.max("hall_of_fame_points").cast("int").alias("peak_points"),
        F.max_by("position_group", "year").alias("last_group"))
    return out.where(F.col("peak_points") > 0)


def qualified_totals(spark: SparkSession, base_dir: str, min_games: int = 16) -> DataFrame:
    """Average career salary and bonus per group among players with more than 16 games."""
    records = load(spark, base_dir, "player_record", ["s_games_played", "salary_year_1",
                                                      "bonus_year_1", "position_group"])
    career = records.groupBy("player_id").agg(
        F.sum(F.coalesce(F.col("s_games_played").cast("long"), F.lit(0))).alias("games"),
        F.coalesce(F.sum(F.col("salary_year_1").cast("long")), F.lit(0)).alias("salary"),
        F.coalesce(F.sum(F.col("bonus_year_1").cast("long")), F.lit(0)).alias("bonus"),
        F.max_by("position_group", "year").alias("position_group"))
    return career.where(F.col("games") > min_games).groupBy("position_group").agg(
        F.count(F.lit(1)).alias("players"), F.avg("salary").alias("mean_salary"),
        F.avg("bonus").alias("mean_bonus"))


def tier_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cap share of a group's top quarter of earners minus that of its second quarter.

    Percent ranks (descending, average rank for ties) are computed per
    (period, group) on share value counts, so only distinct shares are sorted,
    and the running counts are split into share-range buckets, so a large
    group is never ordered in one task.
    """
    records = load(spark, base_dir, "player_record", ["position_group", "salary_year_1",
                                                      "bonus_year_1"])
    shares = finance.indexed_share(records, finance_jobs.caps(spark, base_dir)) \
        .where(F.col("share") > 0)
    keys = ["year", "position_group"]
    counts = shares.groupBy(*keys, "share").agg(F.count(F.lit(1)).alias("c"))
    sizes = counts.groupBy(*keys).agg(F.sum("c").alias("n"))
    # Running counts in descending share order, one range bucket per task.
    cum = running_totals(counts, "share", ["c"], descending=True, partition_cols=keys)
    ranked = null_safe_join(cum, sizes, keys, "inner") \
        .withColumn("pct", ((F.col("cum_c") - F.col("c")) + (F.col("c") + 1) / 2) / F.col("n"))
    top = F.col("pct") <= 0.25
    second = (F.col("pct") > 0.25) & (F.col("pct") <= 0.5)
    out = ranked.groupBy("position_group").agg(
        F.try_divide(F.sum(F.when(top, F.col("share") * F.col("c"))),
                     F.sum(F.when(top, F.col("c")))).alias("top_mean"),
        F.try_divide(F.sum(F.when(second, F.col("share") * F.col("c"))),
                     F.sum(F.when(second, F.col("c")))).alias("second_mean"))
    return out.withColumn("premium", F.col("top_mean") - F.col("second_mean"))


def group_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of career surplus per entry position group."""
    surplus = finance_jobs.lifetime_surplus(spark, base_dir)
    entrants = entrant_first_rows(load(spark, base_dir, "rookies", ["position_group"]))
    values = surplus.join(entrants, "player_id", "inner").select("player_id", "position_group",
                                                                 "surplus")
    stats = values.groupBy("position_group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("surplus").alias("mean"), F.max("surplus").alias("max"))
    qs = group_quantiles(values, ["position_group"], "surplus",
                         {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})
    out = null_safe_join(stats, qs, ["position_group"], "left")
    return out.select("position_group", "n", "mean", "p25", "p50", "p75", "p90", "max")


TENURE_PANEL_SQL = """
with r as (select distinct * from player_record),
k as (select distinct * from rookies),
e as (select player_id, year as cohort, position_group from (
        select *, row_number() over (partition by player_id order by year) rn from k) where rn = 1),
g as (select distinct player_id, year, current_overall from ratings where scouting = 'Exhibition')
select r.player_id, r.year, e.cohort, e.position_group, (r.year - e.cohort + 1)::integer as tenure,
       g.current_overall::double as current_overall, r.salary_year_1 as salary, r.s_games_played as games
from r join e on r.player_id = e.player_id
left join g on g.player_id = r.player_id and g.year = r.year
where r.year - e.cohort + 1 between 1 and 25
"""

ENTITY_HISTORY_SQL = finance_jobs._SHARE_CTE + """,
l as (select player_id, coalesce(sum(share), 0) as ls from sh group by player_id),
ids as (select player_id from l order by ls desc, player_id limit 10)
select r.player_id, r.year, r.team, t.team_name, sh.share, r.status
from r join ids on r.player_id = ids.player_id
join sh on sh.player_id = r.player_id and sh.year = r.year
left join team_information t on t.team = r.team
order by r.player_id, r.year
"""

LATE_BLOOMERS_SQL = """
with r as (select distinct * from player_record),
e as (select player_id, coalesce(sum(case when experience <= 2 then s_games_started end), 0)::bigint
             as early_starts from r group by player_id),
t as (select player_id, max(current_overall)::double as top_rating
      from (select distinct * from ratings) where scouting = 'Exhibition' group by player_id)
select e.player_id, e.early_starts, t.top_rating from e join t on e.player_id = t.player_id
where e.early_starts <= 10 and t.top_rating >= 60
"""

_LAST_RECORD = """
with r as (select distinct * from player_record),
lr as (select player_id, position_group as last_group from (
        select *, row_number() over (partition by player_id order by year desc) rn from r) where rn = 1)
"""

PEAK_AND_LAST_SQL = _LAST_RECORD + """
select r.player_id, max(hall_of_fame_points)::integer as peak_points, any_value(lr.last_group) as last_group
from r join lr on r.player_id = lr.player_id group by r.player_id
having max(hall_of_fame_points) > 0
"""

QUALIFIED_TOTALS_SQL = _LAST_RECORD + """,
c as (select r.player_id, sum(coalesce(s_games_played, 0)) as games,
             coalesce(sum(salary_year_1), 0) as salary, coalesce(sum(bonus_year_1), 0) as bonus,
             any_value(lr.last_group) as position_group
      from r join lr on r.player_id = lr.player_id group by r.player_id)
select position_group, count(*)::bigint as players, avg(salary)::double as mean_salary,
       avg(bonus)::double as mean_bonus
from c where games > 16 group by position_group
"""

TIER_PREMIUM_SQL = finance_jobs._SHARE_CTE + """,
p as (select sh.share, r.year, r.position_group from sh join r on sh.player_id = r.player_id
      and sh.year = r.year where sh.share > 0),
rk as (select *, (rank() over (partition by year, position_group order by share desc)
                  + (count(*) over (partition by year, position_group, share) - 1) / 2.0)
                 / count(*) over (partition by year, position_group) as pct from p)
select position_group, avg(case when pct <= 0.25 then share end)::double as top_mean,
       avg(case when pct > 0.25 and pct <= 0.5 then share end)::double as second_mean,
       (avg(case when pct <= 0.25 then share end)
        - avg(case when pct > 0.25 and pct <= 0.5 then share end))::double as premium
from rk group by position_group
"""

GROUP_DISTRIBUTION_SQL = "with sur as (" + finance_jobs.LIFETIME_SURPLUS_SQL + """),
k as (select distinct * from rookies),
en as (select player_id, position_group from (
        select *, row_number() over (partition by player_id order by year) rn from k) where rn = 1),
v as (select en.position_group, sur.surplus from sur join en on sur.player_id = en.player_id),
o as (select *, row_number() over (partition by position_group order by surplus) i,
             count(*) over (partition by position_group) n from v)
select position_group, count(*)::bigint as n, avg(surplus)::double as mean,
  max(case when i = floor((n - 1) * 0.25 + 0.5) + 1 then surplus end)::double as p25,
  max(case when i = floor((n - 1) * 0.5 + 0.5) + 1 then surplus end)::double as p50,
  max(case when i = floor((n - 1) * 0.75 + 0.5) + 1 then surplus end)::double as p75,
  max(case when i = floor((n - 1) * 0.9 + 0.5) + 1 then surplus end)::double as p90,
  max(surplus)::double as max
from o group by position_group
"""
