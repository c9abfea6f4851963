"""What draft picks are worth, which teams draft well, and how long entrants last."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators import outcomes
from cohortlab.plans import datasets
from cohortlab.plans.datasets import TARGETS_SQL
from cohortlab.plans.features import assign_split, split_bounds
from cohortlab.session import ensure_checkpoint_dir
from cohortlab.sources.tables import load


def drafted_entrants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drafted entrants whose careers are old enough to judge, with their pick, team and career surplus."""
    store = datasets.feature_store(spark, base_dir).select("player_id", "year", "surplus", "cleared_sieve")
    mature = assign_split(store, split_bounds(load(spark, base_dir, "rookies", []))).where("split != 'excluded'")
    columns = ["drafted_position", "drafted_by"]
    info = load(spark, base_dir, "player_info", ["player_id", "year", *columns], dedupe=False)  # copies don't matter here
    first = outcomes.earliest_row(info, "player_id", "year", columns)
    return mature.join(first.drop("year"), "player_id").where("drafted_position > 0")


def fit_pick_values(entrants: DataFrame) -> DataFrame:
    """Per drafted position: picks, mean_surplus, success_pct and the unrounded pick_value.

    The value never rises from one position to the next and lies as close to the
    mean surplus as that allows, weighted by picks.  It is fitted on one row per position.
    """
    ensure_checkpoint_dir(entrants.sparkSession)
    means = entrants.groupBy("drafted_position").agg(
        F.count("*").alias("picks"), F.avg("surplus").alias("mean_surplus"),
        (F.avg("cleared_sieve") * 100).alias("success_pct")).checkpoint()  # few rows, read several times
    rows = means.withColumns({"__place": F.col("drafted_position").cast("double"), "__weight": F.col("picks").cast("double")})
    if rows.isEmpty():
        return means.withColumn("pick_value", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="__place", labelCol="mean_surplus", weightCol="__weight", isotonic=False,
                               predictionCol="pick_value").fit(rows)
    return curve.transform(rows).drop("__place", "__weight")


def pick_value_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected career surplus by draft position, for judging trades of picks."""
    curve = fit_pick_values(drafted_entrants(spark, base_dir))
    return curve.select("drafted_position", "picks", F.round("mean_surplus", 9).alias("mean_surplus"), "success_pct",
                        F.round("pick_value", 9).alias("pick_value"))


def team_draft_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career surplus of each team's picks against what their draft positions usually return."""
    entrants = drafted_entrants(spark, base_dir)
    curve = fit_pick_values(entrants).select("drafted_position", "pick_value")
    teams = load(spark, base_dir, "team_information", ["team_name"]).select("team", "team_name")
    returns = entrants.join(curve, "drafted_position").groupBy(F.col("drafted_by").alias("team")).agg(
        F.count("*").alias("picks"), F.sum(F.col("cleared_sieve").cast("long")).alias("successes"),
        F.sum("surplus").alias("actual"), F.sum("pick_value").alias("expected"))
    return returns.join(teams, "team", "left").select(
        "team", "team_name", "picks", "successes", F.round("actual", 9).alias("actual"),
        F.round("expected", 9).alias("expected"), F.round(F.col("actual") - F.col("expected"), 9).alias("gain"))


def career_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of an entrant to reach each further season on a team, per position group.

    A career that may still go on counts only up to its last season so far
    (the product-limit estimate), so young players don't lower the later chances.
    """
    rookies = load(spark, base_dir, "rookies", ["position_group"])
    entrants = outcomes.earliest_row(rookies, "player_id", "year", ["position_group"]).drop("year")
    records = load(spark, base_dir, "player_record", ["team"])
    last = records.agg(F.max("year").alias("last"))
    careers = records.crossJoin(F.broadcast(last)).groupBy("player_id").agg(
        F.count_distinct(F.when(F.col("team") > 0, F.col("year"))).alias("seasons"),
        F.bool_or(F.col("year") == F.col("last")).alias("unfinished"))
    ended = entrants.join(careers, "player_id", "left").fillna(0, ["seasons"]).groupBy("position_group", "seasons").agg(
        F.count("*").alias("entrants"), F.count_if(~F.coalesce("unfinished", F.lit(False))).alias("over"))
    # From here on there is a row per group and season.
    group = Window.partitionBy("position_group").orderBy("season")
    counts = ended.groupBy("position_group").agg(
        F.map_from_entries(F.collect_list(F.struct("seasons", F.struct("entrants", "over")))).alias("by"),
        F.max("seasons").alias("most"))
    steps = counts.where("most > 0").select("position_group", "by", F.explode(F.sequence(F.lit(1), F.col("most").cast("int"))).alias("season"))
    reached = F.aggregate(F.map_entries("by"), F.lit(0).cast("long"), lambda total, e: total + F.when(
        e["key"] >= F.col("season"), e["value"]["entrants"]).otherwise(0))
    stopped = F.coalesce(F.try_element_at("by", F.col("season").cast("long") - 1)["over"], F.lit(0))
    steps = steps.select("position_group", "season", (reached + stopped).alias("at_risk"), reached.alias("reached"))
    return steps.withColumn("survival", F.product(F.col("reached") / F.col("at_risk")).over(group))


_DRAFTED_SQL = TARGETS_SQL + """,
bounds as (select min(year) + 1 as s, max(year) - 20 as e from k),
first_info as (select player_id, drafted_position, drafted_by from (
    select *, row_number() over (partition by player_id order by year) rn from i) where rn = 1),
picked as (select fs.*, drafted_position, drafted_by from fs join first_info using (player_id), bounds
           where fs.year between s and e and drafted_position > 0),
means as (select drafted_position as d, count(*) as n, avg(surplus) as m, avg(cleared_sieve) * 100 as pct
          from picked group by d),
spans as (select a.d as a, b.d as b, sum(c.n * c.m) / sum(c.n) as v
          from means a join means b on a.d <= b.d join means c on c.d between a.d and b.d group by a.d, b.d),
tops as (select a, b as d, max(v) over (partition by a order by b desc) as v from spans),
curve as (select d, min(v) as pick_value from tops group by d)
"""

#: The curve is the smallest, over all first positions, of the largest mean of a span that starts there and holds it.
PICK_VALUE_CURVE_SQL = _DRAFTED_SQL + """
select d as drafted_position, n::bigint as picks, round(m, 9) as mean_surplus, pct::double as success_pct,
       round(pick_value, 9) as pick_value
from means join curve using (d)
"""

TEAM_DRAFT_RETURNS_SQL = _DRAFTED_SQL + """
select drafted_by as team, any_value(team_name) as team_name, count(*)::bigint as picks,
       sum(cleared_sieve)::bigint as successes, round(sum(surplus), 9) as actual, round(sum(pick_value), 9) as expected,
       round(sum(surplus) - sum(pick_value), 9) as gain
from picked join curve on d = drafted_position left join team_information on team = drafted_by group by drafted_by
"""

CAREER_SURVIVAL_SQL = """
with k as (select distinct player_id, year, position_group from rookies),
en as (select player_id, position_group from (
         select *, row_number() over (partition by player_id order by year) rn from k) where rn = 1),
car as (select player_id, count(distinct case when team > 0 then year end) as seasons,
               bool_or(year = (select max(year) from player_record)) as unfinished from player_record group by player_id),
e as (select position_group, coalesce(seasons, 0) as seasons, coalesce(unfinished, false) as unfinished
      from en left join car using (player_id)),
most as (select position_group, max(seasons) as top from e group by position_group),
steps as (select position_group, unnest(range(1, top + 1)) as season from most),
c as (select s.position_group, s.season,
             count(*) filter (where e.seasons >= s.season) as reached,
             count(*) filter (where e.seasons >= s.season or (e.seasons = s.season - 1 and not unfinished)) as at_risk
      from steps s join e on e.position_group is not distinct from s.position_group group by all)
select position_group, season::integer as season, at_risk::bigint as at_risk, reached::bigint as reached,
       product(reached / at_risk) over (partition by position_group order by season) as survival
from c
"""
