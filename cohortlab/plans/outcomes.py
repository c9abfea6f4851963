"""Jobs over career outcomes and entry state of players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import outcomes
from cohortlab.sources.tables import load


def peak_rating(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Mean of each player's k best exhibition ratings."""
    ratings = load(spark, base_dir, "ratings", ["current_overall"])
    return outcomes.peak_rating(ratings, k)


def award_counts(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> DataFrame:
    """Awards of the chosen kinds (all when None) per person over the league's history."""
    return outcomes.award_counts(load(spark, base_dir, "awards"), names)


def entry_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's first personal-information snapshot: the state known at entry."""
    columns = ["draft_year", "draft_round", "drafted_by", "year_born"]
    first = outcomes.earliest_row(load(spark, base_dir, "player_info", columns), "player_id", "year", columns)
    return first.select("player_id", F.col("year").cast("smallint").alias("first_year"),
                        "draft_year", "draft_round", "drafted_by", "year_born")


def recode_draft_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draft round and depth-chart position of each player's entry snapshot, in report bands."""
    columns = ["draft_round", "position"]
    first = outcomes.earliest_row(load(spark, base_dir, "player_info", columns), "player_id", "year", columns)
    return first.select("player_id", "draft_round", outcomes.round_band().alias("round_band"),
                        outcomes.position_family().alias("family"))


def career_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest career outcomes per player over all snapshots, null as 0."""
    return outcomes.career_outcomes(load(spark, base_dir, "player_info", outcomes.CAREER_OUTCOMES))


PEAK_RATING_SQL = """
with r as (select distinct * from ratings where scouting = 'Exhibition' and current_overall is not null),
k as (select *, row_number() over (partition by player_id order by current_overall desc, year) rn from r)
select player_id, avg(case when rn <= 3 then current_overall end)::double as peak_overall,
       count(*)::bigint as ratings
from k group by player_id
"""

AWARD_COUNTS_SQL = """
with a as (select distinct award, person_id, year from awards)
select person_id, count(*)::bigint as award_count, min(year)::smallint as first_year,
       max(year)::smallint as last_year
from a group by person_id
"""

_FIRST_INFO = """
with i as (select distinct * from player_info),
f as (select * from (select *, row_number() over (partition by player_id order by year) rn from i)
      where rn = 1)
"""

ENTRY_SNAPSHOT_SQL = _FIRST_INFO + """
select player_id, year::smallint as first_year, draft_year, draft_round, drafted_by, year_born from f
"""

RECODE_DRAFT_ROUND_SQL = _FIRST_INFO + """
select player_id, draft_round,
  case when draft_round = 1 then 'Round 1' when draft_round in (2, 3) then 'Rounds 2-3'
       when draft_round in (4, 5, 6, 7) then 'Rounds 4-7' else 'Undrafted' end as round_band,
  case when position = 'QB' then 'QB' when position in ('RB', 'FB') then 'Backs'
       when position in ('SE', 'FL') then 'Receivers' when position = 'TE' then 'TE'
       when position in ('LT', 'RT', 'LG', 'RG', 'C') then 'Line'
       when position in ('LDE', 'RDE', 'LDT', 'RDT', 'NT') then 'Front'
       when position in ('SLB', 'WLB', 'MLB', 'SILB', 'WILB') then 'Linebackers'
       when position in ('LCB', 'RCB', 'SS', 'FS') then 'Secondary'
       when position in ('K', 'P', 'LS') then 'Specialists' else 'Other' end as family
from f
"""
