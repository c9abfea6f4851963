"""Jobs over season pay: salary cap per period, cap shares, career surplus, leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators import finance
from cohortlab.sources.tables import load

PAY_COLUMNS = ["player_id", "year", "experience"] + [
    f"{kind}_year_{k}" for k in range(1, 6) for kind in ("salary", "bonus")]


def caps(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.cap_index(load(spark, base_dir, "universe_info"))


def salary_cap_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The salary cap in currency units for every period of the league settings."""
    settings = load(spark, base_dir, "universe_info")
    return finance.cap_by_period(settings).select("year", "cap", "status")


def indexed_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each season's pay (salary + bonus of the season) as a share of that period's cap."""
    records = load(spark, base_dir, "player_record", ["salary_year_1", "bonus_year_1"])
    return finance.indexed_share(records, caps(spark, base_dir)).select(
        "player_id", "year", "share")


def lifetime_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's career earnings as the sum of per-season cap shares."""
    return finance.lifetime_share(indexed_share(spark, base_dir))


def lifetime_surplus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career cap share earned minus the cap share promised by the entry contract."""
    records = load(spark, base_dir, "player_record", PAY_COLUMNS)
    return finance.lifetime_surplus(records, caps(spark, base_dir))


def leaders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k players with the largest career cap share (ties: smaller player_id)."""
    top = lifetime_share(spark, base_dir).orderBy(F.desc("lifetime_share"), "player_id").limit(k)
    # The window runs over the k rows kept by the top-k, not over the table.
    w = Window.orderBy(F.desc("lifetime_share"), "player_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "player_id",
                      "lifetime_share", "seasons")


CAP_SQL = """
with v as (select distinct information, year, value_round_position from universe_info),
c as (select year, count(distinct value_round_position) nv, min(value_round_position) v
      from v where information = 'Salary Cap (in tens of thousands)' group by year)
"""

SALARY_CAP_BY_YEAR_SQL = CAP_SQL + """
select cast(y.year as smallint) as year,
       cast(case when c.nv = 1 then c.v * 10000 end as bigint) as cap,
       case when c.nv is null then 'missing' when c.nv > 1 then 'ambiguous' else 'ok' end as status
from (select distinct year from universe_info) y left join c on y.year = c.year
"""

_SHARE_CTE = CAP_SQL + """,
caps as (select year, v as cap from c where nv = 1),
r as (select distinct * from player_record),
s as (select r.player_id, r.year,
             cast(r.salary_year_1 as bigint) + cast(r.bonus_year_1 as bigint) as amount, caps.cap
      from r left join caps on r.year = caps.year),
sh as (select player_id, year,
              case when cap is null or cap = 0 then null else amount::double / cap end as share
       from s)
"""

INDEXED_SHARE_SQL = _SHARE_CTE + """
select player_id, cast(year as smallint) as year, share from sh
"""

LIFETIME_SHARE_SQL = _SHARE_CTE + """
select player_id, coalesce(sum(share), 0)::double as lifetime_share, count(*)::bigint as seasons
from sh group by player_id
"""

LEADERS_SQL = _SHARE_CTE + """,
l as (select player_id, coalesce(sum(share), 0)::double as lifetime_share,
             count(*)::bigint as seasons from sh group by player_id)
select cast(row_number() over (order by lifetime_share desc, player_id) as integer) as rank,
       player_id, lifetime_share, seasons
from l order by lifetime_share desc, player_id limit 10
"""

LIFETIME_SURPLUS_SQL = _SHARE_CTE + """,
earned as (select player_id, coalesce(sum(share), 0)::double as earned from sh group by player_id),
inst as (
  select player_id, year + k - 1 as pay_year,
         cast(case k when 1 then salary_year_1 when 2 then salary_year_2 when 3 then salary_year_3
                     when 4 then salary_year_4 else salary_year_5 end as bigint)
       + cast(case k when 1 then bonus_year_1 when 2 then bonus_year_2 when 3 then bonus_year_3
                     when 4 then bonus_year_4 else bonus_year_5 end as bigint) as amount
  from r, range(1, 6) t(k) where experience = 1),
promised as (
  select i.player_id,
         sum(case when caps.cap is null or caps.cap = 0 then null
                  else i.amount::double / caps.cap end) as promised
  from inst i left join caps on i.pay_year = caps.year group by i.player_id)
select e.player_id, e.earned, coalesce(p.promised, 0)::double as promised,
       e.earned - coalesce(p.promised, 0)::double as surplus
from earned e left join promised p on e.player_id = p.player_id
"""
