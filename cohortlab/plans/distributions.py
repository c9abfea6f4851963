"""Jobs describing the distribution of entrant measurements, and review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import distributions, sampling
from cohortlab.sources.tables import load

NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every numeric column of the entrant table except the keys."""
    rookies = load(spark, base_dir, "rookies")
    cols = [f.name for f in rookies.schema
            if f.dataType.simpleString() in NUMERIC_TYPES and f.name not in ("player_id", "year")]
    return distributions.column_profile(rookies, cols)


def histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of entrant grades with counts and density."""
    return distributions.histogram(load(spark, base_dir, "rookies", ["grade"]), "grade", bins)


def normality_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """D'Agostino-Pearson test of entrant grades within each position group."""
    rookies = load(spark, base_dir, "rookies", ["grade", "position_group"])
    return distributions.normality_test(rookies, "grade", "position_group")


def qq_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantile-quantile table of entrant grades against the normal distribution."""
    return distributions.qq_table(load(spark, base_dir, "rookies", ["grade"]), "grade")


def distribution_ranking(spark: SparkSession, base_dir: str, col: str = "grade",
                         floor: float = 0.0, ceiling: float = 100.0) -> DataFrame:
    """Bounded candidate distributions for a rating column ranked by AIC."""
    return distributions.distribution_ranking(load(spark, base_dir, "rookies", [col]), col,
                                              floor, ceiling)


def sample_cohorts(spark: SparkSession, base_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Every entrant of a seeded random set of whole draft cohorts."""
    rookies = load(spark, base_dir, "rookies", ["position_group"])
    return sampling.sample_periods(rookies, n, seed).select("player_id", "year", "position_group")


def capped_group_sample(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Review sample: at most 500 per position group and 1,000 overall, skipping tiny groups."""
    rookies = load(spark, base_dir, "rookies", ["position_group", "grade"])
    return sampling.capped_group_sample(rookies, seed=seed).select("player_id", "year",
                                                                   "position_group", "grade")


_K = "with k as (select distinct * from rookies)\n"

COLUMN_PROFILE_SQL = _K + """,
l as (unpivot (select height::double height, weight::double weight, dash::double dash,
                      agility::double agility, jump::double jump, cognitive::double cognitive,
                      strength::double strength, position_specific::double position_specific,
                      developed::double developed, grade::double grade from k)
      on columns(*) into name column_name value value),
o as (select *, row_number() over (partition by column_name order by value) i,
             count(*) over (partition by column_name) n from l)
select column_name, (select count(*) from k)::bigint as rows,
       ((select count(*) from k) - count(*))::bigint as nulls, avg(value)::double as mean,
       stddev_samp(value)::double as std, min(value)::double as min,
       max(case when i = floor((n - 1) * 0.25 + 0.5) + 1 then value end)::double as p25,
       max(case when i = floor((n - 1) * 0.5 + 0.5) + 1 then value end)::double as p50,
       max(case when i = floor((n - 1) * 0.75 + 0.5) + 1 then value end)::double as p75,
       max(value)::double as max, (count(*) filter (where value > 0) / count(*))::double as positive_share
from o group by column_name
"""

HISTOGRAM_SQL = _K + """,
v as (select grade::double v from k where grade is not null),
b as (select min(v) lo, max(v) hi, count(*) total, (max(v) - min(v)) / 20 as width from v),
c as (select case when width = 0 then 0 else least(floor((v - lo) / width), 19) end::integer as bin,
             count(*) n from v, b group by 1)
select g.i::integer as bin, (lo + g.i * width)::double as lower, (lo + g.i * width + width)::double as upper,
       coalesce(c.n, 0)::bigint as count,
       case when width = 0 then null else coalesce(c.n, 0) / (total * width) end::double as density
from b, range(0, 20) g(i) left join c on c.bin = g.i
"""

