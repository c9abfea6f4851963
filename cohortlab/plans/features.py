"""Jobs building and checking entry features of draft cohorts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import presets
from cohortlab.operators import features, quality
from cohortlab.session import fresh_location
from cohortlab.sources.tables import SNAPSHOT_TABLES, load, read_table

TEXT_COLUMNS = ["first_name", "last_name", "position_group", "college"]
MEAN_COLUMNS = [f"mean_{s}" for s in presets.SCOUTING_SKILLS]


def cohort_features_table(spark: SparkSession, base_dir: str, team: int | None = None) -> DataFrame:
    """Entry features of every entrant (see ``operators.features.cohort_features``)."""
    rookies = load(spark, base_dir, "rookies")
    scouting = load(spark, base_dir, "draft_scouting")
    info = load(spark, base_dir, "player_info", ["year_born"])
    staff = load(spark, base_dir, "staff") if team is not None else None
    return features.cohort_features(rookies, scouting, info, staff, team)


def group_feature_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scouting midpoints with the skills a position group does not use set to null."""
    rookies = load(spark, base_dir, "rookies", ["position_group"])
    ranges = features.range_features(load(spark, base_dir, "draft_scouting"))
    joined = rookies.join(ranges, ["player_id", "year"], "inner")
    return features.group_feature_mask(joined).select("player_id", "year", "position_group",
                                                      *MEAN_COLUMNS)


def corrupt_text_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entrant rows whose text fields carry the Unicode replacement character."""
    return quality.corrupt_text_rows(load(spark, base_dir, "rookies", TEXT_COLUMNS), TEXT_COLUMNS)


def staff_scouting_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's coaching scouting strength per period as four numbers."""
    out = features.staff_context(load(spark, base_dir, "staff"))
    return out.select(F.col("year").cast("smallint").alias("year"), "team", "scout_hc", "scout_oc",
                      "scout_dc", "scout_asst")


def bucket_rare(spark: SparkSession, base_dir: str, min_count: int = 10) -> DataFrame:
    """Colleges seen fewer than ``min_count`` times (or missing) become 'Other'."""
    rookies = load(spark, base_dir, "rookies", ["college"])
    return features.bucket_rare(rookies, "college", min_count, out_col="college_bucket") \
        .select("player_id", "year", "college_bucket")


def category_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sorted distinct values of each text column of the entrant table."""
    rookies = load(spark, base_dir, "rookies")
    text = [f.name for f in rookies.schema if f.dataType.simpleString() == "string"]
    return features.category_domains(rookies, text)


def split_bounds(rookies: DataFrame, buffer: int = presets.CENSOR_BUFFER,
                 test_share: float = presets.TEST_SHARE) -> DataFrame:
    """One row: the train and test year ranges of a chronological split."""
    b = rookies.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    start = F.col("first") + 1
    end = F.col("last") - F.lit(buffer)
    m = F.when(end < start, F.lit(0)).otherwise(
        ((end - start + 1) * F.lit(test_share)).cast("int"))
    return b.select(start.alias("start"), end.alias("end"), m.alias("m"))


def assign_split(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Adds ``split``: 'test' for the last m years up to end, 'train' before, else 'excluded'."""
    joined = df.crossJoin(F.broadcast(bounds))
    y = F.col("year")
    split = (F.when((y >= F.col("start")) & (y <= F.col("end") - F.col("m")), F.lit("train"))
             .when((y > F.col("end") - F.col("m")) & (y <= F.col("end")), F.lit("test"))
             .otherwise(F.lit("excluded")))
    return joined.withColumn("split", split).drop("start", "end", "m")


def chronological_split(spark: SparkSession, base_dir: str, buffer: int = presets.CENSOR_BUFFER,
                        test_share: float = presets.TEST_SHARE) -> DataFrame:
    """Each entrant's split by cohort year, leaving out the first and censored cohorts."""
    rookies = load(spark, base_dir, "rookies", [])
    return assign_split(rookies, split_bounds(rookies, buffer, test_share)) \
        .select("player_id", "year", "split")


def feature_candidates(spark: SparkSession, base_dir: str) -> list[str]:
    meta = {"player_id", "year", "first_name", "last_name"}
    return [c for c in cohort_features_table(spark, base_dir).columns if c not in meta]


def feature_ablation(spark: SparkSession, base_dir: str, include=("*",), exclude=()) -> DataFrame:
    """The feature columns kept by include and exclude name patterns, in table order."""
    kept = features.select_features(feature_candidates(spark, base_dir), include, exclude)
    return spark.createDataFrame(list(enumerate(kept)), "position int, column_name string")


def cohort_filter(spark: SparkSession, base_dir: str, groups="all", years=(None, None)) -> DataFrame:
    """Entrants of chosen position groups within an inclusive range of draft years."""
    rookies = load(spark, base_dir, "rookies", ["position_group", "college", "grade"])
    first, last = years
    if first is not None:
        rookies = rookies.where(F.col("year") >= first)
    if last is not None:
        rookies = rookies.where(F.col("year") <= last)
    if groups != "all":
        chosen = [groups] if isinstance(groups, str) else list(groups)
        rookies = rookies.where(F.col("position_group").isin(*chosen))
    return rookies.select("player_id", "year", "position_group", "college", "grade")


def scouting_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scouting reports whose low estimate exceeds the high estimate for some skill."""
    return quality.scouting_range_check(load(spark, base_dir, "draft_scouting"))


def clean_scouting(scouting: DataFrame) -> DataFrame:
    """Scouting rows without inverted ranges, for training input."""
    inverted = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"low_{s}") > F.col(f"high_{s}"), F.lit(False))
                                           for s in presets.SCOUTING_SKILLS])
    # A window leaves the rows where the join to the entrants needs them; an anti-join would move the table twice more.
    report = Window.partitionBy("player_id", "year")
    return scouting.withColumn("__inverted", F.max(inverted).over(report)).where(~F.col("__inverted")).drop("__inverted")


def quarantine_records(records: DataFrame, out_dir: str) -> DataFrame:
    """Split season records into clean rows (one copy each) and quarantined rows.

    Writes ``key_report`` (one row per key with its reasons and the number of
    its rows quarantined, so a key copied millions of times is never
    expanded), ``clean``, ``quarantine`` and ``reason_counts`` under
    ``out_dir``, and returns the report's quarantined keys.  The report is
    written first and read back, so the rule aggregation runs once for all
    four outputs.
    """
    quality.record_rule_reasons(records).write.mode("overwrite").parquet(f"{out_dir}/key_report")
    report = records.sparkSession.read.parquet(f"{out_dir}/key_report")
    distinct = records.dropDuplicates(["player_id", "year"])
    tagged = distinct.join(report.select("player_id", "year", "reasons", "rows_quarantined",
                                         "value_rule_broken"), ["player_id", "year"], "inner")
    clean = tagged.where(~F.col("value_rule_broken")).drop("reasons", "rows_quarantined",
                                                          "value_rule_broken")
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    bad = tagged.where(F.size("reasons") > 0).drop("value_rule_broken")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    report.where(F.size("reasons") > 0).select(F.explode("reasons").alias("reason"), "rows_quarantined") \
        .groupBy("reason").agg(F.count(F.lit(1)).alias("keys"),
                               F.sum("rows_quarantined").alias("rows")) \
        .write.mode("overwrite").parquet(f"{out_dir}/reason_counts")
    return report.where(F.size("reasons") > 0).select("player_id", "year", "reasons",
                                                      "rows_quarantined")


def record_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate season records against code lists; quarantine bad rows and surplus copies."""
    records = read_table(spark, base_dir, "player_record")
    return quarantine_records(records, fresh_location(spark, "record-quarantine"))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season records that arrived after rows of a later season began to arrive."""
    records = load(spark, base_dir, "player_record", ["loaded_at"])
    return quality.late_arrivals(records)


def snapshot_coverage(spark: SparkSession, base_dir: str, tables=tuple(SNAPSHOT_TABLES)) -> DataFrame:
    """Each snapshot table's period range, missing periods and rows per period."""
    frames = {t: read_table(spark, base_dir, t).select("year") for t in tables}
    return quality.snapshot_coverage(quality.period_counts(frames))


CORRUPT_TEXT_ROWS_SQL = """
with k as (select distinct * from rookies),
f as (select player_id, year, list_filter([
        case when contains(first_name, chr(65533)) then 'first_name' end,
        case when contains(last_name, chr(65533)) then 'last_name' end,
        case when contains(position_group, chr(65533)) then 'position_group' end,
        case when contains(college, chr(65533)) then 'college' end], lambda x: x is not null) as bad_columns
      from k)
select player_id, year, bad_columns from f where len(bad_columns) > 0
"""

STAFF_SCOUTING_CONTEXT_SQL = """
with s as (select distinct * from staff where current_team > 0)
select year::smallint as year, current_team as team,
  coalesce(arg_min(case when role = 'Head Coach' then scouting_ability end,
                   case when role = 'Head Coach' then staff_id end), 0)::integer as scout_hc,
  coalesce(arg_min(case when role = 'Offensive Coordinator' then scouting_ability end,
                   case when role = 'Offensive Coordinator' then staff_id end), 0)::integer as scout_oc,
  coalesce(arg_min(case when role = 'Defensive Coordinator' then scouting_ability end,
                   case when role = 'Defensive Coordinator' then staff_id end), 0)::integer as scout_dc,
  coalesce(max(case when role = 'Assistant Coach' then scouting_ability end), 0)::integer as scout_asst
from s group by year, current_team
"""

BUCKET_RARE_SQL = """
with k as (select distinct * from rookies),
c as (select college, count(*) n from k where college is not null group by college)
select k.player_id, k.year, case when c.n >= 10 then k.college else 'Other' end as college_bucket
from k left join c on k.college = c.college
"""

CATEGORY_DOMAINS_SQL = """
with k as (select distinct * from rookies),
v as (select distinct 'first_name' as column_name, first_name as value from k where first_name is not null
      union all select distinct 'last_name', last_name from k where last_name is not null
      union all select distinct 'position_group', position_group from k where position_group is not null
      union all select distinct 'college', college from k where college is not null)
select column_name, value,
       (row_number() over (partition by column_name order by value collate c) - 1)::integer as ordinal
from v
"""

CHRONOLOGICAL_SPLIT_SQL = """
with k as (select distinct player_id, year from rookies),
b as (select min(year) + 1 as s, max(year) - 20 as e from k),
m as (select s, e, case when e < s then 0 else cast(trunc((e - s + 1) * 0.2) as integer) end as m from b)
select k.player_id, k.year,
       case when k.year >= s and k.year <= e - m then 'train'
            when k.year > e - m and k.year <= e then 'test' else 'excluded' end as split
from k, m
"""

COHORT_FILTER_SQL = """
select distinct player_id, year, position_group, college, grade from rookies
"""

LATE_ARRIVALS_SQL = """
with r as (select distinct player_id, year, loaded_at from player_record),
f as (select year, min(loaded_at) as first_at from r group by year),
l as (select a.year, min(b.first_at) as later_first from f a join f b on b.year > a.year group by a.year)
select r.player_id, r.year, r.loaded_at,
       floor((epoch_us(r.loaded_at) - epoch_us(l.later_first)) / 86400000000.0)::integer as days_late
from r join l on r.year = l.year where r.loaded_at > l.later_first
"""

RECORD_QUARANTINE_SQL = """
with k as (select player_id, year, count(*) as copies,
  max(case when position_group is not null and position_group not in
      ('QB','RB','FB','TE','WR','T','G','C','DE','DT','OLB','ILB','CB','S','K','P','LS') then 1 else 0 end) g,
  max(case when coalesce(position in ('QB','RB','FB','TE','SE','FL','LT','RT','LG','RG','C','LDE','RDE',
      'LDT','RDT','NT','SLB','WLB','MLB','SILB','WILB','LCB','RCB','SS','FS','K','P','LS'), false)
      then 0 else 1 end) p,
  max(case when s_games_started > s_games_played then 1 else 0 end) s
  from player_record group by player_id, year)
select player_id, year,
  list_filter([case when g = 1 then 'unknown_group' end, case when p = 1 then 'unknown_position' end,
               case when s = 1 then 'starts_exceed_games' end, case when copies > 1 then 'repeat' end],
              lambda x: x is not null) as reasons,
  (case when g + p + s > 0 then copies else copies - 1 end)::bigint as rows_quarantined
from k where g + p + s > 0 or copies > 1
"""


def _mask_sql():
    rules = features.masked_families()
    cols = []
    for s in presets.SCOUTING_SKILLS:
        mean = f"(low_{s} + high_{s}) / 2.0"
        groups = rules[s]
        if groups:
            lst = ", ".join(f"'{g}'" for g in groups)
            cols.append(f"case when coalesce(k.position_group in ({lst}), false) then null "
                        f"else {mean} end::double as mean_{s}")
        else:
            cols.append(f"{mean}::double as mean_{s}")
    return ("with k as (select distinct * from rookies), d as (select distinct * from draft_scouting)\n"
            "select k.player_id, k.year, k.position_group,\n  " + ",\n  ".join(cols) +
            "\nfrom k join d on k.player_id = d.player_id and k.year = d.year")


def _range_sql():
    arms = [f"case when low_{s} > high_{s} then {{'skill': '{s}', 'gap': (low_{s} - high_{s})::integer}} end"
            for s in presets.SCOUTING_SKILLS]
    return ("with d as (select distinct * from draft_scouting),\n"
            "b as (select player_id, year, list_filter([" + ",\n ".join(arms) +
            "], lambda x: x is not null) as bad from d)\n"
            "select player_id, year, [x.skill for x in bad] as skills,\n"
            "       list_max([x.gap for x in bad])::integer as worst_gap from b where len(bad) > 0")


def _coverage_sql(tables=tuple(SNAPSHOT_TABLES)):
    counts = "\n union all ".join(
        f"select '{t}' as table_name, year::smallint as year, count(*) as rows from {t} group by year"
        for t in tables)
    return (f"with c as ({counts}),\n"
            "sp as (select min(year) lo, max(year) hi from c),\n"
            "ys as (select range::smallint as year from sp, range(sp.lo, sp.hi + 1))\n"
            "select c.table_name, min(c.year)::smallint as first_year, max(c.year)::smallint as last_year,\n"
            "  count(*)::bigint as periods,\n"
            "  coalesce((select list(ys.year order by ys.year) from ys where ys.year not in\n"
            "    (select c2.year from c c2 where c2.table_name = c.table_name)), [])::smallint[] as missing_years,\n"
            "  sum(rows)::bigint as total_rows, avg(rows)::double as mean_rows,\n"
            "  min(rows)::bigint as min_rows, max(rows)::bigint as max_rows\n"
            "from c group by c.table_name")


GROUP_FEATURE_MASK_SQL = _mask_sql()
SCOUTING_RANGE_CHECK_SQL = _range_sql()
SNAPSHOT_COVERAGE_SQL = _coverage_sql()
