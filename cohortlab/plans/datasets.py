"""The per-entrant feature and target table that training and evaluation read.

``feature_store`` joins entry features (known at the draft) to lifetime
targets (known only later) and writes the result partitioned by cohort year
under a key of data identity, settings and period range, so a rerun with the
same inputs reuses the table and a changed input gets a new one.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets
from cohortlab.operators import finance, outcomes
from cohortlab.operators.features import cohort_features
from cohortlab.plans.features import clean_scouting
from cohortlab.plans.finance import PAY_COLUMNS
from cohortlab.session import storage_root
from cohortlab.sources.tables import gathered, load
from cohortlab.streaming.versioned import read_pointer, write_pointer

TARGET_COLUMNS = ["peak_overall", "career_games_played", "surplus", "composite_value",
                  "cleared_sieve"]
STORE_COLUMNS = ["player_id", "year", "position_group"] + TARGET_COLUMNS
STORE_INPUTS = ["rookies", "draft_scouting", "player_info", "player_record", "ratings",
                "universe_info"]
META_COLUMNS = ["player_id", "year", "first_name", "last_name"]


def entrants(rookies: DataFrame, skip_first_cohort: bool = True) -> DataFrame:
    """Distinct entrant rows, without the first cohort (whose history is incomplete)."""
    if not skip_first_cohort:
        return rookies
    first = rookies.agg(F.min("year").alias("__first"))
    return rookies.crossJoin(F.broadcast(first)).where(F.col("year") > F.col("__first")) \
        .drop("__first")


def player_targets(records: DataFrame, settings: DataFrame, ratings: DataFrame,
                   info: DataFrame, threshold: float = presets.DEFAULT_SURPLUS_THRESHOLD,
                   peak_k: int = 3) -> DataFrame:
    """Per player: peak rating, latest career games, surplus, composite value, success label."""
    surplus = finance.lifetime_surplus(records, finance.cap_index(settings)).select("player_id",
                                                                                   "surplus")
    peak = outcomes.peak_rating(ratings, peak_k).select("player_id", "peak_overall")
    games = outcomes.career_outcomes(info, ["career_games_played"]).select(
        "player_id", "career_games_played")
    return surplus.join(peak, "player_id", "full").join(games, "player_id", "full")


def label_targets(df: DataFrame, threshold: float = presets.DEFAULT_SURPLUS_THRESHOLD) -> DataFrame:
    """Zero-fill missing targets and derive composite value and the success label."""
    filled = df.withColumns({
        "peak_overall": F.coalesce(F.col("peak_overall"), F.lit(0.0)),
        "surplus": F.coalesce(F.col("surplus"), F.lit(0.0)),
        "career_games_played": F.coalesce(F.col("career_games_played"), F.lit(0)).cast("int")})
    return filled.withColumns({
        "composite_value": F.col("peak_overall") * F.col("surplus"),
        "cleared_sieve": (F.round(F.col("surplus"), 12) > F.lit(threshold)).cast("int")})


def with_roles(df: DataFrame, targets=TARGET_COLUMNS, meta=META_COLUMNS) -> DataFrame:
    """Tag every column with its role (meta, target or feature) in the schema metadata."""
    def role(c):
        return "target" if c in targets else "meta" if c in meta else "feature"
    return df.select(*[F.col(c).alias(c, metadata={"role": role(c)}) for c in df.columns])


def columns_with_role(df: DataFrame, role: str) -> list[str]:
    return [f.name for f in df.schema if f.metadata.get("role") == role]


def load_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The de-duplicated snapshot tables the feature store is built from."""
    return {"rookies": load(spark, base_dir, "rookies"),
            "draft_scouting": load(spark, base_dir, "draft_scouting"),
            "player_info": load(spark, base_dir, "player_info", ["year_born", "career_games_played"]),
            "player_record": load(spark, base_dir, "player_record", PAY_COLUMNS),
            "ratings": load(spark, base_dir, "ratings", ["current_overall"]),
            "universe_info": load(spark, base_dir, "universe_info")}


def feature_table_from(tables: dict[str, DataFrame],
                       threshold: float = presets.DEFAULT_SURPLUS_THRESHOLD) -> DataFrame:
    """Entry features of entrants of the second through last cohort, joined to their targets.

    Scouting reports with inverted ranges are left out; their entrants stay, without a report.
    Targets are joined first, while the rows are still narrow, as this join moves them by another key.
    """
    rookies = entrants(tables["rookies"])
    targets = player_targets(tables["player_record"], tables["universe_info"], tables["ratings"],
                             tables["player_info"], threshold)
    joined = cohort_features(rookies.join(targets, "player_id", "left"), clean_scouting(tables["draft_scouting"]),
                             tables["player_info"].select("player_id", "year", "year_born"), peers=rookies)
    known_later = [c for c in targets.columns if c != "player_id"]
    ordered = joined.select(*[c for c in joined.columns if c not in known_later], *known_later)
    return with_roles(label_targets(ordered, threshold))


def feature_table(spark: SparkSession, base_dir: str,
                  threshold: float = presets.DEFAULT_SURPLUS_THRESHOLD) -> DataFrame:
    """The feature store's rows computed from the snapshot tables under ``base_dir``."""
    return feature_table_from(load_inputs(spark, base_dir), threshold)


def data_identity(spark: SparkSession, base_dir: str, tables=STORE_INPUTS) -> list:
    """Paths, sizes and modification times of the input files (one small row per file)."""
    paths = [f"{base_dir.rstrip('/')}/{t}.parquet" for t in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths) \
        .select("path", "length", F.col("modificationTime").cast("string").alias("mtime"))
    return sorted(tuple(r) for r in files.collect())


def store_key(spark: SparkSession, base_dir: str, settings: dict) -> str:
    rookies = load(spark, base_dir, "rookies", [])
    span = rookies.agg(F.min("year"), F.max("year")).first()
    payload = {"inputs": data_identity(spark, base_dir), "settings": settings,
               "periods": [int(span[0]) + 1, int(span[1])]}
    return hashlib.sha256(json.dumps(payload, sort_keys=True, default=str).encode()).hexdigest()[:20]


def feature_store(spark: SparkSession, base_dir: str, store_root: str | None = None,
                  threshold: float = presets.DEFAULT_SURPLUS_THRESHOLD,
                  rebuild: bool = False) -> DataFrame:
    """Read the feature store for these inputs and settings, building it first if needed.

    Each build is written to a folder of its own, partitioned by cohort year,
    and then named by the key's pointer, so readers only see complete builds
    and builds that run at the same time don't disturb each other.
    """
    root = (store_root or storage_root(spark) + "/feature-store").rstrip("/")
    settings = {"threshold": threshold, "peak_k": 3, "scouting": "clean"}
    path = f"{root}/{store_key(spark, base_dir, settings)}"
    build = None if rebuild else read_pointer(spark, path)
    if build is None:
        build = {"path": f"{path}/build-{uuid.uuid4().hex}"}
        gathered(feature_table(spark, base_dir, threshold), "year").write.partitionBy("year").parquet(build["path"])
        write_pointer(spark, path, build)
    return spark.read.parquet(build["path"])


def feature_store_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build (or reuse) the feature store and return its key and target columns."""
    store = feature_store(spark, base_dir)
    return store.select("player_id", F.col("year").cast("smallint").alias("year"),
                        *STORE_COLUMNS[2:])


def scored_entrants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entrants with a grade, scored by the grade: p = grade / 100 and pred = grade / 10.

    The grade is the scouting department's pre-draft verdict, so these rows
    evaluate that verdict against the realised outcomes.
    """
    store = feature_store(spark, base_dir)
    return store.where(F.col("grade").isNotNull()).select(
        "player_id", F.col("year").cast("smallint").alias("year"), "position_group", "grade",
        F.col("cleared_sieve").alias("y"), (F.col("grade") / 100.0).alias("p"),
        F.col("composite_value").alias("truth"), (F.col("grade") / 10.0).alias("pred"),
        "peak_overall", "surplus", "composite_value", "cleared_sieve")


def career_threshold_dataset(spark: SparkSession, base_dir: str, t: int = 48) -> DataFrame:
    """Entrants labelled by whether their latest career games played reach ``t``."""
    rookies = entrants(load(spark, base_dir, "rookies", ["position_group"]))
    games = outcomes.career_outcomes(load(spark, base_dir, "player_info", ["career_games_played"]),
                                     ["career_games_played"])
    joined = rookies.join(games.select("player_id", "career_games_played"), "player_id", "left")
    cgp = F.coalesce(F.col("career_games_played"), F.lit(0)).cast("int")
    return joined.select("player_id", "year", "position_group", cgp.alias("career_games_played"),
                         (cgp >= t).cast("int").alias("label"))


def success_rate_by_group(spark: SparkSession, base_dir: str, min_entrants: int = 50) -> DataFrame:
    """Success rate, mean award count and drafted share per position group."""
    store = feature_store(spark, base_dir).select("player_id", "position_group", "cleared_sieve")
    awards = outcomes.award_counts(load(spark, base_dir, "awards")).select(
        F.col("person_id").alias("player_id"), "award_count")
    first = outcomes.earliest_row(load(spark, base_dir, "player_info", ["draft_round"]),
                                  "player_id", "year", ["draft_round"])
    joined = store.join(awards, "player_id", "left").join(first.drop("year"), "player_id", "left")
    out = joined.groupBy("position_group").agg(
        F.count(F.lit(1)).alias("entrants"),
        (F.avg("cleared_sieve") * 100).alias("success_pct"),
        F.avg(F.coalesce(F.col("award_count"), F.lit(0))).alias("mean_awards"),
        (F.avg(F.coalesce(F.col("draft_round").between(1, 7), F.lit(False)).cast("double")) * 100)
        .alias("drafted_pct"))
    return out.where(F.col("entrants") > min_entrants)


TARGETS_SQL = """
with k as (select distinct * from rookies),
en as (select * from k where year > (select min(year) from k)),
v as (select distinct information, year, value_round_position from universe_info),
c as (select year, count(distinct value_round_position) nv, min(value_round_position) cap
      from v where information = 'Salary Cap (in tens of thousands)' group by year),
caps as (select year, cap from c where nv = 1),
r as (select distinct * from player_record),
earned as (select r.player_id, sum(case when caps.cap is null or caps.cap = 0 then null
             else (cast(salary_year_1 as bigint) + bonus_year_1)::double / caps.cap end) e
           from r left join caps on r.year = caps.year group by r.player_id),
inst as (select player_id, year + kk - 1 as pay_year,
           cast([salary_year_1, salary_year_2, salary_year_3, salary_year_4, salary_year_5][kk] as bigint)
         + [bonus_year_1, bonus_year_2, bonus_year_3, bonus_year_4, bonus_year_5][kk] as amount
         from r, range(1, 6) t(kk) where experience = 1),
promised as (select i.player_id, sum(case when caps.cap is null or caps.cap = 0 then null
               else i.amount::double / caps.cap end) pr
             from inst i left join caps on i.pay_year = caps.year group by i.player_id),
sur as (select e.player_id, coalesce(e.e, 0) - coalesce(p.pr, 0) as surplus
        from earned e left join promised p on e.player_id = p.player_id),
g as (select distinct * from ratings where scouting = 'Exhibition' and current_overall is not null),
gk as (select *, row_number() over (partition by player_id order by current_overall desc) rn from g),
peak as (select player_id, avg(current_overall) as peak_overall from gk where rn <= 3 group by player_id),
i as (select distinct * from player_info),
last as (select player_id, career_games_played from (
          select *, row_number() over (partition by player_id order by year desc) rn from i) where rn = 1),
t as (select en.player_id, en.year, en.position_group, en.grade,
             coalesce(peak.peak_overall, 0)::double as peak_overall,
             coalesce(last.career_games_played, 0)::integer as career_games_played,
             coalesce(sur.surplus, 0)::double as surplus
      from en left join sur on en.player_id = sur.player_id
      left join peak on en.player_id = peak.player_id
      left join last on en.player_id = last.player_id),
fs as (select *, peak_overall * surplus as composite_value,
              case when round(surplus, 12) > 0 then 1 else 0 end as cleared_sieve from t)
"""

FEATURE_STORE_BUILD_SQL = TARGETS_SQL + """
select player_id, year, position_group, peak_overall, career_games_played, surplus,
       composite_value, cleared_sieve from fs
"""

CAREER_THRESHOLD_DATASET_SQL = """
with k as (select distinct * from rookies),
en as (select * from k where year > (select min(year) from k)),
i as (select distinct * from player_info),
last as (select player_id, career_games_played from (
          select *, row_number() over (partition by player_id order by year desc) rn from i) where rn = 1)
select en.player_id, en.year, en.position_group,
       coalesce(last.career_games_played, 0)::integer as career_games_played,
       (coalesce(last.career_games_played, 0) >= 48)::integer as label
from en left join last on en.player_id = last.player_id
"""

SUCCESS_RATE_BY_GROUP_SQL = TARGETS_SQL + """,
aw as (select person_id, count(*) n from (select distinct award, person_id, year from awards)
       group by person_id),
fi as (select player_id, draft_round from (
         select *, row_number() over (partition by player_id order by year) rn from i) where rn = 1)
select fs.position_group, count(*)::bigint as entrants, (avg(cleared_sieve) * 100)::double as success_pct,
       avg(coalesce(aw.n, 0))::double as mean_awards,
       (avg(case when fi.draft_round between 1 and 7 then 1.0 else 0.0 end) * 100)::double as drafted_pct
from fs left join aw on fs.player_id = aw.person_id left join fi on fs.player_id = fi.player_id
group by fs.position_group having count(*) > 50
"""
