"""Data quality checks on snapshot tables: bad decodes, bad ranges, late rows, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import presets

REPLACEMENT_CHAR = "\ufffd"


def corrupt_text_rows(df: DataFrame, cols: list[str], keys=("player_id", "year")) -> DataFrame:
    """Rows whose text columns contain U+FFFD, with the matching column names in order."""
    flags = F.array_compact(F.array(*[
        F.when(F.col(c).contains(REPLACEMENT_CHAR), F.lit(c)) for c in cols]))
    return df.select(*keys, flags.alias("bad_columns")).where(F.size("bad_columns") > 0)


def scouting_range_check(scouting: DataFrame, skills=presets.SCOUTING_SKILLS) -> DataFrame:
    """Reports where a low estimate exceeds the high one: skill names and the worst gap."""
    bad = F.array_compact(F.array(*[
        F.when(F.col(f"low_{s}") > F.col(f"high_{s}"),
               F.struct(F.lit(s).alias("skill"),
                        (F.col(f"low_{s}") - F.col(f"high_{s}")).cast("int").alias("gap")))
        for s in skills]))
    out = scouting.select("player_id", "year", bad.alias("__bad")).where(F.size("__bad") > 0)
    return out.select("player_id", "year", F.col("__bad.skill").alias("skills"),
                      F.array_max(F.col("__bad.gap")).alias("worst_gap"))


def record_rule_reasons(records: DataFrame, groups=presets.POSITION_GROUPS,
                        positions=presets.POSITIONS) -> DataFrame:
    """Per (player_id, year): the value rules its row breaks, its copy count, and
    how many of its rows go to quarantine.

    A row breaking a value rule is quarantined with all its copies; otherwise
    only the copies beyond the first are ('repeat').
    """
    rules = [
        ("unknown_group", F.col("position_group").isNotNull() & ~F.col("position_group").isin(*groups)),
        ("unknown_position", ~F.coalesce(F.col("position").isin(*positions), F.lit(False))),
        ("starts_exceed_games", F.coalesce(F.col("s_games_started") > F.col("s_games_played"),
                                           F.lit(False))),
    ]
    per_key = records.groupBy("player_id", "year").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.max(cond.cast("int")).alias(name) for name, cond in rules])
    value_reasons = F.array_compact(F.array(*[F.when(F.col(n) == 1, F.lit(n)) for n, _ in rules]))
    reasons = F.array_compact(F.concat(value_reasons,
                                       F.array(F.when(F.col("copies") > 1, F.lit("repeat")))))
    quarantined = F.when(F.size(value_reasons) > 0, F.col("copies")).otherwise(F.col("copies") - 1)
    return per_key.select("player_id", "year", "copies", reasons.alias("reasons"),
                          quarantined.cast("bigint").alias("rows_quarantined"),
                          (F.size(value_reasons) > 0).alias("value_rule_broken"))


def late_arrivals(records: DataFrame) -> DataFrame:
    """Rows that arrived after rows of a later season had begun to arrive.

    The earliest arrival per season is a one-row-per-period aggregate; its
    suffix minimum over later seasons is computed on that small table and
    broadcast back.
    """
    firsts = records.groupBy("year").agg(F.min("loaded_at").alias("__first"))
    w = Window.orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select("year", F.min("__first").over(w).alias("__later_first"))
    joined = records.join(F.broadcast(later), "year", "inner") \
        .where(F.col("__later_first").isNotNull() & (F.col("loaded_at") > F.col("__later_first")))
    micros = F.timestamp_diff("MICROSECOND", F.col("__later_first"), F.col("loaded_at"))
    return joined.select("player_id", "year", "loaded_at",
                         F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_late"))


def period_counts(tables: dict[str, DataFrame], period_cols: dict[str, str] | None = None) -> DataFrame:
    """Rows per (table_name, period) over several tables, repeats included."""
    period_cols = period_cols or {}
    parts = [df.groupBy(F.col(period_cols.get(name, "year")).cast("smallint").alias("year"))
             .agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name.lower()))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "year", "rows")


def snapshot_coverage(counts: DataFrame) -> DataFrame:
    """Per table: period range, missing periods of the overall span, rows per period."""
    span = counts.agg(F.min("year").alias("__lo"), F.max("year").alias("__hi"))
    per_table = counts.groupBy("table_name").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("periods"), F.collect_set("year").alias("__years"),
        F.sum("rows").alias("total_rows"), F.avg("rows").alias("mean_rows"),
        F.min("rows").alias("min_rows"), F.max("rows").alias("max_rows"))
    joined = per_table.crossJoin(F.broadcast(span))
    all_years = F.transform(F.sequence(F.col("__lo").cast("int"), F.col("__hi").cast("int")),
                            lambda y: y.cast("smallint"))
    missing = F.array_sort(F.array_except(all_years, F.col("__years")))
    return joined.select("table_name", F.col("first_year").cast("smallint").alias("first_year"),
                         F.col("last_year").cast("smallint").alias("last_year"), "periods",
                         missing.alias("missing_years"), F.col("total_rows").cast("bigint").alias("total_rows"),
                         "mean_rows", F.col("min_rows").cast("bigint").alias("min_rows"),
                         F.col("max_rows").cast("bigint").alias("max_rows"))
