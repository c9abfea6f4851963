"""Entry features of draft cohorts: peer-relative scores, scouting ranges, context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab import presets
from cohortlab.functions.expressions import matches_any
from cohortlab.functions.ordering import null_safe_join, running_totals


def sentinel_to_null(df: DataFrame, cols=presets.UNMEASURED_ZERO_COLUMNS, sentinel=0) -> DataFrame:
    """Replace a "not measured" sentinel by null in the given columns."""
    return df.withColumns({c: F.when(F.col(c) == F.lit(sentinel), F.lit(None)).otherwise(F.col(c))
                           for c in cols if c in df.columns})


def age_features(entrants: DataFrame, info: DataFrame) -> DataFrame:
    """Age at entry from the personal snapshot of the same (player, period).

    Joining on the period as well keeps later snapshots (which may have
    purged or changed the player) out of the features.
    """
    born = info.select("player_id", "year", "year_born")
    joined = entrants.join(born, ["player_id", "year"], "left")
    age = (F.col("year") - F.col("year_born")).cast("int")
    return joined.withColumn("age", age).withColumn("age_squared", age * age).drop("year_born")


def peer_statistics(df: DataFrame, cols=presets.PEER_Z_COLUMNS,
                    keys=("year", "position_group")) -> DataFrame:
    """Mean and sample std of each column per peer group (one row per group)."""
    present = [c for c in cols if c in df.columns]
    return df.groupBy(*keys).agg(
        *[F.avg(c).alias(f"__m_{c}") for c in present],
        *[F.stddev_samp(c).alias(f"__s_{c}") for c in present])


def apply_peer_zscores(df: DataFrame, stats: DataFrame, cols=presets.PEER_Z_COLUMNS,
                       keys=("year", "position_group"),
                       lower_is_better=presets.LOWER_IS_BETTER) -> DataFrame:
    """``<col>_z`` against the given peer statistics (see ``peer_statistics``)."""
    keys = list(keys)
    present = [c for c in cols if c in df.columns]
    joined = null_safe_join(df, stats, keys, "left", broadcast_right=True)
    zs = {}
    for c in present:
        z = F.when(F.col(f"__s_{c}") > 0, (F.col(c) - F.col(f"__m_{c}")) / F.col(f"__s_{c}"))
        zs[f"{c}_z"] = -z if c in lower_is_better else z
    drop = [f"__m_{c}" for c in present] + [f"__s_{c}" for c in present]
    return joined.withColumns(zs).drop(*drop)


def peer_zscores(df: DataFrame, cols=presets.PEER_Z_COLUMNS, keys=("year", "position_group"),
                 lower_is_better=presets.LOWER_IS_BETTER) -> DataFrame:
    """(x - peer mean) / peer sample std per (period, group) as ``<col>_z``.

    Null unless the std is positive; negated where lower raw values are better.
    Peer statistics are an aggregate (one row per group) broadcast back, so a
    large group is never gathered into one task.
    """
    return apply_peer_zscores(df, peer_statistics(df, cols, keys), cols, keys, lower_is_better)


def range_features(scouting: DataFrame, skills=presets.SCOUTING_SKILLS) -> DataFrame:
    """Scouting low/high pairs to width (``delta_``) and midpoint (``mean_``)."""
    pairs = [s for s in skills if f"low_{s}" in scouting.columns and f"high_{s}" in scouting.columns]
    others = [c for c in scouting.columns
              if not any(c in (f"low_{s}", f"high_{s}") for s in pairs)]
    deltas = [(F.col(f"high_{s}") - F.col(f"low_{s}")).cast("int").alias(f"delta_{s}") for s in pairs]
    means = [((F.col(f"high_{s}") + F.col(f"low_{s}")) / 2).cast("double").alias(f"mean_{s}")
             for s in pairs]
    return scouting.select(*others, *deltas, *means)


def masked_families(group_families=presets.GROUP_FAMILIES, families=presets.SKILL_FAMILIES):
    """For each skill, the known groups that do not keep it."""
    out = {}
    for family, skills in families.items():
        dropping = [g for g, kept in group_families.items() if family not in kept]
        for s in skills:
            out[s] = dropping
    return out


def group_feature_mask(df: DataFrame, prefix: str = "mean_", group_col: str = "position_group",
                       group_families=presets.GROUP_FAMILIES,
                       families=presets.SKILL_FAMILIES) -> DataFrame:
    """Null the skill features a row's group does not use; unknown or null groups keep all."""
    rules = masked_families(group_families, families)
    updates = {}
    for skill, groups in rules.items():
        c = f"{prefix}{skill}"
        if c in df.columns and groups:
            drop = F.coalesce(F.col(group_col).isin(*groups), F.lit(False))
            kept = F.when(drop, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
            updates[c] = kept.alias(c, metadata=df.schema[c].metadata)
    return df.withColumns(updates)


def staff_context(staff: DataFrame, roles=presets.STAFF_ROLES) -> DataFrame:
    """Per (period, team): scouting ability of the first head coach and coordinators
    (smallest staff id) and of the best assistant; a missing role gives 0."""
    cols = []
    for name, role in roles.items():
        is_role = F.col("role") == F.lit(role)
        if name == "scout_asst":
            v = F.max(F.when(is_role, F.col("scouting_ability")))
        else:
            v = F.min_by(F.col("scouting_ability"), F.when(is_role, F.col("staff_id")))
        cols.append(F.coalesce(v.cast("int"), F.lit(0)).alias(name))
    teams = staff.where(F.col("current_team") > 0)
    return teams.groupBy(F.col("year").alias("year"), F.col("current_team").alias("team")).agg(*cols)


def cohort_features(rookies: DataFrame, scouting: DataFrame, info: DataFrame,
                    staff: DataFrame | None = None, team: int | None = None,
                    peers: DataFrame | None = None) -> DataFrame:
    """One row per entrant: entry measurements, age, peer z-scores, scouting ranges.

    With ``team`` given, that team's staff scouting strength in the entrant's
    period is added as context (``scout_*``, 0 for missing roles).  ``peers``
    are the entrants as they were before other columns were joined to them, if
    any were: peer statistics are taken from there, so no join runs twice.
    """
    stats = peer_statistics(sentinel_to_null(rookies if peers is None else peers))
    base = age_features(sentinel_to_null(rookies), info)
    base = apply_peer_zscores(base, stats)
    ranges = range_features(scouting)
    out = base.join(ranges, ["player_id", "year"], "left")
    if team is not None and staff is not None:
        ctx = staff_context(staff).where(F.col("team") == F.lit(team)).drop("team")
        # One row per period for a single team: bounded by the number of periods.
        out = out.join(F.broadcast(ctx), "year", "left").fillna(
            0, subset=list(presets.STAFF_ROLES))
    return out


def bucket_rare(df: DataFrame, col: str = "college", min_count: int = 10,
                out_col: str | None = None, other: str = "Other") -> DataFrame:
    """Replace values seen fewer than ``min_count`` times (and nulls) by ``other``.

    Counts are an aggregate joined back (a size-checked broadcast or a skew-
    split shuffle join under adaptive execution), never a window over a value.
    """
    out_col = out_col or col
    if col not in df.columns:
        return df
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    joined = df.join(counts, col, "left")
    bucket = F.when(F.col("__n") >= min_count, F.col(col)).otherwise(F.lit(other))
    return joined.withColumn(out_col, bucket).drop("__n")


def utf8_prefix_key(value: Column, width: int = 6) -> Column:
    """The first ``width`` bytes of ``value``'s UTF-8 encoding as a non-negative number
    (zero-padded), so numeric order agrees with byte order up to ties."""
    head = F.hex(F.substring(F.encode(value, "UTF-8"), 1, width))
    return F.conv(F.rpad(head, 2 * width, "0"), 16, 10).cast("long")


def category_domains(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sorted distinct non-null values of each text column with their 0-based ordinal.

    Strings compare by UTF-8 bytes.  The ordinal is a running count over a
    column's distinct values, split into ranges of a numeric byte prefix (ties
    broken by the full value), so no column's domain is ordered in one task.
    """
    stacked = None
    for c in cols:
        part = df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) \
            .where(F.col("value").isNotNull())
        stacked = part if stacked is None else stacked.unionByName(part)
    distinct = stacked.distinct().withColumn("__prefix", utf8_prefix_key(F.col("value"))) \
        .withColumn("__one", F.lit(1))
    counted = running_totals(distinct, "__prefix", ["__one"], tie_cols=["value"],
                             partition_cols=["column_name"])
    return counted.select("column_name", "value", (F.col("cum___one") - 1).cast("int").alias("ordinal"))


def select_features(columns: list[str], include=("*",), exclude=()) -> list[str]:
    """Names matching some include pattern and no exclude pattern, in input order."""
    return [c for c in columns if matches_any(c, list(include)) and not matches_any(c, list(exclude))]
