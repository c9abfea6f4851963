"""Resolving free-text team references to team keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_team(requests: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve (request_id, team_id, name) requests against (team, home_city, team_name).

    An explicit id wins; else a name equal to a team name (case-insensitive,
    trimmed); else the smallest team whose home city occurs, case-sensitively,
    inside the name; else null.  ``teams`` is the league's fixed-size team
    dimension, so it is broadcast, including for the substring match.
    """
    t = F.broadcast(teams.select("team", "home_city", "team_name"))
    alias = requests.where(F.col("name").isNotNull()).join(
        t, F.lower(F.trim(F.col("name"))) == F.lower(F.trim(F.col("team_name"))), "inner") \
        .groupBy("request_id").agg(F.min("team").alias("__alias"))
    city = requests.where(F.col("name").isNotNull()).join(
        t, F.col("name").contains(F.col("home_city")), "inner") \
        .groupBy("request_id").agg(F.min("team").alias("__city"))
    out = requests.join(alias, "request_id", "left").join(city, "request_id", "left")
    method = (F.when(F.col("team_id").isNotNull(), F.lit("id"))
              .when(F.col("__alias").isNotNull(), F.lit("alias"))
              .when(F.col("__city").isNotNull(), F.lit("city")).otherwise(F.lit("none")))
    team = F.coalesce(F.col("team_id"), F.col("__alias"), F.col("__city"))
    return out.select("request_id", team.cast("bigint").alias("team"), method.alias("method"))
