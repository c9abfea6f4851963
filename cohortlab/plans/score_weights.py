"""What the league pays for: weights of the production score fitted to pay, per position group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets
from cohortlab.functions.ordering import running_totals
from cohortlab.operators.value import season_scores
from cohortlab.plans.finance import lifetime_share
from cohortlab.session import ensure_checkpoint_dir, fresh_location
from cohortlab.sources.tables import load

STATISTICS = ["s_games_started", *[c for _, columns in presets.SEASON_SCORE_WEIGHTS for c in columns], "s_field_goals_attempted"]
#: Weight of the squared coefficients beside the mean squared error.
PENALTY = 0.01


def career_statistics(records: DataFrame, shares: DataFrame) -> DataFrame:
    """One row per player: latest known position group, pay, hand-set score and career sums of all statistics.

    Players who never had a position group are left out.
    """
    scores = season_scores(records).select("player_id", "year", "score")
    careers = records.join(scores, ["player_id", "year"]).groupBy("player_id").agg(
        F.max_by("position_group", F.when(F.col("position_group").isNotNull(), F.col("year"))).alias("position_group"),
        F.sum("score").alias("hand_set"),
        *[F.sum(F.coalesce(F.col(s).cast("double"), F.lit(0.0))).alias(s) for s in STATISTICS])
    pay = shares.select("player_id", F.col("lifetime_share").alias("pay"))
    return careers.where("position_group is not null").join(pay, "player_id")


def _products(careers: DataFrame, statistics: list[str]) -> DataFrame:
    """Per position group: sums of the products of any two standardised statistics, and of each with pay.

    Each batch of players becomes one small matrix per group, so only these are shuffled.
    """
    scales = careers.groupBy("position_group").agg(
        F.count("*").alias("players"), F.avg("pay").alias("__pay"),
        *[f(s).alias(f"__{name}_{s}") for s in statistics for name, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    standard = [F.coalesce(F.try_divide(F.col(s) - F.col(f"__mean_{s}"), F.col(f"__sd_{s}")), F.lit(0.0)) for s in statistics]
    rows = careers.join(F.broadcast(scales), "position_group").select(  # one row per position group
        "position_group", F.array(*standard, F.col("pay") - F.col("__pay")).alias("z"))
    width = len(statistics) + 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0).dictionary_encode()
            z, code = batch.column(1).flatten().to_numpy().reshape(-1, width), groups.indices.to_numpy()
            sums = [(z[code == g].T @ z[code == g]).ravel() for g in range(len(groups.dictionary))]
            yield pa.RecordBatch.from_pydict({"position_group": groups.dictionary,
                                              "products": pa.array(sums, pa.list_(pa.float64()))})

    sums = rows.mapInArrow(multiply, "position_group string, products array<double>").select(
        "position_group", F.posexplode("products").alias("place", "x")).groupBy("position_group", "place").agg(F.sum("x").alias("x"))
    sums = sums.groupBy("position_group").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "x"))),
                                                          lambda e: e["x"]).alias("products"))
    spread = F.array(*[F.col(f"__sd_{s}") for s in statistics])
    return sums.join(scales.select("position_group", "players", spread.alias("spread")), "position_group")


def fit_score_weights(careers: DataFrame, statistics: list[str] | None = None, penalty: float = PENALTY) -> DataFrame:
    """(position_group, statistic, players, weight): ridge regression of pay on the statistics.

    Statistics are standardised within the group; ``weight`` is pay per unit of the
    statistic.  One that never varies within its group has weight 0.
    """
    statistics = statistics or STATISTICS

    @F.arrow_udf("array<double>")
    def solved(products: pa.Array, players: pa.Array, spread: pa.Array) -> pa.Array:
        out = []
        for p, n, sd in zip(products.to_pylist(), players.to_pylist(), spread.to_pylist(), strict=True):
            m, sd = np.array(p).reshape(len(sd) + 1, -1) / n, np.array(sd)
            v = np.linalg.solve(m[:-1, :-1] + penalty * np.eye(len(sd)), m[:-1, -1])
            out.append(np.divide(v, sd, out=np.zeros(len(sd)), where=sd > 0).tolist())
        return pa.array(out, pa.list_(pa.float64()))

    weights = _products(careers, statistics).select("position_group", "players",
                                                    solved("products", "players", "spread").alias("weights"))
    names = F.array(*map(F.lit, statistics))
    return weights.select("position_group", "players", F.posexplode("weights").alias("place", "weight")).select(
        "position_group", F.get(names, F.col("place")).alias("statistic"), "players", "weight")


def rank_agreement(df: DataFrame, scores: list[str], truth: str, group: str, key: str) -> DataFrame:
    """(group, score, agreement): Spearman's correlation of each score with ``truth``; ties share their mean rank.

    Null where all rows of a group have the same score or the same truth.
    """
    def correlation(a: str, b: str):
        return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))

    ranked = df.select(group, key, truth, *scores)
    for column in (truth, *scores):
        counts = running_totals(df.groupBy(group, column).agg(F.count("*").alias("n")), column, ["n"], partition_cols=[group])
        middle = counts.select(group, column, (F.col("cum_n") - (F.col("n") - 1) / 2).alias(f"__rank_{column}"))
        ranked = ranked.join(middle, [group, column])
    wide = ranked.groupBy(group).agg(*[correlation(f"__rank_{s}", f"__rank_{truth}").alias(s) for s in scores])
    return wide.unpivot([group], scores, "score", "agreement")


def score_weight_calibration(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weights of the production score as the league's pay implies them, per position group.

    How well these and the hand-set weights rank the players of each group by
    pay is written as CSV to ``out_dir`` (a new folder of the shared storage if not given).
    """
    records = load(spark, base_dir, "player_record", ["position_group", *STATISTICS])
    ensure_checkpoint_dir(spark)
    careers = career_statistics(records, lifetime_share(spark, base_dir)).checkpoint()
    weights = fit_score_weights(careers).checkpoint()
    by_name = weights.groupBy("position_group").agg(F.map_from_entries(F.collect_list(F.struct("statistic", "weight"))).alias("w"))
    fitted = sum((F.col("w")[s] * F.col(s) for s in STATISTICS), F.lit(0.0))
    scored = careers.join(F.broadcast(by_name), "position_group").select(  # one row per position group
        "player_id", "position_group", "pay", "hand_set", fitted.alias("fitted")).checkpoint()
    rank_agreement(scored, ["fitted", "hand_set"], "pay", "position_group", "player_id").coalesce(1) \
        .write.option("header", True).csv(out_dir or fresh_location(spark, "score-agreement"))
    return weights
