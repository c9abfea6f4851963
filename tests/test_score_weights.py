import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.plans import score_weights


def test_weights_minimise_the_penalised_error(spark):
    rng = np.random.default_rng(5)
    people = pd.DataFrame(rng.poisson(5, (300, 3)).astype(float), columns=["a", "b", "same"])
    people["same"] = 2.0
    people["position_group"] = np.where(people.index < 200, "QB", "K")
    people["pay"] = 0.3 * people.a - 0.1 * people.b * (people.index < 200) + rng.normal(0, 0.1, 300)
    found = score_weights.fit_score_weights(spark.createDataFrame(people), ["a", "b", "same"]).collect()
    assert len(found) == 6
    weights = {(r.position_group, r.statistic): r.weight for r in found}
    for group, rows in people.groupby("position_group"):
        assert {r.players for r in found if r.position_group == group} == {len(rows)}
        x = rows[["a", "b"]].to_numpy()
        sd = x.std(axis=0)
        # The penalty as further observations of 0, one per statistic.
        design = np.vstack(((x - x.mean(axis=0)) / sd, np.eye(2) * np.sqrt(0.01 * len(rows))))
        want = np.linalg.lstsq(design, np.append(rows.pay - rows.pay.mean(), [0, 0]), rcond=None)[0] / sd
        assert [weights[group, s] for s in ("a", "b")] == pytest.approx(want.tolist())
        assert weights[group, "same"] == 0


def test_agreement_is_that_of_mean_ranks(spark):
    rng = np.random.default_rng(6)
    rows = pd.DataFrame({"id": range(400), "g": ["x", "y"] * 200, "pay": rng.poisson(3, 400), "s": rng.poisson(2, 400)})
    rows["s"] += rows.pay
    found = score_weights.rank_agreement(spark.createDataFrame(rows), ["s"], "pay", "g", "id").collect()
    want = {g: part.pay.rank().corr(part.s.rank()) for g, part in rows.groupby("g")}
    assert {r.g: r.agreement for r in found} == pytest.approx(want)


def test_fitted_weights_rank_pay_and_scale_with_it(spark, sf001, scratch_dir):
    weights = score_weights.score_weight_calibration(spark, sf001, scratch_dir + "/agreement")
    assert weights.groupBy("position_group", "statistic").count().where("count > 1").count() == 0
    assert weights.where("weight is null or isnan(weight)").count() == 0
    report = spark.read.option("header", True).csv(scratch_dir + "/agreement")
    mean = {r.score: r.m for r in report.groupBy("score").agg(F.avg("agreement").alias("m")).collect()}
    assert mean.keys() == {"fitted", "hand_set"} and min(mean.values()) > 0.5
    records = score_weights.load(spark, sf001, "player_record", ["position_group", *score_weights.STATISTICS])
    shares = score_weights.lifetime_share(spark, sf001).withColumn("lifetime_share", F.col("lifetime_share") * 2)
    doubled = score_weights.fit_score_weights(score_weights.career_statistics(records, shares))
    both = weights.join(doubled.withColumnRenamed("weight", "other"), ["position_group", "statistic"])
    assert both.where(F.abs(F.col("other") - 2 * F.col("weight")) > 1e-9).count() == 0
