"""Early stopping, text columns with many values, searches, pairs and reports on trained models."""

import json

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import learners, models

SMALL = {"maxIter": 4, "maxDepth": 2}


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows whose value rests on two numbers and on a town with many values."""
    town = F.col("id") % 80
    rows = spark.range(2400).select(
        F.col("id").alias("player_id"), (F.col("id") % 3).cast("int").alias("fold"), F.rand(1).alias("a"), F.rand(2).alias("b"),
        F.when(F.col("id") < 2390, F.concat(F.lit("town "), town)).otherwise("a town seen once").alias("town"),
        town.alias("wealth"), F.lit(1.0).alias("__class_weight"))
    return rows.withColumn("label", F.sin(F.col("a") * 6) + F.col("b") ** 2 + F.col("wealth") / 40 + F.randn(3) / 20).checkpoint()


def test_boosting_keeps_the_best_rounds(spark, planted):
    pipeline = models.regressor_pipeline(["a", "b", "wealth"], [], params={"maxIter": 25, "stepSize": 0.3})
    learner = learners.BoostedTrees(pipeline)
    scored, best = learners.cross_validate(learner, planted, 3)
    assert min(best) > 10
    assert learners.mean_rounds(best) == sum(best) // 3
    errors = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)), F.stddev("label"), F.count("*")).first()
    assert errors[0] < errors[1] / 3 and errors[2] == 2400
    assert learner.refit(planted, 7).stages[-1].getNumTrees == 7
    # Labels that follow nothing are not learnt for long.
    noise = planted.withColumn("label", F.randn(9)).checkpoint()
    assert max(learners.cross_validate(learner, noise, 3)[1]) < 10


def test_first_trees_are_the_models_own(spark, planted):
    pipeline = models.classifier_pipeline(["a", "b"], [], params={"maxIter": 5})
    rows = planted.withColumn("label", (F.col("label") > 1.5).cast("double"))
    model = pipeline.fit(rows)
    ready = models.positive_probability(model.transform(rows), "whole").drop("prediction", "rawPrediction", "probability")
    margin = learners.sum_of_first_trees(model.stages[-1], ready, 5, "margin")
    assert margin.where(F.abs(F.col("whole") - 1 / (1 + F.exp(-2 * F.col("margin")))) > 1e-9).count() == 0


def test_text_with_many_values_is_learnt_and_unseen_text_scored(spark, planted):
    assert models.wide_columns(planted, ["town"]) == ["town"]
    assert models.wide_columns(planted.where("wealth < 5"), ["town"]) == []
    train = planted.where("town != 'a town seen once'")
    model = models.regressor_pipeline(["a"], ["town"], params={"maxIter": 10, "stepSize": 0.4}, encoded=["town"]).fit(train)
    error = model.transform(planted.where("fold = 0")).agg(F.corr("prediction", "label"), F.count("prediction")).first()
    assert error[0] > 0.8 and error[1] == 800
    assert models.importances(spark, model).where("feature = 'town'").first().importance > 0.2
