"""Kinds of models behind one interface, and the fold runner that cross-validates any of them.

A learner has two methods.  ``fit_fold(train, held_out)`` learns from ``train``
alone and returns its best number of rounds on ``held_out`` (null for models
without rounds) with the predictions for it.  ``refit(frame, rounds)`` returns a
fitted pipeline that can be saved.  Whatever a pipeline learns about its
inputs, such as the encoding of text columns, it learns from the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import models
from cohortlab.session import run_concurrently


def sum_of_first_trees(booster, frame: DataFrame, count: int, out: str) -> DataFrame:
    """Add the weighted sum of a boosted model's first ``count`` trees."""
    names = [f"__tree_{i}" for i in range(count)]
    scored = frame
    for name, tree in zip(names, booster.trees):
        scored = tree.setPredictionCol(name).transform(scored)
    total = reduce(lambda a, b: a + b, [F.col(n) * w for n, w in zip(names, booster.treeWeights)])
    return scored.withColumn(out, total).drop(*names)


@dataclass
class BoostedTrees:
    """A pipeline that ends in a ``pyspark.ml`` booster; a fold keeps the rounds up to its lowest held-out loss.

    Every round of the ensemble is judged, so a round that gains nothing doesn't
    stop a model that improves later.
    """

    pipeline: Pipeline

    def fit_fold(self, train: DataFrame, held_out: DataFrame) -> tuple[int, DataFrame]:
        *prep, booster = self.pipeline.fit(train).stages
        ready = PipelineModel(prep).transform(held_out)
        classifies = isinstance(booster, GBTClassificationModel)
        losses = booster.evaluateEachIteration(ready, *([] if classifies else ["squared"]))
        best = min(range(len(losses)), key=losses.__getitem__) + 1
        scored = sum_of_first_trees(booster, ready, best, "prediction")
        if classifies:
            scored = scored.withColumn("prediction", 1 / (1 + F.exp(-2 * F.col("prediction"))))
        return best, scored

    def refit(self, frame: DataFrame, rounds: int) -> PipelineModel:
        *stages, booster = self.pipeline.getStages()
        return Pipeline(stages=[*stages, booster.copy({booster.maxIter: rounds})]).fit(frame)


@dataclass
class NewtonTrees:
    """The same for a loss that ``pyspark.ml`` doesn't boost (see ``models.newton_boost``)."""

    pipeline: Pipeline
    loss: str

    def _boosted(self, train: DataFrame, held_out: DataFrame | None, rounds: int) -> tuple[int, PipelineModel]:
        *stages, booster = self.pipeline.getStages()
        prep, rate = Pipeline(stages=stages).fit(train), booster.getStepSize()
        trees, base, curve = models.newton_boost(
            prep.transform(train), None if held_out is None else prep.transform(held_out), self.loss, rounds,
            booster.getMaxDepth(), rate)
        best = rounds if held_out is None else min(curve, key=lambda row: row[2])[0]
        return best, models.boosted_pipeline(prep, trees[:best], base, rate, self.loss)

    def fit_fold(self, train: DataFrame, held_out: DataFrame) -> tuple[int, DataFrame]:
        best, model = self._boosted(train, held_out, self.pipeline.getStages()[-1].getMaxIter())
        return best, model.transform(held_out)

    def refit(self, frame: DataFrame, rounds: int) -> PipelineModel:
        return self._boosted(frame, None, rounds)[1]


@dataclass
class LinearModel:
    """A pipeline that ends in a linear model; ``learns_from`` leaves out rows that its family can't fit."""

    pipeline: Pipeline
    learns_from: Column | None = None

    def refit(self, frame: DataFrame, rounds: int | None = None) -> PipelineModel:
        return self.pipeline.fit(frame if self.learns_from is None else frame.where(self.learns_from))

    def fit_fold(self, train: DataFrame, held_out: DataFrame) -> tuple[None, DataFrame]:
        return None, self.refit(train).transform(held_out)


def cross_validate(learner, frame: DataFrame, k: int) -> tuple[DataFrame, list[int | None]]:
    """Out-of-fold ``prediction`` of every row of ``frame`` (with ``fold``), and each fold's best number of rounds.

    The fold fits are independent and seeded, so they run as concurrent Spark jobs.
    """
    fits = run_concurrently(frame.sparkSession, [
        lambda f=fold: learner.fit_fold(frame.where(F.col("fold") != f), frame.where(F.col("fold") == f))
        for fold in range(k)])
    scored = [found.select(*frame.columns, "prediction") for _, found in fits]
    return reduce(DataFrame.unionByName, scored), [best for best, _ in fits]


def mean_rounds(best: list[int | None]) -> int | None:
    """Rounds of the final fit: the mean of the folds' best ones without its fraction."""
    return None if None in best else sum(best) // len(best)
