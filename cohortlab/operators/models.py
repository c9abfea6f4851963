"""Model building blocks on ``pyspark.ml``: design matrices, boosted trees, a Newton
booster for Tweedie and Poisson losses, out-of-fold prediction, attribution."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, TargetEncoder,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MISSING = -999.0

#: Text columns with more values than this are encoded by the mean label of each value.
MOST_LEVELS = 32
#: Rows at the overall mean that are added to each value's own when it is encoded.
ENCODING_PRIOR = 20.0

CLASSIFIER_DEFAULTS = {"maxIter": 40, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 1.0,
                       "maxBins": 64, "seed": 42}
REGRESSOR_DEFAULTS = {"maxIter": 40, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 1.0,
                      "maxBins": 64, "seed": 42}


def model_frame(df: DataFrame, numeric: list[str], categorical: list[str], keep=(),
                missing: float = MISSING) -> DataFrame:
    """Model-ready columns: numerics as double with nulls set to a sentinel the trees can
    split off, categoricals as strings with nulls as their own level."""
    return df.select(*keep,
                     *[F.coalesce(F.col(c).cast("double"), F.lit(missing)).alias(c) for c in numeric],
                     *[F.coalesce(F.col(c).cast("string"), F.lit("__null__")).alias(c)
                       for c in categorical])


def wide_columns(df: DataFrame, categorical: list[str], most: int = MOST_LEVELS) -> list[str]:
    """The text columns with more than ``most`` values, which trees can't split by value."""
    if not categorical:
        return []
    levels = df.agg(*[F.count_distinct(c).alias(c) for c in categorical]).first()
    return [c for c in categorical if levels[c] > most]


def _stages(numeric, categorical, encoded=(), label="label", target_type="continuous"):
    """Text columns as level numbers, or for the ``encoded`` ones as each level's smoothed mean label.

    Levels that weren't there when the pipeline was fitted count as one further
    level, or as the overall mean.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__level" if c in encoded else f"{c}__idx",
                              handleInvalid="keep", stringOrderType="alphabetAsc") for c in categorical]
    if encoded:
        indexers.append(TargetEncoder(inputCols=[f"{c}__level" for c in encoded], outputCols=[f"{c}__mean" for c in encoded],
                                      labelCol=label, targetType=target_type, smoothing=ENCODING_PRIOR,
                                      handleInvalid="keep"))
        # The encoder marks its means as category numbers; a computed column carries no such mark.
        means = ", ".join(f"`{c}__mean` + 0.0D AS `{c}__idx`" for c in encoded)
        indexers.append(SQLTransformer(statement=f"SELECT *, {means} FROM __THIS__"))
    assembler = VectorAssembler(inputCols=numeric + [f"{c}__idx" for c in categorical],
                                outputCol="features")
    return indexers + [assembler]


def classifier_pipeline(numeric, categorical, label="label", weight="__class_weight", params=None, encoded=()):
    p = dict(CLASSIFIER_DEFAULTS, **(params or {}))
    gbt = GBTClassifier(featuresCol="features", labelCol=label, weightCol=weight, **p)
    return Pipeline(stages=_stages(numeric, categorical, encoded, label, "binary") + [gbt])


def regressor_pipeline(numeric, categorical, label="label", params=None, encoded=()):
    p = dict(REGRESSOR_DEFAULTS, **(params or {}))
    gbt = GBTRegressor(featuresCol="features", labelCol=label, lossType="squared", **p)
    return Pipeline(stages=_stages(numeric, categorical, encoded, label) + [gbt])


def linear_pipeline(numeric, categorical, label="label", params=None, encoded=(), variance_power=1.5):
    """A generalised linear model with log link and L2 penalty on standardised inputs."""
    levels = [c for c in categorical if c not in encoded]
    *indexers, _ = _stages(numeric, categorical, encoded, label)
    dummies = OneHotEncoder(inputCols=[f"{c}__idx" for c in levels], outputCols=[f"{c}__dummy" for c in levels],
                            handleInvalid="keep")
    inputs = numeric + [f"{c}__idx" for c in encoded] + [f"{c}__dummy" for c in levels]
    glm = GeneralizedLinearRegression(family="tweedie", variancePower=variance_power, linkPower=0.0, labelCol=label,
                                      **dict({"regParam": 0.01, "maxIter": 50}, **(params or {})))
    return Pipeline(stages=[*indexers, *([dummies] if levels else []),
                            VectorAssembler(inputCols=inputs, outputCol="__raw_features"),
                            StandardScaler(inputCol="__raw_features", outputCol="features", withMean=True), glm])


def positive_probability(df: DataFrame, out: str = "prob") -> DataFrame:
    return df.withColumn(out, vector_to_array("probability")[1])


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Class weights n / (2 n_c), so both classes weigh the same in total."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__nc"))
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    w = counts.crossJoin(total).select(label, (F.col("__n") / (2.0 * F.col("__nc"))).alias("__class_weight"))
    return df.join(F.broadcast(w), label)


def feature_names(model) -> list[str]:
    """Input names of the assembled feature vector of a fitted pipeline."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return [c[:-5] if c.endswith("__idx") else c for c in stage.getInputCols()]
    raise ValueError("pipeline has no feature assembler")


def importances(spark, model) -> DataFrame:
    """Mean importances of a fitted pipeline's tree stages, ranked (ties by name)."""
    names = feature_names(model)
    found = [s.featureImportances.toArray() for s in model.stages if hasattr(s, "featureImportances")]
    values = sum(found) / len(found)
    table = spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)],
                                  "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), "feature")
    return table.withColumn("rank", F.row_number().over(w).cast("int"))


# --- Newton boosting for losses MLlib's GBT lacks -------------------------------------------

def _loss_terms(loss: str, power: float = 1.5):
    """(gradient, hessian, deviance) as functions of label y and log-scale margin f."""
    if loss == "squared":
        return (lambda y, f: f - y, lambda y, f: F.lit(1.0), lambda y, f: (y - f) * (y - f))
    if loss == "poisson":
        def dev(y, f):
            mu = F.exp(f)
            return 2 * (F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0)) - (y - mu))
        return (lambda y, f: F.exp(f) - y, lambda y, f: F.exp(f), dev)
    if loss == "tweedie":
        p = power

        def grad(y, f):
            return -y * F.exp((1 - p) * f) + F.exp((2 - p) * f)

        def hess(y, f):
            return -(1 - p) * y * F.exp((1 - p) * f) + (2 - p) * F.exp((2 - p) * f)

        def dev(y, f):
            mu = F.exp(f)
            return 2 * (F.pow(F.greatest(y, F.lit(0.0)), 2 - p) / ((1 - p) * (2 - p))
                        - y * F.pow(mu, 1 - p) / (1 - p) + F.pow(mu, 2 - p) / (2 - p))
        return grad, hess, dev
    raise ValueError(f"unknown loss {loss!r}; use 'squared', 'poisson' or 'tweedie'")


def newton_boost(train: DataFrame, valid: DataFrame | None, loss: str, n_iter: int = 10,
                 depth: int = 3, rate: float = 0.1, label: str = "label", seed: int = 42,
                 checkpoint_every: int = 5):
    """Boost regression trees by Newton steps on ``loss``; returns (trees, base, curve rows).

    Each round fits a weighted ``DecisionTreeRegressor`` to -g/h with weight h
    at the current margin.  The margin column is checkpointed every few rounds
    so lineage stays short.  Curve rows are (iteration, train_loss, valid_loss)
    of the mean deviance.
    """
    grad, hess, dev = _loss_terms(loss)
    y = F.col(label).cast("double")
    mean_y = train.agg(F.avg(y)).first()[0] or 0.0
    base = mean_y if loss == "squared" else math.log(max(mean_y, 1e-9))
    frames = {"train": train.withColumn("__f", F.lit(base))}
    if valid is not None:
        frames["valid"] = valid.withColumn("__f", F.lit(base))
    trees, curve = [], []
    for it in range(1, n_iter + 1):
        tr = frames["train"]
        g, h = grad(y, F.col("__f")), hess(y, F.col("__f"))
        work = tr.withColumns({"__target": -g / F.greatest(h, F.lit(1e-12)),
                               "__w": F.greatest(h, F.lit(1e-12))})
        tree = DecisionTreeRegressor(featuresCol="features", labelCol="__target", weightCol="__w",
                                     maxDepth=depth, seed=seed + it, predictionCol="__step").fit(work)
        trees.append(tree)
        losses = {}
        for name, frame in frames.items():
            stepped = tree.transform(frame).withColumn("__f", F.col("__f") + rate * F.col("__step")) \
                .drop("__step")
            if it % checkpoint_every == 0:
                stepped = stepped.checkpoint()
            frames[name] = stepped
            losses[name] = stepped.agg(F.avg(dev(y, F.col("__f")))).first()[0]
        curve.append((it, float(losses["train"]), float(losses.get("valid", float("nan")))))
    return trees, base, curve


def boosted_pipeline(prep: PipelineModel, trees: list, base: float, rate: float, loss: str) -> PipelineModel:
    """A Newton-boosted model as a pipeline that can be saved; it predicts in the response scale."""
    steps = [f"__step_{i}" for i in range(len(trees))]
    margin = f"{base!r}D + {rate!r}D * ({' + '.join(steps)})"
    response = margin if loss == "squared" else f"exp({margin})"
    total = SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(steps)}), {response} AS prediction FROM __THIS__")
    return PipelineModel([*prep.stages, *[t.setPredictionCol(s) for t, s in zip(trees, steps)], total])


def attribution(scored_model, df: DataFrame, features: list[str], baselines: dict,
                group: str = "position_group") -> DataFrame:
    """Mean |p(row) - p(row with one feature at its baseline)| per (group, feature) and overall.

    Each row is scored as it is, then expanded into one variant per feature that
    carries this score along, so no row has to be found again.
    """
    original = positive_probability(scored_model.transform(df), "__p0").select(*df.columns, "__p0")
    variants = original.withColumn("__fid", F.explode(F.sequence(F.lit(0), F.lit(len(features) - 1))))
    replaced = {c: F.when(F.col("__fid") == i, F.lit(baselines[c])).otherwise(F.col(c))
                for i, c in enumerate(features)}
    variants = variants.withColumns(replaced)
    scored = positive_probability(scored_model.transform(variants), "__p")
    names = F.array(*[F.lit(c) for c in features])
    diff = scored.select(F.coalesce(F.col(group).cast("string"), F.lit("UNKNOWN")).alias(group),
                            F.element_at(names, F.col("__fid") + 1).alias("feature"),
                            F.abs(F.col("__p") - F.col("__p0")).alias("__d"))
    diff = diff.withColumn(group, F.when(F.col(group) == "__null__", "UNKNOWN").otherwise(F.col(group)))
    per_group = diff.groupBy(group, "feature").agg(F.avg("__d").alias("attribution"))
    overall = diff.groupBy(F.lit("ALL").alias(group), "feature").agg(F.avg("__d").alias("attribution"))
    return per_group.unionByName(overall)
