"""Probability recalibration (beta, Platt, isotonic) and the calibration audit.

Fits use ``pyspark.ml`` estimators, so the data stays distributed and only
the fitted coefficients return to the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.expressions import clip
from cohortlab.operators import metrics

EPS = 1e-10


def fit_logistic(df: DataFrame, features: list[str], label: str = "y", reg: float = 0.0,
                 weight: str | None = None) -> tuple[list[float], float]:
    """Maximum-likelihood logistic regression (L2 strength ``reg`` on the mean log loss,
    intercept unpenalised); returns (coefficients, intercept).

    Rows are first collapsed to distinct (features, label) with summed
    weights, which leaves the weighted mean log loss unchanged, so every
    optimiser pass reads the distinct rows only (few, for scores taking few
    values).
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in features],
                     F.col(label).cast("double").alias("__y"),
                     (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("__w0"))
    grouped = rows.groupBy(*features, "__y").agg(F.sum("__w0").alias("__w"))
    data = VectorAssembler(inputCols=features, outputCol="__x").transform(grouped) \
        .select("__x", "__y", "__w")
    lr = LogisticRegression(featuresCol="__x", labelCol="__y", weightCol="__w", regParam=reg,
                            elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-12)
    model = lr.fit(data)
    return [float(v) for v in model.coefficients.toArray()], float(model.intercept)


def sigmoid(x):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def beta_features(df: DataFrame, p: str = "p") -> DataFrame:
    pc = clip(F.col(p), EPS, 1 - EPS)
    return df.withColumns({"__lp": F.log(pc), "__l1p": -F.log(1 - pc)})


def fit_beta(df: DataFrame, y: str = "y", p: str = "p") -> dict:
    """Unpenalised fit of y ~ sigmoid(c + a ln p - b ln(1 - p)); no sign constraint."""
    (a, b), c = fit_logistic(beta_features(df, p), ["__lp", "__l1p"], y)
    return {"a": a, "b": b, "c": c}


def apply_beta(df: DataFrame, params: dict, p: str = "p", out: str = "calibrated") -> DataFrame:
    pc = clip(F.col(p), EPS, 1 - EPS)
    z = F.lit(params["c"]) + F.lit(params["a"]) * F.log(pc) - F.lit(params["b"]) * F.log(1 - pc)
    return df.withColumn(out, sigmoid(z))


def fit_platt(df: DataFrame, y: str = "y", p: str = "p", c_inverse: float = 1.0) -> dict:
    """y ~ sigmoid(c + a p) with penalty a^2 / 2 against the summed log loss (strength 1 / C)."""
    n = df.count()
    (a,), c = fit_logistic(df, [p], y, reg=1.0 / (c_inverse * max(n, 1)))
    return {"a": a, "c": c}


def apply_platt(df: DataFrame, params: dict, p: str = "p", out: str = "calibrated") -> DataFrame:
    return df.withColumn(out, sigmoid(F.lit(params["c"]) + F.lit(params["a"]) * F.col(p)))


def fit_isotonic(df: DataFrame, y: str = "y", p: str = "p"):
    """Weighted non-decreasing least-squares fit over distinct scores (weight = rows)."""
    grouped = df.groupBy(F.col(p).cast("double").alias("__p")).agg(
        F.count(F.lit(1)).cast("double").alias("__w"), F.avg(F.col(y).cast("double")).alias("__t"))
    return IsotonicRegression(featuresCol="__p", labelCol="__t", weightCol="__w",
                              isotonic=True).fit(grouped)


def apply_isotonic(df: DataFrame, model, p: str = "p", out: str = "calibrated") -> DataFrame:
    scored = model.setFeaturesCol("__p").setPredictionCol(out).transform(
        df.withColumn("__p", F.col(p).cast("double")))
    return scored.drop("__p")


def calibration_audit(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Cox intercept and slope (logistic fit on logit p), Brier and Spiegelhalter z, p-value."""
    pc = clip(F.col(p), EPS, 1 - EPS)
    logit = df.withColumn("__logit", F.log(pc / (1 - pc)))
    (slope,), intercept = fit_logistic(logit, ["__logit"], y)
    stats = metrics.spiegelhalter(df, y, p)
    return stats.select(F.lit(intercept).alias("intercept"), F.lit(slope).alias("slope"),
                        "brier", "z", "p_value")
