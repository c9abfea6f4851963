"""Calibration jobs on grade-based success probabilities (any y/p frame works the same)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import calibration as cal
from cohortlab.operators import metrics
from cohortlab.operators.folds import assign_folds
from cohortlab.plans.datasets import scored_entrants
from cohortlab.session import run_concurrently


def _rows(spark, base_dir):
    return scored_entrants(spark, base_dir).select("player_id", "year", "y", "p")


def beta_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recalibrate with a logistic fit on ln p and -ln(1 - p)."""
    rows = _rows(spark, base_dir)
    params = cal.fit_beta(rows)
    out = cal.apply_beta(rows, params)
    return out.select("player_id", "year", "p", "calibrated", F.lit(params["a"]).alias("a"),
                      F.lit(params["b"]).alias("b"), F.lit(params["c"]).alias("c"))


def platt_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recalibrate with an L2-penalised logistic fit on the raw probability."""
    rows = _rows(spark, base_dir)
    params = cal.fit_platt(rows)
    return cal.apply_platt(rows, params).select(
        "player_id", "year", "p", "calibrated", F.lit(params["a"]).alias("a"),
        F.lit(params["c"]).alias("c"))


def isotonic_calibration(spark: SparkSession, base_dir: str, old_threshold: float = 0.5) -> DataFrame:
    """Recalibrate with a non-decreasing step fit and map an old threshold through it."""
    rows = _rows(spark, base_dir)
    model = cal.fit_isotonic(rows)
    scored = cal.apply_isotonic(rows, model)
    nearest = scored.orderBy(F.abs(F.col("p") - F.lit(old_threshold)), "p").limit(1) \
        .select(F.col("calibrated").alias("old_threshold_mapped"))
    return scored.crossJoin(F.broadcast(nearest)).select("player_id", "year", "p", "calibrated",
                                                         "old_threshold_mapped")


def calibration_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cox intercept and slope, Brier score and Spiegelhalter test."""
    return cal.calibration_audit(_rows(spark, base_dir))


def calibrator_comparison(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold Brier score and audit of raw, beta, Platt and isotonic calibration."""
    rows = assign_folds(_rows(spark, base_dir), k, seed).persist()

    def fold_results(fold):
        train = rows.where(F.col("fold") != fold)
        test = rows.where(F.col("fold") == fold)
        variants = {
            "raw": test.withColumn("calibrated", F.col("p")),
            "beta": cal.apply_beta(test, cal.fit_beta(train)),
            "platt": cal.apply_platt(test, cal.fit_platt(train)),
            "isotonic": cal.apply_isotonic(test, cal.fit_isotonic(train)),
        }
        out = []
        for method, scored in variants.items():
            audit = cal.calibration_audit(scored.select("y", F.col("calibrated").alias("p"))).first()
            out.append((method, fold, float(audit["brier"]), audit["intercept"], audit["slope"]))
        return out

    # Folds are independent: their fits run as concurrent Spark jobs.
    per_fold = run_concurrently(spark, [lambda f=fold: fold_results(f) for fold in range(k)])
    results = [r for part in per_fold for r in part]
    rows.unpersist()
    table = spark.createDataFrame(results, "method string, fold int, brier double, "
                                           "intercept double, slope double")
    return table.groupBy("method").agg(
        F.avg("brier").alias("mean_brier"), F.stddev_pop("brier").alias("std_brier"),
        F.avg("intercept").alias("intercept"), F.avg("slope").alias("slope"))


def reliability_before_after(spark: SparkSession, base_dir: str, n_bins: int = 10) -> DataFrame:
    """Reliability table of raw and beta-calibrated probabilities side by side."""
    rows = _rows(spark, base_dir)
    calibrated = cal.apply_beta(rows, cal.fit_beta(rows)).select("y", F.col("calibrated").alias("p"))
    return metrics.reliability_table(rows, n_bins).withColumn("method", F.lit("raw")).unionByName(
        metrics.reliability_table(calibrated, n_bins).withColumn("method", F.lit("beta")))
