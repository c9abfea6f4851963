"""Distribution summaries: profiles, histograms, normality tests, Q-Q tables, fits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.expressions import normal_cdf, normal_quantile
from cohortlab.functions.ordering import group_quantiles, running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def unpivot_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) rows for the given numeric columns, values as double."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    return df.select(F.explode(pairs).alias("__p")).select("__p.*")


def column_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: rows, nulls, mean, sample std, min, quartiles, max, share above 0."""
    long = unpivot_numeric(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.try_divide(F.count_if(F.col("value") > 0).cast("double"),
                     F.count("value").cast("double")).alias("positive_share"))
    qs = group_quantiles(long, ["column_name"], "value", QUARTILES)
    out = stats.join(qs, "column_name", "left")
    return out.select("column_name", "rows", "nulls", "mean", "std", "min", "p25", "p50", "p75",
                      "max", "positive_share")


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width counts and density over [min, max], the maximum in the last bin."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("total"))
    b = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    binned = vals.crossJoin(F.broadcast(b)).withColumn(
        "bin", F.when(F.col("width") == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")), F.lit(bins - 1)))
        .cast("int"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = b.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, "bin", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    lower = F.col("lo") + F.col("bin") * F.col("width")
    return out.select(
        "bin", lower.alias("lower"), (lower + F.col("width")).alias("upper"),
        F.col("count").cast("bigint").alias("count"),
        F.when(F.col("width") != 0, F.col("count") / (F.col("total") * F.col("width"))).alias("density"))


def skewtest_z(n, b1):
    """D'Agostino's normalising transform of sample skewness b1 for n values."""
    y = b1 * F.sqrt(((n + 1) * (n + 3)) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.lit(-1.0) + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    y = F.when(y == 0, F.lit(1.0)).otherwise(y)
    return delta * F.log(y / alpha + F.sqrt((y / alpha) ** 2 + 1))


def kurtosistest_z(n, b2):
    """Anscombe-Glynn normalising transform of sample (Pearson) kurtosis b2 for n values."""
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1.0) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sqrtbeta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(
        (6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrtbeta1 * (2.0 / sqrtbeta1 + F.sqrt(1 + 4.0 / (sqrtbeta1 ** 2)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1 - 2.0 / a) / F.abs(denom), F.lit(1 / 3.0))
    return F.when(denom != 0, (term1 - term2) / F.sqrt(2 / (9.0 * a)))


def normality_test(df: DataFrame, col: str, group: str, min_n: int = 8) -> DataFrame:
    """D'Agostino-Pearson K^2 per group from biased skewness and kurtosis; p = exp(-K^2 / 2)."""
    vals = df.where(F.col(col).isNotNull())
    m = vals.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                                F.skewness(F.col(col).cast("double")).alias("skewness"),
                                F.kurtosis(F.col(col).cast("double")).alias("kurtosis"))
    m = m.where(F.col("n") >= min_n)
    n = F.col("n").cast("double")
    k2 = skewtest_z(n, F.col("skewness")) ** 2 + kurtosistest_z(n, F.col("kurtosis") + 3) ** 2
    return m.select(group, "n", "skewness", "kurtosis", k2.alias("k2"),
                    F.exp(-k2 / 2).alias("p_value"))


EXPANDED_ROWS = 100_000


def qq_table(df: DataFrame, col: str) -> DataFrame:
    """Sorted values against standard normal quantiles (Filliben plotting positions) and the
    least-squares line of value on theoretical quantile.

    Global positions come from running counts over distinct values in range
    buckets, so the sort never runs in one task.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("value"))
    counts = vals.groupBy("value").agg(F.count(F.lit(1)).alias("c"))
    cum = running_totals(counts, "value", ["c"])
    n_tab = counts.agg(F.sum("c").alias("n"))
    # A value with many copies is cut into blocks that are dealt out before they are expanded.
    blocks = cum.crossJoin(F.broadcast(n_tab)).select("value", "n", "cum_c", F.explode(F.sequence(
        F.col("cum_c") - F.col("c") + 1, F.col("cum_c"), F.lit(EXPANDED_ROWS).cast("long"))).alias("first"))
    last = F.least(F.col("first") + (EXPANDED_ROWS - 1), F.col("cum_c"))
    rows = blocks.repartition("first").select("value", "n", F.explode(F.sequence("first", last)).alias("i"))
    n, i = F.col("n").cast("double"), F.col("i").cast("double")
    mn = F.pow(F.lit(0.5), 1.0 / n)
    m = (F.when(F.col("i") == F.col("n"), mn).when(F.col("i") == 1, 1 - mn)
         .otherwise((i - 0.3175) / (n + 0.365)))
    rows = rows.withColumn("theoretical", normal_quantile(m))
    line = rows.agg(F.regr_slope("value", "theoretical").alias("slope"),
                    F.regr_intercept("value", "theoretical").alias("intercept"))
    return rows.crossJoin(F.broadcast(line)).select(
        F.col("i").cast("bigint").alias("i"), "value", "theoretical",
        (F.col("intercept") + F.col("slope") * F.col("theoretical")).alias("fitted"))


def distribution_ranking(df: DataFrame, col: str, floor: float, ceiling: float) -> DataFrame:
    """Rank beta, gamma, log-normal and skew-normal fits of a bounded column by AIC.

    Parameters come from moment estimates (one aggregation); the negative
    log-likelihood of each candidate is a second, distributed sum of
    log-densities.  AIC = 2k + 2 NLL; rank 1 is the best fit.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))
    width = ceiling - floor
    mom = vals.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
                   F.var_samp("x").alias("var"), F.skewness("x").alias("skew"),
                   F.avg(F.log(F.greatest(F.col("x") - F.lit(floor), F.lit(1e-9)))).alias("mlog"),
                   F.var_samp(F.log(F.greatest(F.col("x") - F.lit(floor), F.lit(1e-9)))).alias("vlog")
                   ).first()
    if mom is None or not mom["n"] or mom["var"] is None or mom["var"] <= 0:
        spark = df.sparkSession
        return spark.createDataFrame([], "distribution string, parameters string, k int, "
                                         "nll double, aic double, rank int")
    n, mean, var = mom["n"], mom["mean"], mom["var"]
    u_mean = (mean - floor) / width
    u_var = var / width ** 2
    common = u_mean * (1 - u_mean) / u_var - 1
    a_beta, b_beta = max(u_mean * common, 1e-3), max((1 - u_mean) * common, 1e-3)
    shift_mean = max(mean - floor, 1e-9)
    k_gamma, theta_gamma = shift_mean ** 2 / var, var / shift_mean
    mu_ln, sd_ln = mom["mlog"], math.sqrt(max(mom["vlog"] or 1e-12, 1e-12))
    # Skew-normal by the method of moments, skewness clipped to the attainable range.
    g = max(min(mom["skew"] or 0.0, 0.99), -0.99)
    t = (2 * abs(g) / (4 - math.pi)) ** (1 / 3)
    delta = math.copysign(math.sqrt((math.pi / 2) * t * t / (1 + t * t)), g)
    delta = max(min(delta, 0.999), -0.999)
    alpha = delta / math.sqrt(1 - delta * delta)
    omega = math.sqrt(var / (1 - 2 * delta * delta / math.pi))
    xi = mean - omega * delta * math.sqrt(2 / math.pi)

    u = (F.col("x") - F.lit(floor)) / F.lit(width)
    uc = F.least(F.greatest(u, F.lit(1e-9)), F.lit(1 - 1e-9))
    s = F.greatest(F.col("x") - F.lit(floor), F.lit(1e-9))
    lbeta = math.lgamma(a_beta) + math.lgamma(b_beta) - math.lgamma(a_beta + b_beta)
    beta_ll = (a_beta - 1) * F.log(uc) + (b_beta - 1) * F.log(1 - uc) - lbeta - math.log(width)
    gamma_ll = ((k_gamma - 1) * F.log(s) - s / theta_gamma - math.lgamma(k_gamma)
                - k_gamma * math.log(theta_gamma))
    lognorm_ll = (-F.log(s * sd_ln * math.sqrt(2 * math.pi))
                  - (F.log(s) - mu_ln) ** 2 / (2 * sd_ln * sd_ln))
    zz = (F.col("x") - F.lit(xi)) / F.lit(omega)
    sn_ll = (math.log(2) - math.log(omega) - 0.5 * math.log(2 * math.pi) - zz * zz / 2
             + F.log(F.greatest(normal_cdf(F.lit(alpha) * zz), F.lit(1e-300))))
    sums = vals.agg(*[(-F.sum(e)).alias(name) for name, e in
                      [("beta", beta_ll), ("gamma", gamma_ll), ("lognorm", lognorm_ll),
                       ("skewnorm", sn_ll)]])
    params = {"beta": (2, f"a={a_beta:.6g}, b={b_beta:.6g}, loc={floor}, scale={width}"),
              "gamma": (2, f"k={k_gamma:.6g}, theta={theta_gamma:.6g}, loc={floor}"),
              "lognorm": (2, f"mu={mu_ln:.6g}, sigma={sd_ln:.6g}, loc={floor}"),
              "skewnorm": (3, f"alpha={alpha:.6g}, xi={xi:.6g}, omega={omega:.6g}")}
    stacked = sums.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("distribution"), F.lit(p).alias("parameters"),
                 F.lit(k).alias("k"), F.col(name).alias("nll"))
        for name, (k, p) in params.items()])).alias("d")).select("d.*")
    ranked = stacked.withColumn("aic", 2 * F.col("k") + 2 * F.col("nll"))
    w = Window.orderBy("aic", "distribution")
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))

