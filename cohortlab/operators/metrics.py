"""Evaluation of probabilities and value predictions as distributed aggregates.

Inputs are DataFrames with a 0/1 label ``y`` and a probability ``p`` (or a
``truth`` and a ``pred``).  Curves and threshold scans run on counts per
distinct score or per grid cell, never on sorted rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.expressions import clip, normal_cdf
from cohortlab.functions.ordering import interpolated_quantile, running_totals


def _safe(num, den):
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def classification_metrics(df: DataFrame, t: float = 0.5, y: str = "y", p: str = "p") -> DataFrame:
    """Precision, recall, F0.5 and positive rate at threshold t, plus log loss and Brier."""
    pos = F.col(p) >= F.lit(t)
    yy = F.col(y) == 1
    pc = clip(F.col(p), 1e-15, 1 - 1e-15)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos & yy).alias("tp"), F.count_if(pos & ~yy).alias("fp"),
        F.count_if(~pos & yy).alias("fn"),
        (-F.avg(F.col(y) * F.log(pc) + (1 - F.col(y)) * F.log(1 - pc))).alias("log_loss"),
        F.avg((F.col(p) - F.col(y)) ** 2).alias("brier"))
    precision = _safe(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    recall = _safe(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    f05 = _safe(1.25 * precision * recall, 0.25 * precision + recall)
    return agg.select("n", precision.alias("precision"), recall.alias("recall"), f05.alias("f05"),
                      _safe((F.col("tp") + F.col("fp")).cast("double"), F.col("n").cast("double"))
                      .alias("positive_rate"), "log_loss", "brier")


def score_counts(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Positives and negatives per distinct score."""
    return df.groupBy(F.col(p).alias("score")).agg(
        F.sum(F.col(y).cast("long")).alias("pos"),
        F.sum((1 - F.col(y)).cast("long")).alias("neg"))


def curve_areas(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """ROC-AUC (ties count one half) and trapezoidal PR-AUC starting at (recall 0, precision 1)."""
    counts = score_counts(df, y, p)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # Descending running totals: TP and FP when predicting positive at score >= s.
    cum = running_totals(counts, "score", ["pos", "neg"], descending=True)
    cum = cum.crossJoin(F.broadcast(totals))
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    neg_below = F.col("N") - fp  # negatives with a strictly lower score
    roc_term = F.col("pos") * (neg_below + 0.5 * F.col("neg"))
    recall, recall0 = tp / F.col("P"), tp0 / F.col("P")
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 == 0, F.lit(1.0)).otherwise(tp0 / (tp0 + fp0))
    pr_term = (recall - recall0) * (prec + prec0) / 2
    out = cum.agg(F.sum(roc_term).alias("__roc"), F.sum(pr_term).alias("__pr"),
                  F.first("P").alias("P"), F.first("N").alias("N"))
    valid = (F.col("P") > 0) & (F.col("N") > 0)
    return out.select(F.when(valid, F.col("__roc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
                      F.when(valid, F.col("__pr")).alias("pr_auc"))


def grid_cell(p_col, steps: int = 100):
    """Number of grid thresholds i/steps (i >= 1) not above p, exact against the decimals.

    ``i / steps`` as a correctly rounded double equals the decimal literal, so
    comparing against it reproduces ``p >= i/100`` exactly.
    """
    guess = F.floor(p_col * F.lit(steps)).cast("int")
    up = F.when((guess + 1) / F.lit(float(steps)) <= p_col, guess + 1).otherwise(guess)
    down = F.when(up / F.lit(float(steps)) > p_col, up - 1).otherwise(up)
    return F.least(F.greatest(down, F.lit(0)), F.lit(steps - 1))


def threshold_scan(df: DataFrame, y: str = "y", p: str = "p", steps: int = 100) -> DataFrame:
    """Confusion counts at every threshold i/steps, i = 1..steps-1, from one pass over the rows."""
    cells = df.groupBy(grid_cell(F.col(p), steps).alias("cell")).agg(
        F.sum(F.col(y).cast("long")).alias("pos"), F.sum((1 - F.col(y)).cast("long")).alias("neg"))
    spark = df.sparkSession
    grid = spark.range(1, steps).select(F.col("id").cast("int").alias("i"))
    # A row is predicted positive at threshold i when its cell >= i (a 99-row grid).
    w = Window.orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_i = grid.join(cells, grid.i == cells.cell, "left").select(
        "i", F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("neg", F.lit(0)).alias("neg"))
    totals = cells.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
                       F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))
    scan = per_i.select("i", F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp")) \
        .crossJoin(F.broadcast(totals))
    return scan.select((F.col("i") / F.lit(float(steps))).alias("threshold"), "tp", "fp",
                       (F.col("P") - F.col("tp")).alias("fn"), (F.col("N") - F.col("fp")).alias("tn"))


def class_rates(df: DataFrame) -> DataFrame:
    """Adds class-1 recall and class-0 precision, recall and F1 to confusion counts."""
    def d(c):
        return F.col(c).cast("double")

    c1r = _safe(d("tp"), d("tp") + d("fn"))
    c0p = _safe(d("tn"), d("tn") + d("fn"))
    c0r = _safe(d("tn"), d("tn") + d("fp"))
    c0f = _safe(2 * c0p * c0r, c0p + c0r)
    return df.withColumns({"class1_recall": c1r, "class0_precision": c0p, "class0_recall": c0r,
                           "class0_f1": c0f})


def optimize_threshold(df: DataFrame, floor: float = 0.95, y: str = "y", p: str = "p") -> DataFrame:
    """Threshold maximising class-0 F1 subject to class-1 recall >= floor (lowest wins ties).

    Falls back to the best recall, then F1, then the lowest threshold, with
    ``feasible`` false.
    """
    scan = class_rates(threshold_scan(df, y, p))
    feasible = F.col("class1_recall") >= F.lit(floor)
    w = Window.orderBy(F.desc(feasible.cast("int")),
                       F.when(feasible, F.col("class0_f1")).desc_nulls_last(),
                       F.when(~feasible, F.col("class1_recall")).desc_nulls_last(),
                       F.desc("class0_f1"), F.asc("threshold"))
    best = scan.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
    return best.select("threshold", "class1_recall", "class0_f1", feasible.alias("feasible"))


def confusion_report(df: DataFrame, threshold: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Confusion matrix and class rates at a threshold (a one-row frame), with curve areas."""
    joined = df.crossJoin(F.broadcast(threshold.select("threshold")))
    pos = F.col(p) >= F.col("threshold")
    yy = F.col(y) == 1
    counts = joined.groupBy("threshold").agg(
        F.count_if(~pos & ~yy).alias("tn"), F.count_if(pos & ~yy).alias("fp"),
        F.count_if(~pos & yy).alias("fn"), F.count_if(pos & yy).alias("tp"))
    rates = class_rates(counts)
    return rates.crossJoin(curve_areas(df, y, p)).select(
        "threshold", "tn", "fp", "fn", "tp", "class1_recall", "class0_precision", "class0_recall",
        "class0_f1", "roc_auc", "pr_auc")


def regression_metrics(df: DataFrame, space: str = "raw", truth: str = "truth",
                       pred: str = "pred") -> DataFrame:
    """RMSE and MAE in original units; 'log' inverts log1p on both sides, 'raw' floors at 0."""
    if space == "raw":
        t, q = F.col(truth), F.greatest(F.col(pred), F.lit(0.0))
    elif space == "log":
        t, q = F.expm1(F.col(truth)), F.expm1(F.col(pred))
    else:
        raise ValueError(f"unknown target space {space!r}; use 'raw' or 'log'")
    e = q - t
    return df.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"),
                  F.avg(F.abs(e)).alias("mae")).select(F.lit(space).alias("space"), "*")


def tail_error(df: DataFrame, top_pct: float = 0.1, truth: str = "truth", pred: str = "pred") -> DataFrame:
    """MAE over rows whose truth is at or above its interpolated (1 - top_pct) quantile."""
    keyed = df.withColumn("__all", F.lit(1))
    cut = interpolated_quantile(keyed, ["__all"], truth, 1 - top_pct, "cut")
    tail = keyed.join(F.broadcast(cut), "__all").where(F.col(truth) >= F.col("cut"))
    return tail.groupBy("cut").agg(F.count(F.lit(1)).alias("tail_rows"),
                                   F.avg(F.abs(F.col(pred) - F.col(truth))).alias("tail_mae"))


def probability_bin(p_col, n_bins: int):
    """Smallest i in 0..n_bins-1 with p <= (i + 1) / n_bins, exact against the bin edges."""
    guess = F.ceil(p_col * F.lit(n_bins)).cast("int") - 1
    up = F.when(p_col > (guess + 1) / F.lit(float(n_bins)), guess + 1).otherwise(guess)
    down = F.when((up > 0) & (p_col <= up / F.lit(float(n_bins))), up - 1).otherwise(up)
    return F.least(F.greatest(down, F.lit(0)), F.lit(n_bins - 1))


def reliability_table(df: DataFrame, n_bins: int = 10, y: str = "y", p: str = "p") -> DataFrame:
    """Mean probability and observed rate per non-empty uniform probability bin."""
    return df.groupBy(probability_bin(F.col(p), n_bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_prob"),
        F.avg(F.col(y).cast("double")).alias("success_rate"))


def spiegelhalter(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Brier score and Spiegelhalter's z with its two-sided p-value (p clipped to [1e-10, 1 - 1e-10])."""
    pc = clip(F.col(p), 1e-10, 1 - 1e-10)
    yy = F.col(y).cast("double")
    agg = df.agg(F.avg((yy - pc) ** 2).alias("brier"),
                 F.sum((yy - pc) * (1 - 2 * pc)).alias("__num"),
                 F.sum((1 - 2 * pc) ** 2 * pc * (1 - pc)).alias("__den"))
    z = F.col("__num") / F.sqrt(F.col("__den"))
    return agg.select("brier", z.alias("z"),
                      (F.lit(2.0) * (F.lit(1.0) - normal_cdf(F.abs(z)))).alias("p_value"))


def quadrants(df: DataFrame, t: float = 0.5, y: str = "y", p: str = "p") -> DataFrame:
    pos = F.col(p) >= F.lit(t)
    yy = F.col(y) == 1
    q = (F.when(yy & pos, "TP").when(yy & ~pos, "FN").when(~yy & pos, "FP").otherwise("TN"))
    return df.withColumn("quadrant", q).withColumn(
        "position_group", F.coalesce(F.col("position_group"), F.lit("UNKNOWN")))


def quadrant_impact(df: DataFrame, t: float = 0.5) -> DataFrame:
    """Count, rounded mean outcomes and total value per quadrant, per group and overall."""
    q = quadrants(df, t)
    aggs = [F.count(F.lit(1)).alias("n"), F.round(F.avg("peak_overall"), 2).alias("mean_peak"),
            F.round(F.avg("surplus"), 4).alias("mean_surplus"),
            F.sum("composite_value").alias("total_value")]
    per_group = q.groupBy("position_group", "quadrant").agg(*aggs)
    overall = q.groupBy(F.lit("ALL").alias("position_group"), "quadrant").agg(*aggs)
    return per_group.unionByName(overall)


def value_retention(df: DataFrame, t: float = 0.5) -> DataFrame:
    """Per group: quadrant counts, value of true and missed successes, and the share kept."""
    q = quadrants(df, t)
    counts = {k: F.count_if(F.col("quadrant") == k).alias(k.lower()) for k in ("TP", "FN", "FP", "TN")}
    out = q.groupBy("position_group").agg(
        counts["TP"], counts["FN"], counts["FP"], counts["TN"],
        F.coalesce(F.sum(F.when(F.col("quadrant") == "TP", F.col("composite_value"))), F.lit(0.0))
        .alias("tp_value"),
        F.coalesce(F.sum(F.when(F.col("quadrant") == "FN", F.col("composite_value"))), F.lit(0.0))
        .alias("fn_value"))
    total = F.col("tp_value") + F.col("fn_value")
    return out.withColumn("retention", F.when(total != 0, F.col("tp_value") / total))


def _top_k_by(df: DataFrame, order, k: int, partition: str | None):
    w = Window.partitionBy(partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k)


def grouped_ndcg(df: DataFrame, k: int = 64, cohort: str = "year", truth: str = "truth",
                 pred: str = "pred") -> DataFrame:
    """NDCG@k per cohort (gain max(truth, 0)) and its mean over cohorts."""
    g = df.withColumn("__gain", F.greatest(F.col(truth), F.lit(0.0)))
    disc = F.col("__gain") / (F.log(F.col("__rank") + 1) / F.log(F.lit(2.0)))
    by_pred = _top_k_by(g, [F.desc(pred), "player_id"], k, cohort) \
        .groupBy(cohort).agg(F.sum(disc).alias("dcg"))
    by_gain = _top_k_by(g, [F.desc("__gain"), "player_id"], k, cohort) \
        .groupBy(cohort).agg(F.sum(disc).alias("idcg"))
    sizes = df.groupBy(cohort).agg(F.count(F.lit(1)).alias("n"))
    out = sizes.join(by_pred, cohort).join(by_gain, cohort)
    out = out.withColumn("ndcg", F.when(F.col("idcg") > 0, F.col("dcg") / F.col("idcg"))
                         .otherwise(F.lit(0.0)))
    mean = out.agg(F.avg("ndcg").alias("mean_ndcg"))
    return out.crossJoin(F.broadcast(mean)).select(cohort, "n", "dcg", "idcg", "ndcg", "mean_ndcg")


def top_k_quality(df: DataFrame, k: int = 64, cohort: str = "year", truth: str = "truth",
                  pred: str = "pred") -> DataFrame:
    """Discount-weighted MAE, its normalised form and bias on each cohort's predicted top k."""
    top = _top_k_by(df, [F.desc(pred), "player_id"], k, cohort) \
        .withColumn("__w", F.lit(1.0) / (F.log(F.col("__rank") + 1) / F.log(F.lit(2.0))))
    err = F.abs(F.col(pred) - F.col(truth))
    q = top.groupBy(cohort).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(F.col("__w") * err) / F.sum("__w")).alias("wmae"),
        F.avg(F.greatest(F.col(truth), F.lit(0.0))).alias("__mg"),
        F.avg(F.col(pred) - F.col(truth)).alias("bias"))
    q = q.withColumn("wmae_norm", F.col("wmae") / F.greatest(F.col("__mg"), F.lit(1e-9)))
    nd = grouped_ndcg(df, k, cohort, truth, pred).select(cohort, "ndcg")
    return q.join(nd, cohort).select(cohort, "rows", "wmae", "wmae_norm", "bias",
                                     (F.col("ndcg") - 0.25 * F.col("wmae_norm")).alias("composite"))


def top_k_capture(df: DataFrame, k: int = 50, truth: str = "truth", pred: str = "pred") -> DataFrame:
    """Share of the k truly best rows that are also among the k best predicted."""
    true_top = df.orderBy(F.desc(truth), "player_id", "year").limit(k).select("player_id", "year")
    pred_top = df.orderBy(F.desc(pred), "player_id", "year").limit(k).select("player_id", "year")
    overlap = true_top.intersect(pred_top).agg(F.count(F.lit(1)).alias("overlap"))
    return overlap.select(F.lit(k).cast("int").alias("k"), "overlap",
                          (F.col("overlap") / F.lit(float(k))).alias("capture"))
