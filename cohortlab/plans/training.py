"""Training jobs: success classifier, value regressor, and what is built on them.

Each fitted model is saved with its feature contract, calibrator and decision
threshold under a key of data identity and settings, so scoring jobs load the
same model instead of refitting it.  The driver only loops over folds and
trials; every fit and every scoring pass is a distributed Spark job.
"""

from __future__ import annotations

import hashlib
import json
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets
from cohortlab.functions.ordering import null_safe_join, rank_within
from cohortlab.operators import calibration as cal
from cohortlab.operators import features as feat
from cohortlab.operators import finance, learners, metrics, models
from cohortlab.operators.contract import FeatureContract
from cohortlab.operators.folds import assign_folds
from cohortlab.plans import datasets
from cohortlab.plans.features import assign_split, cohort_features_table, split_bounds
from cohortlab.session import ensure_checkpoint_dir, fresh_location, run_concurrently, storage_root
from cohortlab.sources.tables import load

KEYS = ["player_id", "year"]
MODEL_SPLIT = {"buffer": 1, "test_share": 0.2}


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> dict | None:
    try:
        row = spark.read.text(path).first()
    except AnalysisException:
        return None
    return json.loads(row[0]) if row else None


def feature_roles(store: DataFrame, exclude=tuple(presets.DEFAULT_ABLATION_EXCLUDE),
                  include=("*",)) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature columns: feature-role columns kept by the ablation."""
    candidates = datasets.columns_with_role(store, "feature")
    kept = feat.select_features(candidates, include, exclude)
    types = dict(store.dtypes)
    categorical = [c for c in kept if types[c] == "string"]
    numeric = [c for c in kept if c not in categorical]
    return numeric, categorical


def with_draft_context(spark: SparkSession, base_dir: str, rows: DataFrame, team: int) -> DataFrame:
    """Add two kinds of features: the depth-chart position in the draft year, and how well ``team``'s staff scouted then."""
    positions = load(spark, base_dir, "player_info", ["position"]).withColumnRenamed("position", "entry_position")
    staff = feat.staff_context(load(spark, base_dir, "staff")).where(F.col("team") == team).drop("team")
    # One team's staff has one row per period.
    joined = rows.join(positions, KEYS, "left").join(F.broadcast(staff), "year", "left")
    added = {"entry_position": F.col("entry_position"), **{c: F.coalesce(c, F.lit(0)) for c in presets.STAFF_ROLES}}
    return joined.withColumns({c: v.alias(c, metadata={"role": "feature"}) for c, v in added.items()})


def split_store(spark: SparkSession, base_dir: str, buffer: int, test_share: float, team: int | None = None) -> DataFrame:
    """Feature store rows with skill masks applied and a chronological split column.

    With ``team``, they also have the features of ``with_draft_context``.
    """
    store = datasets.feature_store(spark, base_dir)
    if team is not None:
        store = with_draft_context(spark, base_dir, store, team)
    masked = feat.group_feature_mask(store)
    bounds = split_bounds(load(spark, base_dir, "rookies", []), buffer, test_share)
    return assign_split(masked, bounds)


def model_key(spark: SparkSession, base_dir: str, settings: dict) -> str:
    """Names a model or search by its input files and settings."""
    payload = {"inputs": datasets.data_identity(spark, base_dir), "settings": settings}
    return hashlib.sha256(json.dumps(payload, sort_keys=True, default=str).encode()).hexdigest()[:20]


def _context_settings(spark: SparkSession, base_dir: str, team: int | None) -> dict:
    """What names a model beside its usual settings when it learns from a team's context."""
    return {} if team is None else {"team": team, "staff": datasets.data_identity(spark, base_dir, ["staff"])}


class ModelRun:
    """A saved model: pipeline, metadata (contract, calibrator, threshold) and OOF rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.meta = read_json(spark, f"{path}/metadata")

    @property
    def exists(self) -> bool:
        return self.meta is not None

    def model(self) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/model")

    def contract(self) -> FeatureContract:
        return FeatureContract.from_json(self.meta["contract"])

    def oof(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/oof")

    def fold_metrics(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/fold_metrics")


def _contract(numeric, categorical, encoded):
    return FeatureContract(columns=numeric + categorical, categorical=categorical, defaults={},
                           extra="drop", exclude=datasets.META_COLUMNS + datasets.TARGET_COLUMNS
                           + ["split"], encoded=encoded)


def with_mean_row(per_fold: DataFrame) -> DataFrame:
    """Fold metrics and their mean over the folds, in a row whose fold is null."""
    return per_fold.unionByName(per_fold.agg(
        F.lit(None).cast(per_fold.schema["fold"].dataType).alias("fold"), F.sum("rows").alias("rows"),
        *[F.avg(c).alias(c) for c in per_fold.columns if c not in ("fold", "rows")]))


def _best_rounds(per_fold: DataFrame, best: list) -> DataFrame:
    """Add each fold's best number of rounds."""
    rows = per_fold.sparkSession.createDataFrame(list(enumerate(best)), "fold int, best_iteration double")
    return per_fold.join(F.broadcast(rows), "fold")  # one row per fold


def train_classifier(spark: SparkSession, base_dir: str, root: str | None = None,
                     params: dict | None = None, k: int = 5, seed: int = presets.DEFAULT_SEED,
                     floor: float = presets.DEFAULT_RECALL_FLOOR, exclude=None, team: int | None = None) -> ModelRun:
    """Out-of-fold success probabilities, beta calibration, threshold and a refit on all
    training rows; saved and reused by key.

    Each fold keeps the rounds that serve its held-out rows best, and the refit has their mean.
    ``team`` adds features (see ``split_store``).
    """
    exclude = tuple(presets.DEFAULT_ABLATION_EXCLUDE if exclude is None else exclude)
    settings = {"role": "classifier", "params": dict(models.CLASSIFIER_DEFAULTS, **(params or {})), "k": k,
                "seed": seed, "floor": floor, "exclude": list(exclude), "split": MODEL_SPLIT, "rounds": "best of all",
                **_context_settings(spark, base_dir, team)}
    root = (root or storage_root(spark) + "/models").rstrip("/")
    run = ModelRun(spark, f"{root}/classifier-{model_key(spark, base_dir, settings)}")
    if run.exists:
        return run
    ensure_checkpoint_dir(spark)
    rows = split_store(spark, base_dir, **MODEL_SPLIT, team=team).where(F.col("split") == "train")
    numeric, categorical = feature_roles(rows, exclude)
    frame = models.model_frame(rows.withColumn("label", F.col("cleared_sieve").cast("double")),
                               numeric, categorical, keep=KEYS + ["label"])
    frame = assign_folds(models.balanced_weights(frame), k, seed, "label").checkpoint()
    encoded = models.wide_columns(frame, categorical)
    learner = learners.BoostedTrees(models.classifier_pipeline(numeric, categorical, params=params, encoded=encoded))
    scored, best = learners.cross_validate(learner, frame, k)
    scored.select(*KEYS, "fold", F.col("label").cast("int").alias("y_true"), F.col("prediction").alias("oof_prob_raw")) \
        .write.mode("overwrite").parquet(f"{run.path}/oof_raw")
    oof = spark.read.parquet(f"{run.path}/oof_raw")
    beta = cal.fit_beta(oof, "y_true", "oof_prob_raw")
    calibrated = cal.apply_beta(oof, beta, "oof_prob_raw", "oof_prob")
    choice = metrics.optimize_threshold(calibrated, floor, "y_true", "oof_prob").first()
    calibrated.withColumn("threshold", F.lit(float(choice["threshold"]))) \
        .write.mode("overwrite").parquet(f"{run.path}/oof")
    per_fold = calibrated.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("oof_prob") - F.col("y_true")) ** 2).alias("brier"))
    auc = reduce(DataFrame.unionByName, [
        metrics.curve_areas(calibrated.where(F.col("fold") == f), "y_true", "oof_prob").withColumn("fold", F.lit(f))
        for f in range(k)])
    with_mean_row(_best_rounds(per_fold.join(auc, "fold"), [float(b) for b in best])) \
        .write.mode("overwrite").parquet(f"{run.path}/fold_metrics")
    rounds = learners.mean_rounds(best)
    learner.refit(frame, rounds).write().overwrite().save(f"{run.path}/model")
    write_json(spark, f"{run.path}/metadata", {
        "contract": _contract(numeric, categorical, encoded).to_json(), "beta": beta,
        "threshold": float(choice["threshold"]), "feasible": bool(choice["feasible"]), "best_iterations": best,
        "rounds": rounds, "numeric": numeric, "categorical": categorical, "settings": settings})
    return ModelRun(spark, run.path)


def with_value_target(spark: SparkSession, base_dir: str, rows: DataFrame, target: str) -> DataFrame:
    """Add ``value``: an outcome column of the store, or one of two further measures of a career.

    ``positive_surplus`` is the surplus where there is one.  ``post_entry_share`` is
    the cap share earned in seasons after the entry contract.
    """
    if target == "positive_surplus":
        return rows.withColumn("value", F.greatest("surplus", F.lit(0.0)))
    if target != "post_entry_share":
        return rows.withColumn("value", F.col(target).cast("double"))
    records = load(spark, base_dir, "player_record", ["experience", "contract_length", "salary_year_1", "bonus_year_1"])
    shares = finance.indexed_share(records, finance.cap_index(load(spark, base_dir, "universe_info")))
    entry = records.where("experience = 1").groupBy("player_id").agg(F.max("contract_length").alias("entry_length"))
    later = (shares.join(entry, "player_id", "left")
             .where(F.col("experience") > F.coalesce("entry_length", F.lit(0)))
             .groupBy("player_id").agg(F.sum("share").alias("value")))
    return rows.join(later, "player_id", "left").fillna(0.0, ["value"])


#: Loss of each kind of regressor on the raw value, except that ``squared`` is fitted on log1p of it.
BOOSTED_LOSSES, LINEAR_POWERS = ("squared", "tweedie", "poisson"), {"tweedie": 1.5, "gamma": 2.0}


def value_learner(loss: str, linear: bool, numeric: list[str], categorical: list[str], params: dict | None,
                  encoded: list[str]):
    """The learner of one kind of value regressor."""
    if linear:
        pipeline = models.linear_pipeline(numeric, categorical, params=params, encoded=encoded,
                                          variance_power=LINEAR_POWERS[loss])
        return learners.LinearModel(pipeline, F.col("label") > 0 if loss == "gamma" else None)
    if loss not in BOOSTED_LOSSES:
        raise ValueError(f"unknown loss {loss!r}; use one of {BOOSTED_LOSSES}")
    pipeline = models.regressor_pipeline(numeric, categorical, params=params, encoded=encoded)
    return learners.BoostedTrees(pipeline) if loss == "squared" else learners.NewtonTrees(pipeline, loss)


def train_regressor(spark: SparkSession, base_dir: str, root: str | None = None,
                    params: dict | None = None, k: int = 5, seed: int = presets.DEFAULT_SEED,
                    exclude=None, loss: str = "squared", linear: bool = False,
                    outcome: str = "composite_value", team: int | None = None) -> ModelRun:
    """Out-of-fold value predictions for training successes and a refit.

    The ``squared`` loss is fitted on log1p of the value; ``tweedie`` and
    ``poisson`` are fitted on the value itself.  With ``linear``, the model is a
    generalised linear one of the ``tweedie`` or ``gamma`` family; gamma learns
    from positive values only.  ``outcome`` is what to predict (see
    ``with_value_target``); features never include any outcome.  ``team`` adds
    features (see ``split_store``).
    """
    exclude = tuple(presets.DEFAULT_ABLATION_EXCLUDE if exclude is None else exclude)
    target = "value" if linear or loss != "squared" else "log1p"
    missing = 0.0 if linear else models.MISSING
    settings = {"role": "regressor", "params": params or {} if linear else dict(models.REGRESSOR_DEFAULTS, **(params or {})),
                "k": k, "seed": seed, "loss": loss, "linear": linear, "outcome": outcome, "exclude": list(exclude),
                "split": MODEL_SPLIT, "target": target, "rounds": "best of all", **_context_settings(spark, base_dir, team)}
    root = (root or storage_root(spark) + "/models").rstrip("/")
    run = ModelRun(spark, f"{root}/regressor-{model_key(spark, base_dir, settings)}")
    if run.exists:
        return run
    ensure_checkpoint_dir(spark)
    rows = split_store(spark, base_dir, **MODEL_SPLIT, team=team) \
        .where((F.col("split") == "train") & (F.col("cleared_sieve") == 1))
    numeric, categorical = feature_roles(rows, exclude)
    label = F.log1p(F.greatest("value", F.lit(0.0))) if target == "log1p" else F.greatest("value", F.lit(0.0))
    frame = models.model_frame(
        with_value_target(spark, base_dir, rows, outcome).withColumns({"label": label, "y_true": F.col("value")}),
        numeric, categorical, keep=KEYS + ["label", "y_true"], missing=missing)
    frame = assign_folds(frame, k, seed).checkpoint()
    encoded = models.wide_columns(frame, categorical)
    learner = value_learner(loss, linear, numeric, categorical, params, encoded)
    scored, best = learners.cross_validate(learner, frame, k)
    scored.select(*KEYS, "fold", "y_true", F.greatest(predicted_value(target), F.lit(0.0)).alias("oof_pred")) \
        .write.mode("overwrite").parquet(f"{run.path}/oof")
    oof = spark.read.parquet(f"{run.path}/oof")
    err = F.col("oof_pred") - F.col("y_true")
    per_fold = oof.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"),
                                       F.sqrt(F.avg(err * err)).alias("rmse"),
                                       F.avg(F.abs(err)).alias("mae"))
    with_mean_row(_best_rounds(per_fold, [None if b is None else float(b) for b in best])) \
        .write.mode("overwrite").parquet(f"{run.path}/fold_metrics")
    rounds = learners.mean_rounds(best)
    learner.refit(frame, rounds).write().overwrite().save(f"{run.path}/model")
    write_json(spark, f"{run.path}/metadata", {
        "contract": _contract(numeric, categorical, encoded).to_json(), "target": target, "missing": missing,
        "best_iterations": best, "rounds": rounds, "numeric": numeric, "categorical": categorical, "settings": settings})
    return ModelRun(spark, run.path)


def predicted_value(target: str) -> Column:
    """A regressor's prediction in the units of the value."""
    return F.expm1("prediction") if target == "log1p" else F.col("prediction")


def export_run(run: ModelRun, out_dir: str) -> None:
    """Write a model's out-of-fold rows, fold metrics and ranked importances as CSV folders with headers."""
    tables = {"oof": run.oof(), "fold_metrics": run.fold_metrics(),
              "feature_importance": models.importances(run.spark, run.model())}
    for name, table in tables.items():
        table.write.option("header", True).csv(f"{out_dir.rstrip('/')}/{name}")


def classifier_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold raw and calibrated success probabilities of training entrants."""
    return train_classifier(spark, base_dir).oof().select(
        *KEYS, "fold", "y_true", "oof_prob_raw", "oof_prob", "threshold")


def regressor_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold value predictions (original units) of training-split successes."""
    return train_regressor(spark, base_dir).oof().select(*KEYS, "fold", "y_true", "oof_pred")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked tree importance of each feature of the refitted success classifier."""
    return models.importances(spark, train_classifier(spark, base_dir).model())


def score(run: ModelRun, features: DataFrame, keep=KEYS) -> DataFrame:
    """Conform features to the run's contract, mask skills and predict with its model."""
    contract = run.contract()
    masked = feat.group_feature_mask(features)
    conformed = contract.apply(masked, keep=keep)
    frame = models.model_frame(conformed, run.meta["numeric"], run.meta["categorical"], keep=keep,
                               missing=run.meta.get("missing", models.MISSING))
    return run.model().transform(frame)


def probabilities(run: ModelRun, features: DataFrame, keep=KEYS) -> DataFrame:
    scored = models.positive_probability(score(run, features, keep), "__raw")
    out = cal.apply_beta(scored, run.meta["beta"], "__raw", "probability")
    return out.select(*keep, "probability")


def conditional_values(run: ModelRun, features: DataFrame, keep=KEYS) -> DataFrame:
    scored = score(run, features, keep)
    return scored.select(*keep, predicted_value(run.meta["target"]).alias("conditional_value"))


def batch_inference(spark: SparkSession, base_dir: str, years: list[int] | None = None,
                    team: int = 1, out_dir: str | None = None) -> DataFrame:
    """Score chosen cohorts with the saved classifier and write a ranked board as CSV."""
    run = train_classifier(spark, base_dir)
    features = cohort_features_table(spark, base_dir, team=team)
    if years is not None:
        features = features.where(F.col("year").isin(*years))
    names = features.select(*KEYS, "first_name", "last_name", "position_group")
    probs = probabilities(run, features)
    # The ranking reads its input several times (bounds, hot ties, totals, rows); scoring
    # once and checkpointing the narrow result keeps features and model out of each pass.
    ensure_checkpoint_dir(spark)
    scored = names.join(probs, KEYS).checkpoint()
    board = rank_within(scored, ["year"], "probability", descending=True,
                        tie_cols=["player_id"], out_col="rank_within_year")
    board = board.select("year", "player_id", "first_name", "last_name", "position_group",
                         "probability", "rank_within_year")
    out_dir = out_dir or fresh_location(spark, "board")
    board.orderBy("year", "rank_within_year").write.mode("overwrite").option("header", True) \
        .csv(out_dir)
    return board


def expected_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success probability x non-negative conditional value for every entrant."""
    features = cohort_features_table(spark, base_dir)
    probs = probabilities(train_classifier(spark, base_dir), features)
    values = conditional_values(train_regressor(spark, base_dir), features)
    joined = probs.join(values, KEYS)
    return joined.select(*KEYS, "probability", "conditional_value",
                         (F.col("probability") * F.greatest(F.col("conditional_value"), F.lit(0.0)))
                         .alias("expected_value"))


def test_split_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the held-out test cohorts with the saved classifier and regressor.

    Training cross-validates on the training split only, so this is the one
    evaluation on later cohorts the models never saw: the classifier's
    threshold metrics at its saved threshold, log loss, Brier score and curve
    areas over all test entrants, and the regressor's error in original units
    over the test entrants that succeeded (the rows it is meant for).  One
    row per (model, metric), with the number of rows scored.
    """
    rows = split_store(spark, base_dir, **MODEL_SPLIT).where(F.col("split") == "test")
    truth = rows.select(*KEYS, F.col("cleared_sieve").alias("y"),
                        F.col("composite_value").alias("truth"))
    clf = train_classifier(spark, base_dir)
    threshold = float(clf.meta["threshold"])
    scored = probabilities(clf, rows).join(truth, KEYS).withColumnRenamed("probability", "p")
    cls = metrics.classification_metrics(scored, threshold).crossJoin(metrics.curve_areas(scored))
    cls_names = ["precision", "recall", "f05", "positive_rate", "log_loss", "brier", "roc_auc",
                 "pr_auc"]
    cls_long = cls.select(F.col("n").cast("long").alias("rows"),
                          *[F.col(c).cast("double").alias(c) for c in cls_names],
                          F.lit(threshold).alias("threshold")) \
        .unpivot(["rows"], cls_names + ["threshold"], "metric", "value") \
        .withColumn("model", F.lit("classifier"))
    reg = train_regressor(spark, base_dir)
    values = conditional_values(reg, rows.where(F.col("cleared_sieve") == 1)).join(truth, KEYS)
    errors = metrics.regression_metrics(values, "raw", "truth", "conditional_value")
    reg_long = errors.select(F.col("n").cast("long").alias("rows"), "rmse", "mae") \
        .unpivot(["rows"], ["rmse", "mae"], "metric", "value") \
        .withColumn("model", F.lit("regressor"))
    return cls_long.unionByName(reg_long).select("model", "metric", "value", "rows")


def attribution_baselines(rows: DataFrame, frame: DataFrame, numeric: list[str], categorical: list[str]) -> dict:
    """Mean of each numeric column's known values, and each text column's most frequent value.

    ``frame`` is ``rows`` made ready for the model, where a null has a number of its own.
    """
    means = rows.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]).first().asDict()
    modes = {c: frame.groupBy(c).count().orderBy(F.desc("count"), c).first()[0] for c in categorical}
    return {**{c: models.MISSING if m is None else m for c, m in means.items()}, **modes}


def group_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean change in success probability when one feature is set to its baseline."""
    run = train_classifier(spark, base_dir)
    numeric, categorical = run.meta["numeric"], run.meta["categorical"]
    rows = split_store(spark, base_dir, **MODEL_SPLIT).where(F.col("split") == "train")
    conformed = run.contract().apply(rows, keep=KEYS)
    frame = models.model_frame(conformed, numeric, categorical, keep=KEYS)
    baselines = attribution_baselines(conformed, frame, numeric, categorical)
    with_group = frame.withColumn("__group", F.col("position_group")) \
        if "position_group" in frame.columns else frame.withColumn("__group", F.lit(None))
    out = models.attribution(run.model(), with_group, numeric + categorical, baselines,
                             group="__group")
    return out.withColumnRenamed("__group", "position_group")


def assign_training_folds(spark: SparkSession, base_dir: str, k: int = 5,
                          seed: int = presets.DEFAULT_SEED) -> DataFrame:
    """Seeded stratified folds of the training split's entrants."""
    rows = split_store(spark, base_dir, presets.CENSOR_BUFFER, presets.TEST_SHARE) \
        .where(F.col("split") == "train").select(*KEYS, F.col("cleared_sieve").alias("label"))
    return assign_folds(rows, k, seed, "label").select(*KEYS, "label", "fold")


DESIGN_INPUTS = {"categorical": ["position_group"], "numeric": ["grade", "weight", "dash_z"]}


def fit_design(train: DataFrame, categorical: list[str], numeric: list[str]) -> dict:
    """Levels (first dropped) and standardisation fitted on training rows."""
    levels = {}
    for c in categorical:
        values = [r[0] for r in train.where(F.col(c).isNotNull()).select(c).distinct()
                  .orderBy(c).collect()]
        levels[c] = values[1:]
    names = [f"{c}={v}" for c in categorical for v in levels[c]] + numeric
    raw = _design_columns(train, levels, numeric)
    stats = raw.agg(*[F.avg(F.col(f"`{n}`")).alias(f"m{i}") for i, n in enumerate(names)],
                    *[F.stddev_pop(F.col(f"`{n}`")).alias(f"s{i}") for i, n in enumerate(names)]).first()
    scale = {n: (stats[f"m{i}"] or 0.0, stats[f"s{i}"] or 1.0) for i, n in enumerate(names)}
    scale = {n: (m, s if s else 1.0) for n, (m, s) in scale.items()}
    return {"levels": levels, "numeric": numeric, "names": names, "scale": scale}


def _design_columns(df: DataFrame, levels: dict, numeric: list[str], keep=()) -> DataFrame:
    dummies = [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{c}={v}")
               for c, vs in levels.items() for v in vs]
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric]
    return df.select(*keep, *dummies, *nums)


def apply_design(df: DataFrame, design: dict, keep=()) -> DataFrame:
    raw = _design_columns(df, design["levels"], design["numeric"], keep)
    return raw.select(*keep, *[((F.col(f"`{n}`") - m) / s).alias(n)
                               for n, (m, s) in design["scale"].items()])


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long numeric design matrix of entry features, standardised on the training split."""
    features = cohort_features_table(spark, base_dir)
    bounds = split_bounds(load(spark, base_dir, "rookies", []))
    split = assign_split(features, bounds)
    design = fit_design(split.where(F.col("split") == "train"), **DESIGN_INPUTS)
    wide = apply_design(split, design, keep=KEYS)
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").alias("value"))
                      for n in design["names"]])
    return wide.select(*KEYS, F.explode(pairs).alias("__p")).select(*KEYS, "__p.feature", "__p.value")


def glm_regressor(spark: SparkSession, base_dir: str, reg: float = 1e-4,
                  family: str = "tweedie") -> DataFrame:
    """GLM of composite value for successful entrants, with a log link.

    ``family`` is ``tweedie`` (variance power 1.5) or ``gamma``, which leaves values of 0 out of the fit.
    """
    rows = split_store(spark, base_dir, presets.CENSOR_BUFFER, presets.TEST_SHARE) \
        .where((F.col("cleared_sieve") == 1) & F.col("split").isin("train", "test"))
    design = fit_design(rows.where(F.col("split") == "train"), **DESIGN_INPUTS)
    wide = apply_design(rows, design, keep=KEYS + ["split", "composite_value"])
    assembled = VectorAssembler(inputCols=design["names"], outputCol="features").transform(wide)
    # Gamma is the Tweedie family with variance power 2.
    power = {"tweedie": 1.5, "gamma": 2.0}[family]
    glm = GeneralizedLinearRegression(family="tweedie", variancePower=power, linkPower=0.0,
                                      regParam=reg, maxIter=100, labelCol="composite_value")
    train = assembled.where(F.col("split") == "train")
    model = glm.fit(train.where("composite_value > 0") if family == "gamma" else train)
    return model.transform(assembled).select(*KEYS, "split", F.col("composite_value").alias("y_true"),
                                             "prediction")


def learning_curves(spark: SparkSession, base_dir: str, n_iter: int = 10,
                    losses=("squared", "tweedie", "poisson")) -> DataFrame:
    """Train and held-out deviance per boosting round for each candidate loss."""
    ensure_checkpoint_dir(spark)
    rows = split_store(spark, base_dir, **MODEL_SPLIT) \
        .where((F.col("split") == "train") & (F.col("cleared_sieve") == 1))
    numeric, categorical = feature_roles(rows)
    frame = models.model_frame(rows.withColumn("label", F.greatest(F.col("composite_value"), F.lit(0.0))),
                               numeric, categorical, keep=KEYS + ["label"])
    prep = Pipeline(stages=models.regressor_pipeline(numeric, categorical).getStages()[:-1])
    assembled = assign_folds(prep.fit(frame).transform(frame), 5).checkpoint()
    train, valid = assembled.where(F.col("fold") != 0), assembled.where(F.col("fold") == 0)
    curves = run_concurrently(
        spark, [lambda loss=loss: models.newton_boost(train, valid, loss, n_iter)[2]
                for loss in losses])
    out = [(loss, it, tr, va) for loss, curve in zip(losses, curves) for it, tr, va in curve]
    return spark.createDataFrame(out, "loss string, iteration int, train_loss double, valid_loss double")


def best_alternative_group(spark: SparkSession, base_dir: str,
                           transitions: dict | None = None) -> DataFrame:
    """Score each entrant as if in every eligible position group and report the best.

    Each entrant is copied into its eligible groups (a bounded fan-out from the
    transition table); peer z-scores are recomputed against the new group's
    statistics for the same period, skill masks follow the new group, and both
    models score every copy.  Value is P(success) x max(conditional value, 0);
    gain is the best copy's value minus the entrant's own.
    """
    transitions = transitions or presets.GROUP_TRANSITIONS
    entrants = cohort_features_table(spark, base_dir)
    raw = feat.sentinel_to_null(load(spark, base_dir, "rookies"))
    stats = feat.peer_statistics(raw)
    pairs = [(src, dst) for src, dsts in transitions.items() for dst in dsts]
    moves = spark.createDataFrame(pairs, "position_group string, candidate string")
    # The transition table is a fixed list of group pairs.
    expanded = entrants.join(F.broadcast(moves), "position_group", "left") \
        .withColumn("candidate", F.coalesce("candidate", "position_group")) \
        .withColumn("original_group", F.col("position_group"))
    z_cols = [f"{c}_z" for c in presets.PEER_Z_COLUMNS]
    copies = expanded.drop(*z_cols).withColumn("position_group", F.col("candidate"))
    copies = feat.apply_peer_zscores(copies, stats)
    keep = KEYS + ["original_group", "candidate"]
    probs = probabilities(train_classifier(spark, base_dir), copies, keep)
    values = conditional_values(train_regressor(spark, base_dir), copies, keep)
    scored = null_safe_join(probs, values, keep).withColumn(
        "value", F.col("probability") * F.greatest(F.col("conditional_value"), F.lit(0.0)))
    best = scored.groupBy(*KEYS).agg(
        F.first("original_group").alias("original_group"),
        F.max_by(F.struct("candidate", "value"), F.struct("value", F.col("candidate"))).alias("__b"),
        F.max(F.when(F.col("candidate").eqNullSafe(F.col("original_group")), F.col("value")))
        .alias("original_value"))
    return best.select(*KEYS, "original_group", F.col("__b.candidate").alias("best_group"),
                       "original_value", F.col("__b.value").alias("best_value"),
                       (F.col("__b.value") - F.col("original_value")).alias("gain"))
