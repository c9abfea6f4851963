import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cohortlab import presets
from cohortlab.operators import metrics, models
from cohortlab.operators.contract import ContractError, FeatureContract
from cohortlab.plans import datasets, features, training
from cohortlab.sources.tables import load


@pytest.fixture(scope="module")
def classifier(spark, sf001):
    return training.train_classifier(spark, sf001)


def test_classifier_out_of_fold(spark, sf001, classifier):
    oof = training.classifier_training(spark, sf001)
    rows = oof.collect()
    keys = {(r.player_id, r.year) for r in rows}
    assert len(keys) == len(rows)
    assert {r.fold for r in rows} == set(range(5))
    assert all(0 <= r.oof_prob_raw <= 1 and 0 <= r.oof_prob <= 1 for r in rows)
    assert len({r.threshold for r in rows}) == 1
    auc = metrics.curve_areas(oof, "y_true", "oof_prob").first().roc_auc
    assert auc > 0.5
    names = set(classifier.meta["numeric"] + classifier.meta["categorical"])
    assert not names & {"surplus", "peak_overall", "composite_value", "cleared_sieve",
                        "career_games_played"}


def test_model_is_reused_by_key(spark, sf001, classifier):
    again = training.train_classifier(spark, sf001)
    assert again.path == classifier.path


def test_regressor_beats_the_mean(spark, sf001):
    oof = training.regressor_training(spark, sf001)
    mean = oof.agg(F.avg("y_true")).first()[0]
    row = oof.agg(F.sqrt(F.avg((F.col("oof_pred") - F.col("y_true")) ** 2)).alias("model"),
                  F.sqrt(F.avg((F.lit(mean) - F.col("y_true")) ** 2)).alias("mean")).first()
    assert row.model < row["mean"]
    assert oof.where(F.col("oof_pred") < 0).count() == 0


def test_importance_ranks_are_consecutive(spark, sf001, classifier):
    rows = training.feature_importance(spark, sf001).collect()
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    assert all(r.importance >= 0 for r in rows)


def test_board_and_expected_value(spark, sf001, classifier, scratch_dir):
    board = training.batch_inference(spark, sf001, years=[2120, 2121], out_dir=scratch_dir + "/board")
    rows = board.collect()
    assert {r.year for r in rows} == {2120, 2121}
    for y in (2120, 2121):
        ranks = sorted(r.rank_within_year for r in rows if r.year == y)
        assert ranks == list(range(1, len(ranks) + 1))
    csv = spark.read.option("header", True).csv(scratch_dir + "/board")
    assert csv.count() == len(rows)
    ev = training.expected_value(spark, sf001).where(F.col("expected_value") < 0).count()
    assert ev == 0


def test_contract_policies(spark):
    df = spark.createDataFrame([(1, "x", 3)], "grade int, college string, noise int")
    c = FeatureContract(columns=["college", "grade", "age"], categorical=["college"],
                        defaults={"age": 22})
    out = c.apply(df).collect()[0]
    assert list(out.asDict()) == ["college", "grade", "age"] and out.age == 22
    with pytest.raises(ContractError):
        FeatureContract(columns=["grade", "age"]).apply(df)
    with pytest.raises(ContractError):
        FeatureContract(columns=["grade", "college"], extra="reject").apply(df)
    assert FeatureContract.from_json(c.to_json()) == c


def test_glm_and_design(spark, sf001):
    glm = training.glm_regressor(spark, sf001)
    assert glm.where(F.col("prediction") <= 0).count() == 0
    train = glm.where(F.col("split") == "train")
    mean = train.agg(F.avg("y_true")).first()[0]
    r = train.agg(F.sqrt(F.avg((F.col("prediction") - F.col("y_true")) ** 2)).alias("m"),
                  F.sqrt(F.avg((F.lit(mean) - F.col("y_true")) ** 2)).alias("b")).first()
    assert r.m <= r.b
    dm = training.design_matrix(spark, sf001)
    feats = {r.feature for r in dm.select("feature").distinct().collect()}
    assert {"grade", "weight", "dash_z"} <= feats and "position_group=C" not in feats


def test_best_alternative_group(spark, sf001, classifier):
    out = training.best_alternative_group(spark, sf001)
    rows = out.collect()
    assert len({(r.player_id, r.year) for r in rows}) == len(rows)
    for r in rows:
        assert r.best_value >= r.original_value - 1e-12 and r.gain >= -1e-12
        if r.original_group in ("C", "QB", "K"):
            assert r.best_group == r.original_group
        if r.original_group == "T":
            assert r.best_group in ("T", "G", "C")


def test_test_split_scores_match_a_direct_computation(spark, sf001, classifier):
    out = {(r.model, r.metric): r for r in training.test_split_scores(spark, sf001).collect()}
    rows = training.split_store(spark, sf001, **training.MODEL_SPLIT).where(F.col("split") == "test")
    truth = {(r.player_id, r.year): (r.cleared_sieve, r.composite_value) for r in rows.collect()}
    probs = {(r.player_id, r.year): r.probability
             for r in training.probabilities(classifier, rows).collect()}
    assert probs.keys() == truth.keys() and out[("classifier", "brier")].rows == len(truth)
    brier = sum((probs[k] - truth[k][0]) ** 2 for k in truth) / len(truth)
    assert abs(out[("classifier", "brier")].value - brier) < 1e-9
    assert out[("classifier", "threshold")].value == classifier.meta["threshold"]
    reg = training.train_regressor(spark, sf001)
    wins = rows.where(F.col("cleared_sieve") == 1)
    values = {(r.player_id, r.year): r.conditional_value
              for r in training.conditional_values(reg, wins).collect()}
    mae = sum(abs(max(v, 0.0) - truth[k][1]) for k, v in values.items()) / len(values)
    assert out[("regressor", "mae")].rows == len(values)
    assert abs(out[("regressor", "mae")].value - mae) < 1e-9
    assert 0.0 <= out[("classifier", "roc_auc")].value <= 1.0


def test_classifier_uses_every_allowed_feature(spark, sf001, classifier):
    masked = training.split_store(spark, sf001, **training.MODEL_SPLIT)
    numeric, categorical = training.feature_roles(masked)
    assert sorted(classifier.meta["numeric"]) == sorted(numeric)
    assert {f"mean_{s}" for s in presets.SCOUTING_SKILLS} <= set(numeric)
    folds = classifier.fold_metrics().collect()
    mean = [r for r in folds if r.fold is None]
    assert len(mean) == 1 and len(folds) == 6
    assert mean[0].brier == pytest.approx(sum(r.brier for r in folds if r.fold is not None) / 5)


def test_inverted_scouting_reports_stay_out_of_training(spark, sf0001):
    bad = features.scouting_range_check(spark, sf0001).select("player_id", "year")
    rows = datasets.feature_table(spark, sf0001).join(bad, ["player_id", "year"])
    assert rows.count() > 0
    assert rows.where("interviewed is not null or mean_accuracy is not null").count() == 0


def test_attribution_baselines_leave_out_nulls(spark):
    rows = spark.createDataFrame([("A", 10.0, None), ("A", None, None), (None, 40.0, None)],
                                 "position_group string, grade double, dash double")
    frame = models.model_frame(rows, ["grade", "dash"], ["position_group"])
    assert training.attribution_baselines(rows, frame, ["grade", "dash"], ["position_group"]) == {
        "grade": 25.0, "dash": models.MISSING, "position_group": "A"}


def test_attribution_is_the_mean_change(spark, sf001, classifier):
    class Model:
        """Made up for the test: the probability is grade / 100."""

        def transform(self, df):
            return df.withColumn("probability", array_to_vector(F.array(1 - F.col("grade") / 100, F.col("grade") / 100)))

    rows = spark.createDataFrame([("A", 10.0), ("A", 30.0), (None, 80.0)], "position_group string, grade double")
    out = {(r.position_group, r.feature): r.attribution
           for r in models.attribution(Model(), rows, ["grade"], {"grade": 40.0}).collect()}
    assert out == pytest.approx({("A", "grade"): 0.2, ("UNKNOWN", "grade"): 0.4, ("ALL", "grade"): 0.8 / 3})
    assert training.group_attribution(spark, sf001).where("attribution < 0").count() == 0


def test_every_entrant_has_a_best_group(spark, sf001, classifier):
    found = training.best_alternative_group(spark, sf001)
    assert found.count() == load(spark, sf001, "rookies", []).count()
    assert found.where("original_group is null").count() > 0


def test_gamma_regression(spark, sf001):
    assert training.glm_regressor(spark, sf001, family="gamma").where("prediction <= 0").count() == 0


def test_tweedie_regressor_is_trained_saved_and_exported(spark, sf0001, scratch_dir):
    run = training.train_regressor(spark, sf0001, params={"maxIter": 3, "stepSize": 0.3}, k=2, loss="tweedie")
    rows = training.split_store(spark, sf0001, **training.MODEL_SPLIT).where("split = 'train' and cleared_sieve = 1")
    assert run.oof().count() == rows.count()
    values = training.conditional_values(run, rows)
    assert values.where("conditional_value <= 0").count() == 0
    assert values.select("conditional_value").distinct().count() > 1
    training.export_run(run, scratch_dir + "/export")
    found = spark.read.option("header", True).csv(scratch_dir + "/export/feature_importance")
    assert found.count() == len(run.meta["numeric"] + run.meta["categorical"])
    assert spark.read.option("header", True).csv(scratch_dir + "/export/oof").count() == rows.count()


def test_learning_curves_fall(spark, sf0001):
    curves = training.learning_curves(spark, sf0001, n_iter=3).collect()
    assert {(r.loss, r.iteration) for r in curves} == {(x, i) for x in ("squared", "tweedie", "poisson") for i in (1, 2, 3)}
    for loss in ("squared", "tweedie", "poisson"):
        train = [r.train_loss for r in sorted(curves, key=lambda r: r.iteration) if r.loss == loss]
        assert train == sorted(train, reverse=True)
