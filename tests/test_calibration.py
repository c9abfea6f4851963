import math

import numpy as np
import pytest

from cohortlab.operators import calibration as cal
from cohortlab.operators.folds import assign_folds
from cohortlab.plans import calibration


def newton_logistic(X, y, reg=0.0):
    # Plain Newton-Raphson on the mean log loss, the reference for the distributed fits.
    X = np.column_stack([np.ones(len(X)), X])
    w = np.zeros(X.shape[1])
    pen = np.eye(X.shape[1]) * reg
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (p - y) / len(y) + pen @ w
        h = (X.T * (p * (1 - p))) @ X / len(y) + pen
        step = np.linalg.solve(h, g)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(5)
    p = rng.uniform(0.02, 0.98, 3000)
    true = 1 / (1 + np.exp(-(0.3 + 1.5 * np.log(p) + 0.7 * np.log(1 - p) * -1)))
    y = (rng.uniform(size=p.size) < true).astype(int)
    rows = [(int(i), int(yy), float(pp)) for i, (yy, pp) in enumerate(zip(y, p))]
    return spark.createDataFrame(rows, "player_id long, y int, p double"), y, p


def test_beta_matches_newton(planted):
    df, y, p = planted
    params = cal.fit_beta(df)
    w = newton_logistic(np.column_stack([np.log(p), -np.log(1 - p)]), y)
    assert abs(params["c"] - w[0]) < 1e-4 and abs(params["a"] - w[1]) < 1e-4 and abs(params["b"] - w[2]) < 1e-4


def test_platt_penalty_matches_newton(planted):
    df, y, p = planted
    params = cal.fit_platt(df)
    w = newton_logistic(p.reshape(-1, 1), y, reg=1.0 / len(y))
    assert abs(params["c"] - w[0]) < 1e-4 and abs(params["a"] - w[1]) < 1e-4


def test_isotonic_is_monotone_and_weighted(spark):
    df = spark.createDataFrame([(1, 1, 0.1), (2, 0, 0.2), (3, 0, 0.2), (4, 1, 0.3), (5, 1, 0.4)],
                               "player_id long, y int, p double")
    out = {r.player_id: r.calibrated for r in cal.apply_isotonic(df, cal.fit_isotonic(df)).collect()}
    # Pool of 0.1 (1 row, mean 1) and 0.2 (2 rows, mean 0) gives 1/3 for both.
    assert abs(out[1] - 1 / 3) < 1e-9 and abs(out[2] - 1 / 3) < 1e-9 and out[4] == 1.0


def test_audit_of_calibrated_probabilities(planted):
    df, y, p = planted
    row = cal.calibration_audit(df).first()
    pc = np.clip(p, 1e-10, 1 - 1e-10)
    z = np.sum((y - pc) * (1 - 2 * pc)) / math.sqrt(np.sum((1 - 2 * pc) ** 2 * pc * (1 - pc)))
    assert abs(row.z - z) < 1e-9 and abs(row.brier - np.mean((y - pc) ** 2)) < 1e-12
    assert abs(row.p_value - math.erfc(abs(z) / math.sqrt(2))) < 1e-6
    w = newton_logistic(np.log(pc / (1 - pc)).reshape(-1, 1), y)
    assert abs(row.intercept - w[0]) < 1e-4 and abs(row.slope - w[1]) < 1e-4


def test_folds_are_balanced_per_label(spark):
    rows = [(i, 2100 + i % 3, int(i % 7 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "player_id long, year int, label int")
    out = assign_folds(df, 5, 11, "label").collect()
    assert len(out) == 1000
    for lab in (0, 1):
        sizes = [sum(1 for r in out if r.label == lab and r.fold == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = {(r.player_id, r.year): r.fold for r in assign_folds(df, 5, 11, "label").collect()}
    assert again == {(r.player_id, r.year): r.fold for r in out}


def test_calibration_jobs_run(spark, sf001):
    beta = calibration.beta_calibration(spark, sf001)
    vals = beta.select("calibrated").collect()
    assert vals and all(0 <= r.calibrated <= 1 for r in vals)
    iso = calibration.isotonic_calibration(spark, sf001).collect()
    assert len({r.old_threshold_mapped for r in iso}) == 1
    comp = {r.method: r for r in calibration.calibrator_comparison(spark, sf001).collect()}
    assert set(comp) == {"raw", "beta", "platt", "isotonic"}
    assert all(0 <= r.mean_brier <= 1 for r in comp.values())
