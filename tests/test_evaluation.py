import pytest

from cohortlab.operators import metrics
from cohortlab.plans import evaluation
from tests.oracle import assert_same

CASES = [
    ("classification_metrics", []),
    ("curve_areas", []),
    ("optimize_threshold", []),
    ("confusion_report", []),
    ("regression_metrics", ["space"]),
    ("tail_error", []),
    ("reliability_table", ["bin"]),
    ("quadrant_impact", ["position_group", "quadrant"]),
    ("value_retention", ["position_group"]),
    ("grouped_ndcg", ["year"]),
    ("top_k_quality", ["year"]),
    ("top_k_capture", []),
]


# Rounded means can land on either side of a rounding boundary depending on
# the summation order of the engine, so those compare within one unit.
TOLERANCE = {"quadrant_impact": 1e-2}


@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, sf001, name, keys):
    sql = getattr(evaluation, name.upper() + "_SQL")
    assert_same(getattr(evaluation, name)(spark, sf001), sf001, sql, keys,
                tol=TOLERANCE.get(name, 1e-6))


def test_curves_against_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 1), rnd.choice([0.1, 0.2, 0.2, 0.5, 0.7, 0.9])) for i in range(300)]
    df = spark.createDataFrame(rows, "player_id long, y int, p double")
    got = metrics.curve_areas(df).first()
    pos = [p for _, y, p in rows if y == 1]
    neg = [p for _, y, p in rows if y == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert abs(got.roc_auc - wins / (len(pos) * len(neg))) < 1e-12
    pts = [(0.0, 1.0)]
    for s in sorted({p for _, _, p in rows}, reverse=True):
        tp = sum(1 for _, y, p in rows if p >= s and y == 1)
        fp = sum(1 for _, y, p in rows if p >= s and y == 0)
        pts.append((tp / len(pos), tp / (tp + fp)))
    pts.sort(key=lambda t: t[0])
    area = sum((pts[i][0] - pts[i - 1][0]) * (pts[i][1] + pts[i - 1][1]) / 2 for i in range(1, len(pts)))
    assert abs(got.pr_auc - area) < 1e-12


def test_single_class_gives_null_areas(spark):
    df = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.6)], "player_id long, y int, p double")
    row = metrics.curve_areas(df).first()
    assert row.roc_auc is None and row.pr_auc is None


def test_infeasible_threshold_falls_back(spark):
    # Every success has p = 0.001, below all grid thresholds, so no threshold keeps recall 0.95.
    df = spark.createDataFrame([(1, 1, 0.001), (2, 0, 0.5), (3, 0, 0.999)],
                               "player_id long, y int, p double")
    row = metrics.optimize_threshold(df).first()
    assert row.feasible is False and row.class1_recall == 0.0


def test_bad_target_space_raises(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "truth double, pred double")
    with pytest.raises(ValueError):
        metrics.regression_metrics(df, "sqrt")
