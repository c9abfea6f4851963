import pytest

from cohortlab import presets
from cohortlab.operators import features as feat
from cohortlab.plans import features
from tests.oracle import assert_same

CASES = [
    ("group_feature_mask", ["player_id", "year"]),
    ("corrupt_text_rows", ["player_id", "year"]),
    ("staff_scouting_context", ["year", "team"]),
    ("bucket_rare", ["player_id", "year"]),
    ("category_domains", ["column_name", "value"]),
    ("chronological_split", ["player_id", "year"]),
    ("cohort_filter", ["player_id", "year"]),
    ("scouting_range_check", ["player_id", "year"]),
    ("late_arrivals", ["player_id", "year"]),
    ("record_quarantine", ["player_id", "year"]),
    ("snapshot_coverage", ["table_name"]),
]


@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, sf001, name, keys):
    sql = getattr(features, name.upper() + "_SQL")
    assert_same(getattr(features, name)(spark, sf001), sf001, sql, keys)


def test_mask_keeps_unknown_and_null_groups(spark):
    df = spark.createDataFrame([(1, "QB", 5.0, 6.0), (2, None, 5.0, 6.0), (3, "XX", 5.0, 6.0),
                                (4, "K", 5.0, 6.0)],
                               "player_id long, position_group string, mean_accuracy double, mean_kicking_power double")
    got = {r.player_id: (r.mean_accuracy, r.mean_kicking_power)
           for r in feat.group_feature_mask(df).collect()}
    assert got == {1: (5.0, None), 2: (5.0, 6.0), 3: (5.0, 6.0), 4: (None, 6.0)}


def test_feature_ablation_patterns(spark, sf001):
    cols = ["grade", "college", "college_bucket", "delta_speed", "mean_speed", "scout_hc", "age"]
    assert feat.select_features(cols, ["*"], ["college", "college_*", "delta_*", "scout_*"]) == \
        ["grade", "mean_speed", "age"]
    assert feat.select_features(cols, ["?ge", "grade"], []) == ["grade", "age"]
    everything = [r.column_name for r in features.feature_ablation(spark, sf001).collect()]
    assert everything == features.feature_candidates(spark, sf001) and "college" in everything
    out = features.feature_ablation(spark, sf001, exclude=presets.DEFAULT_ABLATION_EXCLUDE).collect()
    names = [r.column_name for r in out]
    assert "grade" in names and "college" not in names and [r.position for r in out] == list(range(len(out)))


def test_cohort_filter_groups_and_years(spark, sf001):
    df = features.cohort_filter(spark, sf001, ["QB", "K"], (2110, 2115))
    rows = df.collect()
    assert rows and all(r.position_group in ("QB", "K") and 2110 <= r.year <= 2115 for r in rows)
