import pytest

from cohortlab.operators import value as val
from cohortlab.plans import value
from tests.oracle import assert_same

CASES = [
    ("season_value_score", ["player_id", "year"]),
    ("baseline_quantile", ["player_id", "year"]),
    ("baseline_nth", ["player_id", "year"]),
    ("baseline_hybrid", ["player_id", "year"]),
    ("lifetime_value", ["player_id"]),
    ("baseline_comparison", ["player_id"]),
    ("dispersion", ["position_group"]),
    ("peer_outliers", ["rank"]),
]


@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, sf001, name, keys):
    sql = getattr(value, name.upper() + "_SQL")
    assert_same(getattr(value, name)(spark, sf001), sf001, sql, keys)


def test_quantile_nearest_rank_and_null_group(spark):
    rows = [(i, 2001, None, float(s), 0) for i, s in enumerate([1, 2, 3, 4], start=1)]
    rows += [(9, 2001, "QB", -1.0, 0)]
    seasons = spark.createDataFrame(
        rows, "player_id long, year smallint, position_group string, score double, exposure long")
    out = {r.player_id: r.replacement for r in val.baseline_quantile(seasons).collect()}
    # Nearest rank of 1, 2, 3, 4 at 0.25 is the 2nd value; QB has no positive score.
    assert out[1] == 2.0 and out[4] == 2.0 and out[9] == 0.0


def test_unknown_strategy_raises(spark):
    seasons = spark.createDataFrame([(1, 2001, "QB", 1.0, 5)],
                                    "player_id long, year smallint, position_group string, score double, exposure long")
    with pytest.raises(ValueError):
        val.lifetime_value(seasons, "median")


def test_baseline_means_equal_the_mean_over_seasons(spark, sf001):
    from pyspark.sql import functions as F

    got = {(r.year, r.position_group, r.strategy): r.mean_replacement
           for r in value.baseline_means(spark, sf001).collect()}
    s = value.seasons(spark, sf001, materialise=False)
    want = {}
    for name in ("quantile", "nth", "hybrid"):
        rows = val.apply_strategy(s, name).groupBy("year", "position_group") \
            .agg(F.avg("replacement").alias("m")).collect()
        want.update({(r.year, r.position_group, name): r.m for r in rows})
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)
