import math
import statistics

import pytest

from cohortlab.operators import distributions as dist
from cohortlab.plans import distributions
from tests.oracle import assert_same


@pytest.mark.parametrize("name,keys", [("column_profile", ["column_name"]), ("histogram", ["bin"])])
def test_matches_sql(spark, sf001, name, keys):
    sql = getattr(distributions, name.upper() + "_SQL")
    assert_same(getattr(distributions, name)(spark, sf001), sf001, sql, keys)


def _moments(xs):
    n = len(xs)
    m = sum(xs) / n
    m2 = sum((x - m) ** 2 for x in xs) / n
    m3 = sum((x - m) ** 3 for x in xs) / n
    m4 = sum((x - m) ** 4 for x in xs) / n
    return n, m3 / m2 ** 1.5, m4 / m2 ** 2


def _k2(xs):
    # Closed forms of the skewness and kurtosis tests, written out for the check.
    n, b1, b2 = _moments(xs)
    y = b1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    y = y or 1.0
    z1 = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (b2 - e) / math.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    d = 1 + x * math.sqrt(2 / (a - 4.0))
    t2 = math.copysign(((1 - 2.0 / a) / abs(d)) ** (1 / 3), d)
    z2 = (1 - 2 / (9.0 * a) - t2) / math.sqrt(2 / (9.0 * a))
    return z1 * z1 + z2 * z2


def test_normality_against_closed_form(spark):
    xs = [float((i * 37) % 23 + (i % 5) ** 2) for i in range(60)]
    rows = [(i, "QB" if i < 40 else "K", x) for i, x in enumerate(xs)] + [(100, "P", 1.0)]
    df = spark.createDataFrame(rows, "player_id long, position_group string, grade double")
    out = {r.position_group: r for r in dist.normality_test(df, "grade", "position_group").collect()}
    assert set(out) == {"QB", "K"}  # P has fewer than 8 values
    for g, part in (("QB", xs[:40]), ("K", xs[40:])):
        k2 = _k2(part)
        assert abs(out[g].k2 - k2) < 1e-6 * max(1, k2)
        assert abs(out[g].p_value - math.exp(-k2 / 2)) < 1e-9


def test_qq_table_against_brute_force(spark):
    xs = [3.0, 1.0, 2.0, 2.0, 5.0, 8.0, 1.0, 9.0]
    df = spark.createDataFrame([(float(x),) for x in xs], "grade double")
    rows = sorted(dist.qq_table(df, "grade").collect(), key=lambda r: r.i)
    n = len(xs)
    assert [r.i for r in rows] == list(range(1, n + 1))
    assert [r.value for r in rows] == sorted(xs)
    mn = 0.5 ** (1 / n)
    m = [1 - mn] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [mn]
    nd = statistics.NormalDist()
    for r, mi in zip(rows, m):
        assert abs(r.theoretical - nd.inv_cdf(mi)) < 1e-8
    th = [nd.inv_cdf(mi) for mi in m]
    slope, intercept = statistics.linear_regression(th, sorted(xs))
    for r, t in zip(rows, th):
        assert abs(r.fitted - (intercept + slope * t)) < 1e-6


def test_distribution_ranking_orders_by_aic(spark, sf001):
    rows = distributions.distribution_ranking(spark, sf001).collect()
    assert sorted(r.rank for r in rows) == [1, 2, 3, 4]
    aics = [r.aic for r in sorted(rows, key=lambda r: r.rank)]
    assert aics == sorted(aics) and all(math.isfinite(a) for a in aics)


def test_samples_are_reproducible_and_bounded(spark, sf001):
    a = distributions.sample_cohorts(spark, sf001, 5, 7)
    years = {r.year for r in a.select("year").distinct().collect()}
    assert len(years) == 5
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, distributions.sample_cohorts(spark, sf001, 5, 7).collect()))
    s = distributions.capped_group_sample(spark, sf001, seed=3)
    rows = s.collect()
    assert len(rows) <= 1000 and len({(r.player_id, r.year) for r in rows}) == len(rows)
    per = {}
    for r in rows:
        per[r.position_group] = per.get(r.position_group, 0) + 1
    assert max(per.values()) <= 500 and None not in per
