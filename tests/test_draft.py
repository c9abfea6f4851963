import pytest
from pyspark.sql import functions as F

from cohortlab.plans import draft
from tests.oracle import assert_same


@pytest.mark.parametrize(("name", "keys"), [("pick_value_curve", ["drafted_position"]), ("team_draft_returns", ["team"]),
                                            ("career_survival", ["position_group", "season"])])
def test_matches_sql(spark, sf001, name, keys):
    assert_same(getattr(draft, name)(spark, sf001), sf001, getattr(draft, name.upper() + "_SQL"), keys)


def test_pick_values_pool_rising_means(spark):
    rows = [(1, 9.0), (2, 2.0), (2, 4.0), (3, 6.0), (4, 1.0)]
    entrants = spark.createDataFrame(rows, "drafted_position int, surplus double").withColumn("cleared_sieve", F.lit(1))
    found = {r.drafted_position: r.pick_value for r in draft.fit_pick_values(entrants).collect()}
    assert found == pytest.approx({1: 9.0, 2: 4.0, 3: 4.0, 4: 1.0})
    assert draft.fit_pick_values(entrants.limit(0)).count() == 0


def test_entrants_are_read_once_for_the_curve(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(position):
        reads.add(1)
        return position

    entrants = spark.range(1, 21).select(F.udf(counted, "int")("id").alias("drafted_position"),
                                         (20.0 - F.col("id")).alias("surplus"), F.lit(1).alias("cleared_sieve"))
    assert draft.fit_pick_values(entrants).count() == 20
    assert reads.value == 20


def test_gains_cancel_out(spark, sf001):
    total = draft.team_draft_returns(spark, sf001).agg(F.sum("gain"), F.sum("picks")).first()
    assert abs(total[0]) < 1e-6
    assert total[1] == draft.pick_value_curve(spark, sf001).agg(F.sum("picks")).first()[0]
