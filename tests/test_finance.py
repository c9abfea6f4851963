from pyspark.sql import Row

from cohortlab.operators import finance as fin
from cohortlab.plans import finance
from tests.oracle import assert_same


def test_salary_cap_by_year_matches_sql(spark, sf001):
    df = finance.salary_cap_by_year(spark, sf001)
    assert [f.dataType.simpleString() for f in df.schema] == ["smallint", "bigint", "string"]
    assert_same(df, sf001, finance.SALARY_CAP_BY_YEAR_SQL, ["year"])


def test_indexed_share_matches_sql(spark, sf001):
    assert_same(finance.indexed_share(spark, sf001), sf001, finance.INDEXED_SHARE_SQL,
                ["player_id", "year"])


def test_lifetime_share_and_leaders_match_sql(spark, sf001):
    assert_same(finance.lifetime_share(spark, sf001), sf001, finance.LIFETIME_SHARE_SQL,
                ["player_id"])
    assert_same(finance.leaders(spark, sf001), sf001, finance.LEADERS_SQL, ["rank"])


def test_lifetime_surplus_matches_sql(spark, sf001):
    assert_same(finance.lifetime_surplus(spark, sf001), sf001, finance.LIFETIME_SURPLUS_SQL,
                ["player_id"])


def test_surplus_known_answer(spark):
    # Cap 100 in 2001, 200 in 2002, none later; entry contract pays 10+0, 20+5, 30+0.
    settings = spark.createDataFrame(
        [("Salary Cap (in tens of thousands)", 2001, 100), ("Salary Cap (in tens of thousands)", 2001, 100),
         ("Salary Cap (in tens of thousands)", 2002, 200), ("Roster Limit", 2003, 53)],
        "information string, year smallint, value_round_position bigint")
    caps = fin.cap_index(settings)
    pay = {f"{k}_year_{i}": 0 for i in range(1, 6) for k in ("salary", "bonus")}
    r1 = dict(pay, player_id=1, year=2001, experience=1, salary_year_1=10, salary_year_2=20,
              bonus_year_2=5, salary_year_3=30)
    r2 = dict(pay, player_id=1, year=2002, experience=2, salary_year_1=40, bonus_year_1=None)
    r3 = dict(pay, player_id=2, year=2002, experience=3, salary_year_1=50)
    records = spark.createDataFrame([Row(**r) for r in (r1, r2, r3)])
    out = {r.player_id: r for r in fin.lifetime_surplus(records, caps).collect()}
    # earned: 10/100 (the 2002 row has a null bonus); promised: 0.1 + 25/200 (2003 has no cap)
    assert abs(out[1].earned - 0.1) < 1e-12
    assert abs(out[1].promised - (0.1 + 0.125)) < 1e-12
    assert abs(out[1].surplus - (0.1 - 0.225)) < 1e-12
    assert out[2].promised == 0.0 and abs(out[2].earned - 0.25) < 1e-12
    status = {r.year: (r.cap, r.status) for r in fin.cap_by_period(settings).collect()}
    assert status == {2001: (1_000_000, "ok"), 2002: (2_000_000, "ok"), 2003: (None, "missing")}
