import pytest

from cohortlab.plans import outcomes, reports
from tests.oracle import assert_same

CASES = [
    (outcomes, "peak_rating", ["player_id"]),
    (outcomes, "award_counts", ["person_id"]),
    (outcomes, "entry_snapshot", ["player_id"]),
    (outcomes, "recode_draft_round", ["player_id"]),
    (reports, "tenure_panel", ["player_id", "year"]),
    (reports, "entity_history", ["player_id", "year"]),
    (reports, "late_bloomers", ["player_id"]),
    (reports, "peak_and_last", ["player_id"]),
    (reports, "qualified_totals", ["position_group"]),
    (reports, "tier_premium", ["position_group"]),
    (reports, "group_distribution", ["position_group"]),
]


@pytest.mark.parametrize("module,name,keys", CASES)
def test_matches_sql(spark, sf001, module, name, keys):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, sf001), sf001, sql, keys)


def test_award_counts_name_filter(spark):
    from cohortlab.operators.outcomes import award_counts
    awards = spark.createDataFrame(
        [(1, "Most Valuable Player", 2001), (1, "Rookie of the Year", 2000), (2, "Rookie of the Year", 2003)],
        "person_id long, award string, year smallint")
    assert award_counts(awards, []).count() == 0
    got = {r.person_id: (r.award_count, r.first_year, r.last_year)
           for r in award_counts(awards, ["Rookie of the Year"]).collect()}
    assert got == {1: (1, 2000, 2000), 2: (1, 2003, 2003)}
    assert {r.person_id: r.award_count for r in award_counts(awards).collect()} == {1: 2, 2: 1}


def test_latest_row_keeps_null_values(spark):
    from cohortlab.operators.outcomes import latest_row
    df = spark.createDataFrame([(1, 2001, "QB"), (1, 2002, None)],
                               "player_id long, year smallint, position_group string")
    row = latest_row(df, "player_id", "year", ["position_group"]).collect()[0]
    assert row.year == 2002 and row.position_group is None


def test_latest_and_earliest_numbers_need_no_sort(spark, capsys):
    from cohortlab.operators.outcomes import earliest_row, latest_row
    df = spark.createDataFrame([(1, 2001, 5, 7), (1, 2002, None, 9), (1, 2002, None, 9)], "player_id long, year smallint, a int, b int")
    for step, want in ((latest_row, (1, 2002, None, 9)), (earliest_row, (1, 2001, 5, 7))):
        found = step(df, "player_id", "year", ["a", "b"])
        assert [tuple(r) for r in found.collect()] == [want]
        found.explain()
    assert "Sort" not in capsys.readouterr().out
