import pytest
from pyspark.sql import functions as F

from cohortlab.plans import datasets
from tests.oracle import assert_same


@pytest.mark.parametrize("name,keys", [
    ("feature_store_build", ["player_id", "year"]),
    ("career_threshold_dataset", ["player_id", "year"]),
    ("success_rate_by_group", ["position_group"]),
])
def test_matches_sql(spark, sf001, name, keys):
    sql = getattr(datasets, name.upper() + "_SQL")
    assert_same(getattr(datasets, name)(spark, sf001), sf001, sql, keys)


def test_store_is_reused_and_roles_are_kept(spark, sf0001, scratch_dir):
    first = datasets.feature_store(spark, sf0001, scratch_dir)
    paths = set(first.inputFiles())
    rows = first.count()
    again = datasets.feature_store(spark, sf0001, scratch_dir)
    assert set(again.inputFiles()) == paths
    rebuilt = datasets.feature_store(spark, sf0001, scratch_dir, rebuild=True)
    assert rebuilt.count() == rows
    roles = {f.name: f.metadata.get("role") for f in rebuilt.schema}
    assert roles["surplus"] == "target" and roles["cleared_sieve"] == "target"
    assert roles["grade"] == "feature" and roles["player_id"] == "meta"
    assert "dash_z" in rebuilt.columns and "mean_speed_outside" in rebuilt.columns
    other = datasets.feature_store(spark, sf0001, scratch_dir, threshold=0.5)
    assert set(other.inputFiles()) != paths


def test_store_reads_the_scouting_reports_once(spark, sf0001, capsys):
    datasets.feature_table(spark, sf0001).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line]
    assert sum("low_screen_passes" in line for line in scans) == 1


def test_a_report_with_one_inverted_range_is_left_out(spark, sf0001):
    from cohortlab.plans.features import clean_scouting
    reports = datasets.load_inputs(spark, sf0001)["draft_scouting"]
    known = reports.where("low_accuracy is not null").limit(3).cache()
    ids = sorted(r.player_id for r in known.collect())
    changed = known.withColumn("high_accuracy", F.when(F.col("player_id") == ids[0], F.col("low_accuracy") - 1)
                               .when(F.col("player_id") == ids[1], F.lit(None)).otherwise(F.col("high_accuracy")))
    want = {r.player_id for r in clean_scouting(known).collect()} - {ids[0]}
    assert {r.player_id for r in clean_scouting(changed).collect()} == want
    assert clean_scouting(changed).columns == changed.columns
