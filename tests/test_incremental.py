from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from cohortlab.operators.outcomes import career_outcomes
from cohortlab.sources import snapshots
from cohortlab.sources.tables import load
from cohortlab.streaming import versioned


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_upsert_never_lets_an_older_row_win(spark):
    current = spark.createDataFrame([(1, 2005, 10)], "player_id long, last_year int, games int")
    old = spark.createDataFrame([(1, 2003, 4), (2, 2003, 1)], "player_id long, last_year int, games int")
    out = {r.player_id: (r.last_year, r.games)
           for r in versioned.upsert(current, old, ["player_id"], newer="last_year").collect()}
    assert out == {1: (2005, 10), 2: (2003, 1)}


def test_record_stream_resumes_after_restart(spark, scratch_dir):
    import datetime as dt

    from cohortlab.streaming.latest_state import latest_state, run_latest_state_stream

    schema = "player_id long, year smallint, team long, experience tinyint, loaded_at timestamp"
    t0 = dt.datetime(2030, 1, 1)
    # Made-up season records: player 1 moves on, player 2 gets a late row for an older season.
    first = [(1, 2101, 5, 1, t0), (2, 2102, 7, 1, t0), (3, 2101, 0, 1, t0)]
    later = [(1, 2102, 6, 2, t0 + dt.timedelta(days=300)), (2, 2101, 9, 1, t0 + dt.timedelta(days=400)),
             (1, 2102, 6, 2, t0 + dt.timedelta(days=300))]
    source, job = scratch_dir + "/source", scratch_dir + "/job"
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(source)
    df_schema = spark.read.parquet(source).schema
    run_latest_state_stream(spark, source, df_schema, job + "/checkpoint", job + "/state")
    spark.createDataFrame(later, schema).coalesce(1).write.mode("append").parquet(source)
    got = run_latest_state_stream(spark, source, df_schema, job + "/checkpoint", job + "/state")
    want = latest_state(spark.createDataFrame(first + later, schema))
    cols = ["player_id", "year", "team", "experience", "loaded_at"]
    assert _bag(got, cols) == _bag(want, cols)
    assert {r.player_id: r.year for r in got.collect()} == {1: 2102, 2: 2102, 3: 2101}


def test_number_of_files_follows_the_data(spark, scratch_dir):
    rows = spark.range(200_000, numPartitions=40).select(
        "id", F.when(F.col("id") < 150_000, 2101).otherwise(2102 + F.col("id") % 9).alias("year"), F.rand(1).alias("x"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "400k")
    try:
        snapshots.land_tables({"big": rows}, scratch_dir)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = Counter(name.parent.name for name in Path(scratch_dir).glob("big/year=*/part-*"))
    assert files["year=2101"] > 1  # a large period is split
    assert max(n for year, n in files.items() if year != "year=2101") <= 2
    assert spark.read.parquet(scratch_dir + "/big").count() == 200_000
