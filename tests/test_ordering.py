import random

from pyspark.sql import functions as F

from cohortlab.functions.ordering import (group_quantiles, interpolated_quantile, rank_within,
                                          running_totals, value_at_position)
from cohortlab.operators.features import category_domains


def _rows():
    # A hot score (0.5) holds a third of the rows of each group; groups include a null one.
    rnd = random.Random(7)
    out = []
    pid = 0
    for group in ("a", "b", None):
        for _ in range(1200):
            pid += 1
            score = 0.5 if pid % 3 == 0 else round(rnd.random(), 3)
            out.append((group, pid, score, rnd.randint(1, 4)))
    return out


def test_running_totals_match_brute_force_with_hot_ties(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, pid long, score double, w long").repartition(7)
    got = {r.pid: r.cum_w for r in running_totals(df, "score", ["w"], tie_cols=["pid"],
                                                  descending=True, buckets=16,
                                                  partition_cols=["g"]).collect()}
    for group in ("a", "b", None):
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1]))
        total = 0
        for r in members:
            total += r[3]
            assert got[r[1]] == total, (group, r)


def test_rank_within_is_consecutive_and_ordered(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, pid long, score double, w long")
    ranked = rank_within(df, ["g"], "score", descending=True, tie_cols=["pid"])
    got = {r.pid: r["rank"] for r in ranked.collect()}
    for group in ("a", "b", None):
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1]))
        assert [got[r[1]] for r in members] == list(range(1, len(members) + 1))


def test_value_at_position_and_quantiles(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, pid long, score double, w long")
    positions = spark.createDataFrame([("a", 1), ("a", 600), ("b", 1200), (None, 400), ("b", 5000)],
                                      "g string, pos long")
    got = {(r.g, r.pos): r.value for r in value_at_position(df, ["g"], "score", positions).collect()}
    for (g, pos), value in got.items():
        values = sorted(r[2] for r in rows if r[0] == g)
        assert value == (values[pos - 1] if pos <= len(values) else None)
    qs = {r.g: r for r in group_quantiles(df, ["g"], "score", {"q25": 0.25}).collect()}
    for g, row in qs.items():
        values = sorted(r[2] for r in rows if r[0] == g)
        assert row.q25 == values[int((len(values) - 1) * 0.25 + 0.5)]
    med = interpolated_quantile(df.withColumn("all", F.lit(1)), ["all"], "score", 0.9, "q").first().q
    values = sorted(r[2] for r in rows)
    h = (len(values) - 1) * 0.9
    lo = int(h)
    assert abs(med - (values[lo] + (values[min(lo + 1, len(values) - 1)] - values[lo]) * (h - lo))) < 1e-12


def test_category_domains_follow_byte_order(spark):
    # Made-up names, including shared long prefixes, non-ASCII text and a null.
    names = ["Universal", "University of A", "University of B", "Zed", "apple", "Ärger", "Ab", "A",
             "é", "Universitz", None, "University of A"]
    df = spark.createDataFrame([(n, str(i % 3)) for i, n in enumerate(names)], "name string, code string")
    got = {(r.column_name, r.value): r.ordinal for r in category_domains(df, ["name", "code"]).collect()}
    want_names = sorted({n for n in names if n is not None}, key=lambda v: v.encode("utf-8"))
    assert {v: o for (c, v), o in got.items() if c == "name"} == {v: i for i, v in enumerate(want_names)}
    assert {v: o for (c, v), o in got.items() if c == "code"} == {"0": 0, "1": 1, "2": 2}
