"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["rookies", "draft_scouting", "player_info", "player_record", "ratings", "awards",
          "staff", "universe_info", "team_information"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, keys):
    out = []
    for rec in df.to_dict("records"):
        out.append({k: _norm(v) for k, v in rec.items()})
    if keys:
        out.sort(key=lambda r: tuple((r[k] is None, r[k] if r[k] is not None else 0) for k in keys))
    return out


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, base_dir: str, sql: str, keys, tol=1e-6):
    got = rows(spark_df.toPandas(), keys)
    want = rows(duck(base_dir, sql), keys)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert list(spark_df.columns) == list(want[0].keys()) if want else True
    for g, w in zip(got, want):
        for k in w:
            assert close(g[k], w[k], tol), f"column {k}: {g} != {w}"
