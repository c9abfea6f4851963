"""Reading the snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns that identify one logical row of each snapshot table; rows equal on
# them are copies of one another, so de-duplicating on them is exact.
ROW_KEYS = {
    "rookies": ["player_id", "year"],
    "draft_scouting": ["player_id", "year"],
    "player_info": ["player_id", "year"],
    "player_record": ["player_id", "year"],
    "ratings": ["player_id", "scouting", "year"],
    "awards": ["award", "person_id", "year"],
    "staff": ["staff_id", "year"],
    "universe_info": ["information", "year"],
    "team_information": ["team"],
}

SNAPSHOT_TABLES = ["rookies", "draft_scouting", "player_info", "player_record", "ratings",
                   "staff", "awards", "universe_info"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one snapshot table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop repeated copies of a table's rows.

    Rows equal on the table's row key are copies, so a distinct over the
    (projected) row leaves one row per key.  It runs as a hash aggregate on
    the row with a partial (map-side) pass, so a row copied many times is
    collapsed before the shuffle; keeping one row per key with ``first``
    values instead would fall back to a sort-based aggregate for string
    columns.
    """
    if table not in ROW_KEYS:
        raise KeyError(f"no row key known for table {table!r}")
    return df.distinct()


def load(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None,
         dedupe: bool = True) -> DataFrame:
    """Read a table, optionally project it, and drop repeated copies."""
    df = read_table(spark, base_dir, name)
    if columns is not None:
        keep = list(dict.fromkeys([*(k for k in ROW_KEYS.get(name, []) if dedupe), *columns]))
        df = df.select(*keep)
    return distinct_rows(df, name) if dedupe and name in ROW_KEYS else df


def gathered(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows of one partition value together, ready for a write partitioned by it.

    Without this, every task would write a small file for each value it holds.
    Adaptive execution joins small values into one task and splits large ones
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), so the number of
    files follows the size of the data.
    """
    return df.hint("rebalance", partition_col)
