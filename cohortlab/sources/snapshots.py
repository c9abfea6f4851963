"""Snapshot files on disk: CSV trees per period, re-encoding, and landing into a store.

A snapshot tree holds one folder per period (``<root>/<period>/<table>.csv``).
Files may differ in their headers from period to period, so files are grouped
by header, each group is read as text, headers are normalised, values are
typed with ``try_cast`` (unparseable cells become null) and the groups are
unioned by name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import run_concurrently
from cohortlab.sources.tables import gathered

NULL_TOKENS = ("", "null", "None", "N/A")
STAT_PREFIXES = ("Season_Statistics_-_", "Playoff_Statistics_-_")
DROP_PATTERN = "Future_"


def normalize_header(name: str, prefixes=STAT_PREFIXES, lower: bool = True) -> str:
    """Repair doubled key names, strip statistics prefixes, optionally lower-case."""
    doubled = re.fullmatch(r"(.+)\1", name)
    if doubled and doubled.group(1).endswith("_ID"):
        name = doubled.group(1)
    for p in prefixes:
        if name.startswith(p):
            name = name[len(p):]
    return name.lower() if lower else name


def files_by_header(spark: SparkSession, pattern: str) -> dict[str, list[str]]:
    """The files that match a glob, by their first line, which holds the column names.

    Each file has a small job of its own, which stops reading after the first
    line however long the file is; the jobs run at once.
    """
    files = [r["path"] for r in spark.read.format("binaryFile").load(pattern).select("path").collect()]
    firsts = run_concurrently(spark, [
        lambda f=file: spark.read.text(f).select(F.ltrim("value", F.lit("\ufeff")).alias("header")).first() for file in files])
    found: dict[str, list[str]] = {}
    for header, file in sorted((first["header"], file) for first, file in zip(firsts, files) if first):
        found.setdefault(header, []).append(file)
    return found


def read_snapshot_tree(spark: SparkSession, root: str, table: str, types: dict[str, str],
                       period_col: str = "year", null_tokens=NULL_TOKENS,
                       drop_pattern: str = DROP_PATTERN, text_columns=("injury_type",)) -> DataFrame:
    """Read ``<root>/<period>/<table>.csv`` files into one typed DataFrame.

    The period comes from the folder name and overrides any period column in
    the file.  Columns whose normalised name contains ``drop_pattern`` are
    dropped; null tokens become null; ``types`` maps normalised names to Spark
    SQL types (columns absent from it stay text, as do ``text_columns``).
    """
    groups = files_by_header(spark, f"{root.rstrip('/')}/*/{table}.csv")
    if not groups:
        raise FileNotFoundError(f"no {table}.csv with a header under {root}")
    frames = []
    for paths in groups.values():
        raw = spark.read.option("header", True).option("inferSchema", False) \
            .option("nullValue", None).option("emptyValue", "").csv(paths)
        renamed = {c: normalize_header(c) for c in raw.columns}
        cols = []
        for src, dst in renamed.items():
            if drop_pattern.lower() in dst.lower() or dst == period_col:
                continue
            value = F.col(f"`{src}`")
            value = F.when(value.isin(*null_tokens), F.lit(None)).otherwise(value)
            target = types.get(dst)
            if target and dst not in text_columns:
                value = value.try_cast(target)
            cols.append(value.alias(dst))
        period = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)/[^/]+$", 1)
        frames.append(raw.select(*cols, period.try_cast(types.get(period_col, "int"))
                                 .alias(period_col)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# Windows-1252 assigns printable characters to bytes 0x80-0x9F, where ISO-8859-1 has C1
# control codes; every other byte means the same in both.
CP1252_HIGH = {b: bytes([b]).decode("cp1252") for b in range(0x80, 0xA0)
               if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}


def cp1252_text(binary_col) -> F.Column:
    """Decode Windows-1252 bytes: ISO-8859-1 decoding, then the 0x80-0x9F repertoire."""
    latin = F.decode(binary_col, "ISO-8859-1")
    src = "".join(chr(b) for b in CP1252_HIGH)
    dst = "".join(CP1252_HIGH.values())
    return F.translate(latin, src, dst)


def transcode_files(spark: SparkSession, pattern: str, out_dir: str,
                    period_pattern: str = r"/([0-9]+)/[^/]+$") -> DataFrame:
    """Rewrite text files as UTF-8 under ``out_dir/period=<p>/``, one choice per file.

    A file that is entirely valid UTF-8 is kept as UTF-8; any other file is
    decoded as Windows-1252.  Source files are only read.  Returns one row per
    file: path, period, encoding and the number of data lines (header excluded).
    An empty file has no lines and no row.

    Files are read, judged and decoded line by line, in as many tasks as they
    have splits; only the sorted writing of one file stays in one task, which
    streams it.
    """
    lines = spark.read.option("lineSep", "\n").text(pattern).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value")
    files = lines.groupBy("file").agg(F.bool_and(F.is_valid_utf8("value")).alias("valid"),
                                      (F.count(F.lit(1)) - 1).alias("rows")) \
        .withColumn("period", F.regexp_extract("file", period_pattern, 1).cast("int"))
    text = F.when(F.col("valid"), F.col("value")).otherwise(cp1252_text(F.col("value").cast("binary")))
    lines.join(files, "file").select("period", "file", "block", "line", text.alias("value")) \
        .repartition("period", "file").sortWithinPartitions("period", "file", "block", "line") \
        .select("period", "value").write.mode("overwrite").partitionBy("period").text(out_dir)
    return files.select(F.col("file").alias("path"), "period",
                        F.when(F.col("valid"), F.lit("utf-8")).otherwise(F.lit("cp1252")).alias("encoding"), "rows")


def land_tables(tables: dict[str, DataFrame], store: str, period_cols: dict[str, str] | None = None) -> None:
    """Land each table under ``store/<name>/`` partitioned by its period column.

    Dynamic partition overwrite replaces exactly the periods present in the
    input, so landing a period again (after a stop, or a rerun) never
    duplicates rows, and other periods stay as they are.
    """
    period_cols = period_cols or {}
    for name, df in tables.items():
        period = period_cols.get(name, "year")
        gathered(df, period).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(period).parquet(f"{store.rstrip('/')}/{name.lower()}")


def landed_counts(spark: SparkSession, store: str, names: list[str],
                  period_cols: dict[str, str] | None = None) -> DataFrame:
    """Rows per (table_name, period) present in the store."""
    period_cols = period_cols or {}
    parts = []
    for name in names:
        period = period_cols.get(name, "year")
        df = spark.read.parquet(f"{store.rstrip('/')}/{name.lower()}")
        parts.append(df.groupBy(F.col(period).cast("smallint").alias("year"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name.lower()).alias("table_name"), "year", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
