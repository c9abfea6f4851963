"""Exact order statistics and running totals without single-task windows.

Rank-based results (quantiles, n-th values, cumulative counts) are computed on
value counts: the rows are first aggregated to one row per distinct value per
group (a partial, map-side aggregation, so heavy ties and copied rows shrink
before the shuffle), and only those distinct values are ordered.  Global
running totals are split into value-range buckets so that no window ever
spans the whole table in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_BUCKETS = 64


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value (a null group is one group)."""
    renamed = right.select(*[F.col(k).alias(f"__key_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"__key_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__key_{k}" for k in keys])


def quantile_position(n: Column, q: float) -> Column:
    """1-based position of quantile q among n sorted values: floor((n - 1) q + 0.5) + 1."""
    return (F.floor((n - F.lit(1)) * F.lit(q) + F.lit(0.5)) + F.lit(1)).cast("long")


def value_at_position(values: DataFrame, keys: list[str], value_col: str,
                      positions: DataFrame, pos_col: str = "pos",
                      out_col: str = "value") -> DataFrame:
    """For each row of ``positions`` (keys, pos, ...) the value at 1-based ``pos``
    in ascending order of ``value_col`` within its key group of ``values``.

    Positions outside 1..n give no value (null).  Groups are compared
    null-safely.  Only distinct values per group are ordered, and their
    cumulative counts come from range-bucketed running totals, so neither a
    large group nor a value repeated many times lands whole in one task.
    """
    counts = values.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("__c"))
    cum = running_totals(counts, value_col, ["__c"], partition_cols=keys) \
        .withColumnRenamed("cum___c", "__cum") \
        .withColumn("__prev", F.col("__cum") - F.col("__c"))
    hits = null_safe_join(cum, positions, keys, "inner") \
        .where((F.col("__prev") < F.col(pos_col)) & (F.col(pos_col) <= F.col("__cum")))
    hits = hits.select(*keys, pos_col, F.col(value_col).alias(out_col))
    return null_safe_join(positions, hits, keys + [pos_col], "left")


def group_quantiles(values: DataFrame, keys: list[str], value_col: str,
                    qs: dict[str, float]) -> DataFrame:
    """Nearest-rank quantiles per group: the value at floor((n - 1) q + 0.5) + 1.

    Returns one row per group with one column per name in ``qs``.
    """
    vals = values.where(F.col(value_col).isNotNull())
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    spark = values.sparkSession
    qtab = spark.createDataFrame([(name, float(q)) for name, q in qs.items()],
                                 "__q string, __qv double")
    positions = sizes.crossJoin(F.broadcast(qtab)) \
        .withColumn("__pos", (F.floor((F.col("__n") - 1) * F.col("__qv") + F.lit(0.5))
                              + 1).cast("long")) \
        .select(*keys, "__q", "__pos")
    found = value_at_position(vals, keys, value_col, positions, "__pos", "__v")
    pivoted = found.groupBy(*keys).pivot("__q", list(qs)).agg(F.first("__v"))
    return pivoted


def interpolated_quantile(values: DataFrame, keys: list[str], value_col: str,
                          q: float, out_col: str = "quantile") -> DataFrame:
    """Linearly interpolated quantile per group (position (n - 1) q from 0)."""
    vals = values.where(F.col(value_col).isNotNull())
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    h = (F.col("__n") - 1) * F.lit(q)
    lo = sizes.select(*keys, (F.floor(h) + 1).cast("long").alias("__pos"),
                      F.lit("lo").alias("__side"), (h - F.floor(h)).alias("__frac"))
    hi = sizes.select(*keys, F.least(F.floor(h) + 2, F.col("__n")).cast("long").alias("__pos"),
                      F.lit("hi").alias("__side"), (h - F.floor(h)).alias("__frac"))
    found = value_at_position(vals, keys, value_col, lo.unionByName(hi), "__pos", "__v")
    agg = found.groupBy(*keys).agg(
        F.max(F.when(F.col("__side") == "lo", F.col("__v"))).alias("__lo"),
        F.max(F.when(F.col("__side") == "hi", F.col("__v"))).alias("__hi"),
        F.max("__frac").alias("__frac"))
    return agg.select(*keys, (F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col("__frac"))
                      .alias(out_col))


def group_median(values: DataFrame, keys: list[str], value_col: str,
                 out_col: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values when n is even)."""
    return interpolated_quantile(values, keys, value_col, 0.5, out_col)


def running_totals(df: DataFrame, order_col: str, sum_cols: list[str],
                   tie_cols: list[str] | None = None, descending: bool = False,
                   buckets: int | None = None, inclusive: bool = True,
                   partition_cols: list[str] | None = None) -> DataFrame:
    """Exact running sums of ``sum_cols`` in order of ``order_col`` (then ``tie_cols``),
    over the whole frame or within each group of ``partition_cols``.

    Adds ``cum_<c>`` for each summed column (inclusive of the current row
    unless ``inclusive`` is False).  The order column is cut into value-range
    buckets from approximate quantiles (per group); each bucket is summed and
    ordered in its own task, and bucket offsets (a table of groups x buckets
    rows) are added back, so no window spans a whole group.  A single value
    that fills more than one bucket (a hot tie) is split again by ranges of
    the first tie column when that column is numeric.  ``partition_cols``
    must have a bounded number of groups; rows with a null order value are
    not allowed.  An order over the whole frame has as many buckets as a
    shuffle has partitions (``LEAST_BUCKETS`` or more), so it keeps a whole cluster busy.
    """
    tie_cols = tie_cols or []
    parts = list(partition_cols or [])
    if buckets is None:
        shuffled = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = LEAST_BUCKETS if parts else max(LEAST_BUCKETS, shuffled)
    key = F.col(order_col)
    sort_key = (-key) if descending else key
    work = df.withColumn("__k", sort_key.cast("double"))
    fractions = [i / buckets for i in range(1, buckets)]
    grouped = work.groupBy(*parts) if parts else work.groupBy()
    bounds = grouped.agg(F.percentile_approx("__k", fractions, 10000).alias("__b"))
    # One row of bounds per group: bounded by the number of groups.
    joined = null_safe_join(work, bounds, parts, "inner", broadcast_right=True) if parts else \
        work.crossJoin(F.broadcast(bounds))
    work = joined.withColumn("__bucket", F.size(F.filter("__b", lambda b: b < F.col("__k"))))
    if tie_cols and _is_numeric(dict(df.dtypes).get(tie_cols[0], "")):
        work = _split_hot_ties(work, bounds, parts, tie_cols[0], fractions)
    else:
        work = work.withColumn("__sub", F.lit(0))
    work = work.drop("__b")
    totals = work.groupBy(*parts, "__bucket", "__sub") \
        .agg(*[F.sum(c).alias(f"__t_{c}") for c in sum_cols])
    wb = Window.partitionBy(*parts).orderBy("__bucket", "__sub") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "__bucket", "__sub", *[
        F.coalesce(F.sum(f"__t_{c}").over(wb), F.lit(0)).alias(f"__o_{c}") for c in sum_cols])
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*parts, "__bucket", "__sub") \
        .orderBy(F.col("__k"), *[F.col(t) for t in tie_cols]) \
        .rowsBetween(Window.unboundedPreceding, frame_end)
    # One row per group and (sub-)bucket: bounded by the number of groups times a few times the buckets.
    with_cum = null_safe_join(work, offsets, [*parts, "__bucket", "__sub"], "inner",
                              broadcast_right=True)
    return with_cum.select(
        *df.columns,
        *[(F.coalesce(F.sum(c).over(w), F.lit(0)) + F.col(f"__o_{c}")).alias(f"cum_{c}")
          for c in sum_cols])


def _is_numeric(type_name: str) -> bool:
    return type_name in ("tinyint", "smallint", "int", "bigint", "float", "double") \
        or type_name.startswith("decimal")


def _split_hot_ties(work: DataFrame, bounds: DataFrame, parts: list[str], tie: str,
                    fractions: list[float]) -> DataFrame:
    """Adds ``__sub``: 0 for most rows; for rows whose order value repeats across
    more than one bucket bound (a value holding more than one bucket's share of
    its group), 1 + the range of ``tie`` they fall in.

    Within a bucket, all other rows order strictly before the hot value, so
    (bucket, sub) stays consistent with the order by (value, tie).  A value that
    fills r buckets is cut into r to 2r ranges, so both side tables stay as
    small as the table of bounds.
    """
    hot = bounds.select(*parts, F.explode("__b").alias("__k")) \
        .groupBy(*parts, "__k").agg(F.count(F.lit(1)).alias("__reps")) \
        .where(F.col("__reps") > 1)
    hot_rows = null_safe_join(work.select(*parts, "__k", tie), hot, parts + ["__k"], "inner",
                              broadcast_right=True)
    every = F.floor(F.lit(len(fractions) + 1) / F.col("__reps"))
    sub_bounds = hot_rows.groupBy(*parts, "__k", "__reps").agg(
        F.percentile_approx(F.col(tie).cast("double"), fractions, 10000).alias("__sb")) \
        .select(*parts, "__k", F.filter("__sb", lambda b, i: (i + 1) % every == 0).alias("__sb"))
    marked = null_safe_join(work, sub_bounds, parts + ["__k"], "left", broadcast_right=True)
    sub = F.when(F.col("__sb").isNull(), F.lit(0)).otherwise(
        F.lit(1) + F.size(F.filter("__sb", lambda b: b < F.col(tie).cast("double"))))
    return marked.withColumn("__sub", sub).drop("__sb")


def rank_within(df: DataFrame, partition_cols: list[str], order_col: str, descending: bool = True,
                tie_cols: list[str] | None = None, out_col: str = "rank") -> DataFrame:
    """Consecutive 1-based rank within each group by ``order_col`` (ties by ``tie_cols``),
    computed with bucketed running counts rather than one window per group."""
    counted = df.withColumn("__one", F.lit(1))
    ranked = running_totals(counted, order_col, ["__one"], tie_cols=tie_cols, descending=descending,
                            partition_cols=partition_cols)
    return ranked.withColumn(out_col, F.col("cum___one").cast("int")).drop("__one", "cum___one")
