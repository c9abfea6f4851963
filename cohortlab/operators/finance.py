"""Money deflated by the period's salary cap: cap index, shares, surplus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import presets


def cap_by_period(settings: DataFrame, key: str = presets.SALARY_CAP_KEY,
                  period_col: str = "year", value_col: str = "value_round_position",
                  unit: int = presets.MONEY_UNIT) -> DataFrame:
    """One row per period of a key-value settings table with the value of one key.

    ``cap`` is ``unit`` x the value of the rows whose key equals ``key`` exactly;
    identical repeats count once.  ``status`` is 'ok', 'missing' (no such row;
    cap null) or 'ambiguous' (several distinct values; cap null).  ``cap_raw``
    keeps the value in the table's own unit.
    """
    periods = settings.select(period_col).distinct()
    values = (settings.where(F.col("information") == F.lit(key))
              .groupBy(period_col)
              .agg(F.count_distinct(value_col).alias("__nv"), F.min(value_col).alias("__v")))
    joined = periods.join(values, period_col, "left")
    status = (F.when(F.col("__nv").isNull(), F.lit("missing"))
              .when(F.col("__nv") > 1, F.lit("ambiguous")).otherwise(F.lit("ok")))
    raw = F.when(F.col("__nv") == 1, F.col("__v"))
    return joined.select(
        F.col(period_col).cast("smallint").alias(period_col),
        (raw * F.lit(unit)).cast("bigint").alias("cap"),
        status.alias("status"),
        raw.cast("bigint").alias("cap_raw"))


def cap_index(settings: DataFrame, key: str = presets.SALARY_CAP_KEY) -> DataFrame:
    """Deflator per period (in the money columns' own unit), only where it is known.

    One row per period, so the result is bounded by the number of periods and
    is safe to broadcast.
    """
    caps = cap_by_period(settings, key)
    return caps.where(F.col("cap_raw").isNotNull()).select("year", F.col("cap_raw").alias("cap"))


def indexed_share(records: DataFrame, caps: DataFrame, amount_cols=("salary_year_1", "bonus_year_1"),
                  period_col: str = "year") -> DataFrame:
    """Each record's pay (sum of ``amount_cols``) divided by its period's cap.

    Null when an addend or the cap is missing, or the cap is 0.  ``records``
    must hold one row per (entity, period); ``caps`` one row per period.
    """
    amount = sum((F.col(c).cast("bigint") for c in amount_cols[1:]),
                 F.col(amount_cols[0]).cast("bigint"))
    joined = records.join(F.broadcast(caps.select(period_col, "cap")), period_col, "left")
    return joined.withColumn("share", F.try_divide(amount.cast("double"),
                                                  F.col("cap").cast("double"))).drop("cap")


def lifetime_share(shares: DataFrame, entity_col: str = "player_id") -> DataFrame:
    """Sum of per-season shares per entity (0 when all are null) and the season count."""
    return shares.groupBy(entity_col).agg(
        F.coalesce(F.sum("share"), F.lit(0.0)).alias("lifetime_share"),
        F.count(F.lit(1)).alias("seasons"))


def schedule_terms(records: DataFrame, horizon: int = 5, entry_col: str = "experience",
                   entry_value: int = 1) -> DataFrame:
    """Unpivot one scan of season records into signed pay terms.

    Every record yields one 'earned' term (this season's salary + bonus paid
    in its own period).  Entry-contract records (``entry_col == entry_value``)
    also yield the ``horizon`` promised instalments, instalment k being paid
    in period + k - 1.  Columns: player_id, kind, pay_year, amount.
    """
    def term(kind, k):
        amount = (F.col(f"salary_year_{k}").cast("bigint") + F.col(f"bonus_year_{k}").cast("bigint"))
        return F.struct(F.lit(kind).alias("kind"),
                        (F.col("year").cast("int") + F.lit(k - 1)).alias("pay_year"),
                        amount.alias("amount"))

    earned = F.array(term("earned", 1))
    promised = F.array(*[term("promised", k) for k in range(1, horizon + 1)])
    terms = F.when(F.col(entry_col) == F.lit(entry_value), F.concat(earned, promised)).otherwise(earned)
    return records.select("player_id", F.explode(terms).alias("t")).select("player_id", "t.*")


def lifetime_surplus(records: DataFrame, caps: DataFrame, horizon: int = 5) -> DataFrame:
    """Career cap share earned minus the cap share promised at entry.

    ``records``: one row per (player_id, year) with salary/bonus schedules and
    experience.  Each promised instalment is deflated by the cap of its payout
    period; instalments with a missing addend or cap are skipped, unpaid ones
    still count.  A player without an entry contract has promised = 0.
    One scan, one broadcast join and one aggregation per player.
    """
    terms = schedule_terms(records, horizon)
    priced = terms.join(F.broadcast(caps.select(F.col("year").cast("int").alias("pay_year"),
                                                F.col("cap"))), "pay_year", "left")
    priced = priced.withColumn("share", F.try_divide(F.col("amount").cast("double"),
                                                    F.col("cap").cast("double")))
    out = priced.groupBy("player_id").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "earned", F.col("share"))), F.lit(0.0)).alias("earned"),
        F.coalesce(F.sum(F.when(F.col("kind") == "promised", F.col("share"))), F.lit(0.0)).alias("promised"))
    return out.withColumn("surplus", F.col("earned") - F.col("promised"))
