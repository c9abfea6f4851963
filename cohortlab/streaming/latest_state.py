"""Structured Streaming: each player's current season row from records arriving over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


STATE_COLUMNS = ["year", "team", "experience", "loaded_at"]


def latest_state(records: DataFrame, key: str = "player_id") -> DataFrame:
    """Per player the row of greatest year, and among those the latest arrival.

    An ordinary aggregate, so it runs unchanged on a batch or a streaming
    frame; repeated rows and arrival order do not change the result.
    """
    packed = F.struct(*[F.col(c) for c in STATE_COLUMNS])
    order = F.struct(F.col("year"), F.col("loaded_at"))
    out = records.groupBy(key).agg(F.max_by(packed, order).alias("__s"))
    return out.select(key, *[F.col(f"__s.{c}").alias(c) for c in STATE_COLUMNS])


def run_latest_state_stream(spark: SparkSession, source_dir: str, schema: StructType,
                            checkpoint_dir: str, output_root: str,
                            files_per_trigger: int = 1) -> DataFrame:
    """Consume record files as a stream and keep the current row per player in a table.

    The aggregation state lives in the checkpoint, so a restarted query
    continues where it stopped.  In update mode each micro-batch emits only
    the players whose row changed; they are written as the partition of
    that batch id, so a batch costs its changed rows rather than the whole
    table, and a replayed batch overwrites its own partition.  Readers take
    each player's row from its latest batch (``read_latest``).
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_root.rstrip('/')}/changes/batch_id={batch_id}")

    query = (latest_state(stream).writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest(spark, output_root)


def read_latest(spark: SparkSession, output_root: str, key: str = "player_id") -> DataFrame:
    """Current row per player: the one written by the latest batch that changed it."""
    changes = spark.read.parquet(f"{output_root.rstrip('/')}/changes")
    newest = changes.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS]), F.col("batch_id")).alias("__s"))
    return newest.select(key, *[F.col(f"__s.{c}").alias(c) for c in STATE_COLUMNS])
