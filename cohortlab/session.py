"""Spark session and shared storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cohortlab",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Adaptive execution stays on so that small derived tables are broadcast at
    run time and skewed shuffle partitions are split.  Timestamps use UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for materialised intermediate tables.

    Uses ``spark.checkpoint.dir`` (the cluster's shared checkpoint location);
    falls back to the SparkContext checkpoint directory and then to the SQL
    warehouse directory, which on a cluster is shared storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse") + "/cohortlab-work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping any directory already set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = storage_root(spark)
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared storage root for one run's output."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(spark: SparkSession, tasks: list, parallelism: int | None = None) -> list:
    """Run independent Spark jobs (model fits, evaluations) from a thread pool.

    Each task is a function of no arguments; results come back in task order.
    Spark schedules the jobs of all threads together, so many small jobs
    (one per boosting round or optimiser step) keep the cluster busy instead
    of running one after another.  This is how ``pyspark.ml.tuning`` fits
    models in parallel.  Each thread inherits the session's local properties
    and job tags.
    """
    from multiprocessing.pool import ThreadPool

    from pyspark import inheritable_thread_target

    if not tasks:
        return []
    size = max(1, min(parallelism or 8, len(tasks)))
    with ThreadPool(processes=size) as pool:
        return pool.map(lambda f: f(), [inheritable_thread_target(spark)(t) for t in tasks])
