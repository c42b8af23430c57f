"""Session helpers: settings the jobs rely on, and where they may write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  UTC keeps load stamps and parsed times stable;
# AQE re-plans joins by measured size (broadcast when small, split when skewed)
# and uses a shuffled hash join instead of sort-merge only when every
# partition's build side measured at most 64 MB, so no hash table can outgrow
# a task.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "ledgerlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so spark-submit decides.  The web UI
    is switched off: batch jobs have no use for it.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the session-level settings to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the stored warehouse.

    ``spark.ledgerlake.warehouse`` wins; otherwise a folder under the
    session's ``spark.sql.warehouse.dir``, which a cluster points at shared
    storage.
    """
    explicit = spark.conf.get("spark.ledgerlake.warehouse", None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/ledgerlake"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Reads the session's checkpoint directory; only when none is set (a
    laptop or test run) is one placed under the warehouse root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            current = warehouse_root(spark) + "/_checkpoints"
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
