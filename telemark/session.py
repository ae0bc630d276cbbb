"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC, adaptive execution, slice-wise overwrite of
# partitioned tables, and strict JSON (repeated keys are an error).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "telemark",
          extra: dict[str, str] | None = None) -> SparkSession:
    """A session for local runs and tests (the Spark UI stays off)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    try:
        value = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None
