"""Shutdown alerts on a stream: per arrival window, or per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.operators import batches as B
from telemark.operators import reports as R
from telemark.operators.frames import evaluate_once
from telemark.sinks.tables import exists, overwrite_partitions


def valid_counter_rows(lines: DataFrame, feature: str = S.ALERT_FEATURE,
                       spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """``seq, arrival_ts, value`` of ``feature`` for lines with a valid device
    and a valid section holding it; copies are not yet removed."""
    prefix, error = ((R.DM, "device_metrics_error") if feature in spec.device_counters
                     else (R.AM, "app_metrics_error"))
    v = R.validated(lines, spec).select("seq", "arrival_ts", F.col(prefix + feature).alias("value"),
                                        "device_error", F.col(error).alias("section_error"))
    keep = (F.col("device_error") == S.NO_ERROR) & (F.col("section_error") == S.NO_ERROR)
    return evaluate_once(v).where(keep).select("seq", "arrival_ts", "value")


def window_alerts(lines: DataFrame, delay: str = "10 minutes", feature: str = S.ALERT_FEATURE,
                  threshold: int = S.ALERT_THRESHOLD, seconds: int = S.BATCH_SECONDS,
                  spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Alerts per arrival window, emitted once the watermark closes the window.

    Lines arriving more than ``delay`` behind the newest arrival are dropped,
    and copies of a line are removed within the same bound.
    """
    rows = (valid_counter_rows(lines, feature, spec).withWatermark("arrival_ts", delay)
            .dropDuplicatesWithinWatermark(["seq"]))
    totals = (rows.groupBy(F.window("arrival_ts", f"{seconds} seconds"))
              .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total")))
    return (totals.where(F.col("total") > threshold)
            .select(F.unix_seconds(F.col("window.start")).alias("batch"), F.lit(feature).alias("feature"),
                    "total", B.alert_message(F.lit(feature), F.col("total")).alias("message")))


class MicroBatchAlerts:
    """``foreachBatch`` handler: alert when a micro-batch's total of the
    feature is above the threshold, as a job that cuts its stream every
    ``trigger`` interval of wall-clock time would.  Rows are keyed by the
    micro-batch id, so a replay rewrites its own row."""

    def __init__(self, path: str, feature: str = S.ALERT_FEATURE, threshold: int = S.ALERT_THRESHOLD,
                 spec: S.ReportSpec = S.DEFAULT_SPEC):
        self.path = path
        self.feature = feature
        self.threshold = threshold
        self.spec = spec

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        rows = valid_counter_rows(batch, self.feature, self.spec).dropDuplicates(["seq"])
        total = rows.agg(F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total"))
        alert = (total.where(F.col("total") > self.threshold)
                 .select(F.lit(epoch).cast("bigint").alias("batch"), F.lit(self.feature).alias("feature"),
                         "total", B.alert_message(F.lit(self.feature), F.col("total")).alias("message")))
        overwrite_partitions(alert, self.path, "batch")


def read_micro_batch_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Alerts written by :class:`MicroBatchAlerts`; no rows if there were none."""
    schema = "feature string, total bigint, message string, batch bigint"
    found = spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
    return found.select("batch", "feature", "total", "message")


def start_window_alerts(lines: DataFrame, path: str, checkpoint: str, delay: str = "10 minutes",
                        trigger: dict | None = None):
    """Append window alerts to Parquet files at ``path`` as windows close."""
    return (window_alerts(lines, delay).writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": f"{S.BATCH_SECONDS} seconds"})).start())


def start_micro_batch_alerts(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Alert per micro-batch, cutting the stream every 30 seconds of wall clock."""
    return (lines.writeStream.foreachBatch(MicroBatchAlerts(path)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": f"{S.BATCH_SECONDS} seconds"})).start())
