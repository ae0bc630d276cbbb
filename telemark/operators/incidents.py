"""Incidents: neighbouring shutdown alerts as one event, with the devices behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.functions.time import batch_of, batch_start
from telemark.operators import reports as R
from telemark.operators.frames import materialize


def alert_incidents(lines: DataFrame, pause_seconds: int = 300, feature: str = S.ALERT_FEATURE, threshold: int = S.ALERT_THRESHOLD,
                    seconds: int = S.BATCH_SECONDS, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Alerts whose batches start at most ``pause_seconds`` apart, joined into incidents.

    Each incident has its span, the number, sum and largest of its alerts'
    totals, and the devices whose ``feature`` sums to more than 0 in the batches
    of its alerts; ``top_device`` has the largest sum, the first in code-point order among
    equals.  Lines are reduced to a row per batch and device first; only the
    alerts, at most one per batch, are put in order as a whole.
    """
    facts = R.extract_device_metrics(lines, spec).withColumn("batch", batch_of(F.col("arrival_ts"), seconds))
    sums = materialize(facts.groupBy("batch", "macAddress").agg(F.coalesce(F.sum(feature), F.lit(0)).cast("bigint").alias("total")))
    alerts = sums.groupBy("batch").agg(F.sum("total").alias("total")).where(F.col("total") > threshold)
    in_order = Window.orderBy("batch")
    opens = F.coalesce(F.col("batch") - F.lag("batch").over(in_order) > pause_seconds, F.lit(True))
    # An incident is known by the batch of its first alert.
    alerts = materialize(alerts.withColumn("opens", F.when(opens, F.col("batch")))
                         .withColumn("incident", F.max("opens").over(in_order)).drop("opens"))
    spans = alerts.groupBy("incident").agg(F.max("batch").alias("last"), F.count("*").alias("alerts"),
                                           F.sum("total").alias("total"), F.max("total").alias("peak"))
    per_device = (sums.join(alerts.select("batch", "incident"), "batch").groupBy("incident", "macAddress")
                  .agg(F.sum("total").alias("total")))
    named = per_device.groupBy("incident").agg(F.count_if(F.col("total") > 0).alias("devices"),
                                               F.min(F.struct((-F.col("total")).alias("minus"), "macAddress")).alias("top"))
    return spans.join(named, "incident").select(
        batch_start(F.col("incident")).alias("incident_start"), batch_start(F.col("last") + seconds).alias("incident_end"),
        "alerts", "total", "peak", "devices", F.col("top.macAddress").alias("top_device"), (-F.col("top.minus")).alias("top_total"))
