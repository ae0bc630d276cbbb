"""30-second batches: counts, running counts, counter totals and alerts.

A batch is the interval of arrival time, aligned to the Unix epoch, that
holds a line; ``batch`` is its start in epoch seconds.  Late lines belong to
the interval of their own arrival time.  All aggregates run as partial
(map-side) plus final hash aggregates keyed by batch, so only one small row
per batch and partition crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.functions.time import batch_of, batch_start
from telemark.operators import reports as R
from telemark.operators.frames import one_per_seq


def tumbling_batches(lines: DataFrame, seconds: int = S.BATCH_SECONDS) -> DataFrame:
    """``seq, batch`` for every line."""
    return one_per_seq(lines.select("seq", batch_of(F.col("arrival_ts"), seconds).alias("batch")))


def batch_counts(lines: DataFrame, seconds: int = S.BATCH_SECONDS) -> DataFrame:
    """Lines per non-empty batch, bad lines included."""
    return tumbling_batches(lines, seconds).groupBy("batch").agg(F.count("*").alias("lines"))


def running_count(lines: DataFrame, seconds: int = S.BATCH_SECONDS) -> DataFrame:
    """Each batch's count and the running total of lines up to it.

    The running sum is a window over the batch counts, one row per batch:
    its size grows with the covered time span, not with the data volume.
    """
    counts = batch_counts(lines, seconds)
    w = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("batch", "lines", F.sum("lines").over(w).cast("bigint").alias("running_lines"))


def _counter_totals(facts: DataFrame, counters: list[str]) -> DataFrame:
    return facts.groupBy("batch").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counters])


def feature_totals(lines: DataFrame, feature: str = S.ALERT_FEATURE,
                   seconds: int = S.BATCH_SECONDS, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Per non-empty batch, the sum of one counter over its valid fact rows (0 if none)."""
    if feature in spec.device_counters:
        facts = R.extract_device_metrics(lines, spec)
    else:
        facts = R.extract_app_metrics(lines, spec)
    sums = _counter_totals(facts.withColumn("batch", batch_of(F.col("arrival_ts"), seconds)), [feature])
    batches = tumbling_batches(lines, seconds).select("batch").distinct()
    return (batches.join(sums, "batch", "left")
            .select("batch", F.lit(feature).alias("feature"),
                    F.coalesce(F.col(feature), F.lit(0)).cast("bigint").alias("total")))


def threshold_alerts(lines: DataFrame, feature: str = S.ALERT_FEATURE,
                     threshold: int = S.ALERT_THRESHOLD, seconds: int = S.BATCH_SECONDS,
                     spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Batches whose total of ``feature`` is strictly above ``threshold``.

    A batch without fact rows totals 0 and can never alert, so the totals
    come straight from the fact rows; no batch list is needed.
    """
    if feature in spec.device_counters:
        facts = R.extract_device_metrics(lines, spec)
    else:
        facts = R.extract_app_metrics(lines, spec)
    sums = _counter_totals(facts.withColumn("batch", batch_of(F.col("arrival_ts"), seconds)), [feature])
    return (sums.where(F.col(feature) > threshold)
            .select("batch", F.lit(feature).alias("feature"), F.col(feature).alias("total")))


def alert_message(feature, total):
    """Human-readable announcement naming the feature and its total."""
    return F.format_string("Alert: %s total %d exceeded the threshold", feature, total)


def multi_feature_alerts(lines: DataFrame, thresholds: dict[str, int],
                         seconds: int = S.BATCH_SECONDS,
                         spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Threshold alerts for several counters at once, one row per (batch, feature).

    Device and app counters come from their own fact rows; each side is one
    aggregate over all its features, then unpivoted.
    """
    dev = [f for f in thresholds if f in spec.device_counters]
    app = [f for f in thresholds if f in spec.app_counters]
    parts = []
    for features, extract in ((dev, R.extract_device_metrics), (app, R.extract_app_metrics)):
        if not features:
            continue
        facts = extract(lines, spec).withColumn("batch", batch_of(F.col("arrival_ts"), seconds))
        sums = _counter_totals(facts, features)
        long = sums.unpivot("batch", features, "feature", "total")
        parts.append(long)
    totals = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    limits = F.create_map(*[x for f, t in thresholds.items() for x in (F.lit(f), F.lit(t))])
    return (totals.withColumn("threshold", limits[F.col("feature")].cast("bigint"))
            .where(F.col("total") > F.col("threshold"))
            .select("batch", "feature", F.col("total").cast("bigint").alias("total"), "threshold"))


def sliding_shutdown_totals(lines: DataFrame, length_seconds: int = 300, slide_seconds: int = 30,
                            feature: str = S.ALERT_FEATURE,
                            spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Line counts and counter totals over sliding windows.

    Lines and fact rows are first reduced to one row per slide-length slot;
    each slot then fans out to the ``length/slide`` windows covering it.
    That expands aggregated slots, never raw lines.
    """
    per = length_seconds // slide_seconds
    slots = (tumbling_batches(lines, slide_seconds).groupBy("batch").agg(F.count("*").alias("lines")))
    facts = R.extract_device_metrics(lines, spec).withColumn("batch", batch_of(F.col("arrival_ts"), slide_seconds))
    sums = _counter_totals(facts, [feature])
    slot = slots.join(sums, "batch", "left").select("batch", "lines", F.coalesce(F.col(feature), F.lit(0)).alias("total"))
    windows = slot.select(
        F.explode(F.sequence(F.col("batch") - F.lit((per - 1) * slide_seconds), F.col("batch"),
                             F.lit(slide_seconds))).alias("start"), "lines", "total")
    agg = windows.groupBy("start").agg(F.sum("lines").cast("bigint").alias("lines"),
                                       F.sum("total").cast("bigint").alias("total"))
    return agg.select(batch_start(F.col("start")).alias("window_start"),
                      batch_start(F.col("start") + F.lit(length_seconds)).alias("window_end"),
                      "lines", "total")


def window_status_summary(lines: DataFrame, seconds: int = S.BATCH_SECONDS,
                          spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Accepted and failed lines per (batch, receiver), by error code."""
    st = R.per_line(lines, ["seq", "arrival_ts", "receiver", "error"], None, spec)
    return (st.withColumn("batch", batch_of(F.col("arrival_ts"), seconds))
            .groupBy("batch", "receiver")
            .agg(F.count("*").alias("lines"),
                 F.count(F.when(F.col("error") == S.NO_ERROR, 1)).alias("accepted"),
                 F.count(F.when(F.col("error") == S.INVALID_JSON, 1)).alias("invalid_json"),
                 F.count(F.when(F.col("error") == S.NO_METRICS, 1)).alias("no_metrics")))


def receiver_hourly_load(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Lines, accepted lines and failures per receiver and UTC hour, with the
    receiver's share of the hour's lines; shows uneven receiver load."""
    from telemark.functions.time import hour_start
    st = R.per_line(lines, ["seq", "arrival_ts", "receiver", "error"], None, spec)
    per = (st.groupBy(hour_start(F.col("arrival_ts")).alias("hour"), "receiver")
           .agg(F.count("*").alias("lines"),
                F.count(F.when(F.col("error") == S.NO_ERROR, 1)).alias("accepted"),
                F.count(F.when(F.col("error") != S.NO_ERROR, 1)).alias("failed")))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("hour"))
    return per.select("hour", "receiver", "lines", "accepted", "failed", share.alias("share"))
