"""Sum up days that expire per device, then take their lines out of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.functions.time import utc_day
from telemark.plans.compact import LINE_TABLES
from telemark.plans.ingest import Targets, table_schema
from telemark.sinks.tables import (SLICE, exists, finish_replacement, folder_values, mark, newest_version, next_version,
                                   read_slices, replace_partitions)

_DAY = 86400


def _counters(spec: S.ReportSpec) -> list[str]:
    return [*spec.device_counters, *spec.app_counters]


def daily_schema(spec: S.ReportSpec = S.DEFAULT_SPEC) -> str:
    sums = ["device_reports", "app_reports", *_counters(spec)]
    return ", ".join(["day date, macAddress string", *[f"`{name}` bigint" for name in sums]])


def read_daily(spark: SparkSession, targets: Targets, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Reports and counter sums of expired days, per day and device."""
    version = newest_version(spark, targets.path("daily"))
    if version is None:
        return spark.createDataFrame([], daily_schema(spec))
    return spark.read.schema(daily_schema(spec)).parquet(f"{targets.path('daily')}/v={version}")


def _daily_sums(spark: SparkSession, targets: Targets, lines: DataFrame, hours: list[int], spec: S.ReportSpec) -> DataFrame:
    """The counter rows of ``lines`` as rows of the daily table, summed per day and device."""
    parts = []
    for table, reports, counters in (("device_metrics", "device_reports", spec.device_counters), ("app_metrics", "app_reports", spec.app_counters)):
        rows = read_slices(spark, targets.path(table), table_schema(table, spec)).where(F.col(SLICE).isin(hours))
        day = utc_day(F.timestamp_seconds(SLICE))
        parts.append(rows.join(lines, ["seq", SLICE], "left_semi").groupBy(day.alias("day"), "macAddress")
                     .agg(F.count("*").alias(reports), *[F.sum(c).cast("bigint").alias(c) for c in counters]))
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def _take_out(spark: SparkSession, targets: Targets, spec: S.ReportSpec) -> None:
    """Take the lines that the newest daily table has summed out of the stored tables."""
    version = newest_version(spark, targets.path("daily"))
    summed = f"{targets.path('daily_lines')}/v={version}"
    if version is None or exists(spark, summed + "/_TAKEN_OUT"):
        return
    lines = spark.read.parquet(summed)
    hours = sorted(row[SLICE] for row in lines.select(SLICE).distinct().collect())
    for table in LINE_TABLES:
        path = targets.path(table)
        finish_replacement(spark, path)
        rows = read_slices(spark, path, table_schema(table, spec)).where(F.col(SLICE).isin(hours))
        kept = rows.join(lines, ["seq", SLICE], "left_anti").select(*rows.columns)
        replace_partitions(kept.hint("rebalance", SLICE), path, SLICE, hours)
    mark(spark, summed + "/_TAKEN_OUT")


def expire_days(spark: SparkSession, targets: Targets, keep: int = 3, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Keep the lines of the newest ``keep`` UTC days; sum earlier ones into the daily table and remove them.

    Devices and alerts stay whole.  Each daily table is written with the delivery
    numbers it newly sums, and exactly these lines are taken out afterwards, so a
    run that stopped is finished by the next one without losing or doubling a
    line.  Lines that come later for an expired day join it at the next run;
    another copy of a line already summed is removed without counting again.
    Returns the daily table.
    """
    _take_out(spark, targets, spec)
    stored = folder_values(spark, targets.path("status"), SLICE)
    newest = max(stored, default=0)
    hours = sorted(h for h in stored if h < newest - newest % _DAY - (keep - 1) * _DAY)
    # A line has its status last, so lines still being written wait for the next run.
    lines = read_slices(spark, targets.path("status"), table_schema("status", spec)).where(F.col(SLICE).isin(hours)).select("seq", SLICE)
    if lines.isEmpty():
        return read_daily(spark, targets, spec)
    daily, summed = targets.path("daily"), targets.path("daily_lines")
    done = [v for v in folder_values(spark, daily, "v") if exists(spark, f"{daily}/v={v}/_SUCCESS")]
    version = next_version(spark, daily, summed)
    lines.write.parquet(f"{summed}/v={version}")
    new = spark.read.parquet(f"{summed}/v={version}")
    if done:
        new = new.join(spark.read.parquet(*[f"{summed}/v={v}" for v in done]), ["seq", SLICE], "left_anti")
    sums = read_daily(spark, targets, spec).unionByName(_daily_sums(spark, targets, new, hours, spec), allowMissingColumns=True)
    columns = ["device_reports", "app_reports", *_counters(spec)]
    (sums.groupBy("day", "macAddress").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])
     .write.parquet(f"{daily}/v={version}"))
    _take_out(spark, targets, spec)
    return read_daily(spark, targets, spec)
