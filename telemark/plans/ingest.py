"""The ingest job: archive, validate, merge devices, append facts, record
status and rejects, and raise alerts.

The same steps serve a one-off backfill over a stored table and every
micro-batch of the streaming job.  Lines are parsed and validated once;
the validated, one-row-per-line frame is written as a staged table in the
run folder, which cuts the lineage, so every sink is a cheap column-pruned
scan and a lost executor never forces a re-parse.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.operators import batches as B
from telemark.operators import devices as D
from telemark.operators import reports as R
from telemark.operators.frames import one_per_seq
from telemark.sinks.tables import (SLICE, SLICE_SECONDS, DeviceTable, Extent, append_lines, finish_replacement,
                                   read_slices, remove, replace_batches, replace_hours)

STAGED_COLUMNS = ["seq", "arrival_ts", "receiver", "value", "batch", "parsed",
                  *S.DEVICE_FIELDS, "device_error", "device_metrics_error", "app_metrics_error",
                  "status", "error", "ack"]

ARCHIVE = ["seq", "arrival_ts", "receiver", "doc"]
STATUS = ["seq", "status", "error", "device_error", "device_metrics_error", "app_metrics_error", "ack"]
REJECTS = ["seq", "arrival_ts", "value", "error"]


def table_schema(table: str, spec: S.ReportSpec = S.DEFAULT_SPEC) -> str:
    """Columns of a written table, so that one without rows can be read too."""
    if table in ("device_metrics", "app_metrics"):
        counters = spec.device_counters if table == "device_metrics" else spec.app_counters
        return ", ".join(["batch bigint, seq bigint, macAddress string", *[f"`{c}` int" for c in counters]])
    return {
        "archive": "batch bigint, seq bigint, arrival_ts timestamp, receiver string, doc string",
        "status": "batch bigint, seq bigint, status int, error string, device_error string, "
                  "device_metrics_error string, app_metrics_error string, ack string",
        "rejects": "batch bigint, seq bigint, arrival_ts timestamp, value string, error string",
        "alerts": "batch bigint, feature string, total bigint, message string",
    }[table]


@dataclass(frozen=True)
class Targets:
    """Folders of the tables one ingest job writes, under ``root``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def devices(self) -> str:
        return self.path("devices")


def staged_lines(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """One validated row per line with every column the sinks need.

    The raw lines are range-partitioned on ``(arrival_ts, seq)`` before parsing:
    the partitioner samples only the scan, copies of a line land in one task
    so the deduplication needs no second shuffle, and each task holds a
    contiguous stretch of time, so the sliced writes produce a few files per
    hour rather than one per task and hour.  A busy batch is split across
    tasks by ``seq``.
    """
    clustered = lines.repartitionByRange("arrival_ts", "seq")
    v = R.validated(clustered, spec)
    # Counters keep their ``dm_``/``am_`` prefixes here: the ``Receiver``
    # counter and the ``receiver`` column differ only in case.
    cols = [*STAGED_COLUMNS, *[R.DM + c for c in spec.device_counters],
            *[R.AM + c for c in spec.app_counters]]
    # No filter follows, so the parse cannot be duplicated by pushdown; the
    # distinct reuses the range partitioning instead of shuffling again.
    return one_per_seq(v.select(*cols))


def _device_ok() -> Column:
    return F.col("device_error") == S.NO_ERROR


def archive_rows(staged: DataFrame) -> DataFrame:
    """Every line that parses, whole and unchanged, whatever its sections hold."""
    return staged.where("parsed").select("batch", *ARCHIVE[:-1], F.col("value").alias("doc"))


def status_rows(staged: DataFrame) -> DataFrame:
    return staged.select("batch", *STATUS)


def reject_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("status") == 0).select("batch", *REJECTS)


def device_metric_rows(staged: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    return (staged.where(_device_ok() & (F.col("device_metrics_error") == S.NO_ERROR))
            .select("batch", "seq", "macAddress", *R.device_counter_outputs(spec)))


def app_metric_rows(staged: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    return (staged.where(_device_ok() & (F.col("app_metrics_error") == S.NO_ERROR))
            .select("batch", "seq", "macAddress", *R.app_counter_outputs(spec)))


def device_reports(staged: DataFrame) -> DataFrame:
    return staged.where(_device_ok()).select("seq", "arrival_ts", *S.DEVICE_FIELDS)


def alert_rows(facts: DataFrame, feature: str = S.ALERT_FEATURE,
               threshold: int = S.ALERT_THRESHOLD) -> DataFrame:
    """One alert per batch whose total of ``feature`` is above ``threshold``."""
    totals = facts.groupBy("batch").agg(F.coalesce(F.sum(feature), F.lit(0)).cast("bigint").alias("total"))
    return (totals.where(F.col("total") > threshold)
            .select("batch", F.lit(feature).alias("feature"), "total",
                    B.alert_message(F.lit(feature), F.col("total")).alias("message")))


def merge_device_table(table: DeviceTable, known: DataFrame, reports: DataFrame) -> None:
    """Merge ``reports`` into the device table, or into ``known`` before there is one.

    Merging does not depend on order or repetition, so reports may come late
    and a merge may run again.
    """
    if table.latest_version() is None:
        write_devices(table, known, reports)
    else:
        table.add(D.device_state_from_reports(reports))


def write_devices(table: DeviceTable, base: DataFrame, reports: DataFrame) -> None:
    """Write ``base`` merged with ``reports`` as the newest device table."""
    table.write(D.merge_devices(D.device_state_from_table(base), D.device_state_from_reports(reports),
                                keep_order=True))


def read_devices(spark: SparkSession, targets: Targets) -> DataFrame:
    """The newest device table, without its merge order keys."""
    return DeviceTable(spark, targets.devices).read().select(*D.DEVICE_TABLE)


def line_tables(staged: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> dict[str, DataFrame]:
    """The rows that validated lines give each table keyed by line.  Status comes
    last: a line that has one is in all the others."""
    return {"archive": archive_rows(staged), "rejects": reject_rows(staged),
            "device_metrics": device_metric_rows(staged, spec), "app_metrics": app_metric_rows(staged, spec),
            "status": status_rows(staged)}


def write_batches(staged: DataFrame, targets: Targets, table: str, spec: S.ReportSpec = S.DEFAULT_SPEC) -> None:
    """Make ``table`` hold exactly what validated lines give it, in every batch they belong to.

    A batch written again replaces its rows, so corrected lines take effect;
    ``staged`` must hold all lines of its batches.
    """
    replace_batches(line_tables(staged, spec)[table], staged, targets.path(table), table_schema(table, spec))


@contextmanager
def staging(lines: DataFrame, targets: Targets, spec: S.ReportSpec = S.DEFAULT_SPEC) -> Iterator[DataFrame]:
    """Validated lines, written to a folder of their own for as long as they are needed."""
    path = targets.path(f"_staged/{uuid.uuid4().hex}")
    try:
        staged_lines(lines, spec).write.parquet(path)
        yield lines.sparkSession.read.parquet(path)
    finally:
        remove(lines.sparkSession, path)


def refresh_alerts(spark: SparkSession, targets: Targets, hours: list[int], spec: S.ReportSpec = S.DEFAULT_SPEC,
                   feature: str = S.ALERT_FEATURE, threshold: int = S.ALERT_THRESHOLD) -> None:
    """Work out the alerts of ``hours`` again from all stored facts of those
    hours, so that late lines count and alerts no longer due go."""
    facts = read_slices(spark, targets.path("device_metrics"), table_schema("device_metrics", spec))
    replace_hours(alert_rows(facts.where(F.col(SLICE).isin(hours)), feature, threshold),
                  targets.path("alerts"), hours)


def _side_by_side(spark: SparkSession, writes: dict[str, Callable[[], None]], on_written: Callable[[str], None]) -> None:
    """Write tables that don't need each other at the same time, as much of a small write is planning and committing.

    Returns, or fails, once none of them is running any more.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        started = {table: pool.submit(inheritable_thread_target(spark)(write)) for table, write in writes.items()}
        for table, write in started.items():
            write.result()
            on_written(table)


def backfill(spark: SparkSession, lines: DataFrame, known: DataFrame, targets: Targets,
             spec: S.ReportSpec = S.DEFAULT_SPEC, feature: str = S.ALERT_FEATURE,
             threshold: int = S.ALERT_THRESHOLD, devices: DeviceTable | None = None,
             on_written: Callable[[str], None] = lambda table: None) -> None:
    """Run the whole ingest over stored lines.

    Lines the tables already hold change nothing, so a load may overlap an
    earlier one, share its hours, follow a stream, or run again after it
    stopped halfway.  A line keeps the outcome of its first load;
    :func:`reprocess` corrects it.  ``on_written`` is called with each table's
    name once it is written.
    """
    with staging(lines, targets, spec) as staged:
        extent = Extent.of(staged)
        writes = {table: partial(append_lines, rows, targets.path(table), extent) for table, rows in line_tables(staged, spec).items()}
        last = {"status": writes.pop("status"),
                "devices": partial(merge_device_table, devices or DeviceTable(spark, targets.devices), known, device_reports(staged)),
                "alerts": partial(refresh_alerts, spark, targets, extent.hours, spec, feature, threshold)}
        _side_by_side(spark, writes, on_written)
        _side_by_side(spark, last, on_written)


def lines_in_batches(lines: DataFrame, first_batch: int, last_batch: int,
                     seconds: int = S.BATCH_SECONDS) -> DataFrame:
    """Lines of batches ``first_batch..last_batch``, as an ``arrival_ts``
    range that the Parquet scan applies to row groups."""
    start = F.timestamp_seconds(F.lit(first_batch))
    end = F.timestamp_seconds(F.lit(last_batch + seconds))
    return lines.where((F.col("arrival_ts") >= start) & (F.col("arrival_ts") < end))


def reprocess(spark: SparkSession, lines: DataFrame, known: DataFrame, targets: Targets,
              first_batch: int, last_batch: int, seconds: int = S.BATCH_SECONDS,
              spec: S.ReportSpec = S.DEFAULT_SPEC, feature: str = S.ALERT_FEATURE,
              threshold: int = S.ALERT_THRESHOLD) -> DataFrame:
    """Make batches ``first_batch..last_batch`` of every table what a first load of ``lines`` gives.

    ``lines`` are all lines, corrected ones in their new form and withdrawn
    ones left out.  The batch range becomes an ``arrival_ts`` range that
    Parquet applies at the scan; only the device table, whose rows depend on
    the whole history, is built again from ``known`` and every line.  Returns
    ``table, rows`` for the status, fact, alert and device tables.
    """
    hours = list(range(first_batch - first_batch % SLICE_SECONDS, last_batch + 1, SLICE_SECONDS))
    with staging(lines_in_batches(lines, first_batch, last_batch, seconds), targets, spec) as staged:
        for table, rows in line_tables(staged, spec).items():
            path = targets.path(table)
            finish_replacement(spark, path)
            kept = (read_slices(spark, path, table_schema(table, spec)).where(F.col(SLICE).isin(hours))
                    .where(~F.col("batch").between(first_batch, last_batch)).drop(SLICE))
            replace_hours(kept.unionByName(rows), path, hours)
    refresh_alerts(spark, targets, hours, spec, feature, threshold)
    write_devices(DeviceTable(spark, targets.devices), known, R.extract_devices(lines, spec))
    counts = [(table, read_table(spark, targets, table, spec).count())
              for table in ("status", "device_metrics", "app_metrics", "alerts", "devices")]
    return spark.createDataFrame(counts, "table string, rows bigint")


def read_table(spark: SparkSession, targets: Targets, table: str,
               spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """A written table with the columns its readers expect."""
    if table == "devices":
        return read_devices(spark, targets)
    return read_slices(spark, targets.path(table), table_schema(table, spec)).drop(SLICE)
