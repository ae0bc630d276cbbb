"""Make devices that reported under several spellings of their address one device again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.operators import devices as D
from telemark.operators.frames import materialize
from telemark.plans.erase import normal_address
from telemark.plans.ingest import Targets, table_schema
from telemark.sinks.tables import SLICE, DeviceTable, finish_replacement, read_slices, replace_partitions

def _unified() -> Column:
    return normal_address(F.col("macAddress"))


def unified_devices(devices: DataFrame) -> DataFrame:
    """Device rows merged by unified address, with ``spellings``, the rows each one replaces.

    Product and colour come from the row seen first, versions from the one seen
    last; ties go to the address that comes first in code-point order.
    """
    newest = F.struct(-F.unix_micros("last_seen"), F.col("macAddress"))
    merged = devices.groupBy(_unified().alias("address")).agg(
        F.min_by(F.struct(*D.ATTRIBUTES), F.struct("first_seen", "macAddress")).alias("a"),
        F.min_by(F.struct(*D.VERSIONS), newest).alias("v"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"), F.count("*").alias("spellings"))
    return merged.select(F.col("address").alias("macAddress"), "a.*", "v.*", "first_seen", "last_seen", "first_order", "last_order", "spellings")


def _unify_counters(spark: SparkSession, targets: Targets, table: str, spec: S.ReportSpec) -> DataFrame:
    """Unify the addresses of a counter table, writing only hours that hold others; returns rows per address."""
    path, schema = targets.path(table), table_schema(table, spec)
    finish_replacement(spark, path)
    rows = read_slices(spark, path, schema)
    hours = sorted(row[SLICE] for row in rows.where(F.col("macAddress") != _unified()).select(SLICE).distinct().collect())
    if hours:
        unified = rows.where(F.col(SLICE).isin(hours)).withColumn("macAddress", _unified())
        replace_partitions(unified.hint("rebalance", SLICE), path, SLICE, hours)
    return read_slices(spark, path, schema).groupBy("macAddress").count()


def unify_addresses(spark: SparkSession, targets: Targets, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Give the device table and both counter tables unified addresses: ASCII letters
    in lower case, no spaces at either end.

    Device rows that become one are merged; counter rows all stay.  Returns the
    device table with ``spellings``, the rows each device replaces, and its rows
    in the counter tables.  The devices are written last, so a run that stopped
    is finished by the next one; a run with nothing to unify writes nothing.
    """
    counts = [_unify_counters(spark, targets, table, spec).withColumnRenamed("count", name)
              for table, name in (("device_metrics", "device_reports"), ("app_metrics", "app_reports"))]
    table = DeviceTable(spark, targets.devices)
    devices = materialize(unified_devices(table.read()))
    if not table.read().where(F.col("macAddress") != _unified()).isEmpty():
        table.write(devices.drop("spellings"))
    for count in counts:
        devices = devices.join(count, "macAddress", "left")
    return devices.select(*D.DEVICE_TABLE, "spellings", *[F.coalesce(F.col(name), F.lit(0)).alias(name) for name in ("device_reports", "app_reports")])
