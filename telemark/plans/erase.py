"""Erase devices from every table of an ingest.

The rows to go are found first, by delivery number.  Only the hours that hold
some are written again, without them, so a request for a few devices touches
few files and a repeated one none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.functions import json as J
from telemark.operators.frames import evaluate_once, materialize
from telemark.plans.ingest import Targets, table_schema
from telemark.sinks.tables import SLICE, DeviceTable, finish_replacement, folder_values, read_slices, replace_partitions

# A MAC address anywhere in a text, also where two overlap.
_ADDRESS = "(?=((?:[0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}))"


def normal_address(address: Column) -> Column:
    """An address without spaces at its ends and with ASCII letters in lower case."""
    return F.translate(F.trim(address), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def addresses_in_line(value: Column, spec: S.ReportSpec = S.DEFAULT_SPEC) -> Column:
    """Addresses a report line names: its device's, or any in its text if the line is no report."""
    doc = J.parse_document(value)
    own = F.array(J.strict_string(J.get(doc, spec.device_section, "macAddress")))
    return F.when(doc.isNotNull(), own).otherwise(F.regexp_extract_all(value, F.lit(_ADDRESS), F.lit(1)))


def _named(spark: SparkSession, targets: Targets, table: str, spec: S.ReportSpec) -> DataFrame:
    """``seq, hour, address`` of a table's rows; a row that names several addresses comes several times."""
    rows = read_slices(spark, targets.path(table), table_schema(table, spec))
    if table in ("device_metrics", "app_metrics"):
        return rows.select("seq", SLICE, normal_address(F.col("macAddress")).alias("address"))
    text = "doc" if table == "archive" else "value"
    found = evaluate_once(rows.select("seq", SLICE, addresses_in_line(F.col(text), spec).alias("found")))
    return found.select("seq", SLICE, F.explode("found").alias("address")).withColumn("address", normal_address(F.col("address")))


def _erase_lines(spark: SparkSession, targets: Targets, table: str, requests: DataFrame, spec: S.ReportSpec) -> tuple[int, int]:
    """Rows erased from one table of lines, and rows left."""
    path, schema = targets.path(table), table_schema(table, spec)
    finish_replacement(spark, path)
    gone = materialize(_named(spark, targets, table, spec).join(requests, "address", "left_semi").select("seq", SLICE).distinct())
    hours = sorted(row[SLICE] for row in gone.select(SLICE).distinct().collect())
    before = read_slices(spark, path, schema).count()
    if hours:
        rows = read_slices(spark, path, schema).where(F.col(SLICE).isin(hours))
        kept = rows.join(gone.select("seq"), "seq", "left_anti").select(*rows.columns)
        replace_partitions(kept.hint("rebalance", SLICE), path, SLICE, hours)
    left = read_slices(spark, path, schema).count()
    return before - left, left


def _erase_devices(spark: SparkSession, targets: Targets, requests: DataFrame) -> tuple[int, int]:
    """Devices erased from the device table, and devices left.  Its earlier versions lose them too."""
    table = DeviceTable(spark, targets.devices)
    for path in (table.path, table.changes):
        finish_replacement(spark, path)
    if table.latest_version() is None:
        return 0, 0
    before = table.read().count()
    for path in (table.path, table.changes):
        if not folder_values(spark, path, "v"):
            continue
        rows = spark.read.parquet(path).withColumn("address", normal_address(F.col("macAddress")))
        found = [row["v"] for row in rows.join(requests, "address", "left_semi").select("v").distinct().collect()]
        if found:
            kept = rows.where(F.col("v").isin(found)).join(requests, "address", "left_anti").drop("address")
            replace_partitions(kept, path, "v", found)
    left = table.read().count()
    return before - left, left


def erase_devices(spark: SparkSession, targets: Targets, requests: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Erase the devices of ``requests`` (macAddress) from all stored tables.

    Addresses match whatever their case and the spaces at their ends.  Archived
    and rejected lines go if their device section names a requested address; a
    line that is no report, if it stands anywhere in its text.  Status and
    alerts name no device and stay.  Returns ``table, erased, kept`` for each
    table; running it again erases nothing.
    """
    wanted = materialize(requests.select(normal_address(F.col("macAddress")).alias("address")).where("address IS NOT NULL").distinct())
    sizes = [("devices", *_erase_devices(spark, targets, wanted))]
    for table in ("device_metrics", "app_metrics", "archive", "rejects"):
        sizes.append((table, *_erase_lines(spark, targets, table, wanted, spec)))
    return spark.createDataFrame(sizes, "table string, erased bigint, kept bigint")
