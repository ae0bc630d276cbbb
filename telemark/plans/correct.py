"""Correct product and colour of stored devices from their registry documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions import json as J
from telemark.operators import devices as D
from telemark.operators.frames import evaluate_once, materialize
from telemark.plans.ingest import Targets
from telemark.sinks.tables import DeviceTable

CORRECTIONS = ["macAddress", "old_productId", "old_colorId", *D.ATTRIBUTES]


def registry_entries(profiles: DataFrame) -> DataFrame:
    """``macAddress, entry_productId, entry_colorId`` of each device's newest document (largest profile_id)."""
    doc = J.parse_document(F.col("doc"))
    values = evaluate_once(profiles.select(
        "profile_id", J.strict_string(J.get(doc, "macAddress")).alias("macAddress"),
        J.strict_int(J.get(doc, "productId")).alias("productId"), J.strict_int(J.get(doc, "colorId")).alias("colorId")), ("profile_id",))
    newest = values.where("macAddress IS NOT NULL").groupBy("macAddress").agg(F.max_by(F.struct("productId", "colorId"), "profile_id").alias("e"))
    return newest.select("macAddress", F.col("e.productId").alias("entry_productId"), F.col("e.colorId").alias("entry_colorId"))


def _usual_names(devices: DataFrame, key: str, name: str) -> DataFrame:
    """The name most devices have for each id, the first in code-point order among equals."""
    counts = devices.where(F.col(key).isNotNull() & F.col(name).isNotNull()).groupBy(key, name).count()
    return counts.groupBy(F.col(key).alias("entry_" + key)).agg(F.min_by(name, F.struct(-F.col("count"), F.col(name))).alias("usual_" + name))


def correct_devices(spark: SparkSession, targets: Targets, profiles: DataFrame) -> DataFrame:
    """Give stored devices the product and colour that ``profiles`` (profile_id, doc) name for them.

    A device takes the id of its registry entry if that is a valid integer unlike
    its own and some device has it already, with the name most devices have for
    it.  Product and colour are corrected independently.  Corrections are added as changes
    that rank before every report, so merging reports later keeps them and the
    stored table isn't written again.  Returns one row per corrected device: its
    ids before, its product and colour after.  A second run corrects nothing.
    """
    table = DeviceTable(spark, targets.devices)
    stored = table.read()
    if stored is None:
        return spark.createDataFrame([], "macAddress string, old_productId int, old_colorId int, productId int, "
                                         "productName string, colorId int, colorName string")
    devices = materialize(stored)
    found = devices.join(registry_entries(profiles), "macAddress")
    for key, name in (("productId", "productName"), ("colorId", "colorName")):
        found = found.join(_usual_names(devices, key, name), "entry_" + key, "left")
        wrong = F.col("usual_" + name).isNotNull() & ~F.col("entry_" + key).eqNullSafe(F.col(key))
        found = (found.withColumn("wrong_" + key, wrong).withColumn("old_" + key, F.col(key))
                 .withColumn(name, F.when(F.col("wrong_" + key), F.col("usual_" + name)).otherwise(F.col(name)))
                 .withColumn(key, F.when(F.col("wrong_" + key), F.col("entry_" + key)).otherwise(F.col(key))))
    first = F.struct((F.least(F.col("first_order.rank"), F.lit(0)) - 1).alias("rank"),
                     F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("bigint").alias("seq"))
    corrected = materialize(found.where("wrong_productId OR wrong_colorId").withColumn("first_order", first))
    if not corrected.isEmpty():
        table.add(corrected.select(*devices.columns))
    return corrected.select(*CORRECTIONS)
