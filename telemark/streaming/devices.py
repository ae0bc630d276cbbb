"""Keep the device table current from a stream of report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from telemark import spec as S
from telemark.operators import devices as D
from telemark.operators import reports as R
from telemark.plans.ingest import merge_device_table
from telemark.sinks.tables import DeviceTable


class MergeDevices:
    """``foreachBatch`` handler: merge a micro-batch's valid device reports
    into the newest device table.

    The merge keeps ``(arrival_ts, seq)`` order keys on every row and is
    order-independent, so a late line can still become a device's first
    report, and repeated rows and replayed micro-batches change nothing.
    """

    def __init__(self, known: DataFrame, path: str, spec: S.ReportSpec = S.DEFAULT_SPEC):
        self.known = known
        self.path = path
        self.spec = spec
        self.table: DeviceTable | None = None

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        if self.table is None:
            self.table = DeviceTable(batch.sparkSession, self.path)
        merge_device_table(self.table, self.known, R.extract_devices(batch, self.spec))
        self.table.expire(keep=2)


def start_device_merge(lines: DataFrame, known: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None, spec: S.ReportSpec = S.DEFAULT_SPEC):
    writer = (lines.writeStream.foreachBatch(MergeDevices(known, path, spec))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": f"{S.BATCH_SECONDS} seconds"})).start()


def current_devices(spark, path: str) -> DataFrame:
    return DeviceTable(spark, path).read().select(*D.DEVICE_TABLE)
