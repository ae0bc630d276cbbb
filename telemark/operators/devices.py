"""The device table: classification, merging, history and checks.

Merging follows one rule.  Product and colour are first-wins, versions are
last-wins, and "first" and "last" mean the order ``(arrival_ts, seq)`` of
the reports; a stored row counts as earlier than every report.  The merge is
written as a union followed by one aggregate per device, with order keys
kept on every row, so merging is associative: any split of the reports into
batches, merged in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.functions.time import batch_of, hour_start, utc_day
from telemark.functions.versions import version_key
from telemark.operators import reports as R
from telemark.operators.frames import materialize
from telemark.operators.ordered import with_previous

ATTRIBUTES = ["productId", "productName", "colorId", "colorName"]
VERSIONS = ["FirmwareVersion", "AppVersion"]
DEVICE_TABLE = ["macAddress", *ATTRIBUTES, *VERSIONS, "first_seen", "last_seen"]

# Order key of a merge candidate: stored rows (rank 0) precede reports (rank 1).
_ORDER = "struct<rank:int,ts:timestamp,seq:bigint>"


def _order(rank: int, ts: Column, seq: Column) -> Column:
    return F.struct(F.lit(rank).alias("rank"), ts.alias("ts"), seq.cast("bigint").alias("seq"))


def device_state_from_table(devices: DataFrame) -> DataFrame:
    """Merge candidates for rows of a stored device table.

    A table written by :func:`merge_devices` keeps its order keys; a plain
    table (such as the device table as first delivered) gets the stored rank.
    """
    if "first_order" in devices.columns:
        return devices.select(*DEVICE_TABLE, "first_order", "last_order")
    stored = _order(0, F.lit(None).cast("timestamp"), F.lit(None).cast("bigint"))
    return devices.select(*DEVICE_TABLE, stored.alias("first_order"), stored.alias("last_order"))


def device_state_from_reports(reports: DataFrame) -> DataFrame:
    """Reduce valid device reports to one merge candidate per device.

    Runs as a partial and a final aggregate, so a device with very many
    reports costs one row per partition in the shuffle.
    """
    order = _order(1, F.col("arrival_ts"), F.col("seq"))
    return (reports.groupBy("macAddress").agg(
        F.min_by(F.struct(*ATTRIBUTES), order).alias("a"),
        F.max_by(F.struct(*VERSIONS), order).alias("v"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
        F.min(order).alias("first_order"),
        F.max(order).alias("last_order"))
        .select("macAddress", *[F.col("a")[c].alias(c) for c in ATTRIBUTES],
                *[F.col("v")[c].alias(c) for c in VERSIONS],
                "first_seen", "last_seen", "first_order", "last_order"))


def merge_devices(*states: DataFrame, keep_order: bool = False) -> DataFrame:
    """Merge device candidates (stored rows and report summaries) by MAC.

    ``keep_order`` keeps ``first_order`` and ``last_order`` so the result can
    be merged again later.
    """
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    merged = union.groupBy("macAddress").agg(
        F.min_by(F.struct(*ATTRIBUTES, "first_seen"), F.col("first_order")).alias("a"),
        F.max_by(F.struct(*VERSIONS, "last_seen"), F.col("last_order")).alias("v"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"))
    cols = [F.col("macAddress"), *[F.col("a")[c].alias(c) for c in ATTRIBUTES],
            *[F.col("v")[c].alias(c) for c in VERSIONS],
            F.col("a")["first_seen"].alias("first_seen"), F.col("v")["last_seen"].alias("last_seen")]
    if keep_order:
        cols += [F.col("first_order"), F.col("last_order")]
    return merged.select(*cols)


def upsert_devices(lines: DataFrame, known: DataFrame,
                   spec: S.ReportSpec = S.DEFAULT_SPEC, keep_order: bool = False) -> DataFrame:
    """The stored device table merged with every valid device report."""
    reports = R.extract_devices(lines, spec)
    return merge_devices(device_state_from_table(known), device_state_from_reports(reports),
                         keep_order=keep_order)


def classify_devices(lines: DataFrame, known: DataFrame,
                     spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Each reported MAC and whether the stored table already holds it (exact text)."""
    seen = R.extract_devices(lines, spec).select("macAddress").distinct()
    stored = known.select("macAddress", F.lit(True).alias("known"))
    return (seen.join(stored, "macAddress", "left")
            .select("macAddress", F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def silent_devices(lines: DataFrame, known: DataFrame,
                   spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Stored devices without any valid report."""
    seen = R.extract_devices(lines, spec).select("macAddress")
    return (known.join(seen, "macAddress", "left_anti")
            .select("macAddress", "productId", "FirmwareVersion", "last_seen"))


def device_snapshots(lines: DataFrame, known: DataFrame, seconds: int = S.BATCH_SECONDS,
                     spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Each device's row as it stood after every batch that reported it.

    After a batch that reports a device, its versions and ``last_seen`` come
    from that batch's last report, while product, colour and ``first_seen``
    come from the stored row or the device's first report overall.  So the
    history is a per-(batch, device) aggregate joined to a per-device one;
    no running state is needed.
    """
    reports = materialize(R.extract_devices(lines, spec)
                          .withColumn("batch", batch_of(F.col("arrival_ts"), seconds)))
    order = F.struct(F.col("arrival_ts"), F.col("seq"))
    per_batch = reports.groupBy("batch", "macAddress").agg(
        F.max_by(F.struct(*VERSIONS), order).alias("v"), F.max("arrival_ts").alias("last_seen"))
    first = merge_devices(device_state_from_table(known), device_state_from_reports(reports))
    return (per_batch.join(first.select("macAddress", *ATTRIBUTES, "first_seen"), "macAddress")
            .select("batch", "macAddress", *ATTRIBUTES,
                    *[F.col("v")[c].alias(c) for c in VERSIONS], "first_seen", "last_seen"))


def device_attribute_conflicts(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Devices whose reports disagree on product or colour."""
    reports = R.extract_devices(lines, spec)
    agg = reports.groupBy("macAddress").agg(
        F.count("*").alias("reports"),
        F.count_distinct(F.col("productId"), F.col("productName")).alias("product_variants"),
        F.count_distinct(F.col("colorId"), F.col("colorName")).alias("color_variants"))
    return agg.where((F.col("product_variants") > 1) | (F.col("color_variants") > 1))


def version_downgrades(lines: DataFrame, spec: S.ReportSpec = S.DEFAULT_SPEC,
                       bucket_seconds: int = 3600) -> DataFrame:
    """Reports whose firmware version is below the device's previous report."""
    reports = materialize(R.extract_devices(lines, spec)
                          .select("macAddress", "seq", "arrival_ts", "FirmwareVersion"))
    with_prev = with_previous(reports, "macAddress", "arrival_ts", "seq", ["FirmwareVersion"],
                              bucket_seconds=bucket_seconds)
    lower = version_key(F.col("FirmwareVersion")) < version_key(F.col("prev_FirmwareVersion"))
    return (with_prev.where(lower)
            .select("macAddress", "seq", "arrival_ts",
                    F.col("prev_FirmwareVersion").alias("from_version"),
                    F.col("FirmwareVersion").alias("to_version")))


def firmware_version_mix(lines: DataFrame, known: DataFrame,
                         spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Devices per (product, firmware version) in the merged device table."""
    return (upsert_devices(lines, known, spec).groupBy("productId", "FirmwareVersion")
            .agg(F.count("*").alias("devices")))


def new_devices_per_hour(lines: DataFrame, known: DataFrame,
                         spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Never-seen devices by the UTC hour of their first report."""
    first = (R.extract_devices(lines, spec).groupBy("macAddress")
             .agg(F.min("arrival_ts").alias("first_arrival")))
    new = first.join(known.select("macAddress"), "macAddress", "left_anti")
    return (new.groupBy(hour_start(F.col("first_arrival")).alias("hour"))
            .agg(F.count("*").alias("new_devices")))


def firmware_rollout_by_day(lines: DataFrame, known: DataFrame,
                            spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Per UTC day of the reported period, product and firmware version: how
    many devices run that version at the end of the day, and their share of
    the product's devices that day.

    A device counts from the period's first day when stored, else from the
    day of its first report, with the version of its latest report so far
    (the stored version before that).  Work is proportional to version
    changes, not to devices times days: each device contributes one +1/-1
    pair per change, running sums run per (product, version), and each sum is
    spread over the days until the next change of that count.
    """
    reports = materialize(R.extract_devices(lines, spec).withColumn("day", utc_day(F.col("arrival_ts"))))
    bounds = reports.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    first_day, last_day = bounds.select("first").scalar(), bounds.select("last").scalar()
    order = F.struct(F.lit(1).alias("rank"), F.col("arrival_ts"), F.col("seq"))
    changes = reports.select("macAddress", "day", "FirmwareVersion", order.alias("o")).unionByName(
        known.select("macAddress", first_day.alias("day"), "FirmwareVersion",
                     F.struct(F.lit(0).alias("rank"), F.lit(None).cast("timestamp").alias("arrival_ts"),
                              F.lit(None).cast("bigint").alias("seq")).alias("o")))
    per_day = changes.groupBy("macAddress", "day").agg(F.max_by("FirmwareVersion", "o").alias("version"))
    product = merge_devices(device_state_from_table(known), device_state_from_reports(reports)) \
        .select("macAddress", "productId")
    w = Window.partitionBy("macAddress").orderBy("day")
    segments = (per_day.withColumn("until", F.lead("day").over(w))
                .where(F.col("version").isNotNull()).join(product, "macAddress"))
    events = segments.select("productId", "version", "day", F.lit(1).alias("delta")).unionByName(
        segments.where(F.col("until").isNotNull())
        .select("productId", "version", F.col("until").alias("day"), F.lit(-1).alias("delta")))
    steps = events.groupBy("productId", "version", "day").agg(F.sum("delta").alias("delta"))
    wv = Window.partitionBy("productId", "version").orderBy("day")
    counts = (steps.withColumn("devices", F.sum("delta").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("next", F.coalesce(F.lead("day").over(wv), F.date_add(last_day, 1))))
    daily = counts.where(F.col("devices") > 0).select(
        "productId", "version", "devices",
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next"), 1))).alias("day"))
    share = F.col("devices") / F.sum("devices").over(Window.partitionBy("productId", "day"))
    return daily.where(F.col("day") <= last_day).select(
        "day", "productId", F.col("version").alias("FirmwareVersion"),
        F.col("devices").cast("bigint").alias("devices"), share.alias("share"))
