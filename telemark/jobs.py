"""Ready-to-run jobs: each takes a session and the folder holding the stored
tables (one ``<name>.parquet`` per table) and returns its result DataFrame.

Jobs that write tables put them under a work folder taken from the
session's ``spark.checkpoint.dir`` (see :mod:`telemark.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.operators import batches as B
from telemark.operators import devices as D
from telemark.operators import documents as Doc
from telemark.operators import forecast, incidents
from telemark.operators import patch as P
from telemark.operators import quality as Q
from telemark.operators import reports as R
from telemark.operators import settings as St
from telemark.operators import usage as U
from telemark.plans import bulk
from telemark.plans import ingest as I
from telemark.plans.ingest import Targets
from telemark.sinks import documents, jdbc
from telemark.sinks.formats import write_csv, write_json_lines
from telemark.sinks.tables import SLICE, DeviceTable, Extent, append_lines, with_slice
from telemark.sources.files import read_csv_files
from telemark.sources.tables import known_devices, read_table, report_lines
from telemark.workspace import run_folder

# Field spec of registry documents shredded into a typed table.
PROFILE_FIELDS = [
    Doc.Field("profileId", "bigint", required=True),
    Doc.Field("macAddress", "string", required=True),
    Doc.Field("productId", "int", required=True),
    Doc.Field("warrantyMonths", "int", default=0),
    Doc.Field("rating", "double", default=float("nan")),
    Doc.Field("notes", "string", default=""),
    Doc.Field("tags", "array"),
]

# JSON Pointers projected from registry documents, by output column.
PROFILE_POINTERS = {
    "eq_preset": "/settings/eq~1preset",
    "a_b": "/settings/a~0b",
    "key0": "/settings/0",
    "host0": "/pairedHosts/0/hostId",
    "fw1": "/firmwareHistory/1",
    "locale": "#/owner/locale",
    "tag0": "/tags/0",
    "notes": "/notes",
}

# Array-valued fields of registry documents.
PROFILE_ARRAYS = ["pairedHosts", "firmwareHistory", "tags"]

# Counters and thresholds checked together by the multi-feature alert.
MULTI_FEATURE_THRESHOLDS = {"CriticalTemperatureShutDown": 4, "PowerBankUsage": 30, "AppEQMode": 60}


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return report_lines(spark, root)


def _raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return report_lines(spark, root, balance=False)


# --- per-line tables --------------------------------------------------------

def parse_reports(spark, root):
    return R.parse_reports(_lines(spark, root))


def extract_devices(spark, root):
    return R.extract_devices(_lines(spark, root))


def extract_device_metrics(spark, root):
    return R.extract_device_metrics(_lines(spark, root))


def extract_app_metrics(spark, root):
    return R.extract_app_metrics(_lines(spark, root))


def flatten_speaker_mode(spark, root):
    return R.flatten_speaker_mode(_lines(spark, root))


def route_sections(spark, root):
    return R.route_sections(_lines(spark, root))


def _write_lines(spark, table, rows):
    """Write ``rows`` as ``table``, gathered by hour; returns the table."""
    targets = _targets(spark, table)
    append_lines(with_slice(rows).hint("rebalance", SLICE), targets.path(table))
    return I.read_table(spark, targets, table).drop("batch")


def record_status(spark, root):
    """Write the status table; returns its content."""
    return _write_lines(spark, "status", R.record_status(_lines(spark, root), extra=("batch",)))


def reject_lines(spark, root):
    """Write the rejects table; returns its content."""
    return _write_lines(spark, "rejects", R.reject_lines(_lines(spark, root), extra=("batch",)))


def flatten_nested_device_metrics(spark, root):
    return R.flatten_nested_device_metrics(_lines(spark, root))


def flatten_nested_app_metrics(spark, root):
    return R.flatten_nested_app_metrics(_lines(spark, root))


# --- batches and alerts -------------------------------------------------------

def tumbling_batches(spark, root):
    return B.tumbling_batches(_lines(spark, root))


def batch_counts(spark, root):
    return B.batch_counts(_lines(spark, root))


def running_count(spark, root):
    return B.running_count(_lines(spark, root))


def feature_totals(spark, root):
    return B.feature_totals(_lines(spark, root))


def threshold_alerts(spark, root):
    return B.threshold_alerts(_lines(spark, root))


def multi_feature_alerts(spark, root):
    return B.multi_feature_alerts(_lines(spark, root), MULTI_FEATURE_THRESHOLDS)


def alert_incidents(spark, root):
    """Shutdown alerts joined into incidents, with the devices behind them."""
    return incidents.alert_incidents(_lines(spark, root))


def forecast_shutdowns(spark, root):
    """Each device's chance of a temperature shutdown on the last day, from the days before it."""
    return forecast.forecast_shutdowns(_lines(spark, root))


def receiver_hourly_load(spark, root):
    return B.receiver_hourly_load(_lines(spark, root))


def sliding_shutdown_totals(spark, root):
    return B.sliding_shutdown_totals(_lines(spark, root))


def window_status_summary(spark, root):
    return B.window_status_summary(_lines(spark, root))


# --- device table -------------------------------------------------------------

def classify_devices(spark, root):
    return D.classify_devices(_lines(spark, root), known_devices(spark, root))


def upsert_devices(spark, root):
    """Merge the reports into the stored device table; returns the table written."""
    targets = _targets(spark, "devices")
    I.merge_device_table(DeviceTable(spark, targets.devices), known_devices(spark, root),
                         R.extract_devices(_lines(spark, root)))
    return I.read_devices(spark, targets)


def device_snapshots(spark, root):
    return D.device_snapshots(_lines(spark, root), known_devices(spark, root))


def silent_devices(spark, root):
    return D.silent_devices(_lines(spark, root), known_devices(spark, root))


def device_attribute_conflicts(spark, root):
    return D.device_attribute_conflicts(_lines(spark, root))


def version_downgrades(spark, root):
    return D.version_downgrades(_lines(spark, root))


def firmware_version_mix(spark, root):
    return D.firmware_version_mix(_lines(spark, root), known_devices(spark, root))


def firmware_rollout_by_day(spark, root):
    return D.firmware_rollout_by_day(_lines(spark, root), known_devices(spark, root))


def new_devices_per_hour(spark, root):
    return D.new_devices_per_hour(_lines(spark, root), known_devices(spark, root))


# --- usage --------------------------------------------------------------------

def device_activity(spark, root):
    return U.device_activity(_lines(spark, root))


def device_counter_totals(spark, root):
    return U.device_counter_totals(_lines(spark, root))


def app_usage_by_product(spark, root):
    return U.app_usage_by_product(_lines(spark, root))


def daily_shutdowns_by_product(spark, root):
    return U.daily_shutdowns_by_product(_lines(spark, root), known_devices(spark, root))


def ota_outcomes_by_firmware(spark, root):
    return U.ota_outcomes_by_firmware(_lines(spark, root))


def counter_outliers(spark, root):
    return U.counter_outliers(_lines(spark, root))


def firmware_upgrade_impact(spark, root):
    return U.firmware_upgrade_impact(_lines(spark, root))


def device_sessions(spark, root):
    return U.device_sessions(_lines(spark, root))


def top_devices_by_reports(spark, root):
    return U.top_devices_by_reports(_lines(spark, root))


def approx_distinct_devices_per_hour(spark, root):
    return U.approx_distinct_devices_per_hour(_lines(spark, root))


def approx_counter_percentiles(spark, root):
    return U.approx_counter_percentiles(_lines(spark, root))


def approx_heavy_devices(spark, root):
    return U.approx_heavy_devices(_lines(spark, root))


# --- line and key quality -------------------------------------------------------

def receiver_delivery_gaps(spark, root):
    return Q.delivery_gaps(read_table(spark, root, "report_lines"))


def duplicate_deliveries(spark, root):
    return Q.duplicate_deliveries(_lines(spark, root))


def late_lines(spark, root):
    return Q.late_lines(_lines(spark, root))


def dedup_reports(spark, root):
    return Q.dedup_reports(_lines(spark, root))


def report_key_profile(spark, root):
    return Q.report_key_profile(_lines(spark, root))


def unknown_report_keys(spark, root):
    return Q.unknown_report_keys(_lines(spark, root))


def mistyped_counter_values(spark, root):
    return Q.mistyped_counter_values(_lines(spark, root))


# --- registry documents and setting logs ---------------------------------------

def _profiles(spark, root):
    return read_table(spark, root, "device_profiles")


def _changes(spark, root):
    return read_table(spark, root, "setting_changes")


def _accepted(spark, name, checked, docs):
    """Write the rejected documents with their reasons; returns the accepted ones."""
    folder = run_folder(spark, name)
    checked.write.parquet(folder + "/checked")
    checked = spark.read.parquet(folder + "/checked")
    Doc.rejects(checked, docs, "profile_id", "doc").write.parquet(folder + "/rejects")
    return checked.where(F.col("reason").isNull()).drop("reason")


def shred_documents(spark, root):
    """Registry documents as typed rows; those that fail the field spec are kept as rejects."""
    docs = _profiles(spark, root)
    return _accepted(spark, "shred", Doc.shred(docs, "profile_id", "doc", PROFILE_FIELDS), docs)


def select_paths(spark, root):
    return Doc.select_paths(_profiles(spark, root), "profile_id", "doc", PROFILE_POINTERS)


def profile_keys(spark, root):
    return Doc.profile_keys(_profiles(spark, root), "profile_id", "doc")


def explode_arrays(spark, root):
    return Doc.explode_arrays(_profiles(spark, root), "profile_id", "doc", PROFILE_ARRAYS)


def dedup_documents(spark, root):
    return Doc.dedup_documents(_profiles(spark, root), "profile_id", "doc")


def collect_documents(spark, root):
    return St.collect_documents(_changes(spark, root))


def collect_documents_append(spark, root):
    return St.collect_documents_append(_changes(spark, root))


def collect_documents_increment(spark, root):
    return St.collect_documents_increment(_changes(spark, root))


def collect_documents_join(spark, root):
    return St.collect_documents_join(_changes(spark, root))


def latest_settings(spark, root):
    return St.latest_settings(_changes(spark, root))


# --- ingest and its sinks -------------------------------------------------------

def _targets(spark, name):
    return Targets(run_folder(spark, name))


def backfill_reports(spark, root):
    """Full ingest over the stored line table; returns ``seq, status, error``."""
    targets = _targets(spark, "backfill")
    I.backfill(spark, _raw_lines(spark, root), known_devices(spark, root), targets)
    return I.read_table(spark, targets, "status").select("seq", "status", "error")


def reprocess_batches(spark, root, first_batch=1772582400, last_batch=1772668770):
    """Backfill, then recompute a range of batches, by default 2026-03-04 (UTC); returns table sizes."""
    targets = _targets(spark, "reprocess")
    lines, known = _raw_lines(spark, root), known_devices(spark, root)
    I.backfill(spark, lines, known, targets)
    return I.reprocess(spark, lines, known, targets, first_batch, last_batch)


def _staged(spark, root, targets):
    path = targets.path("_staged")
    I.staged_lines(_raw_lines(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def archive_stream(spark, root):
    """Archive every parseable line; returns the archive table."""
    targets = _targets(spark, "archive")
    append_lines(I.archive_rows(_staged(spark, root, targets)), targets.path("archive"))
    return I.read_table(spark, targets, "archive").drop("batch")


def archive_bulk(spark, root):
    """Load the archive batch by batch, all or nothing; returns per-batch outcomes."""
    targets = _targets(spark, "archive_bulk")
    return bulk.archive_all_or_nothing(spark, _lines(spark, root), targets.path("archive"))


def append_device_metrics(spark, root):
    """Write the device-counter fact table; returns its content."""
    targets = _targets(spark, "device_metrics")
    I.write_batches(_staged(spark, root, targets), targets, "device_metrics")
    return I.read_table(spark, targets, "device_metrics")


def append_app_metrics(spark, root):
    """Write the app-counter fact table; returns its content."""
    targets = _targets(spark, "app_metrics")
    I.write_batches(_staged(spark, root, targets), targets, "app_metrics")
    return I.read_table(spark, targets, "app_metrics")


def alert_sink(spark, root):
    """Append shutdown alerts per 30-second window; returns the alerts table."""
    targets = _targets(spark, "alerts")
    facts = I.device_metric_rows(_staged(spark, root, targets))
    append_lines(facts, targets.path("device_metrics"))
    I.refresh_alerts(spark, targets, Extent.of(facts).hours)
    return I.read_table(spark, targets, "alerts")


# In-process database for the JDBC delivery: embedded Derby, no server or port.
JDBC_URL = "jdbc:derby:memory:telemark;create=true"
JDBC_TABLE = "devices"
JDBC_TEXT_TYPES = {c: "VARCHAR(4000)" for c in
                   ("macAddress", "productName", "colorName", "FirmwareVersion", "AppVersion")}


def jdbc_sink(spark, root):
    """Deliver the merged device table to a database table; returns it read back."""
    devices = D.upsert_devices(_lines(spark, root), known_devices(spark, root))
    cols = ["macAddress", "productId", "productName", "colorId", "colorName", "FirmwareVersion", "AppVersion"]
    jdbc.write_table(devices.select(*cols), JDBC_URL, JDBC_TABLE, JDBC_TEXT_TYPES)
    return jdbc.read_table(spark, JDBC_URL, JDBC_TABLE).select(*cols)


def relational_ingest(spark, root, url=JDBC_URL):
    """Deliver the merged devices and both counter sections to three database
    tables; returns them read back, a row per report with any counters."""
    lines, known = _raw_lines(spark, root), known_devices(spark, root)
    with I.staging(lines, _targets(spark, "relational")) as staged:
        devices = D.merge_devices(D.device_state_from_table(known), D.device_state_from_reports(I.device_reports(staged)))
        jdbc.deliver(devices, url, "telemetry_devices", key_types=JDBC_TEXT_TYPES)
        jdbc.deliver(I.device_metric_rows(staged), url, "device_counters", "seq", {"macAddress": "VARCHAR(4000)"})
        jdbc.deliver(I.app_metric_rows(staged), url, "app_counters", "seq", {"macAddress": "VARCHAR(4000)"})
    connections = spark.sparkContext.defaultParallelism
    facts, apps = (jdbc.read_ranges(spark, url, table, "seq", connections).drop("batch") for table in ("device_counters", "app_counters"))
    # Databases may ignore spaces at the end of a text; Spark compares addresses exactly.
    named = jdbc.read_table(spark, url, "telemetry_devices").select("macAddress", "productId", "productName", "FirmwareVersion", "AppVersion")
    reports = facts.join(apps, ["seq", "macAddress"], "full_outer").join(named, "macAddress", "left")
    return reports.select("seq", *named.columns, *S.DEVICE_COUNTERS, *S.APP_COUNTERS)


def archive_documents(spark, root, form=documents.JSON_LINES):
    """Archive every parseable report as a nested document, by default in gzipped
    JSON lines; returns the archive read back."""
    targets = _targets(spark, "documents")
    staged = _staged(spark, root, targets)
    documents.archive_documents(I.archive_rows(staged), targets.path("documents"), form, staged)
    return documents.read_documents(spark, targets.path("documents"), form).drop("batch")


# --- file formats ---------------------------------------------------------------

def export_json(spark, root):
    """Write setting_changes as JSON lines; returns the lines read back."""
    path = run_folder(spark, "export_json")
    write_json_lines(_changes(spark, root), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# Device table columns delivered as CSV.
EXPORT_CSV_COLUMNS = ["macAddress", "productName", "colorName", "FirmwareVersion"]


def export_csv(spark, root):
    """Write chosen device table columns as CSV; returns them read back."""
    path = run_folder(spark, "export_csv")
    write_csv(known_devices(spark, root), path, EXPORT_CSV_COLUMNS)
    return read_csv_files(spark, path, EXPORT_CSV_COLUMNS).drop("file_name")


def patch_documents(spark, root):
    """Apply profile_edits to device_profiles; rejected documents are kept with a
    reason, accepted ones returned."""
    docs = _profiles(spark, root)
    return _accepted(spark, "patch", P.patch(docs, "profile_id", "doc", read_table(spark, root, "profile_edits")), docs)
