"""Jobs on stored tables: erasure, audit, new counters, nested archives, database delivery, and writes that stop."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from telemark import jobs
from telemark.plans import counters, erase
from telemark.plans import ingest as I
from telemark.sinks import documents, tables
from telemark.sinks.tables import FileFormat, append_lines, read_slices, replace_batches, replace_hours

from . import model
from .helpers import batch, lines_df, report

START = datetime(2026, 3, 2, 10, 0)
KNOWN = ("macAddress string, productId int, productName string, colorId int, colorName string, "
         "FirmwareVersion string, AppVersion string, first_seen timestamp, last_seen timestamp")
ROWS = "batch bigint, seq bigint, n int"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _stop(*_):
    raise RuntimeError("made up for the test")


def _files(spark, path):
    return {row[0] for row in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}


# --- writes ---------------------------------------------------------------------------------------

def test_corrected_batch_replaces_its_rows_only(spark, scratch):
    path = scratch + "/rows"
    append_lines(spark.createDataFrame([(0, 1, 5), (0, 2, 5), (30, 3, 5), (3600, 4, 5)], ROWS), path)
    given = spark.createDataFrame([(0,), (30,)], "batch bigint")
    for _ in range(2):
        replace_batches(spark.createDataFrame([(0, 1, 7)], ROWS), given, path, ROWS)
        assert _rows(read_slices(spark, path, ROWS).drop("hour")) == [(0, 1, 7), (3600, 4, 5)]


def test_corrected_facts_take_effect(spark, scratch):
    targets = I.Targets(scratch)
    for shutdowns in (5, 7, None):
        with I.staging(lines_df(spark, [(1, START, report("a", shutdown=shutdowns)), (2, START, report("b") if shutdowns else "broken")]), targets) as staged:
            I.write_batches(staged, targets, "device_metrics")
        got = I.read_table(spark, targets, "device_metrics").select("seq", "CriticalTemperatureShutDown")
        assert _rows(got) == ([(1, shutdowns), (2, None)] if shutdowns else [(1, None)])


@pytest.mark.parametrize("stopped", ["overwrite_partitions", "folder_values"])
def test_replacement_that_stops_leaves_no_stale_hour(spark, scratch, monkeypatch, stopped):
    path = scratch + "/rows"
    append_lines(spark.createDataFrame([(0, 1, 1), (3600, 2, 1), (7200, 3, 1)], ROWS), path)
    with monkeypatch.context() as m:
        # Stops before the new rows are in place, or before the emptied hour is cleared.
        m.setattr(tables, stopped, _stop)
        with pytest.raises(RuntimeError):
            replace_hours(spark.createDataFrame([(0, 9, 9)], ROWS), path, [0, 3600])
    append_lines(spark.createDataFrame([(7200, 4, 1)], ROWS), path)
    assert _rows(read_slices(spark, path, ROWS).drop("hour")) == [(0, 9, 9), (7200, 3, 1), (7200, 4, 1)]


def test_merging_a_few_devices_leaves_the_table_files_alone(spark, scratch):
    schema = "seq bigint, arrival_ts timestamp, macAddress string, productId int, productName string, colorId int, colorName string, FirmwareVersion string, AppVersion string"
    # Made-up reports: each device again and again, in an order that mixes late with early ones.
    reports = [(i, START + timedelta(minutes=i * 7 % 20), f"m{i % 6}", i, f"p{i}", i, f"c{i}", f"{i}", f"{i}") for i in range(20)]
    known = spark.createDataFrame([("m0", 1, "p", 1, "c", "0", "0", START - timedelta(days=2), START - timedelta(days=1))], KNOWN)
    parts, whole = (tables.DeviceTable(spark, f"{scratch}/{name}", fold_after=4) for name in ("parts", "whole"))
    I.merge_device_table(whole, known, spark.createDataFrame(reports, schema))
    I.merge_device_table(parts, known, spark.createDataFrame(reports[:8], schema))
    files = _files(spark, parts.path)
    I.merge_device_table(parts, known, spark.createDataFrame(reports[8:10], schema))
    assert _files(spark, parts.path) == files and parts.latest_version() == 0
    for first in range(9, 20):
        I.merge_device_table(parts, known, spark.createDataFrame(reports[first:first + 1], schema).coalesce(1))
        parts.expire(keep=2)
    assert parts.latest_version() >= 2 and _rows(parts.read()) == _rows(whole.read())
    assert len(tables.folder_values(spark, parts.path, "v")) == 2


# --- erasure --------------------------------------------------------------------------------------

def test_erased_devices_leave_every_table(spark, scratch):
    # Addresses made up for the test.
    gone, stays = "0a:00:00:00:00:07", "0a:00:00:00:00:08"
    lines = [(1, START, report(gone)), (2, START, report(" " + gone.upper())), (3, START, report(stays)),
             (4, START, "{cut off " + gone.upper()), (5, START, "ff:" + gone + " no report"), (6, START, "broken"),
             (7, START + timedelta(hours=1), json.dumps({"device": {"macAddress": gone}})),
             (8, START + timedelta(hours=1), json.dumps({"device": {"macAddress": stays}, "note": gone})),
             (9, START + timedelta(hours=2), report(stays))]
    targets, known = I.Targets(scratch + "/tables"), spark.createDataFrame([], KNOWN)
    I.backfill(spark, lines_df(spark, lines), known, targets)
    I.backfill(spark, lines_df(spark, [(10, START, report(gone))]), known, targets)  # a second version of the device table
    untouched = {f for table in ("archive", "rejects") for f in _files(spark, targets.path(table)) if f"hour={batch(START) + 7200}" in f}
    requests = spark.createDataFrame([(gone.upper() + " ",), (None,), ("ee:ee:ee:ee:ee:ee",), (gone,)], "macAddress string")
    sizes = {row["table"]: (row["erased"], row["kept"]) for row in erase.erase_devices(spark, targets, requests).collect()}
    assert sizes == {"devices": (2, 1), "device_metrics": (3, 2), "app_metrics": (3, 2), "archive": (4, 3), "rejects": (3, 2)}
    assert {row["seq"] for row in I.read_table(spark, targets, "archive").collect()} == {3, 8, 9}
    assert {row["seq"] for row in I.read_table(spark, targets, "rejects").collect()} == {6, 8}
    assert gone not in {row["macAddress"].strip().lower() for row in spark.read.parquet(targets.devices).collect()}
    assert untouched <= {f for table in ("archive", "rejects") for f in _files(spark, targets.path(table))}
    again = erase.erase_devices(spark, targets, requests).collect()
    assert {row["table"]: (row["erased"], row["kept"]) for row in again} == {table: (0, kept) for table, (_, kept) in sizes.items()}


def test_erasing_from_tables_never_written(spark, scratch):
    sizes = erase.erase_devices(spark, I.Targets(scratch + "/none"), spark.createDataFrame([("a",)], "macAddress string"))
    assert {(row["erased"], row["kept"]) for row in sizes.collect()} == {(0, 0)}


# --- audit ----------------------------------------------------------------------------------------


# --- new counters ---------------------------------------------------------------------------------

def test_new_counters_take_their_past_from_the_archive(spark, scratch):
    values = [5, "7", " 7", True, None, 7.9, 2 ** 40, {"x": 1}]
    rows = [(i, START + timedelta(minutes=i), report(f"m{i}", extra={"radio": {"rssi": value}})) for i, value in enumerate(values)]
    rows += [(20, START, report("m", extra={"radio": 3})), (21, START + timedelta(hours=2), report("m")),
             (22, START, json.dumps({"radio": {"rssi": 1}}))]  # the last has no fact row
    targets = I.Targets(scratch + "/tables")
    with I.staging(lines_df(spark, rows + rows[:1]), targets) as staged:
        for table in ("archive", "device_metrics"):
            I.write_batches(staged, targets, table)
    before = _rows(I.read_table(spark, targets, "device_metrics"))
    got = counters.add_counters(spark, targets, {"rssi": "/radio/rssi", "a b": "/radio"})
    assert {row["seq"]: row["rssi"] for row in got.collect()} == {0: 5, 1: 7, 2: None, 3: None, 4: None, 5: 7, 6: None, 7: None, 20: None, 21: None}
    assert {row["seq"]: row["a b"] for row in got.where("`a b` IS NOT NULL").collect()} == {20: 3}
    assert _rows(got.drop("rssi", "a b")) == before
    files = _files(spark, targets.path("device_metrics"))
    assert _rows(counters.add_counters(spark, targets, {"rssi": "/radio/rssi", "a b": "/radio"})) == _rows(got)
    assert _files(spark, targets.path("device_metrics")) == files


# --- nested archive -------------------------------------------------------------------------------

@pytest.mark.parametrize("form", [documents.JSON_LINES, FileFormat("parquet")], ids=["json", "parquet"])
def test_archived_documents_keep_their_values(spark, scratch, odd_dir, form):
    lines = spark.read.parquet(odd_dir + "/report_lines.parquet")
    day = lines.where("arrival_ts < '2026-03-02 03:00'")
    with I.staging(day, I.Targets(scratch)) as staged:
        archived = I.archive_rows(staged)
        for _ in range(2):
            documents.archive_documents(archived, scratch + "/documents", form)
        got = documents.read_documents(spark, scratch + "/documents", form).collect()
        want = {row["seq"]: row for row in archived.collect()}
    assert len(got) == len(want) > 0

    def value(text):
        return json.loads(text, parse_int=float)

    for row in got:
        line = want[row["seq"]]
        assert (row["arrival_ts"], row["receiver"], value(row["doc"])) == (line["arrival_ts"], line["receiver"], value(line["doc"]))


# --- database delivery ----------------------------------------------------------------------------

def test_reports_come_back_from_the_database(spark, odd_dir):
    url = "jdbc:derby:memory:reports;create=true"
    lines = {row["seq"]: row["value"] for row in spark.read.parquet(odd_dir + "/report_lines.parquet").collect()}
    devices = {row["macAddress"]: row for row in jobs.upsert_devices(spark, odd_dir).collect()}
    want = {}
    for seq, text in lines.items():
        found = model.status(text)
        if found["device"] and (found["dm"] or found["am"]):
            mac = found["device"]["macAddress"]
            named = [devices[mac][name] for name in ("productId", "productName", "FirmwareVersion", "AppVersion")]
            want[seq] = (seq, mac, *named, *[(found["dm"] or {}).get(c) for c in jobs.S.DEVICE_COUNTERS], *[(found["am"] or {}).get(c) for c in jobs.S.APP_COUNTERS])
    for _ in range(2):
        got = [tuple(row) for row in jobs.relational_ingest(spark, odd_dir, url).collect()]
        assert len(got) == len(want) and {row[0]: row for row in got} == want
