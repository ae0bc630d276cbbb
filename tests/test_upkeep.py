"""Upkeep of stored tables: merging small files, expiring days, unifying addresses, correcting devices; incidents."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from telemark.operators import incidents
from telemark.plans import addresses, compact, correct, expire
from telemark.plans import ingest as I
from telemark.sinks import tables

from .helpers import batch, lines_df, report

START = datetime(2026, 3, 2, 10, 0)
KNOWN = ("macAddress string, productId int, productName string, colorId int, colorName string, "
         "FirmwareVersion string, AppVersion string, first_seen timestamp, last_seen timestamp")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _stop(*_):
    raise RuntimeError("made up for the test")


def _load(spark, targets, rows, known=()):
    I.backfill(spark, lines_df(spark, rows), spark.createDataFrame(list(known), KNOWN), targets)


def _tables(spark, targets):
    return {name: _rows(I.read_table(spark, targets, name)) for name in compact.LINE_TABLES}


# --- merging small files --------------------------------------------------------------------------

def test_merged_hours_keep_their_rows(spark, scratch, monkeypatch):
    targets = I.Targets(scratch + "/tables")
    for part in range(4):
        _load(spark, targets, [(10 * part + i, START + timedelta(minutes=40 * i), report(f"m{i}") if i else "broken") for i in range(4)])
    before, reader = _tables(spark, targets), I.read_table(spark, targets, "status")
    with monkeypatch.context() as m:
        m.setattr(tables, "_write_merges", _stop)  # stops with merged files written but not in place
        with pytest.raises(RuntimeError):
            compact.compact_tables(spark, targets)
    assert _tables(spark, targets) == before
    sizes = {(row["table"], row["hour"]): (row["rows"], row["files"]) for row in compact.compact_tables(spark, targets).collect()}
    assert sizes["status", START] == (8, 1) and sizes["status", START + timedelta(hours=1)] == (4, 1)
    assert sizes["status", START + timedelta(hours=2)][1] > 1  # the newest hour isn't finished
    assert sizes["rejects", START] == (4, 1) and len(sizes) == 13
    assert _tables(spark, targets) == before and _rows(reader) == before["status"]
    versions = tables.newest_version(spark, targets.path("status") + "_merges")
    compact.compact_tables(spark, targets).collect()
    assert tables.newest_version(spark, targets.path("status") + "_merges") == versions
    # Late lines of a merged hour, one of them a copy.
    _load(spark, targets, [(0, START, "broken"), (99, START, report("late"))])
    assert len(_tables(spark, targets)["status"]) == len(before["status"]) + 1
    sizes = {(row["table"], row["hour"]): (row["rows"], row["files"]) for row in compact.compact_tables(spark, targets, until=batch(START) + 3600 * 9).collect()}
    assert {files for _, files in sizes.values()} <= {1, 2} and sizes["status", START][0] == 9
    # A repair of a merged hour takes effect.
    lines = lines_df(spark, [(0, START, report("mended"))])
    I.reprocess(spark, lines, spark.createDataFrame([], KNOWN), targets, batch(START), batch(START))
    assert [row[2] for row in _tables(spark, targets)["device_metrics"] if row[0] == batch(START)] == ["mended"]
    assert len(_tables(spark, targets)["status"]) == len(before["status"]) + 1 - 4


def test_hours_with_many_bytes_get_several_files(spark, scratch):
    path, schema = scratch + "/rows", "batch bigint, seq bigint, n int"
    for part in range(6):
        tables.append_lines(spark.range(part * 5000, part * 5000 + 5000).select(F.lit(0).cast("bigint").alias("batch"), F.col("id").alias("seq"), F.lit(1).alias("n")), path)
    tables.merge_files(spark, path, schema, {0: 3})
    files = tables.table_files(spark, path).count()
    assert 1 < files <= 3 and tables.read_slices(spark, path, schema).agg(F.count("*"), F.count_distinct("seq")).first() == (30000, 30000)


# --- expiring days --------------------------------------------------------------------------------

@pytest.mark.parametrize("stopped", ["_take_out", "replace_partitions"])
def test_expired_days_are_summed_once(spark, scratch, monkeypatch, stopped):
    targets = I.Targets(scratch + "/tables")
    rows = [(i, START + timedelta(hours=9 * i), report(f"m{i % 2}", shutdown=i)) for i in range(12)] + [(50, START, "broken")]
    _load(spark, targets, rows)
    total = defaultdict(int)
    for seq, _, _ in rows[:12]:
        total[f"m{seq % 2}"] += seq
    with monkeypatch.context() as m:
        real, calls = getattr(expire, stopped), []
        # Stops before any line is taken out (the first call finishes earlier runs), or after those of one table.
        m.setattr(expire, stopped, lambda *a: _stop() if calls else (calls.append(1), real(*a)))
        with pytest.raises(RuntimeError):
            expire.expire_days(spark, targets)

    def left():
        return I.read_table(spark, targets, "device_metrics").groupBy("macAddress").agg(F.sum("CriticalTemperatureShutDown"))

    # The last line is of 6 March, so 4 to 6 March stay.  Line 1 comes again, and line 60 late.
    for late in ([], [rows[1], (60, START, report("m0", shutdown=1000))], []):
        if late:
            _load(spark, targets, late)
            total["m0"] += 1000
        daily = expire.expire_days(spark, targets).collect()
        sums = Counter(dict(map(tuple, left().collect())))
        for row in daily:
            sums[row["macAddress"]] += row["CriticalTemperatureShutDown"]
        assert sums == total and {str(row["day"]) for row in daily} == {"2026-03-02", "2026-03-03"}
        assert sum(row["device_reports"] for row in daily) == sum(row["app_reports"] for row in daily) == (6 if total["m0"] > 1000 else 5)
        for name in compact.LINE_TABLES:
            assert I.read_table(spark, targets, name).where(F.col("batch") < batch(datetime(2026, 3, 4))).isEmpty()
    assert I.read_table(spark, targets, "devices").count() == 2


# --- addresses ------------------------------------------------------------------------------------

def test_spellings_of_an_address_become_one_device(spark, scratch):
    targets = I.Targets(scratch + "/tables")
    _load(spark, targets, [(1, START, report(" AA", color="late", fw="2")), (2, START + timedelta(hours=1), report("aA ", color="later", fw="3")),
                           (3, START + timedelta(hours=2), report("bb")), (4, START + timedelta(hours=2), report("É "))],
          [("aa", 7, "p", 7, "stored", "1", "1", START - timedelta(days=2), START - timedelta(days=1)),
           ("cc", 7, "p", 7, "silent", "1", "1", START - timedelta(days=2), START - timedelta(days=1))])
    got = {row["macAddress"]: row for row in addresses.unify_addresses(spark, targets).collect()}
    assert {mac: (row["spellings"], row["device_reports"], row["app_reports"]) for mac, row in got.items()} == {
        "aa": (3, 2, 2), "bb": (1, 1, 1), "cc": (1, 0, 0), "É": (1, 1, 1)}
    assert (got["aa"]["colorName"], got["aa"]["FirmwareVersion"]) == ("stored", "3")
    assert (got["aa"]["first_seen"], got["aa"]["last_seen"]) == (START - timedelta(days=2), START + timedelta(hours=1))
    version = tables.DeviceTable(spark, targets.devices).latest_version()
    again = addresses.unify_addresses(spark, targets).collect()
    assert {row["spellings"] for row in again} == {1} and len(again) == 4
    assert tables.DeviceTable(spark, targets.devices).latest_version() == version


# --- corrections ----------------------------------------------------------------------------------

def test_registry_corrects_devices_for_good(spark, scratch):
    def device(mac, product, name, color):
        return (mac, product, name, color, f"color-{color}", "1", "1", START - timedelta(days=2), START - timedelta(days=1))

    def entry(number, mac, product, color=1):
        return (number, json.dumps({"macAddress": mac, "productId": product, "colorId": color}))

    targets = I.Targets(scratch + "/tables")
    known = [device("a", 1, "one", 1), device("b", 2, "zwei", 1), device("c", 2, "two", 1), device("d", 2, "two", 2), device("e", 3, "x", 1), device("f", 3, "b", 1)]
    _load(spark, targets, [(1, START, report("new", product=1))], known)
    profiles = spark.createDataFrame([
        entry(1, "a", 3), entry(2, "a", 2), (3, "{broken"), entry(4, "b", 99, 2), entry(5, "c", "x", None), entry(6, "d", "3", 2.0),
        entry(7, "e", 3), entry(8, "nobody", 1), entry(9, "new", 3, 2), (10, None)], "profile_id bigint, doc string")
    files = {f for f in spark.read.parquet(targets.devices).inputFiles()}
    got = {row["macAddress"]: tuple(row)[1:] for row in correct.correct_devices(spark, targets, profiles).collect()}
    assert got == {"a": (1, 1, 2, "two", 1, "color-1"), "b": (2, 1, 2, "zwei", 2, "color-2"), "d": (2, 2, 3, "b", 2, "color-2"),
                   "new": (1, 1, 3, "b", 2, "color-2")}
    assert {f for f in spark.read.parquet(targets.devices).inputFiles()} == files
    assert correct.correct_devices(spark, targets, profiles).isEmpty()
    _load(spark, targets, [(2, START - timedelta(hours=1), report("new", product=1, fw="0")), (3, START + timedelta(days=1), report("a", fw="9"))])
    after = {row["macAddress"]: row for row in I.read_devices(spark, targets).collect()}
    assert (after["new"]["productId"], after["a"]["productId"], after["a"]["FirmwareVersion"]) == (3, 2, "9") and len(after) == 7


# --- incidents ------------------------------------------------------------------------------------

def test_incidents_equal_a_plain_walk_over_the_alerts(spark, sf001):
    lines = spark.read.parquet(sf001 + "/report_lines.parquet")
    facts = I.device_metric_rows(I.staged_lines(lines)).select("batch", "macAddress", "CriticalTemperatureShutDown").collect()
    totals, devices = Counter(), defaultdict(Counter)
    for at, mac, count in facts:
        totals[at] += count or 0
        devices[at][mac] += count or 0
    want = []
    for at in sorted(at for at, total in totals.items() if total > 4):
        if not want or at - want[-1][-1] > 300:
            want.append([])
        want[-1].append(at)
    expected = []
    for alerts in want:
        sums = sum((devices[at] for at in alerts), Counter())
        top = min(sums, key=lambda mac: (-sums[mac], mac.encode()))
        expected.append((alerts[0], alerts[-1] + 30, len(alerts), sum(totals[at] for at in alerts), max(totals[at] for at in alerts),
                         sum(value > 0 for value in sums.values()), top, sums[top]))
    got = incidents.alert_incidents(lines).collect()
    assert sorted((batch(row[0]), batch(row[1]), *row[2:]) for row in got) == expected and len(expected) > 1
