"""Loads, streams and repairs that share tables must leave what one load of all lines leaves."""

from datetime import datetime, timedelta
from threading import Barrier

import pytest

from telemark.plans import ingest as I
from telemark.sinks.tables import Extent, append_lines, read_slices, replace_hours, stored_numbers

from .helpers import batch, lines_df, report

TABLES = ("archive", "status", "rejects", "device_metrics", "app_metrics", "alerts", "devices")
START = datetime(2026, 3, 2, 10, 0)
KNOWN = ("macAddress string, productId int, productName string, colorId int, colorName string, "
         "FirmwareVersion string, AppVersion string, first_seen timestamp, last_seen timestamp")


def _contents(spark, targets):
    return {t: sorted(map(tuple, I.read_table(spark, targets, t).collect()), key=repr) for t in TABLES}


@pytest.fixture()
def known(spark):
    return spark.createDataFrame([("m0", 1, "product-1", 1, "red", "0.9", "1.0", START - timedelta(days=9),
                                   START - timedelta(days=8))], KNOWN)


# Made-up lines: one every 20 seconds over the turn of an hour, some with alerts, some broken.
def _rows(first, last, start=START + timedelta(minutes=55)):
    return [(i, start + timedelta(seconds=20 * i),
             "not a report" if i % 7 == 3 else report(f"m{i % 3}", fw=f"1.{i}", shutdown=i % 5)) for i in range(first, last)]


def test_repair_after_corrections_equals_a_fresh_load(spark, known, scratch):
    # The only alert of its hour goes, a device's first report changes colour, and a line is withdrawn.
    first = [(1, START, report("new", color="blue", shutdown=9)), (2, START + timedelta(hours=1), report("m1")),
             (3, START + timedelta(seconds=40), report("gone")), (4, START + timedelta(minutes=9), "broken")]
    mended = [(1, START, report("new", color="red", shutdown=1)), first[1], first[3]]
    old, fresh = I.Targets(scratch + "/old"), I.Targets(scratch + "/fresh")
    I.backfill(spark, lines_df(spark, first), known, old)
    assert I.read_table(spark, old, "alerts").count() == 1
    sizes = I.reprocess(spark, lines_df(spark, mended), known, old, batch(START), batch(START) + 60)
    I.backfill(spark, lines_df(spark, mended), known, fresh)
    want = _contents(spark, fresh)
    assert _contents(spark, old) == want
    assert {r.table: r.rows for r in sizes.collect()} == {t: len(want[t]) for t in TABLES if t not in ("archive", "rejects")}


def test_repair_can_empty_an_hour(spark, known, scratch):
    targets = I.Targets(scratch + "/tables")
    I.backfill(spark, lines_df(spark, [(1, START, report("a", shutdown=9))]), known, targets)
    I.reprocess(spark, lines_df(spark, []), known, targets, batch(START), batch(START))
    assert {t: len(rows) for t, rows in _contents(spark, targets).items()} == dict.fromkeys(TABLES, 0) | {"devices": 1}


def test_interrupted_load_can_run_again(spark, known, scratch):
    rows = _rows(0, 12)
    whole, parts = I.Targets(scratch + "/whole"), I.Targets(scratch + "/parts")

    def stop(table):
        if table == "device_metrics":
            raise RuntimeError("made up for the test")

    with pytest.raises(RuntimeError):
        I.backfill(spark, lines_df(spark, rows), known, parts, on_written=stop)
    I.backfill(spark, lines_df(spark, rows), known, parts)
    I.backfill(spark, lines_df(spark, rows), known, whole)
    assert _contents(spark, parts) == _contents(spark, whole)


def test_tables_are_written_side_by_side_and_status_after_them(spark, known, scratch, monkeypatch):
    targets, all_begun, begun = I.Targets(scratch + "/tables"), Barrier(4), []

    def append(rows, path, extent):
        begun.append(path)
        if path != targets.path("status"):
            all_begun.wait(timeout=60)
        append_lines(rows, path, extent)

    monkeypatch.setattr(I, "append_lines", append)
    written = []
    I.backfill(spark, lines_df(spark, _rows(0, 4)), known, targets, on_written=written.append)
    assert begun[4:] == [targets.path("status")]
    assert sorted(written[:4]) == ["app_metrics", "archive", "device_metrics", "rejects"] and written[4] == "status"


def test_next_write_finishes_a_stopped_replacement(spark, scratch, monkeypatch):
    from telemark.sinks import tables
    path, schema = scratch + "/rows", "batch bigint, seq bigint"
    append_lines(spark.createDataFrame([(0, 1), (30, 2)], schema), path)

    def stop(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(tables, "_publish", stop)
        with pytest.raises(RuntimeError):
            replace_hours(spark.createDataFrame([(0, 1), (30, 5)], schema), path, [0])
    append_lines(spark.createDataFrame([(60, 3), (30, 5)], schema), path)
    assert sorted(r.seq for r in read_slices(spark, path, schema).collect()) == [1, 3, 5]


def test_stored_lines_are_compared_within_their_hours_only(spark, scratch):
    path = scratch + "/rows"
    append_lines(spark.createDataFrame([(0, 1), (3600, 2), (7200, 3)], "batch bigint, seq bigint"), path)
    stored = stored_numbers(spark, path, Extent([3600, 7200], 2, 2))
    assert [r.seq for r in stored.collect()] == [2]
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "hour#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(seq,2), LessThanOrEqual(seq,2)" in plan
