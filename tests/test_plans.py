import pytest
from pyspark.sql import functions as F

from telemark.functions.time import batch_of
from telemark.operators import batches as B
from telemark.operators import devices as D
from telemark.operators import reports as R
from telemark.plans import ingest as I
from telemark.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _snapshot(spark, targets):
    return {t: I.read_table(spark, targets, t).collect()
            for t in ("archive", "status", "rejects", "device_metrics", "app_metrics", "alerts", "devices")}


@pytest.fixture(scope="module")
def backfilled(spark, sf001):
    import tempfile
    lines = read_table(spark, sf001, "report_lines")
    known = read_table(spark, sf001, "known_devices")
    targets = I.Targets(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    I.backfill(spark, lines, known, targets)
    return lines, known, targets


def test_backfill_tables_equal_queries(spark, backfilled):
    lines, known, targets = backfilled
    status = I.read_table(spark, targets, "status").drop("batch")
    assert _same(status, R.record_status(lines))
    rejects = I.read_table(spark, targets, "rejects").drop("batch")
    assert _same(rejects, R.reject_lines(lines))
    facts = I.read_table(spark, targets, "device_metrics")
    want = R.extract_device_metrics(lines).select(batch_of(F.col("arrival_ts")).alias("batch"), "*").drop("arrival_ts")
    assert _same(facts, want)
    apps = I.read_table(spark, targets, "app_metrics")
    want = R.extract_app_metrics(lines).select(batch_of(F.col("arrival_ts")).alias("batch"), "*").drop("arrival_ts")
    assert _same(apps, want)
    alerts = I.read_table(spark, targets, "alerts").drop("message")
    assert _same(alerts, B.threshold_alerts(lines).select("batch", "feature", "total"))
    assert _same(I.read_table(spark, targets, "devices"), D.upsert_devices(lines, known))
    archive = I.read_table(spark, targets, "archive").select("seq", "doc")
    parsed = R.parse_reports(lines).where("parsed").join(lines.select("seq", "value").distinct(), "seq")
    assert _same(archive, parsed.select("seq", F.col("value").alias("doc")))


def test_backfill_rerun_and_reprocess_are_idempotent(spark, backfilled):
    lines, known, targets = backfilled
    before = _snapshot(spark, targets)
    I.backfill(spark, lines, known, targets)
    first, last = 1772582400 + 1800, 1772582400 + 5400 + 60
    counts = {r.table: r.rows for r in I.reprocess(spark, lines, known, targets, first, last).collect()}
    after = _snapshot(spark, targets)
    for table, rows in before.items():
        assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, after[table]), key=repr), table
    assert counts["status"] == len(before["status"])
    assert counts["devices"] == len(before["devices"])
