"""The jobs stay inside the JVM: no Python evaluation in any plan, and no
step that gathers unaggregated rows into a single partition."""

import inspect

import pytest

from telemark import jobs

# Jobs that write tables as they run; their plans are checked through the
# operators they share with the other jobs.
WRITING = {"backfill_reports", "reprocess_batches", "archive_stream", "archive_bulk", "append_device_metrics",
           "append_app_metrics", "alert_sink", "jdbc_sink", "export_json", "export_csv",
           "record_status", "reject_lines", "upsert_devices", "shred_documents", "patch_documents"}

# Single-partition windows over already aggregated rows: one row per batch or
# per range of delivery numbers, or the ten rows of a top-ten list.
AGGREGATED_SINGLE_PARTITION = {"running_count", "late_lines", "top_devices_by_reports"}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def _job_names():
    return [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING]


@pytest.mark.parametrize("name", _job_names())
def test_plan_has_no_python_and_no_single_partition(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in PYTHON_NODES:
        assert node not in plan, (name, node)
    if name not in AGGREGATED_SINGLE_PARTITION:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only partial aggregates (one row per task) may meet in one partition.
                assert "partial_" in lines[i + 1], (name, line)


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    from telemark.operators import reports as R
    from telemark.plans import ingest as I
    from telemark.sources.tables import report_lines
    lines = report_lines(spark, sf001)
    plan = R.extract_devices(lines)._jdf.queryExecution().executedPlan().toString()
    read = [l for l in plan.splitlines() if "ReadSchema" in l]
    assert read and all("receiver" not in l.split("ReadSchema")[1] for l in read)
    plan = I.lines_in_batches(lines, 1772582400, 1772586000)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(arrival_ts), GreaterThanOrEqual(arrival_ts" in plan
