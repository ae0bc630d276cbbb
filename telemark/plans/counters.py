"""Give stored counter facts new counters, with their past values from the archive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.functions import json as J
from telemark.operators.frames import evaluate_once, materialize, one_per_seq
from telemark.plans.ingest import Targets, table_schema
from telemark.sinks.tables import SLICE, finish_replacement, read_slices, replace_partitions


def grown_schema(pointers: Mapping[str, str], spec: S.ReportSpec = S.DEFAULT_SPEC) -> str:
    """Columns of the device-counter facts with new counters."""
    return ", ".join([table_schema("device_metrics", spec), *[f"`{name}` int" for name in pointers]])


def archived_values(archive: DataFrame, pointers: Mapping[str, str]) -> DataFrame:
    """``seq``, ``hour`` and one column per pointer: a valid integer at that place of the document, or NULL."""
    docs = archive.select("seq", SLICE, J.parse_document(F.col("doc")).alias("doc"))
    values = [J.strict_int(J.resolve_pointer(F.col("doc"), pointer)).alias(name) for name, pointer in pointers.items()]
    return one_per_seq(evaluate_once(docs.select("seq", SLICE, *values)))


def add_counters(spark: SparkSession, targets: Targets, pointers: Mapping[str, str], spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Add a column per entry of ``pointers`` (column name to JSON Pointer) to the device-counter facts.

    Every fact row keeps its values and takes the new ones from the archived
    report of the same ``seq``; a value that is absent, NULL or no valid integer
    is NULL.  Only hours whose rows change are written, so running again writes
    nothing, and a later run fills in rows that came without the new counters.
    Returns the table.
    """
    path, schema = targets.path("device_metrics"), grown_schema(pointers, spec)
    finish_replacement(spark, path)
    stored = read_slices(spark, path, schema)
    archive = read_slices(spark, targets.path("archive"), table_schema("archive", spec))
    values = materialize(archived_values(archive, pointers))
    # Rows of one line share their hour; it spares comparing a line with all others of its hash.
    past = values.select("seq", SLICE, F.struct(*pointers).alias("_past"))
    changed = stored.join(past, ["seq", SLICE]).where(~F.struct(*pointers).eqNullSafe(F.col("_past")))
    hours = sorted(row[SLICE] for row in changed.select(SLICE).distinct().collect())
    if hours:
        rows = stored.where(F.col(SLICE).isin(hours)).join(past, ["seq", SLICE], "left")
        grown = rows.select(*[F.coalesce(F.col("_past")[name], F.col(name)).alias(name) if name in pointers else F.col(f"`{name}`")
                              for name in stored.columns])
        replace_partitions(grown.hint("rebalance", SLICE), path, SLICE, hours)
    return read_slices(spark, path, schema).drop(SLICE)
