"""Merge the small files that a stream of short batches leaves in each hour."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.plans.ingest import Targets, table_schema
from telemark.sinks.tables import SLICE, exists, finish_replacement, folder_values, merge_files, read_slices, table_files

LINE_TABLES = ["archive", "status", "rejects", "device_metrics", "app_metrics"]
FILE_BYTES = 128 * 1024 * 1024


def _crowded(spark: SparkSession, path: str, until: int, size: int) -> dict[int, int]:
    """Hours before ``until`` with more files than their bytes need, and how many they need."""
    hours = (table_files(spark, path).where(F.col(SLICE) < until).groupBy(SLICE)
             .agg(F.count("*").alias("files"), F.sum("length").alias("bytes")))
    crowded = hours.where(F.col("files") > F.floor(F.col("bytes") / size) + 1)
    return {row[SLICE]: max(1, -(-row["bytes"] // size)) for row in crowded.collect()}


def compact_tables(spark: SparkSession, targets: Targets, until: int | None = None, size: int = FILE_BYTES,
                   spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Merge the files of finished hours until each has at most one more than its bytes divided by ``size``.

    Hours that start before ``until`` (epoch seconds) are finished; by default
    all but the newest one with lines.  Tables keep their rows, and readers see
    each of them once throughout.  A run that stops anywhere is simply run again;
    one with nothing to merge writes nothing.  Lines that come later for a merged
    hour are added as usual and merged by the next run.  Returns ``table, hour,
    rows, files`` for every hour that holds rows.
    """
    if until is None:
        until = max(folder_values(spark, targets.path("status"), SLICE), default=0)

    def compact(table: str) -> DataFrame | None:
        path, schema = targets.path(table), table_schema(table, spec)
        if not exists(spark, path):
            return None
        finish_replacement(spark, path)
        # Merged files are smaller than their parts together, so an hour may need fewer than first thought.
        before = None
        while (crowded := _crowded(spark, path, until, size)) and crowded != before:
            merge_files(spark, path, schema, crowded)
            before = crowded
        files = read_slices(spark, path, schema).groupBy(SLICE, F.input_file_name().alias("file")).count()
        return (files.groupBy(SLICE).agg(F.sum("count").alias("rows"), F.count("*").alias("files"))
                .select(F.lit(table).alias("table"), F.timestamp_seconds(SLICE).alias("hour"), "rows", "files"))

    # Most of the time goes into listing and moving small files, so the tables take turns on little but the driver.
    with ThreadPoolExecutor(len(LINE_TABLES)) as pool:
        sizes = [found for found in pool.map(inheritable_thread_target(spark)(compact), LINE_TABLES) if found is not None]
    return reduce(DataFrame.unionByName, sizes, spark.createDataFrame([], "table string, hour timestamp, rows bigint, files bigint"))
