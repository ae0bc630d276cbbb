"""Helpers the corpus operators share: stored intermediates, whole groups, packed ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.workspace import run_folder


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Drop the shuffle files of each query inside as soon as it ends; only its written result is used again."""
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table cuts the lineage: work before it is done once, and a
    lost executor costs only the tasks it was running.  Shuffle files of the
    work before it are dropped as soon as the table is written.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    with shuffles_dropped(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """How many partitions shuffles of this session use."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def utf8(column: str) -> Column:
    """A text column as bytes; NULL counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 200_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` into tables that never split a key.

    A table holds about ``rows`` rows, or one larger group.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.Table.from_batches(held)
        cut = int(group_starts(table, keys)[-1])
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
        held, size = rest.to_batches(), 0 if cut else -rest.num_rows
    if held:
        yield pa.Table.from_batches(held)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of every run of equal keys in a sorted table."""
    change = np.zeros(table.num_rows, bool)
    change[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 joined by links, the smallest node each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the place of its leftmost smallest one."""
    low, at, span = values, np.zeros(len(values), np.int16), 1
    while span < width:
        step = min(span, width - span)
        at = np.where(low[step:] < low[:-step], at[step:] + np.int16(step), at[:-step])
        low = np.minimum(low[:-step], low[step:])
        span += step
    return np.arange(len(at)) + at
