"""Ordered scans per key that stay balanced when one key is huge.

A window partitioned by device puts every report of a device into one task;
one device may send a third of all lines.  These helpers split each key's
timeline into time buckets: the window runs per (key, bucket), and a small
per-bucket summary carries values across bucket edges.  The summary has one
row per non-empty (key, bucket), so a hot key is spread over many tasks
while its summary stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def with_previous(df: DataFrame, key: str, ts: str, tie: str, cols: list[str],
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the values of the row before,
    within ``key``, in ``(ts, tie)`` order; NULL for a key's first row."""
    b = df.withColumn("_bucket", _bucket(F.col(ts), bucket_seconds))
    order = F.struct(F.col(ts), F.col(tie))
    row = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy(key, "_bucket").orderBy(ts, tie)
    b = b.withColumn("_prev", F.lag(row).over(w))
    last = (b.groupBy(key, "_bucket").agg(F.max_by(row, order).alias("_last"))
            .withColumn("_edge", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
            .select(key, "_bucket", "_edge"))
    joined = b.join(last, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_edge"))
    return joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in cols])


def with_last_marked(df: DataFrame, key: str, ts: str, tie: str, mark: str, value: str,
                     out: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: ``value`` of the latest row at or before this one, within
    ``key`` in ``(ts, tie)`` order, whose boolean ``mark`` is true."""
    b = df.withColumn("_bucket", _bucket(F.col(ts), bucket_seconds))
    marked = F.when(F.col(mark), F.col(value))
    w = (Window.partitionBy(key, "_bucket").orderBy(ts, tie)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_in_bucket", F.last(marked, ignorenulls=True).over(w))
    order = F.struct(F.col(ts), F.col(tie))
    # One row per non-empty (key, bucket): its last marked value, if any.
    wb = (Window.partitionBy(key).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = (b.groupBy(key, "_bucket")
               .agg(F.max_by(marked, F.when(F.col(mark), order)).alias("_last"))
               .withColumn("_edge", F.last("_last", ignorenulls=True).over(wb))
               .select(key, "_bucket", "_edge"))
    joined = b.join(carried, [key, "_bucket"], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_in_bucket"), F.col("_edge")).alias(out))


def with_prefix_max(df: DataFrame, order: str, value: str, out: str,
                    bucket_rows: int = 1 << 20) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``order``.

    ``order`` is an integer such as a delivery number.  Rows are cut into
    ranges of ``bucket_rows`` consecutive order values; a window per range
    gives the in-range maximum, and a running maximum over the per-range
    maxima (one row per range) adds everything before the range.
    """
    b = df.withColumn("_range", F.floor(F.col(order) / F.lit(bucket_rows)))
    w = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in_range", F.max(value).over(w))
    ranges = b.groupBy("_range").agg(F.max(value).alias("_range_max"))
    before = (ranges.withColumn(
        "_before", F.max("_range_max").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .select("_range", "_before"))
    joined = b.join(before, "_range", "left")
    best = F.greatest(F.col("_in_range"), F.col("_before"))
    return joined.select(*df.columns, best.alias(out))
