"""Stored tables, read by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Parquet keeps pushdown and column pruning."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when its scan has fewer splits than
    the session's shuffles have partitions.

    A table stored as a few large row groups gives a few scan tasks, however
    many splits Spark counts, and the per-line JSON work would run on that many
    cores, each holding the keys of all its lines.  Partitioning by the
    delivery number also clusters copies of a line, so the later per-line
    deduplication needs no further shuffle.  Inputs that already arrive in
    many splits are left as they are.
    """
    spark = df.sparkSession
    wanted = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted, key)
    return df


def report_lines(spark: SparkSession, root: str, balance: bool = True) -> DataFrame:
    """Raw report lines: ``seq, arrival_ts, receiver, value``.  ``balance``
    spreads a coarse scan over the cluster (see :func:`spread`); plans that
    partition the lines themselves turn it off."""
    lines = read_table(spark, root, "report_lines")
    return spread(lines, "seq") if balance else lines


def known_devices(spark: SparkSession, root: str) -> DataFrame:
    """The device table as stored before the reported period."""
    return read_table(spark, root, "known_devices")
