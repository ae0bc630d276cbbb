"""Parquet tables of report lines, sliced by hour, and the device table.

Lines arrive late, twice, and again after a failure, so writing is defined
by content rather than by attempt:

* :func:`append_lines` adds the lines a table does not hold yet.  Repeating a
  write, whole or after it stopped halfway, changes nothing.
* :func:`replace_hours` makes chosen hours hold exactly the rows given, and
  :func:`replace_batches` chosen batches.

``batch``, the 30-second batch of a line, stays an ordinary column: a folder
per batch would mean tens of thousands of tiny folders a week.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemark.operators import devices as D

SLICE = "hour"
SLICE_SECONDS = 3600


@dataclass(frozen=True)
class FileFormat:
    """A file format that Spark writes and reads, with its options."""

    name: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


PARQUET = FileFormat()


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller wrote itself earlier in the same run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def mark(spark: SparkSession, path: str) -> None:
    """Write an empty marker file."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def folder_values(spark: SparkSession, path: str, column: str) -> set[int]:
    """Values of an integer partition column, from the folder names alone."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return set()
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    values = [name.removeprefix(column + "=") for name in names if name.startswith(column + "=")]
    return {int(v) for v in values if v.lstrip("-").isdigit()}


def overwrite_partitions(df: DataFrame, path: str, column: str, form: FileFormat = PARQUET) -> None:
    """Replace the partitions ``df`` holds rows for, and no others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).format(form.name).options(**form.options).save(path))


def with_slice(df: DataFrame) -> DataFrame:
    return df.withColumn(SLICE, F.col("batch") - F.pmod(F.col("batch"), F.lit(SLICE_SECONDS)))


def read_slices(spark: SparkSession, path: str, schema: str, form: FileFormat = PARQUET) -> DataFrame:
    """Read a sliced table; one never written, or written without rows, is empty.

    Where :func:`merge_files` has merged files, the merged ones are read.
    """
    schema = f"{schema}, {SLICE} bigint"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(form.name).options(**form.options)
    if newest_version(spark, _merges(path)) is None:
        return reader.load(path)
    return reader.option("basePath", path).load([row["path"] for row in table_files(spark, path).collect()])


def newest_version(spark: SparkSession, path: str) -> int | None:
    """The newest ``v=<n>`` folder that was written whole."""
    whole = (v for v in sorted(folder_values(spark, path, "v"), reverse=True) if exists(spark, f"{path}/v={v}/_SUCCESS"))
    return next(whole, None)


def next_version(spark: SparkSession, *paths: str) -> int:
    """A version number that none of ``paths`` has used, not even for a write that stopped."""
    return max((v for path in paths for v in folder_values(spark, path, "v")), default=-1) + 1


def _merges(path: str) -> str:
    return path.rstrip("/") + "_merges"


def _merged(spark: SparkSession, path: str) -> DataFrame:
    """``hour, folder, name``: files whose rows stand in the merged files of ``folder`` too."""
    version = newest_version(spark, _merges(path))
    schema = f"{SLICE} bigint, folder string, name string"
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{_merges(path)}/v={version}")


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """``hour, path, length`` of the files that hold a table's rows."""
    merged = _merged(spark, path)
    # Only names and lengths are taken, so no file is opened.
    listing = spark.read.format("binaryFile").option("basePath", path)
    columns = [F.col(SLICE).cast("bigint").alias(SLICE), "path", "length"]
    # A task gives its files in different hours the same name.
    files = (listing.load(path).select(*columns, F.substring_index("path", "/", -1).alias("name"))
             .join(merged, [SLICE, "name"], "left_anti").select(SLICE, "path", "length"))
    folders = [row["folder"] for row in merged.select("folder").distinct().collect()]
    return files.unionByName(listing.load(folders).select(*columns)) if folders else files


def merge_files(spark: SparkSession, path: str, schema: str, parts: dict[int, int]) -> None:
    """Merge the files of each hour in ``parts`` into about as many as it says.

    Merged files lie in a hidden folder inside their hour.  One new version of
    the list of merges puts all of them in place at once: before it readers take
    the small files, after it the merged ones.  The small files stay, so readers
    that started earlier finish undisturbed, and files added meanwhile or later
    are read beside the merged ones.  Repairs of the same hours must not run at
    the same time.
    """
    run = uuid.uuid4().hex
    staging = f"{path.rstrip('/')}_merging/{run}"
    sizes = spark.createDataFrame(list(parts.items()), f"{SLICE} bigint, parts int")
    files = table_files(spark, path).join(sizes.select(SLICE), SLICE).select(SLICE, "path").collect()
    rows = spark.read.schema(f"{schema}, {SLICE} bigint").option("basePath", path).parquet(*[row["path"] for row in files])
    (rows.join(F.broadcast(sizes), SLICE).withColumn("_part", F.pmod("seq", "parts"))
     .repartition(sum(parts.values()), SLICE, "_part").sortWithinPartitions(SLICE, "seq")
     .drop("parts", "_part").write.partitionBy(SLICE).parquet(staging))
    folders = {}
    for hour in sorted(folder_values(spark, staging, SLICE)):
        folders[hour] = f"{path.rstrip('/')}/{SLICE}={hour}/_merged/{run}"
        source, fs = _fs(spark, f"{staging}/{SLICE}={hour}")
        target, _ = _fs(spark, folders[hour])
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"cannot move merged files to {folders[hour]}")
    remove(spark, staging)
    if not folders:
        return
    moved = spark.createDataFrame(list(folders.items()), f"{SLICE} bigint, folder string")
    before = _merged(spark, path)
    now = spark.createDataFrame([(row[SLICE], row["path"].rsplit("/", 1)[1]) for row in files], f"{SLICE} bigint, name string")
    replaced = before.select(SLICE, "name").unionByName(now).join(moved, SLICE).select(SLICE, "folder", "name")
    _write_merges(before.join(moved, SLICE, "left_anti").unionByName(replaced), path)


def _write_merges(merges: DataFrame, path: str) -> None:
    version = next_version(merges.sparkSession, _merges(path))
    merges.coalesce(1).write.parquet(f"{_merges(path)}/v={version}")


def _undo_merges(spark: SparkSession, path: str, hours: list[int]) -> None:
    """Let readers take the small files of ``hours`` again, which hold the same rows."""
    merged = _merged(spark, path)
    if not merged.where(F.col(SLICE).isin(hours)).isEmpty():
        _write_merges(merged.where(~F.col(SLICE).isin(hours)), path)


@dataclass(frozen=True)
class Extent:
    """The hours and the range of delivery numbers that some lines span.

    Used as literals, they keep a comparison with stored lines to the folders
    and Parquet row groups that can hold the same lines.
    """

    hours: list[int]
    first_seq: int | None
    last_seq: int | None

    @classmethod
    def of(cls, lines: DataFrame) -> Extent:
        row = with_slice(lines).agg(F.collect_set(SLICE), F.min("seq"), F.max("seq")).first()
        return cls(sorted(row[0]), row[1], row[2])


def stored_numbers(spark: SparkSession, path: str, extent: Extent) -> DataFrame:
    """Delivery numbers a table holds within ``extent``."""
    return (read_slices(spark, path, "seq bigint").where(F.col(SLICE).isin(extent.hours))
            .where(F.col("seq").between(extent.first_seq, extent.last_seq)).select("seq"))


def append_lines(rows: DataFrame, path: str, extent: Extent | None = None) -> None:
    """Add the rows whose ``seq`` the table does not hold yet.

    Copies of a line share their arrival time, so only the hours of ``rows``
    are compared.  ``extent`` saves working them out from ``rows``.
    """
    spark = rows.sparkSession
    finish_replacement(spark, path)
    rows = with_slice(rows)
    if exists(spark, path):
        extent = extent or Extent.of(rows)
        # The join leaves rows spread by seq; gather them again so that a task writes few hours.
        rows = rows.join(stored_numbers(spark, path, extent), "seq", "left_anti").hint("rebalance", SLICE)
    rows.write.mode("append").partitionBy(SLICE).parquet(path)


def _staging(path: str) -> str:
    return path.rstrip("/") + "_replacing"


def _staged_replacement(spark: SparkSession, path: str) -> dict | None:
    """What a replacement staged whole will do: its partition column, the values it replaces and its schema."""
    marker, fs = _fs(spark, _staging(path) + "/_STAGED")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None  # stopped while the marker was written
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, form: FileFormat) -> None:
    """Put a staged replacement in place.  Doing so again, wherever it stopped, gives the same table."""
    staging, plan = _staging(path), _staged_replacement(spark, path)
    column, schema = plan["column"], StructType.fromJson(plan["schema"])
    filled = folder_values(spark, staging, column)
    if column == SLICE:
        _undo_merges(spark, path, sorted(filled | set(plan["values"])))
    if filled:
        overwrite_partitions(spark.read.schema(schema).parquet(staging), path, column, form)
    # An overwrite only reaches partitions that have rows; the others get an empty file.
    nothing = spark.createDataFrame([], schema).drop(column)
    emptied = sorted(folder_values(spark, path, column) & set(plan["values"]) - filled)

    def clear(value: int) -> None:
        nothing.write.mode("overwrite").format(form.name).options(**form.options).save(f"{path.rstrip('/')}/{column}={value}")

    # Each is a job without rows, so they take turns on little but the driver.
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(clear, emptied))
    mark(spark, staging + "/_PUBLISHED")


def finish_replacement(spark: SparkSession, path: str, form: FileFormat = PARQUET) -> None:
    """Publish a replacement that was staged whole but stopped before it was in place."""
    if _staged_replacement(spark, path) and not exists(spark, _staging(path) + "/_PUBLISHED"):
        _publish(spark, path, form)


def replace_partitions(rows: DataFrame, path: str, column: str, values: list[int], form: FileFormat = PARQUET) -> None:
    """Make the partitions ``values`` of ``column`` hold exactly ``rows``, which may come from the table itself.

    The rows are staged whole first, so stopping at any point loses none of
    them: the next write to the table finishes the replacement.
    """
    spark, staging = rows.sparkSession, _staging(path)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(column).parquet(staging))
    plan = {"column": column, "values": values, "schema": rows.schema.jsonValue()}
    marker, fs = _fs(spark, staging + "/_STAGED")
    stream = fs.create(marker, True)
    stream.write(bytearray(json.dumps(plan).encode()))
    stream.close()
    _publish(spark, path, form)
    remove(spark, staging)


def replace_hours(rows: DataFrame, path: str, hours: list[int], form: FileFormat = PARQUET) -> None:
    """Make ``hours`` of a table hold exactly ``rows``; see :func:`replace_partitions`."""
    replace_partitions(with_slice(rows), path, SLICE, hours, form)


def replace_batches(rows: DataFrame, batches: DataFrame, path: str, schema: str, form: FileFormat = PARQUET) -> None:
    """Make ``batches`` (batch) of a table hold exactly ``rows``.

    Only the hours of these batches are written.  ``schema`` names the table's
    columns.
    """
    spark = rows.sparkSession
    finish_replacement(spark, path, form)
    batches = batches.select("batch").distinct()
    hours = sorted(row[SLICE] for row in with_slice(batches).select(SLICE).distinct().collect())
    stored = read_slices(spark, path, schema, form).where(F.col(SLICE).isin(hours)).drop(SLICE)
    # The join leaves rows spread by batch; gather them again so that a task writes few hours.
    kept = stored.join(batches, "batch", "left_anti")
    replace_partitions(with_slice(kept.unionByName(rows)).hint("rebalance", SLICE), path, SLICE, hours, form)


class DeviceTable:
    """The device table: whole versions, and the changes merged since the newest one.

    Merging devices does not depend on order or repetition, so a merge need not
    rewrite the table: :meth:`add` stores what some reports say of their devices,
    and readers merge it with the newest version (``v=<n>``).  A merge costs as
    much as its own reports, however large the table is.  Once changes have
    gathered in many files, the next merge folds them into a new version.
    Rows keep their merge order keys, so any version can be merged again, and
    merging the same reports twice changes nothing.  :meth:`expire` removes
    versions this object wrote that newer ones have replaced.
    """

    def __init__(self, spark: SparkSession, path: str, fold_after: int = 100):
        self.spark = spark
        self.path = path
        self.changes = path.rstrip("/") + "_changes"
        self.fold_after = fold_after
        self.written: list[int] = []

    def latest_version(self) -> int | None:
        return max(folder_values(self.spark, self.path, "v"), default=None)

    def read(self) -> DataFrame | None:
        """The table with all changes merged, or None before the first version."""
        version = self.latest_version()
        if version is None:
            return None
        whole = D.device_state_from_table(self.spark.read.parquet(f"{self.path}/v={version}"))
        if version not in folder_values(self.spark, self.changes, "v"):
            return whole
        return D.merge_devices(whole, self.spark.read.schema(whole.schema).parquet(f"{self.changes}/v={version}"), keep_order=True)

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        overwrite_partitions(df.withColumn("v", F.lit(version).cast("bigint")), self.path, "v")
        self.written.append(version)

    def add(self, changes: DataFrame) -> None:
        """Merge ``changes``, a row per device, into the table."""
        version = self.latest_version()
        (changes.withColumn("v", F.lit(version).cast("bigint")).write.mode("append").partitionBy("v").parquet(self.changes))
        folder, fs = _fs(self.spark, f"{self.changes}/v={version}")
        if fs.exists(folder) and len(fs.listStatus(folder)) > self.fold_after:
            self.write(self.read())

    def expire(self, keep: int = 2) -> None:
        """Delete versions written by this object, with their changes, except the
        newest ``keep`` versions of the table."""
        newest = sorted(folder_values(self.spark, self.path, "v"))[-keep:]
        for v in [v for v in self.written if v not in newest]:
            remove(self.spark, f"{self.path}/v={v}")
            remove(self.spark, f"{self.changes}/v={v}")
            self.written.remove(v)
