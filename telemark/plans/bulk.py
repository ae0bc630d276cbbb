"""All-or-nothing archive loads, one per 30-second batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.functions import json as J
from telemark.functions.time import batch_of
from telemark.operators.frames import evaluate_once, one_per_seq
from telemark.sinks.tables import append_lines


def archive_all_or_nothing(spark: SparkSession, lines: DataFrame, archive_path: str,
                           seconds: int = S.BATCH_SECONDS) -> DataFrame:
    """Archive each batch only if every one of its lines parses.

    Lines are parsed once into a per-line frame written next to the archive;
    a per-batch aggregate decides which batches load, and a semi join on the
    batch keeps only their lines.  Returns ``batch, lines, bad, loaded, written``.
    """
    per_line = one_per_seq(evaluate_once(lines.select(
        "seq", "arrival_ts", "receiver", "value",
        batch_of(F.col("arrival_ts"), seconds).alias("batch"),
        J.parse_document(F.col("value")).isNotNull().alias("parsed"))).repartitionByRange("batch", "seq"))
    staged_path = archive_path.rstrip("/") + "_staged"
    per_line.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    outcome = (staged.groupBy("batch")
               .agg(F.count("*").alias("lines"), F.count(F.when(~F.col("parsed"), 1)).alias("bad"))
               .withColumn("loaded", F.col("bad") == 0))
    loaded = outcome.where("loaded").select("batch")
    rows = (staged.join(loaded, "batch", "left_semi")
            .select("batch", "seq", "arrival_ts", "receiver", F.col("value").alias("doc")))
    append_lines(rows, archive_path)
    return outcome.select("batch", "lines", "bad", "loaded",
                          F.when(F.col("loaded"), F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("written"))
