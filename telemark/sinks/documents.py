"""Archive reports as nested documents in a format of the user's choice.

A document's keys are not known beforehand, so it is stored as a VARIANT:
JSON lines hold it as a nested object, Parquet as a variant column, and a
document store's connector takes it through the same writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions import json as J
from telemark.sinks.tables import SLICE, FileFormat, finish_replacement, read_slices, replace_batches

DOCUMENTS = "batch bigint, seq bigint, arrival_ts timestamp, receiver string, doc variant"

# By default JSON times stop at milliseconds.
JSON_LINES = FileFormat("json", {"compression": "gzip", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def archive_documents(rows: DataFrame, path: str, form: FileFormat = JSON_LINES, batches: DataFrame | None = None) -> None:
    """Write archived reports (batch, seq, arrival_ts, receiver, doc as text) as nested documents.

    ``batches`` (batch), by default those of ``rows``, hold exactly these
    documents afterwards, so writing a batch again leaves no duplicates.
    """
    parsed = rows.select("batch", "seq", "arrival_ts", "receiver", J.parse_document(F.col("doc")).alias("doc"))
    replace_batches(parsed, rows if batches is None else batches, path, DOCUMENTS, form)


def read_documents(spark: SparkSession, path: str, form: FileFormat = JSON_LINES) -> DataFrame:
    """The archive: ``batch, seq, arrival_ts, receiver`` and ``doc`` as JSON text."""
    finish_replacement(spark, path, form)
    return read_slices(spark, path, DOCUMENTS, form).drop(SLICE).withColumn("doc", J.json_text(F.col("doc")))
