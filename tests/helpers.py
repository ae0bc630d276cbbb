"""Shared helpers for tests: made-up report lines and model runs over tables."""

from __future__ import annotations

import calendar
import json

from pyspark.sql import functions as F

from . import model

# Timestamps in tests are naive and mean UTC, as Spark returns them in a UTC session.


def report(mac, color="red", fw="1.0", app="2.0", product=1, shutdown=None, extra=None):
    """A made-up report for tests."""
    doc = {
        "device": {"macAddress": mac, "productId": product, "productName": f"product-{product}",
                   "colorId": 1, "colorName": color, "FirmwareVersion": fw, "AppVersion": app},
        "DeviceAnalytics": {"Broadcaster": 1},
        "AppAnalytics": {"AppEQMode": 1},
    }
    if shutdown is not None:
        doc["DeviceAnalytics"]["CriticalTemperatureShutDown"] = shutdown
    if extra:
        doc.update(extra)
    return json.dumps(doc)


def lines_df(spark, rows):
    """rows: (seq, datetime, value) -> a line table with receiver 'edge-test'."""
    data = [(s, t, "edge-test", v) for s, t, v in rows]
    return spark.createDataFrame(data, "seq bigint, arrival_ts timestamp, receiver string, value string")


def model_lines(lines_df):
    """Distinct lines with the model's verdicts: list of dicts."""
    out = []
    for r in lines_df.select("seq", "arrival_ts", "receiver", "value").distinct().collect():
        out.append({"seq": r.seq, "ts": r.arrival_ts, "receiver": r.receiver, **model.status(r.value)})
    return out


def epoch_seconds(ts):
    return calendar.timegm(ts.utctimetuple())


def batch(ts, seconds=30):
    return epoch_seconds(ts) // seconds * seconds
