import datetime as dt

from pyspark.sql import functions as F

from telemark.functions.versions import version_key
from telemark.operators import devices as D
from telemark.sources.tables import read_table

from .helpers import lines_df, model_lines, report

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _sequence(spark):
    rows = [
        (1, T0, report("A", "red", "1.0", "2.0")),
        (2, T0 + dt.timedelta(seconds=10), report("B", "blue", "1.0", "2.0")),
        (3, T0 + dt.timedelta(seconds=40), report("A", "green", "1.2", "2.1")),
        (4, T0 + dt.timedelta(seconds=70), report("A", "black", "1.1", "2.2")),
    ]
    return lines_df(spark, rows)


def _empty_known(spark):
    return spark.createDataFrame([], "macAddress string, productId int, productName string, colorId int, "
                                     "colorName string, FirmwareVersion string, AppVersion string, "
                                     "first_seen timestamp, last_seen timestamp")


def test_upsert_sequence_first_wins_and_last_wins(spark):
    out = {r.macAddress: r for r in D.upsert_devices(_sequence(spark), _empty_known(spark)).collect()}
    assert (out["A"].colorName, out["A"].FirmwareVersion, out["A"].AppVersion) == ("red", "1.1", "2.2")
    assert (out["B"].colorName, out["B"].FirmwareVersion, out["B"].AppVersion) == ("blue", "1.0", "2.0")
    assert out["A"].first_seen == T0 and out["A"].last_seen == T0 + dt.timedelta(seconds=70)


def test_merge_is_independent_of_batching(spark):
    from telemark.operators import reports as R
    lines = _sequence(spark)
    known = _empty_known(spark)
    whole = D.merge_devices(D.device_state_from_table(known),
                            D.device_state_from_reports(R.extract_devices(lines)))
    expected = sorted(map(tuple, whole.collect()))
    for split in ([1, 2], [3], [4]), ([4], [1, 3], [2]), ([2, 4], [1, 3]):
        state = D.device_state_from_table(known)
        for part in split:
            reports = R.extract_devices(lines.where(F.col("seq").isin(part)))
            state = D.merge_devices(state, D.device_state_from_reports(reports), keep_order=True)
        got = sorted(map(tuple, state.select(*D.DEVICE_TABLE).collect()))
        assert got == expected, split


def test_upsert_matches_model(spark, sf001):
    lines = read_table(spark, sf001, "report_lines")
    known = read_table(spark, sf001, "known_devices")
    expected = {r.macAddress: r.asDict() for r in known.collect()}
    stored = set(expected)
    reports = sorted((x for x in model_lines(lines) if x["device"]), key=lambda x: (x["ts"], x["seq"]))
    for x in reports:
        d, mac = x["device"], x["device"]["macAddress"]
        if mac not in expected:
            expected[mac] = {**d, "first_seen": x["ts"], "last_seen": x["ts"]}
        row = expected[mac]
        row["FirmwareVersion"], row["AppVersion"], row["last_seen"] = d["FirmwareVersion"], d["AppVersion"], x["ts"]
    got = {r.macAddress: r.asDict() for r in D.upsert_devices(lines, known).collect()}
    assert set(got) == set(expected)
    for mac, row in expected.items():
        assert got[mac] == row, (mac, mac in stored)
    silent = {r.macAddress for r in D.silent_devices(lines, known).collect()}
    reported = {x["device"]["macAddress"] for x in reports}
    assert silent == stored - reported
    classified = {r.macAddress: r.known for r in D.classify_devices(lines, known).collect()}
    assert classified == {m: m in stored for m in reported}


def test_snapshots_end_at_upsert_rows(spark, sf001):
    lines = read_table(spark, sf001, "report_lines")
    known = read_table(spark, sf001, "known_devices")
    snaps = D.device_snapshots(lines, known)
    last = snaps.groupBy("macAddress").agg(F.max("batch").alias("batch"))
    final = snaps.join(last, ["macAddress", "batch"]).drop("batch")
    upsert = D.upsert_devices(lines, known).join(final.select("macAddress"), "macAddress")
    assert final.select(*upsert.columns).exceptAll(upsert).isEmpty()
    assert upsert.exceptAll(final.select(*upsert.columns)).isEmpty()


def _version(v):
    import re
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)*", v or ""):
        return None
    parts = [int(p) for p in v.split(".")]
    while parts and parts[-1] == 0:
        parts.pop()
    return parts


def test_version_key_order(spark):
    pairs = [("1.10.0", "1.2.3", 1), ("1.2", "1.2.0", 0), ("2", "10", -1), ("1.0.1", "1", 1)]
    df = spark.createDataFrame(pairs, "a string, b string, c int")
    rows = df.select((version_key(F.col("a")) > version_key(F.col("b"))).alias("gt"),
                     (version_key(F.col("a")) == version_key(F.col("b"))).alias("eq"), "c").collect()
    for r in rows:
        assert (r.c == 1) == r.gt and (r.c == 0) == r.eq
    assert spark.range(1).select(version_key(F.lit("1.x")).isNull()).first()[0]
