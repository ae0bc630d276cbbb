import json

import pytest
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.operators import reports as R
from telemark.sources.tables import read_table

from . import model


def _lines_df(spark, values):
    rows = [(i + 1, "2026-03-02 00:00:00", "edge-test", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, ts string, receiver string, value string").select(
        "seq", F.to_timestamp("ts").alias("arrival_ts"), "receiver", "value")


BASE = {
    "device": {"macAddress": "02:00:00:00:00:01", "productId": 1, "productName": "product-1",
               "colorId": 2, "colorName": "color-2", "FirmwareVersion": "1.0", "AppVersion": "2.0"},
    "DeviceAnalytics": {"Broadcaster": 1, "Receiver": 2, "CriticalTemperatureShutDown": 3,
                        "PowerOnOffCount": 4, "EQSettings": 5, "PowerBankUsage": 6},
    "AppAnalytics": {"SpeakerMode_Stereo": 1, "SpeakerMode_Party": 2, "SpeakerMode_Single": 3,
                     "AppToneToggle": 4, "AppMFBMode": 5, "AppHFPToggle": 6, "AppEQMode": 7},
}


def _with(path, value, drop=False):
    doc = json.loads(json.dumps(BASE))
    node = doc
    for k in path[:-1]:
        node = node[k]
    if drop:
        node.pop(path[-1], None)
    else:
        node[path[-1]] = value
    return json.dumps(doc)


# Reports made up for the test: each changes the base report in one way.
CASES = [
    (json.dumps(BASE), (1, 1, 1), "NO_ERROR"),
    (_with(["extra"], {"x": 1}), (1, 1, 1), "NO_ERROR"),
    (_with(["DeviceAnalytics", "CriticalTemperatureShutDown"], None, drop=True), (1, 1, 1), "NO_ERROR"),
    (_with(["DeviceAnalytics", "CriticalTemperatureShutDown"], None), (1, 1, 1), "NO_ERROR"),
    (_with(["DeviceAnalytics", "Receiver"], "7"), (1, 1, 1), "NO_ERROR"),
    (_with(["DeviceAnalytics", "Receiver"], 7.9), (1, 1, 1), "NO_ERROR"),
    (_with(["device", "productName"], "Dune'o Bar"), (1, 1, 1), "NO_ERROR"),
    (_with(["AppAnalytics", "SpeakerMode"], {"Stereo": 9, "Party": None}), (1, 1, 1), "NO_ERROR"),
    (_with(["DeviceAnalytics", "Receiver"], True), (1, 0, 1), "INVALID_JSON"),
    (_with(["DeviceAnalytics", "Receiver"], "3.9"), (1, 0, 1), "INVALID_JSON"),
    (_with(["DeviceAnalytics", "Receiver"], " 7"), (1, 0, 1), "INVALID_JSON"),
    (_with(["DeviceAnalytics", "Receiver"], 4294967297), (1, 0, 1), "INVALID_JSON"),
    (_with(["DeviceAnalytics", "EQSettings"], {"Indoor": 1, "Outdoor": 2}), (1, 0, 1), "INVALID_JSON"),
    (_with(["DeviceAnalytics"], None, drop=True), (1, 0, 1), "INVALID_JSON"),
    (_with(["DeviceAnalytics"], None), (1, 0, 1), "INVALID_JSON"),
    (_with(["DeviceAnalytics"], {}), (1, 0, 1), "NO_METRICS"),
    (_with(["AppAnalytics", "SpeakerMode"], 5), (1, 1, 0), "INVALID_JSON"),
    (_with(["device", "macAddress"], None, drop=True), (0, 0, 0), "INVALID_JSON"),
    (_with(["device", "AppVersion"], 2), (0, 0, 0), "INVALID_JSON"),
    ("", (0, 0, 0), "INVALID_JSON"),
    ("   ", (0, 0, 0), "INVALID_JSON"),
    ('{"device":', (0, 0, 0), "INVALID_JSON"),
    ("[1, 2]", (0, 0, 0), "INVALID_JSON"),
    ('{"a": 1, "a": 2}', (0, 0, 0), "INVALID_JSON"),
    ("{'a': 1}", (0, 0, 0), "INVALID_JSON"),
    ('{"a": 1,}', (0, 0, 0), "INVALID_JSON"),
    (json.dumps(BASE) + " trailing", (0, 0, 0), "INVALID_JSON"),
    (json.dumps(BASE) + "]", (0, 0, 0), "INVALID_JSON"),
    (json.dumps(BASE) + "}", (0, 0, 0), "INVALID_JSON"),
    (json.dumps(BASE) + ", {}", (0, 0, 0), "INVALID_JSON"),
    ("\t" + json.dumps(BASE) + " \r\n", (1, 1, 1), "NO_ERROR"),
]


def test_validation_cases(spark):
    texts = [c[0] for c in CASES]
    df = _lines_df(spark, texts)
    status = {r.seq: r for r in R.record_status(df).collect()}
    devs = {r.seq for r in R.extract_devices(df).collect()}
    dms = {r.seq for r in R.extract_device_metrics(df).collect()}
    ams = {r.seq: r for r in R.extract_app_metrics(df).collect()}
    for i, (text, (d, m, a), error) in enumerate(CASES, start=1):
        assert status[i].error == error, (text, status[i])
        assert (i in devs) == bool(d), text
        assert (i in dms) == bool(m), text
        assert (i in ams) == bool(a), text
    # SpeakerMode {"Stereo": 9, "Party": null} overrides Stereo only.
    row = ams[8]
    assert (row.SpeakerMode_Stereo, row.SpeakerMode_Party, row.SpeakerMode_Single) == (9, 2, 3)


def test_bad_flat_value_rejects_even_when_overridden(spark):
    text = _with(["AppAnalytics", "SpeakerMode_Stereo"], "x")
    doc = json.loads(text)
    doc["AppAnalytics"]["SpeakerMode"] = {"Stereo": 9}
    df = _lines_df(spark, [json.dumps(doc)])
    assert R.extract_app_metrics(df).count() == 0
    assert R.record_status(df).first().app_metrics_error == "INVALID_JSON"


def test_device_section_name_is_configurable(spark):
    doc = json.loads(json.dumps(BASE))
    doc["deviceInfo"] = doc.pop("device")
    df = _lines_df(spark, [json.dumps(doc)])
    spec = S.ReportSpec(device_section="deviceInfo")
    assert R.extract_devices(df, spec).count() == 1
    assert R.extract_devices(df).count() == 0


@pytest.mark.parametrize("table_dir", ["sf001", "odd_dir"])
def test_matches_model_on_stored_lines(spark, request, table_dir):
    root = request.getfixturevalue(table_dir)
    lines = read_table(spark, root, "report_lines")
    expected = {}
    for r in lines.select("seq", "value").distinct().collect():
        expected[r.seq] = model.status(r.value)
    got = {r.seq: r for r in R.record_status(lines).collect()}
    assert set(got) == set(expected)
    for seq, e in expected.items():
        g = got[seq]
        assert (g.error, g.status, g.device_error, g.device_metrics_error, g.app_metrics_error) == (
            e["error"], e["status"], e["device_error"], e["device_metrics_error"], e["app_metrics_error"]), seq
        assert json.loads(g.ack) == {"Status": e["status"], "cmd": S.ACK_COMMAND}
    devs = {r.seq: r.asDict() for r in R.extract_devices(lines).collect()}
    assert set(devs) == {s for s, e in expected.items() if e["device"] is not None}
    for seq, row in devs.items():
        assert {f: row[f] for f in S.DEVICE_FIELDS} == expected[seq]["device"]
    dms = {r.seq: r.asDict() for r in R.extract_device_metrics(lines).collect()}
    want_dm = {s for s, e in expected.items() if e["device"] is not None and e["dm"] is not None}
    assert set(dms) == want_dm
    for seq in want_dm:
        assert {c: dms[seq][c] for c in S.DEVICE_COUNTERS} == expected[seq]["dm"]
    ams = {r.seq: r.asDict() for r in R.extract_app_metrics(lines).collect()}
    want_am = {s for s, e in expected.items() if e["device"] is not None and e["am"] is not None}
    assert set(ams) == want_am
    for seq in want_am:
        assert {c: ams[seq][c] for c in S.APP_COUNTERS} == expected[seq]["am"]
    parsed = {r.seq: r.parsed for r in R.parse_reports(lines).collect()}
    assert parsed == {s: e["parsed"] for s, e in expected.items()}


def test_mistyped_counters_match_model(spark, sf001):
    from collections import defaultdict

    from telemark.operators import quality as Q
    lines = read_table(spark, sf001, "report_lines")
    want = defaultdict(lambda: [0, 0, 0])
    for r in lines.select("seq", "value").distinct().collect():
        d = model.parse(r.value)
        if d is None:
            continue
        items = []
        for sec, counters in (("DeviceAnalytics", S.DEVICE_COUNTERS), ("AppAnalytics", S.APP_COUNTERS)):
            if isinstance(d.get(sec), dict):
                items += [((sec, c), d[sec].get(c)) for c in counters]
        app = d.get("AppAnalytics")
        if isinstance(app, dict) and isinstance(app.get("SpeakerMode"), dict):
            items += [(("AppAnalytics", "SpeakerMode/" + k), app["SpeakerMode"].get(k))
                      for k in ("Stereo", "Party", "Single")]
        for key, x in items:
            if x is None:
                continue
            w = want[key]
            w[0] += 1
            v = model.valid_int(x)
            if v is model.INVALID:
                w[1] += 1
            elif not (isinstance(x, int) and not isinstance(x, bool)):
                w[2] += 1
    got = {(r.section, r.counter): (r.present, r.invalid, r.converted)
           for r in Q.mistyped_counter_values(lines).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}


def test_key_profiles_match_model(spark, sf001):
    from collections import defaultdict

    from telemark.operators import quality as Q

    def kind(x):
        if x is None:
            return "null"
        if isinstance(x, bool):
            return "boolean"
        if isinstance(x, int):
            return "integer"
        if isinstance(x, str):
            return "string"
        if isinstance(x, dict):
            return "object"
        if isinstance(x, list):
            return "array"
        return "number"

    def esc(k):
        return k.replace("~", "~0").replace("/", "~1")

    lines = read_table(spark, sf001, "report_lines")
    want = defaultdict(lambda: [0, 0, set()])
    unknown = defaultdict(int)
    known = S.DEFAULT_SPEC.known_keys()
    for r in lines.select("seq", "value").distinct().collect():
        d = model.parse(r.value)
        if d is None:
            continue
        for k, v in d.items():
            paths = [("/" + esc(k), v, None, k)]
            if isinstance(v, dict):
                paths += [("/" + esc(k) + "/" + esc(k2), v2, k, k2) for k2, v2 in v.items()]
            for path, x, parent, key in paths:
                w = want[path]
                w[0] += 1
                if x is None:
                    w[1] += 1
                else:
                    w[2].add(kind(x))
                if (parent is None and key not in known[""]) or (
                        parent in S.DEFAULT_SPEC.sections and key not in known[parent]):
                    unknown[path] += 1
    got = {r.path: (r.present, r.nulls, list(r.types)) for r in Q.report_key_profile(lines).collect()}
    assert got == {k: (a, b, sorted(c)) for k, (a, b, c) in want.items()}
    assert {r.path: r.lines for r in Q.unknown_report_keys(lines).collect()} == dict(unknown)
