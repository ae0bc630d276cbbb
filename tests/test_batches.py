import datetime as dt
from collections import defaultdict

from telemark.operators import batches as B
from telemark.sources.tables import read_table

from .helpers import batch, epoch_seconds, lines_df, model_lines, report

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def test_alert_sequence(spark):
    def at(b, s):
        return T0 + dt.timedelta(seconds=30 * b + s)
    rows = [
        (1, at(0, 1), report("A", shutdown=2)), (2, at(0, 2), report("B", shutdown=2)),
        (3, at(1, 1), report("A", shutdown=2)), (4, at(1, 2), report("C", shutdown=3)),
        (5, at(2, 1), report("A", shutdown=1)), (6, at(2, 2), report("A")), (7, at(2, 3), '{"device":'),
        (8, at(3, 1), report("A", shutdown=9).replace('"productId": 1', '"productId": "x"')),
        (9, at(4, 1), report("A", shutdown=9, extra={"AppAnalytics": {"AppEQMode": True}})),
    ]
    lines = lines_df(spark, rows)
    totals = {r.batch: r.total for r in B.feature_totals(lines).collect()}
    base = batch(T0)
    assert [totals[base + 30 * i] for i in range(5)] == [4, 5, 1, 0, 9]
    alerts = {r.batch: r.total for r in B.threshold_alerts(lines).collect()}
    assert alerts == {base + 30: 5, base + 120: 9}
    running = {r.batch: r.running_lines for r in B.running_count(lines).collect()}
    assert [running[base + 30 * i] for i in range(5)] == [2, 4, 7, 8, 9]


def test_window_sums_match_model(spark, sf001):
    lines = read_table(spark, sf001, "report_lines")
    xs = model_lines(lines)
    per_slot_lines, per_slot_total = defaultdict(int), defaultdict(int)
    for x in xs:
        b = batch(x["ts"])
        per_slot_lines[b] += 1
        if x["device"] and x["dm"]:
            per_slot_total[b] += x["dm"]["CriticalTemperatureShutDown"] or 0
    sliding = {epoch_seconds(r.window_start): (r.lines, r.total) for r in B.sliding_shutdown_totals(lines).collect()}
    want = defaultdict(lambda: [0, 0])
    for b in per_slot_lines:
        for k in range(10):
            w = want[b - 30 * k]
            w[0] += per_slot_lines[b]
            w[1] += per_slot_total[b]
    assert sliding == {k: tuple(v) for k, v in want.items()}
    multi = {(r.batch, r.feature): r.total for r in B.multi_feature_alerts(
        lines, {"CriticalTemperatureShutDown": 4, "PowerBankUsage": 30, "AppEQMode": 60}).collect()}
    want_multi = {}
    sums = defaultdict(int)
    for x in xs:
        if not x["device"]:
            continue
        b = batch(x["ts"])
        if x["dm"]:
            sums[(b, "CriticalTemperatureShutDown")] += x["dm"]["CriticalTemperatureShutDown"] or 0
            sums[(b, "PowerBankUsage")] += x["dm"]["PowerBankUsage"] or 0
        if x["am"]:
            sums[(b, "AppEQMode")] += x["am"]["AppEQMode"] or 0
    limits = {"CriticalTemperatureShutDown": 4, "PowerBankUsage": 30, "AppEQMode": 60}
    want_multi = {k: v for k, v in sums.items() if v > limits[k[1]]}
    assert multi == want_multi
    summary = B.window_status_summary(lines).collect()
    assert sum(r.lines for r in summary) == len(xs)
    assert all(r.accepted + r.invalid_json + r.no_metrics == r.lines for r in summary)


def test_receiver_hourly_load(spark, sf001):
    lines = read_table(spark, sf001, "report_lines")
    xs = model_lines(lines)
    want = defaultdict(lambda: [0, 0])
    for x in xs:
        k = (epoch_seconds(x["ts"]) // 3600 * 3600, x["receiver"])
        want[k][0] += 1
        want[k][1] += x["status"]
    got = B.receiver_hourly_load(lines).collect()
    assert {(epoch_seconds(r.hour), r.receiver): [r.lines, r.accepted] for r in got} == dict(want)
    assert all(r.accepted + r.failed == r.lines for r in got)
