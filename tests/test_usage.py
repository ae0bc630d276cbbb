from collections import defaultdict

from telemark import spec as S
from telemark.operators import devices as D
from telemark.sources.tables import read_table

from .helpers import model_lines


def test_firmware_rollout_matches_model(spark, sf001):
    import datetime as dt
    lines = read_table(spark, sf001, "report_lines")
    known = read_table(spark, sf001, "known_devices")
    xs = sorted((x for x in model_lines(lines) if x["device"]), key=lambda x: (x["ts"], x["seq"]))
    days = sorted({x["ts"].date() for x in xs})
    product_of = {r.macAddress: r.productId for r in D.upsert_devices(lines, known).collect()}
    stored = {r.macAddress: r.FirmwareVersion for r in known.collect()}
    want = {}
    day = days[0]
    while day <= days[-1]:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        version = dict(stored)
        for x in xs:
            if x["ts"] < end:
                version[x["device"]["macAddress"]] = x["device"]["FirmwareVersion"]
        counts = defaultdict(int)
        for mac, v in version.items():
            counts[(product_of[mac], v)] += 1
        for (p, v), n in counts.items():
            want[(day, p, v)] = n
        day += dt.timedelta(days=1)
    rows = D.firmware_rollout_by_day(lines, known).collect()
    assert {(r.day, r.productId, r.FirmwareVersion): r.devices for r in rows} == want
    totals = defaultdict(float)
    for r in rows:
        totals[(r.day, r.productId)] += r.share
    assert all(abs(t - 1) < 1e-9 for t in totals.values())
