import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemark.operators import devices as D
from telemark.operators import reports as R

from .helpers import lines_df, report

T0 = dt.datetime(2026, 3, 2)

# Made-up device reports: a few devices, colours and versions, arrival times
# that may disagree with delivery order.
reports = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from(["red", "blue", "green"]),
              st.sampled_from(["1.0", "1.1", "1.2"]), st.integers(0, 600)),
    min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reports, cuts=st.lists(st.integers(1, 11), max_size=3))
def test_any_split_gives_the_same_device_table(spark, rows, cuts):
    lines = lines_df(spark, [(i + 1, T0 + dt.timedelta(seconds=s), report(m, c, v))
                             for i, (m, c, v, s) in enumerate(rows)])
    known = spark.createDataFrame([("A", 9, "product-9", 9, "stored", "0.9", "0.9", T0, T0)],
                                  ",".join(f"{c} {t}" for c, t in zip(
                                      D.DEVICE_TABLE, ["string", "int", "string", "int", "string", "string",
                                                       "string", "timestamp", "timestamp"])))
    whole = sorted(map(tuple, D.upsert_devices(lines, known).collect()))
    bounds = sorted({0, len(rows), *[c for c in cuts if c < len(rows)]})
    state = D.device_state_from_table(known)
    # Merge the parts last-first: the result must not depend on merge order.
    for lo, hi in reversed(list(zip(bounds, bounds[1:]))):
        part = lines.where(F.col("seq").between(lo + 1, hi))
        state = D.merge_devices(state, D.device_state_from_reports(R.extract_devices(part)), keep_order=True)
    assert sorted(map(tuple, state.select(*D.DEVICE_TABLE).collect())) == whole


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(max_size=30), min_size=1, max_size=8))
def test_every_line_gets_one_status(spark, texts):
    # Arbitrary made-up text lines, most of them not JSON.
    lines = lines_df(spark, [(i + 1, T0, t) for i, t in enumerate(texts)])
    status = R.record_status(lines).collect()
    assert sorted(r.seq for r in status) == list(range(1, len(texts) + 1))
    assert all(r.status in (0, 1) for r in status)
