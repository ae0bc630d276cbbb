"""Forecast of temperature shutdowns: right on average, and learned from earlier days only."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from telemark.operators.forecast import forecast_shutdowns

from .helpers import lines_df, report


def test_risks_beat_the_overall_share(spark, data_dir):
    rows = forecast_shutdowns(spark.read.parquet(data_dir + "/sf0.1/report_lines.parquet")).collect()
    share = sum(row["happened"] for row in rows) / len(rows)
    assert len(rows) == len({row["macAddress"] for row in rows}) >= 1000
    assert sum((row["risk"] - row["happened"]) ** 2 for row in rows) / len(rows) <= 0.9 * share * (1 - share)
    assert abs(sum(row["risk"] for row in rows) / len(rows) - share) <= 0.05


def test_later_lines_order_and_copies_change_no_risk(spark, sf001):
    lines = spark.read.parquet(sf001 + "/report_lines.parquet")
    day = date(2026, 3, 6)
    risks = {row["macAddress"]: row["risk"] for row in forecast_shutdowns(lines, day).collect()}
    before = lines.where(F.col("arrival_ts") < F.lit(day))
    got = forecast_shutdowns(before.union(before).orderBy(F.rand(1)), day).collect()
    assert {row["macAddress"]: row["risk"] for row in got} == risks and not any(row["happened"] for row in got)


def test_one_day_of_history(spark):
    start = datetime(2026, 3, 2, 10)
    lines = lines_df(spark, [(1, start, report("a", shutdown=1)), (2, start, report("b")), (3, start + timedelta(days=1), report("b", shutdown=2)),
                             (4, start + timedelta(days=1), report("new", shutdown=2))])
    assert sorted(map(tuple, forecast_shutdowns(lines).collect())) == [("a", 0.5, False), ("b", 0.5, True)]
    assert forecast_shutdowns(lines.where("seq < 3")).isEmpty() and forecast_shutdowns(lines.where("seq < 0")).isEmpty()
