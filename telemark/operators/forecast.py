"""Forecast which devices will shut down from heat on the coming day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark import spec as S
from telemark.functions.time import utc_day
from telemark.operators import reports as R
from telemark.operators.frames import materialize

# Weight, in device days, of the overall rate in the rate of one level of activity.
_PRIOR_DAYS = 4


def forecast_shutdowns(lines: DataFrame, day: date | None = None, look_back: int = 28, feature: str = S.ALERT_FEATURE,
                       spec: S.ReportSpec = S.DEFAULT_SPEC) -> DataFrame:
    """``macAddress, risk, happened``: the chance that a device's ``feature`` sums to more than 0 on ``day``.

    Covers the devices that reported in the ``look_back`` days before ``day``, by
    default the last day with reports.  Busy devices shut down on more days than
    quiet ones, so devices are grouped by their reports per day so far, and a
    group's risk is the share of its earlier days with a shutdown.  Only days before ``day``
    are learned from.  All sums are of whole numbers, so neither order nor
    repeated rows change a risk.
    """
    facts = R.extract_device_metrics(lines, spec).withColumn("day", utc_day(F.col("arrival_ts")))
    days = materialize(facts.groupBy("macAddress", "day").agg(
        F.count("*").alias("reports"), (F.coalesce(F.sum(feature), F.lit(0)) > 0).alias("happened")))
    day = day or days.agg(F.max("day")).first()[0]
    past = days.where((F.col("day") < F.lit(day)) & (F.col("day") >= F.date_sub(F.lit(day), look_back)))
    first, usual = past.agg(F.min("day"), F.avg(F.col("happened").cast("int"))).first()
    # Every day since a device's first one counts, also those on which it was silent.
    every = past.groupBy("macAddress").agg(F.min("day").alias("since")).select(
        "macAddress", F.explode(F.sequence("since", F.lit(day))).alias("day"))
    earlier = Window.partitionBy("macAddress").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = F.sum("reports").over(earlier) / F.date_diff("day", F.lit(first))
    known = (every.join(days, ["macAddress", "day"], "left").withColumn("happened", F.coalesce("happened", F.lit(False)))
             .withColumn("level", F.floor(2 * F.log2(per_day + 0.1))).where("level IS NOT NULL"))
    rates = known.where(F.col("day") < F.lit(day)).groupBy("level").agg(
        ((F.count_if("happened") + _PRIOR_DAYS * F.lit(usual)) / (F.count("*") + _PRIOR_DAYS)).alias("risk"))
    return (known.where(F.col("day") == F.lit(day)).join(rates, "level", "left")
            .select("macAddress", F.coalesce("risk", F.lit(usual)).alias("risk"), "happened"))
