"""Setting-change logs gathered per profile.

The log holds ``(profile_id, seq, setting, value)``; rows that share ``seq``
are copies.  Grouping keys are (profile, setting) first, so the heaviest
profile is spread over its settings and partial aggregation keeps shuffles
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.operators.frames import one_per_seq


def _value_json(v: Column) -> Column:
    return F.coalesce(v.cast("string"), F.lit("null"))


def _key_json(k: Column) -> Column:
    # JSON string literal of a key, escaped by Spark's JSON writer.
    text = F.to_json(F.array(k))
    return F.substring(text, 2, F.length(text) - 2)


def _histories(changes: DataFrame) -> DataFrame:
    """``profile_id, setting, changes, values``: the values in ``seq`` order."""
    one = one_per_seq(changes.select("profile_id", "seq", "setting", "value"))
    return one.groupBy("profile_id", "setting").agg(
        F.count("*").alias("changes"),
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "value"))), lambda s: s["value"]).alias("values"))


def _array_json(values: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(F.transform(values, _value_json), ","), F.lit("]"))


def _documents(hist: DataFrame, entry: Column) -> DataFrame:
    return (hist.groupBy("profile_id")
            .agg(F.array_join(F.array_sort(F.collect_list(entry)), ",").alias("body"))
            .select("profile_id", F.concat(F.lit("{"), F.col("body"), F.lit("}")).alias("doc")))


def collect_documents(changes: DataFrame) -> DataFrame:
    """One JSON object per profile: a setting changed once keeps its value,
    one changed more often maps to the array of its values in order."""
    hist = _histories(changes)
    value = F.when(F.col("changes") == 1, _value_json(F.col("values")[0])).otherwise(_array_json(F.col("values")))
    return _documents(hist, F.concat(_key_json(F.col("setting")), F.lit(":"), value))


def collect_documents_append(changes: DataFrame) -> DataFrame:
    """One JSON object per profile; every setting maps to the array of its values."""
    hist = _histories(changes)
    return _documents(hist, F.concat(_key_json(F.col("setting")), F.lit(":"), _array_json(F.col("values"))))


def collect_documents_increment(changes: DataFrame) -> DataFrame:
    """Number of changes per (profile, setting)."""
    one = one_per_seq(changes.select("profile_id", "seq", "setting"))
    return one.groupBy("profile_id", "setting").agg(F.count("*").alias("changes"))


def collect_documents_join(changes: DataFrame, separator: str = ",") -> DataFrame:
    """Per (profile, setting), the values in order as JSON joined by ``separator``."""
    hist = _histories(changes)
    return hist.select("profile_id", "setting",
                       F.array_join(F.transform(F.col("values"), _value_json), separator).alias("history"))


def latest_settings(changes: DataFrame) -> DataFrame:
    """Each profile's current value of every setting, and the change that set it."""
    one = one_per_seq(changes.select("profile_id", "seq", "setting", "value"))
    return one.groupBy("profile_id", "setting").agg(
        F.max_by(F.struct("value"), F.col("seq"))["value"].alias("value"),
        F.max("seq").alias("changed_seq"))
