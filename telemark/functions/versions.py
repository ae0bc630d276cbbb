"""Dotted version numbers compared group by group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VERSION = "^[0-9]+(\\.[0-9]+)*\\z"


def is_version(v: Column) -> Column:
    """True for dot-separated groups of ASCII digits (``1``, ``1.10.0``)."""
    return F.coalesce(v.rlike(_VERSION), F.lit(False))


def version_key(v: Column) -> Column:
    """Orderable key of a version, or NULL when ``v`` is not a version.

    The key is the array of numeric groups up to the last non-zero one.
    Arrays compare element by element and a prefix sorts first, so ``1.2``
    equals ``1.2.0`` and ``1.10.0`` is above ``1.2.3``.  Groups are
    DECIMAL(38,0), so long digit runs never overflow.
    """
    groups = F.transform(F.split(v, "\\."), lambda g: g.cast("decimal(38,0)"))
    last_nonzero = F.aggregate(
        F.sequence(F.lit(1), F.size(groups)),
        F.lit(0),
        lambda acc, i: F.when(F.element_at(groups, i) != 0, i).otherwise(acc),
    )
    trimmed = F.when(last_nonzero == 0, F.array().cast("array<decimal(38,0)>")).otherwise(
        F.slice(groups, 1, last_nonzero)
    )
    return F.when(is_version(v), trimmed)
