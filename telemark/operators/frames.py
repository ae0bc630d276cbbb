"""Small DataFrame helpers used by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, carry: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Return ``df`` with its columns computed once, ahead of later filters.

    Catalyst pushes a filter below the projection that computes its column
    and copies the column's expression into the filter.  For columns derived
    from a JSON parse that means parsing twice.  A generator is a boundary
    that filters on its output cannot cross, so routing the row through a
    one-element ``inline`` keeps the parse in one place.  It stays inside
    whole-stage code generation.

    Columns named in ``carry`` pass beside the generator unchanged, so a
    partitioning on them (such as by delivery number) stays known to later
    operators.
    """
    passed = [c for c in df.columns if c in carry]
    computed = [c for c in df.columns if c not in carry]
    out = df.select(*passed, F.inline(F.array(F.struct(*[F.col(c) for c in computed]))))
    return out.select(*df.columns)


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per delivery number.

    Rows that share ``seq`` are whole copies, and every column here is a
    function of the row, so a distinct over the narrow projection equals a
    per-``seq`` deduplication.  It runs as a hash aggregate with map-side
    combining and shuffles only the projected columns, never the raw text.
    """
    return df.distinct()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    Used where a plan reads the same parsed rows in several branches:
    without it each branch would parse the lines again.  The checkpoint is
    reliable storage in the shared folder (``spark.checkpoint.dir``), so a
    lost executor does not lose it.
    """
    from telemark.workspace import shared_root
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
