"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), nearest
first.  The index posts a vector under each pair of these pivots, so vectors
sharing two or more pivots meet in a posting list, where their cosine is
computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.llm.components import components
from telemark.llm.frames import group_starts, partitions, smallest_linked, stored, whole_groups

THRESHOLD = 0.98
PIVOTS = 512
NEAREST = 6
_BLOCK = 512


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Rows scaled to length 1; with ``width``, cut or filled up to that many components."""
    rows = [np.asarray(v, float) for v in vectors.to_pylist()]
    width = width or len(rows[0])
    if any(len(row) != width for row in rows):
        rows = [np.pad(row[:width], (0, max(0, width - len(row)))) for row in rows]
    table = np.stack(rows)
    table /= np.maximum(np.abs(table).max(axis=1, keepdims=True), 1e-300)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-300)


def pick_pivots(vectors: DataFrame, count: int = PIVOTS, apart: float = 0.8) -> np.ndarray:
    """Up to ``count`` reference points, no two with a cosine over ``apart``.

    They are picked from 4 * ``count`` rows of ``vectors`` (id, vector), taken
    in the order of a hash of the id.  Keeping them apart stops a dense group
    from filling its neighbourhood with pivots that its members order by chance.
    """
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(4 * count).select("vector").toArrow()["vector"]
    if not len(rows):
        return np.zeros((0, 1))
    candidates = _unit(rows, max(len(row) for row in rows.to_pylist()))
    picked = np.zeros((count, candidates.shape[1]))
    size = 0
    for candidate in candidates:
        if size < count and (size == 0 or (picked[:size] @ candidate).max() <= apart):
            picked[size] = candidate
            size += 1
    return picked[:size]


def posted(vectors: DataFrame, pivots: np.ndarray, nearest: int = NEAREST) -> DataFrame:
    """The index: ``id, group, first, second, pivots`` with one row for each pair
    of a vector's ``nearest`` pivots; ``pivots`` are all of them, ascending."""
    near = min(nearest, len(pivots))
    pairs = np.array([*combinations(range(near), 2)] or [(0, 0)])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (b.slice(i, 2000) for b in batches for i in range(0, b.num_rows, 2000)):
            likeness = _unit(rows["vector"], pivots.shape[1]) @ pivots.T
            order = np.sort(np.argpartition(-likeness, near - 1, axis=1)[:, :near], axis=1).astype(np.int32)
            repeat = np.repeat(np.arange(rows.num_rows), len(pairs))
            yield pa.RecordBatch.from_arrays(
                [rows["id"].take(repeat), rows["group"].take(repeat), pa.array(order[:, pairs[:, 0]].ravel()),
                 pa.array(order[:, pairs[:, 1]].ravel()), pa.array(list(order[repeat]), pa.list_(pa.int32()))],
                ["id", "group", "first", "second", "pivots"])

    return vectors.select("id", "group", "vector").mapInArrow(post, "id long, group long, first int, second int, pivots array<int>")


def _first_shared(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two smallest pivots that each pair of ascending pivot rows shares."""
    shared = (left[:, :, None] == right[:, None, :]).any(axis=2)
    row = np.arange(len(left))
    first = shared.argmax(axis=1)
    shared[row, first] = shared.sum(axis=1) == 1
    return left[row, first], left[row, shared.argmax(axis=1)]


def verified(lists: DataFrame, threshold: float) -> DataFrame:
    """``id, links, root`` for vectors with a partner in one cell of a posting list.

    A pair is counted only in the list of the two smallest pivots it shares,
    so sums over lists count it once; ``root`` is the smallest id tied to it.
    """
    keys = ["group", "first", "second", "low", "high"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, 20_000):
            starts = group_starts(table, keys)
            for start, end in zip(starts, [*starts[1:], table.num_rows]):
                if end - start < 2:
                    continue
                cell = table.slice(start, end - start)
                ids, block, copies = (cell[c].to_numpy() for c in ("id", "block", "copies"))
                unit, pivots = _unit(cell["vector"]), np.stack(cell["pivots"].to_numpy())
                left, right = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
                if cell["low"][0].as_py() != cell["high"][0].as_py():
                    across = block[left] != block[right]
                    left, right = left[across], right[across]
                first, second = _first_shared(pivots[left], pivots[right])
                own = (first == cell["first"][0].as_py()) & (second == cell["second"][0].as_py())
                links = np.bincount(left[own], copies[right[own]], len(ids)) + np.bincount(right[own], copies[left[own]], len(ids))
                root = smallest_linked(len(ids), left, right)
                tied = np.unique(np.concatenate([left, right]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[tied]), pa.array(links[tied].astype(np.int64)), pa.array(ids[root[tied]])], ["id", "links", "root"])

    return (lists.repartition(partitions(lists), *keys).sortWithinPartitions(*keys, "id")
            .mapInArrow(verify, "id long, links long, root long"))


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, pivots: int = PIVOTS, nearest: int = NEAREST) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``
    (vec_id, embedding, label).

    Vectors are linked when label and dimension are equal and the cosine is at
    least ``threshold``.  NULL labels, and vectors that are NULL, empty, zero
    or hold NULL or non-finite components, link with nothing.  Equal vectors
    are compared once and counted as often as they occur.  A posting list of
    any length is cut into blocks whose pairs are checked by separate tasks.
    """
    usable = _usable(F.col("embedding")) & F.col("label").isNotNull()
    same = [F.when(usable, F.xxhash64(F.lit(salt), "label", "embedding")) for salt in (1, 2)]
    rows = stored(vectors.select(F.col("vec_id").cast("long"), "label", "embedding", same[0].alias("same"), same[1].alias("also")), "vectors")
    texts = stored(rows.where("same IS NOT NULL").groupBy("same", "also").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector"),
        F.first(F.xxhash64("label", F.size("embedding"))).alias("group")), "distinct-vectors")
    index = stored(posted(texts, pick_pivots(texts, pivots), nearest), "pivot-lists")
    lengths = index.groupBy("group", "first", "second").count().where("count > 1")
    blocks = F.ceil(F.col("count") / _BLOCK).cast("int")
    lists = (index.join(lengths, ["group", "first", "second"])
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .join(texts.select("id", "copies", "vector"), "id"))
    found = stored(verified(lists, threshold), "vector-links")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (texts.select("same", "also", "id", "copies").join(links, "id", "left")
               .join(roots, F.col("id") == F.col("node"), "left")
               .select("same", "also", F.coalesce("root", "id").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, ["same", "also"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
