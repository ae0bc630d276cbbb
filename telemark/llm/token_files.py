"""Token-id files in patched frame-of-reference blocks.

Ids are written in blocks of 128.  A block stores its smallest id, the
differences to it packed at the width that holds nine in ten of them, and the
others in an exception list; an index holds where each block starts.  A
file's rows are chunks of whole documents with that index and the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.llm.frames import partitions, shuffles_dropped
from telemark.llm.tokens import encoder

BLOCK = 128
PERCENTILE = 0.9
END = 2
_CHUNK = 1 << 18
_INDEX = np.dtype([("start", "<u4"), ("low", "<u4"), ("width", "u1"), ("exceptions", "u1")])
FILE = "shard int, first long, doc_ids array<long>, lengths array<long>, n_ids long, index binary, blocks binary"


def _number(width: int) -> np.dtype:
    """The narrowest type that holds numbers of ``width`` bits."""
    return np.dtype("<u2" if width <= 16 else "<u4")


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes]:
    """``index, blocks`` of unsigned 32-bit ids; the last block is filled up with its last id."""
    count = -(-len(ids) // BLOCK)
    rows = np.concatenate([ids, np.full(count * BLOCK - len(ids), ids[-1] if len(ids) else 0)]).astype(np.int64).reshape(count, BLOCK)
    low = rows.min(axis=1)
    rest = rows - low[:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    width = np.partition(bits, int(PERCENTILE * (BLOCK - 1)), axis=1)[:, int(PERCENTILE * (BLOCK - 1))]
    odd_row, odd_at = np.nonzero(bits > width[:, None])
    odd = np.bincount(odd_row, minlength=count)
    size = width.astype(np.int64) * BLOCK // 8 + 5 * odd
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        at = np.flatnonzero(width == w)
        kind = _number(w)
        bits = np.unpackbits(rest[at].astype(kind).view(np.uint8), axis=1, bitorder="little").reshape(len(at), BLOCK, -1)
        packed = np.packbits(bits[:, :, :w].reshape(len(at), -1), axis=1)
        out[start[at][:, None] + np.arange(packed.shape[1])] = packed
    if len(odd_row):
        # An exception is its place in the block and its whole difference.
        nth = np.arange(len(odd_row)) - (np.cumsum(odd) - odd)[odd_row]
        place = start[odd_row] + width[odd_row].astype(np.int64) * BLOCK // 8 + 5 * nth
        out[place] = odd_at
        out[place[:, None] + np.arange(1, 5)] = rest[odd_row, odd_at].astype("<u4").view(np.uint8).reshape(-1, 4)
    index = np.zeros(count, _INDEX)
    index["start"], index["low"], index["width"], index["exceptions"] = start, low, width, odd
    return index.tobytes(), out.tobytes()


def unpack_ids(index: bytes, blocks: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of blocks ``first`` to ``last`` (exclusive; all by default) as unsigned 32-bit."""
    heads = np.frombuffer(index, _INDEX)[first:last]
    data = np.frombuffer(blocks, np.uint8)
    start, width = heads["start"].astype(np.int64), heads["width"].astype(np.int64)
    rest = np.zeros((len(heads), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        at = np.flatnonzero(width == w)
        bits = np.unpackbits(data[start[at][:, None] + np.arange(w * BLOCK // 8)], axis=1).reshape(len(at), BLOCK, w)
        kind = _number(w)
        wide = np.zeros((len(at), BLOCK, 8 * kind.itemsize), np.uint8)
        wide[:, :, :w] = bits
        rest[at] = np.packbits(wide.reshape(len(at), -1), axis=1, bitorder="little").view(kind)
    odd = heads["exceptions"].astype(np.int64)
    if odd.any():
        row = np.repeat(np.arange(len(heads)), odd)
        nth = np.arange(len(row)) - (np.cumsum(odd) - odd)[row]
        place = start[row] + width[row] * BLOCK // 8 + 5 * nth
        rest[row, data[place]] = data[place[:, None] + np.arange(1, 5)].copy().view("<u4")[:, 0]
    return (rest + heads["low"][:, None]).ravel()


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end: int = END) -> None:
    """Tokenize ``docs`` (doc_id, text) and write all ids to ``path`` in ascending doc_id.

    Each document is its ids and one ``end``.  NULL texts are empty.  Rows that
    share a doc_id are written one after the other in text order, NULL ids first.
    """
    last = end.to_bytes(4, "little")
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
    names = [field.split()[0] for field in FILE.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, first = encoder(vocabulary).encode, TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, bytes]] = []

        def chunk() -> pa.RecordBatch:
            nonlocal first
            ids = np.frombuffer(b"".join(data for _, data in held), "<u4")
            row = [shard, first, [doc for doc, _ in held], [len(data) // 4 for _, data in held], len(ids), *pack_ids(ids)]
            first += len(ids)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)], names)

        size = 0
        for rows in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), encode(rows["text"].to_pylist())):
                held.append((doc_id, ids + last))
                size += len(ids) // 4 + 1
                if size >= _CHUNK:
                    yield chunk()
                    size = 0
        if held:
            yield chunk()

    with shuffles_dropped(docs.sparkSession):
        (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
         .repartitionByRange(partitions(docs), "doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(write, FILE).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file in its order: ``doc_id, start`` (ids of all
    documents before it), ``n_tokens, ids_crc32`` and ``ids`` (32-bit little-endian)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                ids = unpack_ids(row["index"], row["blocks"])[:row["n_ids"]].astype("<u4").tobytes()
                bounds = [*accumulate(row["lengths"], initial=0)]
                parts = [ids[4 * a:4 * b] for a, b in zip(bounds, bounds[1:])]
                before = row["before"] + row["first"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([before + a for a in bounds[:-1]], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array([crc32(part) for part in parts], pa.int64()),
                     pa.array(parts, pa.binary())], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    files = spark.read.schema(FILE).parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = shards.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    # One row per task that wrote a shard, whatever the shards hold.
    return files.join(F.broadcast(before), "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
