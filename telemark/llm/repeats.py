"""Remove byte strings that an earlier document already holds.

Every 50-byte string contains an anchor, a short string picked by its hash, so
equal strings have equal anchors.  Anchors found in one place only are set
aside; around the others, all 50-byte suffixes are sorted (see ``suffixes``)
and equal neighbours compared by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from telemark.llm.frames import group_starts, partitions, stored, utf8, whole_groups, window_minima
from telemark.llm.suffixes import deep_shallow

LENGTH = 50
_ANCHOR = 16
_SCAN = 1 << 19
_GATHER = 1 << 20
_ROWS = 50_000
_LAST = (1 << 63) - 1
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _hashed(data: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the 16-byte strings at ``places`` of ``data``, or at all places."""
    words = np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))
    left, right = (words[:-8], words[8:]) if places is None else (words[places], words[places + 8])
    hashes = (left * _MIX[0]) ^ (right * _MIX[1])
    hashes ^= hashes >> np.uint64(31)
    hashes *= _MIX[0]
    return hashes


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cover all ``length``-byte strings of ``data`` by their anchors.

    Returns anchor hashes and places, and the first start and number of the
    consecutive strings each one covers.  A string's anchor is its 16-byte
    part with the lowest hash, the leftmost of equals.
    """
    hashes = _hashed(data)
    place = window_minima((hashes >> np.uint64(32)).astype(np.uint32), length - _ANCHOR + 1)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return hashes[place[first]].view(np.int64), place[first], first, np.diff(np.r_[first, len(place)])


def _batch_anchors(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, hash and packed position of all anchors of a batch of texts.

    A position packs the first start, the anchor's distance from it and the
    number of starts into one integer: ``start << 16 | distance << 8 | count << 1``.
    """
    found = []
    sizes = np.diff(offsets)
    for doc in np.flatnonzero(sizes >= LENGTH):
        text = data[offsets[doc]:offsets[doc + 1]]
        for begin in range(0, len(text) - LENGTH + 1, _SCAN):
            key, place, start, count = anchors(text[begin:begin + _SCAN + LENGTH - 1])
            found.append((np.full(len(key), doc), key, start + begin << 16 | place - start << 8 | count << 1))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _column(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary Arrow array without NULLs."""
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int32 if pa.types.is_binary(array.type) else np.int64)[array.offset:array.offset + len(array) + 1]
    return bounds, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def _spread(doc: np.ndarray) -> np.ndarray:
    """Keys that deal out rows which need no partner; a document's stay together, where they compress."""
    return ((doc.astype(np.uint64) + _MIX[0]) * _MIX[1]).view(np.int64)


def _cut_out(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``data`` one after the other, and where each ends.

    They are taken about a megabyte at a time, as the places of single bytes
    need eight times the memory of the bytes.
    """
    ends = np.cumsum(size)
    joined = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    first = 0
    while first < len(ends):
        low = ends[first] - size[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _GATHER)))
        part = slice(first, last)
        joined[low:ends[last - 1]] = data[np.repeat(begin[part] - (ends[part] - size[part]), size[part]) + np.arange(low, ends[last - 1])]
        first = last
    return joined, ends


def _in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in pieces, so that Spark never holds all of it outside its own memory."""
    return (batch.slice(at, _ROWS) for at in range(0, batch.num_rows, _ROWS))


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """``doc, position`` of anchors that occur more than once.

    Anchors that a task meets twice are known to be shared; only the first of
    them is sent to its key's group, so a passage in a third of all documents
    gives one row per batch there.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, key, position = _batch_anchors(*_column(batch["text"]))
            _, first, inverse, times = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            lead = np.zeros(len(key), bool)
            lead[first] = True
            ids = batch["doc"].to_numpy()[doc]
            yield from _in_parts(pa.RecordBatch.from_arrays(
                [pa.array(np.where(lead, key, _spread(ids))), pa.array(ids), pa.array(position | (times[inverse] > 1))],
                ["key", "doc", "position"]))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"]):
            size = np.diff(np.r_[group_starts(table, ["key"]), table.num_rows])
            shared = np.repeat(size > 1, size) | (table["position"].to_numpy() & 1 == 1)
            yield from table.filter(pa.array(shared)).select(["doc", "position"]).to_batches()

    return (docs.select("doc", "text").mapInArrow(find, "key long, doc long, position long")
            .repartition(partitions(docs), "key").sortWithinPartitions("key").mapInArrow(keep, "doc long, position long"))


def _repeated_in(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Row, first byte and end of repeated runs among contexts of whole anchor groups."""
    doc, count = table["doc"].to_numpy(), (table["position"].to_numpy() & 255) >> 1
    contexts = table["context"].combine_chunks().dictionary_encode()
    code = contexts.indices.to_numpy()
    lowest = np.full(len(contexts.dictionary), _LAST)
    np.minimum.at(lowest, code, doc)
    whole = np.flatnonzero(lowest[code] < doc)
    # One row stands for equal contexts; suffixes matter where an anchor has several contexts.
    head = np.flatnonzero(lowest[code] == doc)
    head = head[np.unique(code[head], return_index=True)[1]]
    key = table["key"].to_numpy()[head]
    _, inverse, times = np.unique(key, return_inverse=True, return_counts=True)
    head = head[times[inverse] > 1]
    rows, begins, ends = [whole], [np.zeros(len(whole), np.int64)], [count[whole] + LENGTH - 1]
    if len(head):
        offsets, data = _column(contexts.dictionary)
        n = count[head]
        row = np.repeat(np.arange(len(head)), n)
        shift = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        text = np.zeros((len(row), -(-LENGTH // 8) * 8), np.uint8)
        text[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[offsets[code[head]][row] + shift]
        order, classes = deep_shallow(text)
        first = np.minimum.reduceat(doc[head][row][order], np.flatnonzero(np.r_[True, classes[1:] != classes[:-1]]))
        earlier = np.zeros(len(row), bool)
        earlier[order] = first[classes] < doc[head][row][order]
        hit = np.flatnonzero(earlier)
        if len(hit):
            fresh = np.r_[True, (np.diff(hit) > 1) | (row[hit[1:]] != row[hit[:-1]])]
            run_start, run_end = hit[fresh], hit[np.r_[fresh[1:], True]]
            # A document may hold a context several times; each place repeats what the head does.
            alike = np.flatnonzero(lowest[code] == doc)
            alike = alike[np.argsort(code[alike], kind="stable")]
            own = code[head[row[run_start]]]
            low, high = np.searchsorted(code[alike], own), np.searchsorted(code[alike], own, "right")
            run = np.repeat(np.arange(len(own)), high - low)
            rows.append(alike[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - high, high - low)])
            begins.append(shift[run_start][run]), ends.append(shift[run_end][run] + LENGTH)
    return tuple(np.concatenate(part) for part in (rows, begins, ends))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc, version, begin, end`` of bytes covered by a 50-byte string that
    also starts in a document with a smaller ``doc`` (columns doc, version, text)."""
    marks = stored(_shared_anchors(docs), "anchors")
    by_doc = marks.groupBy("doc").agg(F.collect_list("position").alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch["marks"]
            doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(marks).to_numpy())
            position = marks.flatten().to_numpy()
            start, distance, count = position >> 16, position >> 8 & 255, (position & 255) >> 1
            offsets, data = _column(batch["text"])
            begin, size = offsets[doc] + start, count + LENGTH - 1
            # Rows that share a doc_id get each other's marks, which may lie beyond their text.
            inside = begin + size <= offsets[doc + 1]
            doc, start, distance, count, begin, size = (x[inside] for x in (doc, start, distance, count, begin, size))
            key, ids = _hashed(data, begin + distance).view(np.int64), batch["doc"].to_numpy()[doc]
            joined, ends = _cut_out(data, begin, size)
            contexts = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(np.r_[0, ends]), pa.py_buffer(joined)])
            # Of equal contexts in a batch only those of the smallest document need the others' company.
            code = contexts.dictionary_encode().indices.to_numpy()
            lowest = np.full(code.max(initial=-1) + 1, _LAST)
            np.minimum.at(lowest, code, ids)
            settled = lowest[code] < ids
            yield from _in_parts(pa.RecordBatch.from_arrays(
                [pa.array(np.where(settled, _spread(ids), key)), pa.array(ids), batch["version"].take(pa.array(doc)),
                 pa.array(start << 8 | count << 1 | settled), pc.if_else(pa.array(settled), pa.scalar(b"", pa.large_binary()), contexts).cast(pa.binary())],
                ["key", "doc", "version", "position", "context"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"], 40_000):
            settled = table["position"].to_numpy() & 1 == 1
            alone, rest = np.flatnonzero(settled), np.flatnonzero(~settled)
            row, begin, end = _repeated_in(table.take(pa.array(rest)))
            row = np.concatenate([alone, rest[row]])
            position = table["position"].to_numpy()
            start = (position >> 8)[row]
            begin = np.concatenate([np.zeros(len(alone), np.int64), begin])
            end = np.concatenate([((position & 255) >> 1)[alone] + LENGTH - 1, end])
            yield pa.RecordBatch.from_arrays(
                [pa.array(table["doc"].to_numpy()[row]), pa.array(table["version"].to_numpy()[row]),
                 pa.array((start + begin).astype(np.int32)), pa.array((start + end).astype(np.int32))], ["doc", "version", "begin", "end"])

    return (docs.join(by_doc, "doc").select("doc", "version", "text", "marks")
            .mapInArrow(cut, "key long, doc long, version int, position long, context binary")
            .repartition(partitions(docs), "key").sortWithinPartitions("key")
            .mapInArrow(compare, "doc long, version int, begin int, end int"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by ``spans``."""
    runs: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if runs and begin <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((begin, end))
    return runs


def remove_repeats(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` and ``n_bytes, removed, kept`` for every row of ``docs`` (doc_id, text).

    ``removed`` holds the maximal runs of bytes that a 50-byte string shared
    with a smaller doc_id covers, ``kept`` the bytes left.  Texts are judged as
    they came in, as UTF-8; matches never cross documents.  NULL texts are
    empty, rows with equal doc_id do not affect each other, and rows without a
    doc_id count as the last document.
    """
    texts = docs.select(
        F.struct(*carry).alias("carried"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
        utf8("text").alias("text")).withColumn("version", F.hash("text"))
    spans = stored(repeated_spans(texts.select("doc", "version", "text")), "repeats")
    by_doc = spans.groupBy("doc", "version").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            removed, kept = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                runs = merged([(span["begin"], span["end"]) for span in spans or ()])
                bounds = [0, *(place for run in runs for place in run), len(text)]
                removed.append([{"begin": a, "end": b} for a, b in runs])
                kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            size = pc.binary_length(batch["text"]).cast(pa.int64())
            run = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays([batch["carried"], size, pa.array(removed, pa.list_(run)), pa.array(kept, pa.binary())],
                                             ["carried", "n_bytes", "removed", "kept"])

    carried = texts.schema["carried"].dataType.simpleString()
    return (texts.join(by_doc, ["doc", "version"], "left").select("carried", "text", "spans")
            .mapInArrow(remove, f"carried {carried}, n_bytes long, removed array<struct<begin:int,end:int>>, kept binary")
            .select("carried.*", "n_bytes", "removed", "kept"))


@F.pandas_udf(StringType())
def whole_characters(data: pd.Series) -> pd.Series:
    """Bytes as text, without characters of which a removed run took a part."""
    return data.map(lambda kept: bytes(kept).decode("utf-8", "ignore"))
