"""Pack documents into windows of equal length while they stream by.

Every task keeps a fixed number of open windows and places each document into
the one it fits best.  When it fits none, the fullest window is filled up with
the document's start and leaves; the rest of the document is placed again.
What stays open when a task ends is merged with the leftovers of other tasks,
many tasks at a time, until one group is left.  Memory depends on the number
of open windows alone, and every document is read and tokenized once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm.frames import stored
from telemark.llm.tokens import encoder

CAPACITY = 1024
OPEN_WINDOWS = 64
SEPARATOR = 0
PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_MERGED_TASKS = 128
_NAMES = [*(field.split()[0] for field in PLACED.split(", ")), "ids", "task"]
_KINDS = [*[pa.int64()] * 7, pa.binary(), pa.int64()]

# A run of a document's ids: doc_id, start, its ids as 32-bit little-endian, ids of the whole document.
Run = tuple[int | None, int, bytes, int]


class OpenWindows:
    """A fixed number of windows that take runs of ids.

    :meth:`place` returns the windows that a run completes.  Completed windows
    hold exactly ``capacity`` ids, so nothing is padded.
    """

    def __init__(self, capacity: int = CAPACITY, windows: int = OPEN_WINDOWS):
        self.capacity, self.windows = capacity, windows
        self._rooms: list[tuple[int, int]] = []  # room and number of each open window, least room first
        self._runs: dict[int, list[Run]] = {}
        self._opened = 0

    def place(self, run: Run) -> list[list[Run]]:
        doc_id, start, ids, total = run
        full = []
        while len(ids) >= 4 * self.capacity:
            full.append([(doc_id, start, ids[:4 * self.capacity], total)])
            start, ids = start + self.capacity, ids[4 * self.capacity:]
        while ids:
            length = len(ids) // 4
            best = bisect_left(self._rooms, (length, -1))
            if best == len(self._rooms) and best < self.windows:
                self._rooms.append((self.capacity, self._opened))
                self._runs[self._opened] = []
                self._opened += 1
            room, number = self._rooms.pop(best if best < len(self._rooms) else 0)
            taken, ids = ids[:4 * room], ids[4 * room:]
            self._runs[number].append((doc_id, start, taken, total))
            start += len(taken) // 4
            if room > length:
                insort(self._rooms, (room - length, number))
            else:
                full.append(self._runs.pop(number))
        return full

    def left(self) -> list[list[Run]]:
        """The windows still open."""
        return list(self._runs.values())


def in_powers_of_two(runs: Iterable[Run], capacity: int) -> Iterator[list[Run]]:
    """Cut leftover runs into full windows and, for the rest, windows whose lengths are powers of two."""
    runs = list(runs)
    left = sum(len(run[2]) for run in runs) // 4
    while left:
        size = capacity if left >= capacity else 1 << left.bit_length() - 1
        left -= size
        window = []
        while size:
            doc_id, start, ids, total = runs.pop(0)
            window.append((doc_id, start, ids[:4 * size], total))
            taken = len(window[-1][2]) // 4
            size -= taken
            if 4 * taken < len(ids):
                runs.insert(0, (doc_id, start + taken, ids[4 * taken:], total))
        yield window


class _Rows:
    """Collects windows as rows with numbers that no other task gives."""

    def __init__(self, level: int, task: int):
        self.next_id = (level << 22 | task) << 36
        self.task = task
        self.rows: list[tuple] = []

    def add(self, windows: Iterable[list[Run]], is_open: bool = False) -> None:
        for window in windows:
            offset = 0
            for doc_id, start, ids, total in window:
                length = len(ids) // 4
                self.rows.append((doc_id, start, length, crc32(ids), total, None if is_open else self.next_id, offset,
                                  ids if is_open else None, self.task if is_open else None))
                offset += length
            self.next_id += 1

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*self.rows), _KINDS)], _NAMES)
            self.rows = []


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, windows: int = OPEN_WINDOWS,
                   separator: int = SEPARATOR) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place all ids in windows of ``capacity``.

    A document is its ids and one ``separator``; NULL and empty texts are the
    separator alone.  Returns a row per piece of a document: where it starts
    there, its length and checksum, the ids of the whole document, and its
    window and offset.  All windows are full but for a few at the very end,
    whose lengths are powers of two.  Every id is in exactly one piece.
    Repeated rows and NULL ids are packed like any other row, other columns are
    ignored, and an empty table gives no rows.
    """
    end = separator.to_bytes(4, "little")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, open_windows = encoder(vocabulary).encode, OpenWindows(capacity, windows)
        rows = _Rows(0, TaskContext.get().partitionId())
        for part in (batch.slice(i, 1000) for batch in batches for i in range(0, batch.num_rows, 1000)):
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                ids += end
                rows.add(open_windows.place((doc_id, 0, ids, len(ids) // 4)))
            yield from rows.flush()
        rows.add(open_windows.left(), is_open=True)
        yield from rows.flush()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    schema = PLACED + ", ids binary, task long"
    placed = stored(texts.mapInArrow(first, schema), "windows")
    packed, level = placed.where("ids IS NULL"), 0
    while True:
        left = placed.where("ids IS NOT NULL")
        last_task = left.agg(F.max("task")).first()[0]
        if last_task is None:
            return packed.drop("ids", "task")
        level += 1
        placed = stored(_merge(left, level, last_task // _MERGED_TASKS, capacity, windows, schema), "windows")
        packed = packed.union(placed.where("ids IS NULL"))


def _merge(left: DataFrame, level: int, last_group: int, capacity: int, windows: int, schema: str) -> DataFrame:
    """Place the leftovers of up to 128 tasks together; the last group leaves nothing open."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_windows, rows, group = OpenWindows(capacity, windows), None, None

        def close() -> Iterator[pa.RecordBatch]:
            if last_group:
                rows.add(open_windows.left(), is_open=True)
            else:
                rows.add(in_powers_of_two((run for window in open_windows.left() for run in window), capacity))
            yield from rows.flush()

        for batch in batches:
            for task, doc_id, start, ids, total in zip(*(batch[name].to_pylist() for name in ("task", "doc_id", "start", "ids", "doc_tokens"))):
                if task != group:
                    if rows:
                        yield from close()
                    group, open_windows, rows = task, OpenWindows(capacity, windows), _Rows(level, task)
                rows.add(open_windows.place((doc_id, start, ids, total)))
            if rows:
                yield from rows.flush()
        if rows:
            yield from close()

    grouped = left.withColumn("task", F.floor(F.col("task") / _MERGED_TASKS))
    return (grouped.repartition(last_group + 1, "task").sortWithinPartitions("task", F.desc("length"), "doc_id", "start", "ids_crc32")
            .mapInArrow(merge, schema))
