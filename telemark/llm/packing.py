"""Pack token pieces into as few fixed-length sequences as possible.

Sequences are planned on the histogram of piece lengths, which has at most
``capacity`` entries however large the corpus is.  Each sequence is built by
bin completion: around the longest piece left, fillings are enumerated by
branch and bound, a filling is skipped when a larger unused length would fit
in place of one it uses, and the fullest one found so far is the incumbent.
A chosen filling is repeated while the histogram can supply it.  Pieces then
find their place by their rank among the pieces of equal length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.frames import stored
from telemark.llm.tokens import encoder, release

CAPACITY = 2048
SEPARATOR = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_RANK_GROUP = 4000


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, separator: int = SEPARATOR,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut documents longer than ``capacity``.

    A document is its ids and one ``separator``; NULL and empty texts are the
    separator alone.  Where a document is cut, only its first piece may be
    shorter than ``capacity``.  ``with_ids`` adds each piece's ids as
    little-endian 32-bit ``ids``.  Other columns of ``docs`` are ignored.
    """
    end = separator.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        data = ids[4 * a:4 * b]
                        rows.append((doc_id, piece, a, b - a, crc32(data), *([data] if with_ids else [])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        release(vocabulary)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECES + (", ids binary" if with_ids else ""))


def best_filling(lengths: list[int], left: dict[int, int], room: int, sparing: bool = False, effort: int = 3000) -> list[int]:
    """The fullest multiset of ``lengths`` (ascending) that fits in ``room``.

    Depth first, longest lengths first.  A branch ends when even a full
    remainder could not beat the incumbent; the search ends when nothing is
    wasted or after ``effort`` steps, with the incumbent as its answer.
    ``sparing`` keeps short lengths for later: once a dominated length is met,
    none below it is tried in its place.  The branch is kept on a stack of its
    own, as it is as deep as a filling has pieces.
    """
    best: list[int] = []
    best_waste, steps = room, 0
    smallest = lengths[0] if lengths else room + 1
    used: Counter = Counter()
    chosen: list[int] = []
    # Per piece of the branch: the room after it, the next length to try there, and the longest one tried.
    branch = [(room, bisect_right(lengths, room) - 1, 0)]
    while branch:
        space, k, widest = branch.pop()
        while k >= 0 and used[lengths[k]] >= left[lengths[k]]:
            k -= 1
        # Dominated: a longer length fits here and leaves no room for more either way.
        if widest and k >= 0 and space - lengths[k] < smallest:
            k = -1 if sparing else bisect_right(lengths, space - smallest) - 1
            while k >= 0 and used[lengths[k]] >= left[lengths[k]]:
                k -= 1
        if k < 0 or not best_waste or steps >= effort:
            if chosen:
                used[chosen.pop()] -= 1
            continue
        length = lengths[k]
        steps += 1
        branch.append((space, k - 1, length))
        used[length] += 1
        chosen.append(length)
        space -= length
        if space < best_waste:
            best, best_waste = chosen[:], space
        branch.append((space, bisect_right(lengths, min(space, length)) - 1, 0))
    return best


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int, int]]:
    """Slots for every piece of a length histogram.

    Each row is ``length, first_rank, last_rank, sequence, per_sequence,
    offset, pattern``: pieces of that length whose rank lies in the range fill
    ``per_sequence`` places of each sequence from ``sequence`` on.  Full
    sequences early on can leave long pieces without short ones to go with
    them, so fillings are also searched sparingly and the shorter plan is kept.
    """
    return min((_fill(histogram, capacity, sparing) for sparing in (False, True)), key=lambda found: found[0])[1]


def _fill(histogram: dict[int, int], capacity: int, sparing: bool) -> tuple[int, list[tuple[int, int, int, int, int, int, int]]]:
    """The number of sequences and the slots of one plan."""
    left = dict(histogram)
    lengths = sorted(left)
    taken: Counter = Counter()
    slots, sequence, pattern = [], 0, 0
    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        filling = Counter([longest, *best_filling(lengths, left, capacity - longest, sparing)])
        left[longest] += 1
        times = min(left[length] // n for length, n in filling.items())
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            slots.append((length, taken[length], taken[length] + n * times - 1, sequence, n, offset, pattern))
            taken[length] += n * times
            left[length] -= n * times
            offset += n * length
        lengths = [length for length in lengths if left[length]]
        sequence += times
        pattern += 1
    return sequence, slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of ``doc_id, piece, length``.

    No sequence exceeds ``capacity`` and places are gapless from 0.  Repeated
    rows are packed once each; an empty table gives no rows.  ``pieces`` must
    be cheap to read twice.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    groups = max(1, sum(histogram.values()) // _RANK_GROUP)
    order = [name for name in ("doc_id", "piece", "start", "ids_crc32") if name in pieces.columns]
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = (keyed.groupBy("length", "_group").count()
              .withColumn("_before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)))
              .select("length", "_group", F.coalesce("_before", F.lit(0)).alias("_before")))
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    ranked = (keyed.join(before, ["length", "_group"]).withColumn("_own", own)
              .withColumn("_rank", F.col("_own") + F.col("_before")))
    slots = spark.createDataFrame(
        plan(histogram, capacity),
        "length long, _first long, _last long, _sequence long, _per long, _offset long, _pattern long")
    # The slot table is bounded by the number of lengths, not by the corpus.
    placed = ranked.join(F.broadcast(slots), "length").where(F.col("_rank").between(F.col("_first"), F.col("_last")))
    nth = F.col("_rank") - F.col("_first")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(nth / F.col("_per"))).alias("sequence_id"),
        (F.col("_offset") + F.pmod(nth, F.col("_per")) * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack whole documents; see :func:`token_pieces` and :func:`pack`."""
    return pack(stored(token_pieces(docs, vocabulary, capacity, with_ids=with_ids), "pieces"), capacity)
