"""Document fingerprints: Merkle trees over sentences, paragraphs and sections.

A fingerprint reads ``<root>:<leaf><leaf>.<leaf>/<leaf>...``: leaves are 8 hex
digits, ``.`` ends a paragraph and ``/`` a section.  Equal roots mean equal
texts; below different roots, branches that differ show where an edit lies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from telemark.llm.frames import partitions, stored

_SENTENCE = re.compile(r"[^.!?]*[.!?]+\s*|[^.!?]+")
_LEAF = 96
_SECTION = 8
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint(text: str) -> str:
    """The Merkle fingerprint of ``text``.

    Paragraphs are lines, leaves their sentences in runs of at most 96
    characters.  A section ends at a blank line or, so that long unbroken
    texts have sections too, after a paragraph whose hash says so.
    """
    sections, section = [], []
    for line in text.split("\n"):
        leaves = [f"{xxh32_intdigest(s[i:i + _LEAF].encode()):08x}" for s in _SENTENCE.findall(line) for i in range(0, len(s), _LEAF)]
        paragraph = "".join(leaves)
        section.append(paragraph)
        if not paragraph or xxh32_intdigest(paragraph) % _SECTION == 0:
            sections.append(".".join(section))
            section = []
    tree = "/".join([*sections, ".".join(section)])
    return f"{blake2b(text.encode(), digest_size=16).hexdigest()}:{tree}"


def _unshared(left: list[str], right: list[str]) -> tuple[list[str], list[str]]:
    """Branches of either side without an equal one on the other."""
    a, b = Counter(left), Counter(right)
    return [*(a - b).elements()], [*(b - a).elements()]


def differing_leaves(left: str, right: str) -> tuple[list[str], list[str]]:
    """Leaves of either fingerprint that lie below differing branches only."""
    if left == right:
        return [], []
    a, b = left.partition(":")[2].split("/"), right.partition(":")[2].split("/")
    a, b = _unshared(a, b)
    a, b = _unshared([p for s in a for p in s.split(".")], [p for s in b for p in s.split(".")])
    return _unshared([p[i:i + 8] for p in a for i in range(0, len(p), 8)], [p[i:i + 8] for p in b for i in range(0, len(p), 8)])


def likeness(left: str, right: str) -> float:
    """Share of leaves the two fingerprints have in common, 0 to 1."""
    if left == right:
        return 1.0
    a, b = differing_leaves(left, right)
    total = sum(len(x.partition(":")[2].replace("/", "").replace(".", "")) // 8 for x in (left, right))
    return (total - len(a) - len(b)) / total if total else 0.0


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _compared(doc_id: int | None, text: str, own: str, following: str, next_print: str) -> tuple:
    changed = edited(text, following)
    changed_print = fingerprint(changed)
    return (doc_id, len(text), sha256(changed.encode()).hexdigest(), own, changed_print,
            likeness(own, changed_print), likeness(own, next_print))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text), an edit of it, and
    compare both with it and with the next document's.

    Documents stand in descending doc_id, the first following the last; rows
    that share a doc_id stand in text order, NULL ids last, and a lone
    document follows itself.  NULL texts are empty.  Each range of ids is read
    in order by one task; only the first and last text of each range are
    matched across ranges afterwards.
    """
    columns = [field.split()[0] for field in RESULT.split(", ")]

    def batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = pa.schema([*zip(columns, kinds), ("part", pa.int32()), ("edge", pa.string()), ("text", pa.string())])
    blank = (None,) * 6

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for rows in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            out = []
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                own = fingerprint(text)
                if last is None:
                    out.append((doc_id, *blank, part, "first", text))
                else:
                    out.append((*_compared(*last, text, own), part, None, None))
                last = (doc_id, text, own)
            yield batch(out, schema)
        if last is not None:
            yield batch([(last[0], *blank, part, "last", last[1])], schema)

    def bridge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = [_compared(doc_id, text, fingerprint(text), following, fingerprint(following))
                   for doc_id, text, following in zip(*(rows[c].to_pylist() for c in ("doc_id", "text", "following")))]
            yield batch(out, pa.schema(list(schema)[:len(columns)]))

    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(partitions(docs), F.col("doc_id").desc())
               .sortWithinPartitions(F.col("doc_id").desc(), "text"))
    done = stored(ordered.mapInArrow(pair, f"{RESULT}, part int, edge string, text string"), "fingerprints")
    ranges = sorted(row["part"] for row in done.where("edge = 'first'").select("part").collect())
    follows = docs.sparkSession.createDataFrame([*zip(ranges, ranges[1:] + ranges[:1])], "part int, next_part int")
    first = done.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    seams = done.where("edge = 'last'").select("part", "doc_id", "text").join(follows, "part").join(first, "next_part")
    return (done.where("edge IS NULL").select(*columns)
            .union(seams.select("doc_id", "text", "following").mapInArrow(bridge, RESULT)))
