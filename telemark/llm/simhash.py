"""SimHash near-duplicates: word-shingle fingerprints joined through binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from telemark.llm.components import components
from telemark.llm.frames import group_starts, partitions, smallest_linked, stored, utf8, whole_groups

SHINGLE = 3
MAX_BITS = 2
_HASH_SEED = 42
_FRONTIER = 1_000_000


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit SimHash: a bit is set when over half the shingles' hashes set it.

    Words are runs of non-white-space bytes with A-Z lower-cased; a text with
    fewer words than a shingle is one shingle, one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in (hashes[i:i + 65_536] for i in range(0, len(hashes), 65_536)):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed long) for every row of ``docs``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")).mapInArrow(compute, "doc_id long, bits long")


def trie_links(values: np.ndarray, starts: np.ndarray, free: list[int], budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``values`` that differ in at most ``budget`` bits.

    ``values`` are distinct within every group, sorted, and equal outside the
    bits ``free`` (high to low) inside a group; ``starts`` are the groups' first
    rows.  A trie node is a run of the sorted array.  Pairs of nodes go down
    together, adding an error where they take different branches, and are
    dropped once the errors exceed the budget.
    """
    ends = np.append(starts[1:], len(values))
    many = ends - starts > 1
    work = [(0, np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64)]))]
    found = []
    while work:
        level, pairs = work.pop()
        if pairs.shape[1] > _FRONTIER:
            half = pairs.shape[1] // 2
            work += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        if level == len(free):
            found.append(pairs[[0, 2]])
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(free[level])) & np.uint64(1), dtype=np.int64)])
        a, a_end, b, b_end, errors = pairs
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b
        down = np.concatenate([
            np.stack([a, a_mid, b, b_mid, errors]), np.stack([a_mid, a_end, b_mid, b_end, errors]),
            np.stack([a, a_mid, b_mid, b_end, errors + 1]),
            np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, other]], axis=1)
        same_leaf = (down[0] == down[2]) & (down[1] - down[0] < 2)
        keep = (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= budget) & ~same_leaf
        if keep.any():
            work.append((level + 1, down[:, keep]))
    left, right = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return left, right


def near_links(bits: DataFrame, budget: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join distinct fingerprints (column ``bits``) within
    ``budget`` differing bits, directly or through each other.

    The 64 bits are cut into ``budget + 3`` blocks.  Two fingerprints within
    the budget agree on three of them, so each choice of three blocks sorts
    its own trie by those bits first, and only nodes below equal blocks meet.
    At most 2**26 fingerprints can share three blocks, whatever the corpus.
    """
    count = budget + 3
    edges = np.linspace(0, 64, count + 1).astype(int)
    blocks = [range(a, b) for a, b in zip(edges, edges[1:])]
    choices = []
    for fixed in combinations(range(count), 3):
        mask = sum(1 << bit for k in fixed for bit in blocks[k])
        choices.append((mask - (1 << 64) if mask >> 63 else mask,
                        sorted((bit for k in range(count) if k not in fixed for bit in blocks[k]), reverse=True)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["choice", "node"]):
            choice = table["choice"].to_numpy()
            starts, values = group_starts(table, ["choice", "node"]), table["bits"].to_numpy().view(np.uint64)
            for k in np.unique(choice):
                low, high = np.searchsorted(choice, [k, k + 1])
                own = starts[(starts >= low) & (starts < high)] - low
                part = values[low:high]
                left, right = trie_links(part, own, choices[k][1], budget)
                root = smallest_linked(len(part), left, right)
                tied = np.flatnonzero(root != np.arange(len(part)))
                signed = part.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed[tied]), pa.array(signed[root[tied]])], ["a", "b"])

    keyed = bits.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m, _ in choices])).alias("choice", "node"))
    unsigned = F.col("bits").bitwiseXOR(F.lit(-(1 << 63)))
    return (keyed.repartition(partitions(bits), "choice", "node").sortWithinPartitions("choice", "node", unsigned)
            .mapInArrow(join, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, budget: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``budget``
    bits; ``component_id`` is the smallest doc_id reachable by links.  NULL
    texts are empty, and texts without words share fingerprint zero.  A NULL
    doc_id keeps its row and never names a component others are in.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(first.select("bits"), budget))
    tied = first.join(roots, first["bits"] == roots["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    lowest = tied.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = tied.join(lowest, "root").select("bits", "component_id")
    return marked.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
