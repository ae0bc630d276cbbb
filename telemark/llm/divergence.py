"""How far the sources of a language drift apart in the words they use.

Terms are counted with Arrow's compute functions inside the tasks that read
the texts.  Their partial counts meet by term and are merged into columnar
shards, each holding whole terms with their counts in every source, so the
frequencies of all sources are compared shard by shard and only sums and the
leading terms leave a shard.

Frequencies are fixed-point: ``p = 1 + floor(SCALE * (count + 5) / (N + 5 * V))``
for a term counted ``count`` times in a group whose ``V`` kept terms occur
``N`` times.  All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.frames import partitions, stored, whole_groups

# Everything that is neither an ASCII letter nor outside ASCII parts terms.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000
SMOOTHING = 5
_HELD_COUNTS = 400_000
_BLOCK_CELLS = 2_000_000

_SUMS = [("n", "sum"), ("docs", "sum")]
SHARD = ("lang string, terms array<string>, sources array<string>, totals array<long>, "
         "term_at array<int>, source_at array<int>, counts array<long>")
FINDINGS = "lang string, source string, part string, item string, value long"


def _merged(tables: list[pa.Table]) -> pa.Table:
    keys = ["lang", "source", "term"]
    return pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate(_SUMS).rename_columns([*keys, "n", "docs"])


def _counts(batch: pa.RecordBatch) -> pa.Table:
    """``lang, source, term, n, docs`` of some documents."""
    words = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), BETWEEN_TERMS)
    terms = pc.dictionary_encode(pc.list_flatten(words))
    occurrences = pa.table({"doc": pc.list_parent_indices(words), "term": terms.indices})
    per_doc = occurrences.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    groups = pa.table({"lang": batch["lang"], "source": batch["source"]}).take(per_doc["doc"])
    counted = pa.table({"lang": groups["lang"], "source": groups["source"], "term": per_doc["term"],
                        "n": per_doc["count_all"], "docs": per_doc["count_all"]})
    sums = (counted.group_by(["lang", "source", "term"], use_threads=False)
            .aggregate([("n", "sum"), ("docs", "count")]).rename_columns(["lang", "source", "term", "n", "docs"]))
    sums = sums.set_column(2, "term", terms.dictionary.take(sums["term"].combine_chunks()))
    return sums.filter(pc.not_equal(sums["term"], ""))


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial counts ``lang, source, term, n, docs`` of ``docs`` (text, lang, source).

    ``n`` are occurrences and ``docs`` the documents they stand in.  A term can
    have several rows per group.  A task holds a fixed number of counts and
    passes them on when it has more.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = merged_size = 0
        for part in (batch.slice(i, 500) for batch in batches for i in range(0, batch.num_rows, 500)):
            held.append(_counts(part))
            size += held[-1].num_rows
            if size > merged_size + _HELD_COUNTS:
                held = [_merged(held)]
                size = merged_size = held[0].num_rows
                if size > _HELD_COUNTS:
                    yield from held.pop().to_batches()
                    size = merged_size = 0
        if held:
            yield from _merged(held).to_batches()

    columns = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")]
    return docs.select(*columns).mapInArrow(count, "lang string, source string, term string, n long, docs long")


def shards(counts: DataFrame, min_docs: int) -> DataFrame:
    """Merge partial counts into columnar shards of whole terms.

    Each row holds terms of one language that stand in at least ``min_docs`` of
    its documents: ``counts`` of the term at ``term_at`` in the source at
    ``source_at``, and ``totals`` per source.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["term"]):
            merged = _merged([table])
            spread = merged.group_by(["lang", "term"], use_threads=False).aggregate([("docs", "sum")])
            kept = spread.filter(pc.greater_equal(spread["docs_sum"], min_docs)).select(["lang", "term"])
            merged = merged.join(kept, ["lang", "term"], join_type="left semi", use_threads=False)
            for lang in pc.unique(merged["lang"]).to_pylist():
                own = merged.filter(pc.equal(merged["lang"], lang))
                terms, sources = (pc.dictionary_encode(own[name].combine_chunks()) for name in ("term", "source"))
                n = own["n"].to_numpy()
                totals = np.zeros(len(sources.dictionary), np.int64)
                np.add.at(totals, sources.indices.to_numpy(), n)
                row = [lang, terms.dictionary.to_pylist(), sources.dictionary.to_pylist(), totals.tolist(),
                       terms.indices.to_pylist(), sources.indices.to_pylist(), n.tolist()]
                kinds = [pa.string(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64()),
                         pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)],
                                                 [field.split()[0] for field in SHARD.split(", ")])

    return counts.repartition(partitions(counts), "term").sortWithinPartitions("term").mapInArrow(merge, SHARD)


def frequencies(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (counts + SMOOTHING) / size)`` without leaving 64 bits.

    The division is done in three steps of three decimal digits.
    """
    rest, found = counts + SMOOTHING, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        found = found * 1000 + digits
    return found + 1


def compare(compared: DataFrame, leading: int) -> DataFrame:
    """Compare the groups of every shard.

    ``compared`` are shards with ``vocabulary`` and ``groups``, the language's
    number of terms and its sources with their totals.  Part ``pair`` has each
    two sources' summed difference within the shard; part ``term`` the
    ``leading`` terms that a source uses more than its language does.
    """
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            names = [group["source"] for group in row["groups"]]
            place = {name: i for i, name in enumerate(names)}
            totals = np.array([group["total"] for group in row["groups"]], np.int64)
            smoothed = SMOOTHING * row["vocabulary"]
            sizes = (totals + smoothed)[:, None]
            order = np.argsort(row["term_at"], kind="stable")
            term_at = np.array(row["term_at"])[order]
            source_at = np.array([place[name] for name in row["sources"]])[np.array(row["source_at"])][order]
            n, terms = np.array(row["counts"], np.int64)[order], pa.array(row["terms"], pa.string())
            apart = np.zeros((len(names), len(names)), np.int64)
            ahead: list[list[pa.Table]] = [[] for _ in names]
            width = max(1, _BLOCK_CELLS // len(names))
            for first in range(0, len(terms), width):
                a, b = np.searchsorted(term_at, [first, first + width])
                counts = np.zeros((len(names), min(width, len(terms) - first)), np.int64)
                counts[source_at[a:b], term_at[a:b] - first] = n[a:b]
                p = frequencies(counts, sizes)
                q = frequencies(counts.sum(axis=0), totals.sum() + smoothed)
                for i in range(len(names)):
                    apart[i, i + 1:] += np.abs(p[i + 1:] - p[i]).sum(axis=1)
                    more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
                    found = pa.table({"item": terms.take(pa.array(more + first)), "value": p[i, more] - q[more]})
                    ahead[i].append(_leading(found, leading))
            apart += apart.T
            for i, name in enumerate(names):
                others = [j for j in range(len(names)) if j != i]
                best = _leading(pa.concat_tables(ahead[i]), leading)
                items = [names[j] for j in others] + best["item"].to_pylist()
                values = apart[i, others].tolist() + best["value"].to_pylist()
                parts = ["pair"] * len(others) + ["term"] * best.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["lang"]] * len(items), pa.string()), pa.array([name] * len(items), pa.string()),
                     pa.array(parts, pa.string()), pa.array(items, pa.string()), pa.array(values, pa.int64())],
                    [field.split()[0] for field in FINDINGS.split(", ")])

    return compared.mapInArrow(differ, FINDINGS)


def _leading(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows of largest value, ties by item, in any order."""
    if found.num_rows <= k:
        return found
    return found.take(pc.select_k_unstable(found, k, sort_keys=[("value", "descending"), ("item", "ascending")]))


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def audit_sources(docs: DataFrame, min_docs: int = 30, leading: int = 50) -> DataFrame:
    """Compare the sources of each language of ``docs`` (text, lang, source).

    Returns ``lang, source, part, item, value, rank``.  In part ``pair``,
    ``item`` is another source of the language and ``value`` how far the two
    differ, summed over the language's terms.  In part ``term``, ``item`` is one
    of up to ``leading`` terms that the source uses more than the language as a
    whole, and ``value`` by how much.  Ranks count from 1 by value descending,
    then by item.  Terms are ASCII-lower-cased and stand in at least
    ``min_docs`` documents of their language.

    NULL text, lang and source count as empty.  A source without such terms is
    compared too; in a language without any, all values are 0.  Repeated rows
    count each time, other columns are ignored, and an empty table gives no rows.
    """
    kept = stored(shards(term_counts(docs), min_docs), "term-shards")
    totals = (kept.select("lang", F.explode(F.arrays_zip("sources", "totals")).alias("own"))
              .groupBy("lang", F.col("own.sources").alias("source")).agg(F.sum("own.totals").alias("total")))
    groups = docs.select(_text("lang"), _text("source")).distinct().join(totals, ["lang", "source"], "left")
    langs = (groups.groupBy("lang").agg(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))).alias("groups"))
             .join(kept.groupBy("lang").agg(F.sum(F.size("terms")).alias("vocabulary")), "lang", "left"))
    found = compare(kept.join(langs, "lang"), leading)
    # Sources of a language without terms are compared in no shard.
    own = langs.select("lang", "groups", F.explode("groups.source").alias("source"))
    pairs = (own.select("lang", "source", F.lit("pair").alias("part"), F.explode("groups.source").alias("item"), F.lit(0).cast("long").alias("value"))
             .where("source != item"))
    summed = found.union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = summed.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= leading))
