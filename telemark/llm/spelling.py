"""Group the spelling variants of a corpus's words.

Two words are near when one insertion, deletion or replacement of a character
turns one into the other.  The near pairs are the words that a composition of
three automata accepts: the vocabulary's minimal acceptor, a transducer that
makes exactly one edit, and the acceptor again.

A single edit leaves one half of a word as it is.  That half is the initial
state of a search: words are dealt to the tasks by their first half and by
their last, each task builds the minimal acceptor of what follows its initial
states, and enumerates there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.llm.frames import partitions, stored, whole_groups

WORD = "[A-Za-zÀ-ÿ]+"
_HELD_WORDS = 300_000
_PAIRS_AT_ONCE = 2_000_000
_END = 0


def word_counts(docs: DataFrame, pattern: str = WORD) -> DataFrame:
    """``word, n`` for the runs of letters in ``docs`` (text), with A to Z in lower case.

    NULL texts have no words.  A task holds a fixed number of counts and passes
    them on when it has more.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, held = re.compile(pattern).findall, Counter()
        for text in (text for batch in batches for text in batch["text"]):
            held.update(runs(text.as_buffer().to_pybytes().lower().decode()))
            if len(held) > _HELD_WORDS:
                yield from _table(held)
                held.clear()
        yield from _table(held)

    def _table(held: Counter) -> Iterator[pa.RecordBatch]:
        words, counts = pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())
        yield from pa.table({"word": words, "n": counts}).to_batches(max_chunksize=50_000)

    texts = docs.where("text IS NOT NULL").select(F.col("text").cast("string"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Acceptor:
    """The minimal acceptor of a sorted list of words.

    ``state`` and ``first`` hold, for every distinct beginning of a word, the
    state it leads to and the number of the first word that has it.  The arcs
    of state ``s`` are those from ``begin[s]`` to ``begin[s + 1]``, by label;
    each has a ``target`` and the number of words it passes over, so the
    numbers along a path add up to that of its word.
    """

    state: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    label: np.ndarray
    target: np.ndarray
    passed: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, texts: list[str]) -> Acceptor:
        """Words are ``texts`` sorted within runs of equal ``starts``, their initial states."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64)
        offsets = np.cumsum(lengths) - lengths
        # The trie, a level at a time: its nodes are runs of words with an equal beginning.
        words = np.arange(len(texts))
        fresh = np.r_[True, starts[1:] != starts[:-1]]
        node = np.cumsum(fresh) - 1
        first, parents, labels, count = [words[fresh]], [], [], int(fresh.sum())
        levels = [(0, count)]
        depth = 0
        while len(words):
            ended = lengths[words] == depth
            label = np.full(len(words), _END)
            label[~ended] = codes[offsets[words[~ended]] + depth] + 1
            fresh = np.r_[True, (node[1:] != node[:-1]) | (label[1:] != label[:-1])]
            parents.append(node[fresh])
            labels.append(label[fresh])
            first.append(words[fresh])
            levels.append((count, count + int(fresh.sum())))
            node, words = (count + np.cumsum(fresh) - 1)[~ended], words[~ended]
            count = levels[-1][1]
            depth += 1
        first, parent, label = np.concatenate(first), np.concatenate(parents), np.concatenate(labels)
        roots = levels[0][1]
        # States with the same future are one.  Futures are compared by a 64-bit hash, built from the ends.
        future = np.ones(count, np.uint64)
        for low, high in reversed(levels[1:]):
            arcs = slice(low - roots, high - roots)
            runs = np.flatnonzero(np.r_[True, parent[arcs][1:] != parent[arcs][:-1]])
            future[parent[arcs][runs]] = np.add.reduceat(_mixed(future[low:high] + _mixed(label[arcs].astype(np.uint64))), runs)
        _, sample, state = np.unique(future, return_index=True, return_inverse=True)
        kept = np.flatnonzero(sample[state[parent]] == parent)
        kept = kept[np.lexsort((label[kept], state[parent[kept]]))]
        begin = np.searchsorted(state[parent[kept]], np.arange(len(sample) + 1))
        return cls(state, first, begin, label[kept], state[kept + roots], first[kept + roots] - first[parent[kept]])

    def step(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Follow equal labels from pairs of states: the pair, the arc from its left state and the one from its right."""
        pair, arc = _spread(self.begin[left], self.begin[left + 1])
        keys = np.repeat(np.arange(len(self.begin) - 1), np.diff(self.begin)) << 22 | self.label
        wanted = right[pair] << 22 | self.label[arc]
        other = np.searchsorted(keys, wanted)
        met = np.flatnonzero(keys[np.minimum(other, len(keys) - 1)] == wanted)
        return pair[met], arc[met], other[met]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges ``begin`` to ``end``, with the range it is from."""
    size = end - begin
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + begin[owner]


def one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the words that the composition pairs, each pair once.

    Up to the edit both sides are in the same state, so edits are tried once
    per state.  A replacement goes on from two arcs of the state; an insertion
    from the state itself on the shorter word's side and from an arc on the
    other.  In a run of equal characters only the insertion after them counts.
    """
    owners = np.argsort(acceptor.state, kind="stable")
    owned = np.searchsorted(acceptor.state[owners], np.arange(len(acceptor.begin)))
    degree = np.diff(acceptor.begin)
    work = np.cumsum(degree * (degree + 1) // 2)
    bounds = np.searchsorted(work, np.arange(0, int(work[-1]) + _PAIRS_AT_ONCE, _PAIRS_AT_ONCE) if len(work) else [])
    for low, high in zip(bounds, [*bounds[1:], len(degree)]):
        origin, arc = _spread(acceptor.begin[low:high], acceptor.begin[low + 1:high + 1])
        origin += low
        real = acceptor.label[arc] != _END
        origin, arc = origin[real], arc[real]
        one, later = _spread(arc + 1, acceptor.begin[origin + 1])
        # The sides of the pairs: their states, and how far their words are from the origin's first.
        left = np.r_[acceptor.target[arc[one]], origin]
        right = np.r_[acceptor.target[later], acceptor.target[arc]]
        left_at = np.r_[acceptor.passed[arc[one]], np.zeros(len(arc), np.int64)]
        right_at = np.r_[acceptor.passed[later], acceptor.passed[arc]]
        barred = np.r_[np.full(len(one), -1), acceptor.label[arc]]
        origin = np.r_[origin[one], origin]
        while len(left):
            pair, a, b = acceptor.step(left, right)
            allowed = acceptor.label[a] != barred[pair]
            pair, a, b = pair[allowed], a[allowed], b[allowed]
            origin, left_at, right_at = origin[pair], left_at[pair] + acceptor.passed[a], right_at[pair] + acceptor.passed[b]
            ended = acceptor.label[a] == _END
            if ended.any():
                # Each beginning that leads to the origin has these pairs.
                at, owner = _spread(owned[origin[ended]], owned[origin[ended] + 1])
                base = acceptor.first[owners[owner]]
                yield base + left_at[ended][at], base + right_at[ended][at]
            go = ~ended
            origin, left_at, right_at = origin[go], left_at[go], right_at[go]
            left, right, barred = acceptor.target[a[go]], acceptor.target[b[go]], np.full(int(go.sum()), -1)


def _halves(vocabulary: DataFrame) -> DataFrame:
    """Every word by each half that an edit may leave as it is.

    Words whose lengths differ by one meet at the length of the shorter:
    ``size`` is that length, ``half`` the part of the word left as it is, and
    ``rest`` the part with the edit, which stands before ``half`` if ``front``.
    """
    length, size = F.length("word"), F.col("size")
    first = F.floor(size / 2).cast("int")
    sized = vocabulary.withColumn("size", F.explode(F.array(length, length - 1))).where("size > 0")
    back = F.struct(F.lit(False).alias("front"), F.substring("word", F.lit(1), first).alias("half"),
                    F.substring("word", first + 1, length).alias("rest"))
    front = F.struct(F.lit(True).alias("front"), F.substring("word", length - size + first + 1, length).alias("half"),
                     F.substring("word", F.lit(1), length - size + first).alias("rest"))
    return sized.select("word", "n", "size", F.inline(F.array(back, front)))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, near`` for every word of ``vocabulary`` (word, n) that has near words.

    ``near`` is the near word of largest ``n``, ties going to the first in
    code-point order, as a struct of ``less`` (``n`` negated) and ``word``.
    """
    keys = ["size", "front", "half"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, 100_000):
            halves, rests = table["half"].to_pylist(), table["rest"].to_pylist()
            size, front = table["size"].to_numpy(), table["front"].to_numpy()
            differs = np.fromiter((a != b for a, b in zip(halves[1:], halves)), bool, len(halves) - 1)
            starts = np.cumsum(np.r_[True, differs | (size[1:] != size[:-1]) | (front[1:] != front[:-1])])
            words = table["word"].combine_chunks()
            found = list(one_edit_pairs(Acceptor.of(starts, rests)))
            if not found:
                continue
            left, right = (np.concatenate(side) for side in zip(*found))
            # Longer words meet each other at their own length, and pairs alike in both halves count once.
            texts, half = words.to_pylist(), size // 2
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            heads = pa.array([text[:k] for text, k in zip(texts, half.tolist())]).dictionary_encode().indices.to_numpy()
            own = np.minimum(lengths[left], lengths[right]) == size[left]
            twice = front[left] & (heads[left] == heads[right])
            left, right = left[own & ~twice], right[own & ~twice]
            left, right = np.r_[left, right], np.r_[right, left]
            if not len(left):
                continue
            n = table["n"].to_numpy()
            rank = np.empty(len(words), np.int64)
            rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
            order = np.lexsort((rank[right], -n[right], left))
            left, right = left[order], right[order]
            runs = np.flatnonzero(np.r_[True, left[1:] != left[:-1]])
            best = right[runs]
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(left[runs])), pa.array(np.diff(np.r_[runs, len(left)])), pa.array(-n[best]), words.take(pa.array(best))],
                ["word", "n_near", "less", "near"])

    dealt = _halves(vocabulary).repartition(partitions(vocabulary), *keys).sortWithinPartitions(*keys, "rest")
    found = dealt.select("word", "n", *keys, "rest").mapInArrow(search, "word string, n_near long, less long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", F.col("near").alias("word"))).alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for the rows of ``forms`` (word, form): the last form that can be reached."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        # Every round doubles the distance covered.
        joined = stored(steps.join(further, "root", "left"), "forms")
        if joined.where("_next IS NOT NULL").isEmpty():
            return steps
        steps = joined.select("word", F.coalesce("_next", "root").alias("root"))


def variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """Spelling variants among the words of ``docs`` (text).

    Words are runs of letters, see :func:`word_counts`, with at least
    ``min_length`` characters and ``min_count`` occurrences ``n``.  A word's
    ``form`` is its near word of largest ``n`` (ties: the first in code-point
    order) if that is at least ``dominance`` times as frequent, else NULL, and
    its ``root`` the end of the chain of forms.  Returns ``word, form, root, n,
    n_near, form_n``.

    NULL and empty texts have no words, repeated rows count each time, other
    columns are ignored, and an empty table gives no rows.
    """
    vocabulary = stored(word_counts(docs).where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "vocabulary")
    near = near_words(vocabulary)
    much: Column = -F.col("near.less") >= dominance * F.col("n")
    words = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(much, F.col("near.word")).alias("form"),
        F.when(much, -F.col("near.less")).alias("form_n")), "near-words")
    return (words.join(_roots(words.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
