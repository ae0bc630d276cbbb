import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemark.llm import repeats
from telemark.llm.suffixes import deep_shallow

SCHEMA = "doc_id long, text string, removed string"


def brute(rows):
    """(doc_id, kept bytes) by looking up every 50-byte string of every document."""
    first = {}
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(first.get(data[k:k + 50], 1 << 63), (1 << 63) - 1 if doc_id is None else doc_id)
    out = []
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < ((1 << 63) - 1 if doc_id is None else doc_id):
                gone[k:k + 50] = b"x" * 50
        out.append((doc_id, bytes(c for c, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def made_up_texts(seed, letters, count=60):
    """Texts made for the test from shared pieces, some much repeated inside one text."""
    rng = random.Random(seed)
    pieces = ["".join(rng.choices(letters, k=rng.choice((5, 30, 49, 50, 51, 80, 200)))) for _ in range(12)]
    return ["".join(rng.choices(pieces, k=rng.randrange(8))) + "".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(count)]


@pytest.mark.parametrize("letters", ["ab", "aéß漢 ", "abcdefghijklmnop "])
def test_removes_what_a_lookup_of_every_string_removes(spark, letters):
    rows = [(k if k % 13 else None, text, "extra") for k, text in enumerate(made_up_texts(len(letters), letters))]
    rows += [(5, None, None), (7, "", None), (7, rows[9][1], None), (3, "a" * 3000, None), (90, "a" * 49, None), (91, "a" * 50, None), *rows[20:24]]
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(((r["doc_id"], bytes(r["kept"])) for r in got), key=repr) == brute(rows)
    for row in got:
        assert row["n_bytes"] - sum(run["end"] - run["begin"] for run in row["removed"]) == len(row["kept"])


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_characters_drops_cut_ones(spark):
    rows = spark.createDataFrame([(bytearray("né".encode()[:-1]),)], "data binary")
    assert rows.select(repeats.whole_characters(F.col("data"))).first()[0] == "n"


@pytest.mark.parametrize("letters", [2, 200])
def test_deep_shallow_orders_rows_with_long_common_prefixes(letters):
    rng = np.random.default_rng(letters)
    text = rng.integers(0, letters, (3000, 56)).astype(np.uint8)
    text[:, :20] = text[0, :20]
    text[1500:] = text[rng.integers(0, 1500, 1500)]
    order, classes = deep_shallow(text)
    rows = [bytes(row) for row in text[order]]
    assert rows == sorted(rows)
    assert all((a == b) == (i == j) for a, b, i, j in zip(rows, rows[1:], classes, classes[1:]))


def test_cutting_out_stretches_takes_little_more_memory_than_their_bytes():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 2_000_000).astype(np.uint8)
    size = rng.integers(50, 84, 150_000)
    begin = rng.integers(0, len(data) - 84, len(size))
    tracemalloc.start()
    try:
        joined, ends = repeats._cut_out(data, begin, size)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 4 * len(joined)
    assert bytes(joined) == b"".join(bytes(data[a:a + n]) for a, n in zip(begin, size))
    assert ends.tolist() == np.cumsum(size).tolist()
    assert len(repeats._cut_out(data, begin[:0], size[:0])[0]) == 0
