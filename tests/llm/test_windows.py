"""Online window packing: every id in its place, nothing padded."""

from collections import defaultdict
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from telemark.llm import windows
from telemark.llm.tokens import vocabulary_path

SCHEMA = "doc_id long, text string, length string, ids string, task long, offset long"


def _check(rows, got, capacity):
    """Put every document together again from its pieces; returns the windows' lengths."""
    plain = Tokenizer.from_file(vocabulary_path())
    want = defaultdict(list)
    for doc_id, text, *_ in rows:
        want[doc_id].append(b"".join(i.to_bytes(4, "little") for i in [*plain.encode(text or "", add_special_tokens=False).ids, 0]))
    pieces, places = defaultdict(list), defaultdict(list)
    for row in got:
        pieces[row["doc_id"]].append((row["start"], row["length"], row["ids_crc32"], row["doc_tokens"]))
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    assert pieces.keys() == want.keys()
    for doc_id, texts in want.items():
        if len(texts) > 1:  # repeated rows: their pieces can't be told apart
            assert sum(length for _, length, *_ in pieces[doc_id]) == sum(map(len, texts)) // 4
            continue
        at = 0
        for start, length, checksum, total in sorted(pieces[doc_id]):
            assert start == at and total == len(texts[0]) // 4
            at += length
            assert checksum == crc32(texts[0][4 * start:4 * at])
        assert at == len(texts[0]) // 4
    for place in places.values():
        place.sort()
        assert all(offset == sum(length for _, length in place[:k]) for k, (offset, _) in enumerate(place))
    lengths = [sum(length for _, length in place) for place in places.values()]
    assert max(lengths) <= capacity and all(length & (length - 1) == 0 or length == capacity for length in lengths)
    return lengths


@pytest.mark.parametrize("open_windows, parts", [(64, 3), (2, 3), (1, 150)])
def test_windows_are_full_and_whole(spark, open_windows, parts):
    # Texts made up for the test; the last level has more tasks than are merged at once when there are 150.
    rows = [(i, "some words to pack " * (i * 37 % 90), "x", "y", i, None) for i in range(200)]
    rows += [(200, None, *[None] * 4), (201, "", *[None] * 4), (202, "long " * 60_000, *[None] * 4), (None, "no id", *[None] * 4),
             (5, "again", *[None] * 4), (5, "again", *[None] * 4)]
    packed = windows.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(parts), vocabulary_path(), windows=open_windows)
    lengths = _check(rows, packed.collect(), 1024)
    assert sum(length < 1024 for length in lengths) <= 10


def test_documents_that_fit_stay_whole():
    packer = windows.OpenWindows(capacity=10, windows=2)
    run = lambda doc_id, length: (doc_id, 0, bytes(4 * length), length)
    assert packer.place(run(1, 6)) == [] and packer.place(run(2, 7)) == []
    # 3 fits the fuller window exactly, which leaves.
    assert [[piece[0] for piece in window] for window in packer.place(run(3, 3))] == [[2, 3]]
    assert packer.place(run(4, 5)) == []
    # Nothing has room for 8, so the fullest window takes its start.
    full = packer.place(run(5, 8))
    assert [(piece[0], len(piece[2]) // 4) for piece in full[0]] == [(1, 6), (5, 4)]


def test_empty_table(spark):
    assert windows.pack_documents(spark.createDataFrame([], SCHEMA), vocabulary_path()).collect() == []
