"""The corpus pipeline on documents made up for the test."""

import random
import re
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from telemark.llm import mixing
from telemark.llm.tokens import vocabulary_path

# Columns named like those of the operators' results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_bytes long, removed string"


def _folder(spark, scratch, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    return scratch


def _documents():
    choose = random.Random(5)
    words = ["".join(choose.choices("abcdefgh", k=6)) for _ in range(3000)]
    shared = " ".join(choose.choices(words, k=60))
    rows = []
    for i in range(80):
        text = " ".join(choose.choices(words, k=choose.randrange(30, 200)))
        if i % 10 == 7:
            text = f"{text}\n{shared}"
        if i % 10 == 9:
            text = rows[-1][1]
        rows.append((i, text, "en", "ab"[i % 2], len(text), "k", i, None))
    return [*rows, (80, None, None, None, None, None, None, None), (81, "", "en", "a", 0, None, None, None)], shared


def test_stages_pass_documents_on(spark, scratch):
    rows, shared = _documents()
    folder = _folder(spark, scratch, rows, [(i, 1, 0) for i in range(0, 80, 3)])
    pieces = defaultdict(list)
    for row in corpus_pipeline.run(spark, folder).collect():
        pieces[row["doc_id"], row["start"] == 0].append(row)
    docs = spark.read.parquet(folder + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns, name
        docs = left
    texts = defaultdict(list)
    for row in docs.collect():
        texts[row["doc_id"]].append(row["text"])
    copies = {i for i in range(80) if i % 10 == 9}
    assert not copies & texts.keys() and {doc_id for doc_id, _ in pieces} == texts.keys()
    whole = [doc_id for doc_id, found in texts.items() if any(shared in (text or "") for text in found)]
    assert len(whole) <= 1
    plain = Tokenizer.from_file(vocabulary_path())
    for doc_id, found in texts.items():
        ids = sorted(np.frombuffer(row["ids"], "<u4").tolist() for row in pieces[doc_id, True])
        assert ids == sorted([*plain.encode(text or "", add_special_tokens=False).ids, 0] for text in found)


def test_pipeline_on_an_empty_table(spark, scratch):
    assert corpus_pipeline.run(spark, _folder(spark, scratch, [], [])).collect() == []


def test_mix_of_repeated_rows_meets_its_target(spark):
    rows = [(1, "one two three four " * 10, "a")] * 20 + [(i, "five six seven eight " * 10, "b") for i in range(2, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {row["source"]: row["target"] for row in mixing.mix(docs).collect()}
    taken = defaultdict(int)
    for row in mixing.take_words(docs).collect():
        taken[row["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
    assert all(abs(taken[source] - target) <= 20 for source, target in targets.items())
