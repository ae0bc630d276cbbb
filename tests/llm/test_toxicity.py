"""Toxicity in context.  The terms and texts are made up for the test; no real insult is used."""

from telemark.llm import toxicity
from telemark.llm.automaton import Automaton, Term

TERMS = Automaton([Term("grobnik", edits=1)])


def _kind(text):
    written, misspelled, quoted, *_ = toxicity.features(text, TERMS)
    return "written" * (written > 0) + "misspelled" * (misspelled > 0) + "quoted" * (quoted > 0)


def test_context_tells_quotation_from_abuse():
    far = "and so on " * 40
    assert _kind("you grobnik") == "written" and _kind("you grobnikk") == "misspelled"
    assert _kind('then "you grobnik" was heard') == "quoted"
    assert _kind(f'then "{far} you grobnik {far}" was heard') == "quoted"
    assert _kind(f'after "{far}" you grobnik "{far}"') == "written"
    assert _kind('one " mark\nyou grobnik\nanother " mark') == "written"
    assert _kind("they called me a grobnik") == "quoted"


def test_scores_of_held_out_texts(spark):
    rows = [(i, f"what a grobnik you are number{i}" if i % 4 == 0 else f'a calm text number{i} about "the word" grobs', i % 4 == 0) for i in range(200)]
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows] + [(200, None, "x"), (201, "", "x"), (202, "calm " * 99_999, "x"), (None, "calm", None)],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows[:120]] + [(None, 1), (5000, 1), (3, None)], "doc_id long, toxic int")
    got = {row["doc_id"]: row["score"] for row in docs.select("doc_id", toxicity.scorer(toxicity.train(docs, labels))("text").alias("score")).collect()}
    assert len(got) == 204 and all((got[i] >= 0.5) == bad for i, _, bad in rows[120:])
    assert got[200] == got[201] < 0.5 and got[202] < 0.5 and got[None] < 0.5
    assert toxicity.train(docs, labels.limit(0)) is None
    assert docs.limit(0).select(toxicity.scorer(None)("text")).collect() == []
