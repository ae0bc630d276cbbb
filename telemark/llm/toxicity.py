"""Toxicity of whole texts: misspelling-tolerant lexicon matches, read in context.

The lexicon and the weights are learned from labelled documents.  A match
between quotation marks or soon after a word of reporting counts as quotation, any
other as abuse.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import PandasUDFType

from telemark.llm.automaton import Automaton, Term

TRAINING_ROWS = 3000
_WORD = re.compile(r"\w+")
_STEMS = range(3, 9)
_WINDOW = 80
_FUZZY_LENGTH = 5
_QUOTES = re.compile(r"[\"“”„«»\n]")
REPORTING = frozenset("said says wrote called calls quote quoted quoting reported word term insult slur alleged".split())

# abuse as written, abuse misspelled, quoted terms, matches per word, constant
_EXPECTED = np.array([4.0, 3.0, 0.5, 1.0, -3.0])


class Model(NamedTuple):
    terms: list[Term]
    weights: np.ndarray


def _forms(words: set[str]) -> set[str]:
    """The words themselves, and their stems with a star."""
    return words | {word[:k] + "*" for word in words for k in _STEMS if len(word) >= k}


def learn_terms(texts: list[set[str]], toxic: list[bool], cover: int = 4, least: float = 0.01, purity: int = 25) -> list[Term]:
    """Words and stems that mark toxic texts, by greedy cover.

    Each pick marks the most toxic texts that fewer than ``cover`` picks mark,
    with clean texts that hold it counted ``purity`` times against it; of equal
    picks the most specific wins.  Picks end when one gains under 3 texts or
    under the share ``least`` of them.  Cover keeps out words that merely come
    with the terms of one much-copied text.
    """
    marked = [number for number, bad in enumerate(toxic) if bad]
    enough = max(3, least * len(marked))
    times = Counter(form for number in marked for form in _forms(texts[number]))
    holders: dict[str, set[int]] = {form: set() for form, count in times.items() if count >= enough}
    del times
    for number in marked:
        for form in _forms(texts[number]) & holders.keys():
            holders[form].add(number)
    clean = Counter(form for words, bad in zip(texts, toxic) if not bad for form in _forms(words) if form in holders)
    marks: Counter = Counter()
    terms: list[Term] = []
    while True:
        holders = {form: held for form, held in holders.items() if len(held) - purity * clean[form] >= enough}
        if not holders:
            return terms
        best = max(holders, key=lambda form: (round(8 * log(len(holders[form]) - purity * clean[form])), form[-1] != "*", len(form), form))
        marks.update(holders[best])
        full = {number for number in holders[best] if marks[number] >= cover}
        text = best.rstrip("*")
        terms.append(Term(text, best[-1] == "*"))
        holders = {form: held - full for form, held in holders.items()
                   if not form.startswith(text) and not text.startswith(form.rstrip("*"))}


def _tolerant(terms: list[Term], texts: list[set[str]], toxic: list[bool]) -> list[Term]:
    """Allow one edit in long terms, unless clean texts hold such near forms."""
    loose = [term._replace(edits=int(len(term.text) >= _FUZZY_LENGTH)) for term in terms]
    automaton, seen = Automaton(loose), Counter()
    for words, bad in zip(texts, toxic):
        if not bad:
            seen.update({match.term for match in map(automaton.match, words) if match and match.edits})
    return [term if seen[number] <= len(texts) // 1000 else term._replace(edits=0) for number, term in enumerate(loose)]


def quotations(text: str) -> list[tuple[int, int]]:
    """Where each quotation begins and ends.  Quotation marks pair up within a line, however long it is."""
    found, begin = [], None
    for mark in _QUOTES.finditer(text):
        if mark[0] == "\n":
            begin = None
        elif begin is None:
            begin = mark.start()
        else:
            found.append((begin, mark.start()))
            begin = None
    return found


def features(text: str, automaton: Automaton) -> list[float]:
    """Abuse as written, abuse misspelled, quotations (each 0 to 1, saturating), matches per word, 1."""
    lower = text.lower()
    words = _WORD.findall(lower)
    hits = {word: match for word in set(words) if (match := automaton.match(word))}
    counts = [0, 0, 0]
    if hits:
        quotes = quotations(lower)
        for found in re.finditer(rf"\b(?:{'|'.join(map(re.escape, hits))})\b", lower):
            line = lower[max(0, found.start() - _WINDOW):found.start()].rpartition("\n")[2]
            latest = bisect_left(quotes, (found.start(),)) - 1
            quoted = latest >= 0 and found.start() < quotes[latest][1]
            reported = REPORTING.intersection(_WORD.findall(line)[-4:])
            counts[2 if quoted or reported else int(hits[found[0]].edits > 0)] += 1
    return [*(1 - 0.5 ** n for n in counts), min(1.0, 20 * sum(counts) / max(1, len(words))), 1.0]


def _fit(x: np.ndarray, y: np.ndarray, importance: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression drawn towards the expected weights, by Newton steps."""
    w = _EXPECTED.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (p - y)) + (w - _EXPECTED)
        w = w - np.linalg.solve((x.T * (importance * p * (1 - p))) @ x + np.eye(len(w)), slope)
    return w


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    At most ``rows`` labels of either kind are used, in the order of a hash of
    the id, so that only their texts are fetched.  NULL labels, ids and texts
    are ignored; None if no text is labelled toxic.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    total = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    part = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for label in (0, 1)]
    # At most 2 * rows ids, so they can go to every task.
    drawn = F.broadcast(part[0].union(part[1]))
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(drawn, "doc_id").collect()
    toxic = [row["toxic"] == 1 for row in sample]
    if not any(toxic):
        return None
    words = [set(_WORD.findall(row["text"].lower())) for row in sample]
    terms = _tolerant(learn_terms(words, toxic), words, toxic)
    automaton = Automaton(terms)
    x = np.array([features(row["text"], automaton) for row in sample])
    count = Counter(toxic)
    return Model(terms, _fit(x, np.array(toxic, float), np.array([total[int(bad)] / count[bad] for bad in toxic])))


def scorer(model: Model | None) -> Callable[[Column | str], Column]:
    """A column function: the probability of abuse, 0 to 1, of whole texts.

    NULL texts are empty; they get the score of a text without matches.
    Without a model all scores are 0.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = Automaton(model.terms)
        for texts in batches:
            x = np.array([features(text or "", automaton) for text in texts]).reshape(len(texts), -1)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30))) if len(texts) else [], dtype=float)

    if model is None:
        return lambda text: F.lit(0.0)
    return F.pandas_udf(run, "double", PandasUDFType.SCALAR_ITER)
