"""Term audits and spelling variants against brute force, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from telemark.llm import divergence, spelling

# The extra columns clash with names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, term string, word string, n long"


def _documents(seed=1, count=160):
    choose = random.Random(seed)
    words = [f"{a}{b}" for a in ("bana", "Bóna", "kana", "kano") for b in ("nas", "na", "nad", "NAS", "ñas", "")]
    rows = [(i, " ".join(choose.choices(words, k=choose.randrange(1, 40))) + choose.choice(["", ".", "\n", "1x"]),
             choose.choice(["en", "es"]), choose.choice(["a", "b", "É", None]), "x", None, i) for i in range(count)]
    return [*rows, *rows[:9], (None, None, "en", "a", None, None, None), (7, "", None, None, "", "", 0), (8, "bananas " * 50_000, "en", "b", None, None, 1),
            (9, "Solo", "xx", "a", None, None, 1), (9, "solo 12", "xx", "b", None, None, 1)]


def _audit(rows, min_docs, leading):
    """The audit by definition, in plain Python integers."""
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        counts[lang or "", source or ""].update(words)
        spread[lang or ""].update(set(words))
    found = set()
    for (lang, source), own in counts.items():
        kept = [word for word, docs in spread[lang].items() if docs >= min_docs]

        def share(group):
            size = sum(group[word] for word in kept) + 5 * len(kept)
            return {word: 1 + 10 ** 9 * (group[word] + 5) // size for word in kept}

        peers = {name: group for (other, name), group in counts.items() if other == lang}
        p, whole = share(own), share(sum(peers.values(), Counter()))
        pairs = [(-sum(abs(p[w] - q[w]) for w in kept), name.encode()) for name, q in ((n, share(g)) for n, g in peers.items()) if name != source]
        terms = [(whole[w] - p[w], w.encode()) for w in kept if own[w] and p[w] > whole[w]]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:leading])):
            found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("min_docs, leading", [(30, 50), (5, 3), (10 ** 6, 50)])
def test_audit_equals_definition(spark, min_docs, leading):
    rows = _documents()
    got = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), min_docs, leading).collect()
    assert {tuple(row) for row in got} == _audit(rows, min_docs, leading)
    assert len(got) == len({tuple(row) for row in got})


def test_audit_passes_counts_on_when_it_holds_many(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_HELD_COUNTS", 3)
    monkeypatch.setattr(divergence, "_BLOCK_CELLS", 7)
    rows = _documents(2)
    assert {tuple(row) for row in divergence.audit_sources(spark.createDataFrame(rows, SCHEMA), 5).collect()} == _audit(rows, 5, 50)


def test_audit_of_an_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_frequencies_are_exact_for_large_counts():
    import numpy as np
    counts, size = [0, 7, 10 ** 14, 4 * 10 ** 14], 5 * 10 ** 14
    got = divergence.frequencies(np.array(counts), np.array(size)).tolist()
    assert got == [1 + 10 ** 9 * (n + 5) // size for n in counts]


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(rows, min_length, min_count):
    counts = Counter(word for _, text, *_ in rows for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    known = {word: n for word, n in counts.items() if len(word) >= min_length and n >= min_count}
    near = {word: [other for other in known if _near(word, other)] for word in known}
    best = {word: min(others, key=lambda other: (-known[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if known[other] >= 5 * known[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), known.get(form.get(word))) for word, n in known.items()}


@pytest.mark.parametrize("min_length, min_count", [(6, 5), (1, 1)])
def test_variants_equal_definition(spark, min_length, min_count):
    choose = random.Random(3)
    # Random short words over few letters have many near words, runs of a letter and equal halves.
    words = ["".join(choose.choices("abñ", k=choose.randrange(1, 9))) for _ in range(300)]
    chain = " ".join(["colours"] * 250 + ["colour"] * 50 + ["color"] * 10 + ["colr"] * 2)
    rows = [*_documents(), (1, " ".join(choose.choices(words, [1 / (k + 1) for k in range(300)], k=6000)), *[None] * 5), (2, chain, *[None] * 5)]
    got = spelling.variants(spark.createDataFrame(rows, SCHEMA).repartition(4), min_length, min_count).collect()
    assert {tuple(row) for row in got} == _variants(rows, min_length, min_count)
    assert len(got) == len({row["word"] for row in got})


def test_variants_of_tables_without_words(spark):
    assert spelling.variants(spark.createDataFrame([], SCHEMA)).collect() == []
    assert spelling.variants(spark.createDataFrame([(1, None, *[None] * 5), (2, "12 ...", *[None] * 5)], SCHEMA)).collect() == []
