"""Spelling variants against a comparison of all pairs of words; the words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from advisor.llm import spelling
from tests.compare import assert_same_rows

LOWER = str.maketrans(spelling.CAPITALS, spelling.SMALL)


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def expected(words, least_length, least_count, times):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= times * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return [(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n]


def test_variants_equal_all_pairs(spark):
    rng = random.Random(11)
    words = [None, "a", "b", "ab"]
    for stem in ("".join(rng.choice("abé") for _ in range(rng.randint(5, 9))) for _ in range(60)):
        for times in (1, 5, 25, 125):  # chains of ever more usual forms
            words += [stem] * times
            at = rng.randrange(len(stem))
            stem = rng.choice([stem[:at] + stem[at + 1:], stem[:at] + "b" + stem[at:], stem[:at] + "é" + stem[at + 1:]])
    got = spelling.variant_forms(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), 2, 1, 5)
    want = expected(words, 2, 1, 5)
    assert len({len(w[0]) for w in want if w[1]}) > 3 and any(w[1] != w[2] and w[1] for w in want)
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_words_are_the_longest_runs_of_letters(spark):
    texts = [None, "", "12 %", "Élan ÉLAN naïve-Word don't x", "Wort" * 5000, "a\nBcĀde"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    want = [(i, w.translate(LOWER)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert_same_rows([tuple(r) for r in spelling.words_in(docs).collect()], want)
    assert {r["word"] for r in spelling.words_in(docs, 4).collect()} == {w for _, w in want if len(w) >= 4}


def test_no_words_give_no_forms(spark):
    assert spelling.variant_forms(spark.createDataFrame([], "word string")).collect() == []
