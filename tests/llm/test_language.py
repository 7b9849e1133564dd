"""Language recognition on texts it has not seen; the languages are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from advisor.llm import language


def texts_of(languages: int, rows: int, seed: int):
    """Made-up texts; each language has syllables of its own beside those that all share."""
    shared = ["en", "ta", "or", "is"]
    for i in range(languages):
        own = random.Random(i)
        syllables = shared + ["".join(own.choice("abdefgilmnoprstuéß") for _ in range(3)) for _ in range(12)]
        rng = random.Random(seed * 1000 + i)
        for _ in range(rows):
            words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(8, 60))]
            yield " ".join(words), f"l{i:02d}"


@pytest.mark.parametrize("languages", [2, 4, 12])
def test_unseen_texts_get_their_language(spark, languages):
    model = language.fit_languages(spark.createDataFrame(list(texts_of(languages, 60, 1)), "text string, lang string"))
    assert len(model["languages"]) == languages
    unseen = spark.createDataFrame(list(texts_of(languages, 30, 2)), "text string, lang string")
    got = language.predict_language(unseen, model)
    right, low, high = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= low <= high <= 1


def test_a_text_in_two_languages_is_ambiguous_and_odd_texts_have_a_result(spark):
    known = list(texts_of(4, 60, 1))
    rows = [*known, (None, "l00"), ("", "l01"), ("lost", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    by = {lang: text for text, lang in known}
    whole = by["l00"] * 300
    texts = [None, "", "12 !?\n", whole, whole.upper(), whole, "퟿ x"]
    docs = spark.createDataFrame([(t, 1.5, "old") for t in texts], "text string, score double, extra string")
    got = [tuple(r) for r in language.predict_language(docs, model).select("lang_pred", "extra", "score").collect()]
    assert got[:3] == [("und", "old", 0.0)] * 3
    assert [g[0] for g in got[3:6]] == ["l00"] * 3 and got[3] == got[5] and got[6][0] in model["languages"]
    half = " ".join((by["l01"] + " ") * 50 + (by["l02"] + " ") * round(50 * len(by["l01"]) / len(by["l02"])) for _ in range(3))
    mixed = language.predict_language(spark.createDataFrame([(half,), (whole,)], "text string"), model).collect()
    assert mixed[0]["score"] < mixed[1]["score"] and not mixed[1]["ambiguous"]


def test_without_labels_every_text_is_undetermined(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = language.fit_languages(none)
    assert language.predict_language(none, model).collect() == []
    assert language.predict_language(spark.createDataFrame([("word",)], "text string"), model).first()["lang_pred"] == "und"


@pytest.mark.parametrize("languages", [2, 3, 7, 8, 40])
def test_one_wrong_bit_is_made_good(languages):
    codes = language.codewords(languages)
    apart = (codes.shape[1] - codes @ codes.T) / 2 + np.eye(languages) * 99
    assert apart.min() >= (1 if languages == 2 else 2 if languages == 3 else 3)
    if languages > 3:
        for i, word in enumerate(codes):
            wrong = word.copy()
            wrong[0] *= -1
            assert language.decode(wrong, codes).argmax() == i


def test_a_long_text_is_read_whole(monkeypatch):
    text = "Abc déf ghij klm " * 40
    whole = np.sort(np.concatenate(list(language.letter_grams(text))))
    monkeypatch.setattr(language, "_SLICE", 50)
    parts = np.concatenate(list(language.letter_grams(text)))
    assert len(list(language.letter_grams(text))) > 5 and set(whole) <= set(parts)
