"""Recognising the language of texts with error-correcting output codes.

Every language has a codeword.  For each of its bits one classifier of letter
n-grams tells the languages whose bit is set from the others.  A text gets the
language whose codeword costs the least, where a bit costs the more, the
surer its classifier is of the opposite; a few wrong bits are made good by the
others.  If a second codeword costs about as little, the text is ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.session import ship_package

#: Letters per n-gram, word boundaries included; places that n-grams are hashed to.
ORDERS, BUCKETS = (2, 3, 4), 1 << 15
#: The most that the mean evidence per n-gram is multiplied by.
MOST_EVIDENCE = 8
#: Code points of a text that are handled at once.
_SLICE = 1 << 20


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str | None) -> Iterator[np.ndarray]:
    """The hashed n-grams of a text's words, in one array per slice; none if it has no letter.

    Case doesn't count, and all that isn't a letter counts as a word boundary.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), _SLICE):
        part = codes[max(start - max(ORDERS) + 1, 0):start + _SLICE]
        part = np.concatenate([[0], np.where(_is_letter()[part], part, 0), [0]]).astype(np.uint32)
        inside, found = part != 0, []
        if not inside.any():
            continue
        for n in ORDERS:
            size = len(part) - n + 1
            if size <= 0:
                continue
            key, whole = np.full(size, n, np.uint32), np.ones(size, bool)
            for j in range(n):
                key = (key ^ part[j:j + size]) * np.uint32(0x9E3779B1)
                if 0 < j < n - 1:
                    whole &= inside[j:j + size]
            if n == 2:
                whole = inside[:size] | inside[1:]
            found.append(key[whole] >> np.uint32(17))
        yield np.concatenate(found)


def codewords(languages: int, seed: int = 5, tries: int = 200) -> np.ndarray:
    """One row of bits (1 or -1) per language.

    Up to seven languages get every way to part them in two; more get about
    ten random bits per doubling, the best of several draws by the least
    distance between two rows.
    """
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 7:
        sets = np.arange(1, 1 << (languages - 1))
        return np.where(sets[None, :] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(tries):
        drawn = rng.choice([-1.0, 1.0], (languages, math.ceil(10 * math.log2(languages))))
        drawn = drawn[:, np.abs(drawn.sum(axis=0)) < languages]  # a bit that all share tells nothing
        least = ((drawn.shape[1] - drawn @ drawn.T) / 2 + np.eye(languages) * drawn.shape[1]).min()
        if least > apart:
            best, apart = drawn, least
    return best


def gram_weights(counts: np.ndarray, codes: np.ndarray, prior: float = 0.5) -> np.ndarray:
    """Per n-gram place and bit, how much more likely the n-gram is where the bit is set; from counts by language and place.

    All languages of one side count alike, however many texts they have.
    """
    shares = (counts + prior) / (counts + prior).sum(axis=1, keepdims=True)
    side = lambda bit: (codes == bit).T @ shares / np.maximum((codes == bit).sum(axis=0), 1)[:, None]
    return np.log(side(1) / side(-1)).T.astype(np.float32)


def fit_languages(docs: DataFrame, rows_per_language: int = 20_000) -> dict:
    """Learn languages from documents (text, lang), from the whole texts of about ``rows_per_language`` of each.

    Rows are picked by a hash of the text, so a language with fewer rows is
    learnt from all of them.  Rows with a null text or lang are left out.  The
    driver gets one count per language and n-gram place.
    """
    ship_package(docs.sparkSession)
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    # One row per language, of which the model holds BUCKETS numbers: small enough to send to all tasks.
    drawn = (usable.join(F.broadcast(sizes.withColumnRenamed("lang", "l")), F.col("lang") == F.col("l"))
             .filter(F.pmod(F.xxhash64("text", F.lit("fit")), F.col("rows")) < rows_per_language).select("lang", "text"))

    def count(batches):
        counts = {}
        for b in batches:
            for lang, text in zip(b["lang"], b["text"]):
                for found in letter_grams(text):
                    counts[lang] = counts.get(lang, 0) + np.bincount(found, minlength=BUCKETS)
        for lang, n in counts.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "place": at.astype(np.int32), "n": n[at]})

    table = (drawn.mapInPandas(count, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
             .toPandas())
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, table["lang"]), table["place"]] = table["n"]
    codes = codewords(len(languages))
    return {"languages": languages, "codes": codes, "weights": gram_weights(counts, codes)}


def decode(margins: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The probability of each language from the cost of its codeword, given one margin per bit."""
    cost = np.logaddexp(0, -margins * codes).sum(axis=1)
    p = np.exp(cost.min() - cost)
    return p / p.sum()


def predict_language(docs: DataFrame, model: dict, sure: float = 0.6) -> DataFrame:
    """Add lang_pred, score (0 to 1, its probability) and ambiguous (score below ``sure``) to the documents.

    A text that is null or has no letter gets ``und`` with score 0, and so does
    every text if the model knows no language.  Repeated rows get the same
    result; extra columns and empty tables pass through; columns of these
    three names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, codes, weights = (shared.value[k] for k in ("languages", "codes", "weights"))
        for texts in series:
            out = []
            for text in texts:
                total, n = np.zeros(codes.shape[1]), 0
                for found in letter_grams(text):
                    total, n = total + weights[found].sum(axis=0), n + len(found)
                if n and languages:
                    # Overlapping n-grams are no independent evidence, and length can't make a text in two languages sure.
                    p = decode(total / n * min(math.sqrt(n), MOST_EVIDENCE), codes)
                    out.append((languages[p.argmax()], float(p.max())))
                else:
                    out.append(("und", 0.0))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    found = docs.withColumn("_language", F.pandas_udf(predict, "lang_pred string, score double")("text"))
    return (found.withColumn("lang_pred", F.col("_language.lang_pred")).withColumn("score", F.col("_language.score"))
            .withColumn("ambiguous", F.col("_language.score") < sure).drop("_language"))
