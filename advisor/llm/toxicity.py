"""Scoring texts for toxicity with two Kneser-Ney language models, one of toxic and one of ordinary text.

The models predict each byte of a word from the bytes before it.  At the
highest order each class has its own discounted counts; both back off to the
same continuation counts, so an expression that is rare in either class is
judged by what is known of its parts and not by chance.  The ratio of the two
likelihoods, normalised by length, is taken for the whole text and for its
most suspicious run of words, and a logistic curve turns both into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.llm.common import stage
from advisor.session import ship_package

#: Bytes per n-gram; the words that a short run spans; the discount of seen n-grams.
ORDER, RUN, DISCOUNT = 6, 8, 0.75
#: Parts of the labelled documents that are left out in turn to fit the logistic curve.
FOLDS = 3
_START, _END = b"\x01" * (ORDER - 1), b"\x02"
_NO_MARKS = bytes.maketrans(b".,;:!?\"()[]{}|", b" " * 14)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text, without punctuation marks."""
    return (text or "").lower().encode("utf-8", "replace").translate(_NO_MARKS).split()


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of some words as integers, and the number of n-grams of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    flat = np.frombuffer(b"".join([_START + w + _END for w in words]), np.uint8)
    key = np.zeros(max(len(flat) - ORDER + 1, 0), np.uint64)
    for j in range(ORDER):
        key = (key << np.uint64(8)) | flat[j:j + len(key)]
    begin = np.cumsum(lengths + ORDER - 1) - (lengths + ORDER - 1)
    keep = np.repeat(begin - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    return key[keep], lengths


def _grouped(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    unique, at = np.unique(keys, return_inverse=True)
    return unique, at, *[np.bincount(at, v, len(unique)) for v in values]


def shared_backoff(key: np.ndarray) -> np.ndarray:
    """Probability of each n-gram's last byte after its history without the first byte, from continuation counts."""
    p = np.full(len(key), 1 / 256)
    for order in range(1, ORDER):
        longer = np.unique(key & np.uint64((1 << 8 * (order + 1)) - 1))
        gram = key & np.uint64((1 << 8 * order) - 1)
        seen, at, contexts = _grouped(longer & np.uint64((1 << 8 * order) - 1), np.ones(len(longer)))
        _, of, total, kinds = _grouped(seen >> np.uint64(8), contexts, np.ones(len(seen)))
        i = np.searchsorted(seen, gram)
        p = (contexts[i] - DISCOUNT + DISCOUNT * kinds[of[i]] * p) / total[of[i]]
    return p


def log_ratios(key: np.ndarray, toxic: np.ndarray, other: np.ndarray) -> dict[str, np.ndarray]:
    """Log-likelihood ratios of seen n-grams, and of unseen ones by their history."""
    order = np.argsort(key)
    key, counts = key[order], (toxic[order], other[order])
    shared = shared_backoff(key)
    histories, of = np.unique(key >> np.uint64(8), return_inverse=True)
    logs, weights = [], []
    for n in counts:
        total = np.bincount(of, n, len(histories))
        kinds = np.bincount(of, n > 0, len(histories))
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        logs.append(np.log(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[of] + weight[of] * shared))
        weights.append(np.log(weight))
    return {"key": key, "ratio": (logs[0] - logs[1]).astype(np.float32),
            "history": histories, "unseen": (weights[0] - weights[1]).astype(np.float32)}


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), bool)


class WordRatios(dict):
    """Log-likelihood ratio of each word under the two models; remembers the words it has met."""

    def __init__(self, model: dict[str, np.ndarray], remembered: int = 500_000):
        self.model, self.remembered = model, remembered

    def learn(self, words: list[bytes]) -> None:
        """Work out the ratios of words not met before."""
        if len(self) > self.remembered:
            self.clear()
        new = [w for w in dict.fromkeys(words) if w not in self]
        if not len(self.model["key"]):  # nothing was learnt
            self.update(dict.fromkeys(new, 0.0))
        elif new:
            m, (keys, lengths) = self.model, grams(new)
            order = np.argsort(keys)  # neighbouring look-ups share cache lines
            keys_in_order = keys[order]
            at, seen = _find(m["key"], keys_in_order)
            up, known = _find(m["history"], keys_in_order >> np.uint64(8))
            value = np.empty(len(keys))
            value[order] = np.where(seen, m["ratio"][at], np.where(known, m["unseen"][up], 0.0))
            self.update(zip(new, np.add.reduceat(value, np.cumsum(lengths) - lengths).tolist()))


def features(texts: list[str | None], ratios: WordRatios, at_once: int = 256) -> np.ndarray:
    """Two columns: mean log-ratio per word of the whole text, and that of its most toxic run of RUN words."""
    out = np.zeros((len(texts), 2))
    for first in range(0, len(texts), at_once):
        split = [words_of(t) for t in texts[first:first + at_once]]
        words = list(chain.from_iterable(split))
        ratios.learn(words)
        sums = np.zeros(len(words) + 1)
        np.cumsum(np.fromiter(map(ratios.__getitem__, words), float, len(words)), out=sums[1:])
        start = 0
        for i, n in enumerate(map(len, split), first):
            if n:
                own, run = sums[start:start + n + 1], min(RUN, n)
                out[i] = (own[-1] - own[0]) / n, (own[run:] - own[:-run]).max() / RUN
            start += n
    return out


def fit_logistic(rows: DataFrame, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression of toxic on whole and run, with intercept (last), by Newton steps over all rows."""
    x, w = [F.col("whole"), F.col("run"), F.lit(1.0)], np.zeros(3)
    for _ in range(30):
        line = F.greatest(F.least(sum(F.lit(float(a)) * c for a, c in zip(w, x)), F.lit(30.0)), F.lit(-30.0))
        p = F.col("p")
        sums = rows.withColumn("p", 1 / (1 + F.exp(-line))).agg(
            *[F.sum((p - F.col("toxic")) * c) for c in x], *[F.sum(p * (1 - p) * c * d) for c in x for d in x]).first()
        slope, bend = np.array(sums[:3]), np.array(sums[3:]).reshape(3, 3)
        step = np.linalg.solve(bend + ridge * np.eye(3), slope + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for evaluation: a fixed third of the ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _fold(doc_id: str = "doc_id"):
    return F.pmod(F.xxhash64(doc_id), F.lit(FOLDS)).cast("int")


def likely_among(docs: DataFrame, ids: DataFrame, bits: int = 24) -> DataFrame:
    """The documents whose doc_id may be among ``ids`` (column id): all that are, and few others.

    The ids are folded into a bitmap of 2 ** ``bits`` bits, so what is broadcast
    stays below a fixed size and a join that follows shuffles no other texts.
    With very many ids the bitmap fills up and lets more documents pass.
    """
    def place(column):
        return F.xxhash64(F.col(column).cast("string")).bitwiseAND((1 << bits) - 1)

    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place("id").bitwiseAND(63).cast("int"))
    bitmap = ids.groupBy(F.shiftright(place("id"), 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (docs.withColumn("_word", F.shiftright(place("doc_id"), 6)).join(F.broadcast(bitmap), "_word")
            .filter(F.getbit("_bits", place("doc_id").bitwiseAND(63).cast("int")) == 1).select(*docs.columns))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """n-gram counts of both classes by fold: columns key, t0, t1, .. and o0, o1, ..

    Words are counted first, each task sending every word once, and n-grams
    are then counted from the distinct words.
    """
    def count_words(batches):
        counts = Counter()

        def rows():
            return pd.DataFrame([(w, f, y, n) for (w, f, y), n in counts.items()], columns=["word", "fold", "toxic", "n"])

        for b in batches:
            for text, fold, toxic in zip(b["text"], b["fold"], b["toxic"]):
                counts.update([(w, fold, toxic) for w in words_of(text)])
                if len(counts) > 400_000:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    def count_grams(batches):
        for b in batches:
            keys, lengths = grams(b["word"].tolist())
            unique, _, *sums = _grouped(keys, *[np.repeat(b[c].to_numpy(float), lengths) for c in columns])
            yield pd.DataFrame({"key": unique.view(np.int64)} | {c: v.astype(np.int64) for c, v in zip(columns, sums)})

    columns = [f"{c}{f}" for c in "to" for f in range(FOLDS)]
    words = labelled.select("text", "fold", "toxic").mapInPandas(count_words, "word binary, fold int, toxic int, n long")
    by_word = words.groupBy("word").agg(*[
        F.coalesce(F.sum(F.when((F.col("fold") == f) & (F.col("toxic") == int(c == "t")), F.col("n"))), F.lit(0)).alias(f"{c}{f}")
        for c in "to" for f in range(FOLDS)])
    counted = by_word.mapInPandas(count_grams, "key long, " + ", ".join(f"{c} long" for c in columns))
    return stage(counted.groupBy("key").agg(*[F.sum(c).cast("int").alias(c) for c in columns]), "gram-counts")


def class_counts(counts: DataFrame, left_out: int | None = None) -> DataFrame:
    """n-gram counts of both classes (key, toxic, other), without those of one fold."""
    folds = [f for f in range(FOLDS) if f != left_out]
    toxic, other = (sum(F.col(f"{c}{f}") for f in folds) for c in "to")
    return counts.select("key", toxic.alias("toxic"), other.alias("other")).filter("toxic + other > 0")


def fit_models(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """Both language models from the n-gram counts of both classes."""
    return log_ratios(rows["key"].to_numpy().view(np.uint64), rows["toxic"].to_numpy(float), rows["other"].to_numpy(float))


def language_models(counts: DataFrame, left_out: int | None = None) -> dict[str, np.ndarray]:
    """Both models from all counts but those of one fold.  A task fits them, so that the driver holds no more than the result."""
    kinds = {"key": np.uint64, "ratio": np.float32, "history": np.uint64, "unseen": np.float32}

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        made = fit_models(rows)
        return pd.DataFrame({name: [made[name].tobytes()] for name in kinds})

    fitted = class_counts(counts, left_out).groupBy().applyInPandas(fit, ", ".join(f"{name} binary" for name in kinds)).first()
    return {name: np.frombuffer(fitted[name] if fitted else b"", kind) for name, kind in kinds.items()}


def unseen_features(counts: DataFrame, texts: DataFrame) -> DataFrame:
    """Features of texts (doc_id, text, fold) by models fitted without each text's fold: columns doc_id, whole, run."""
    sc, parts = texts.sparkSession.sparkContext, []
    for fold in range(FOLDS):  # one after the other, so that no more than one pair of models is held at a time
        shared = sc.broadcast(language_models(counts, fold))

        def measure(batches, shared=shared):
            ratios = WordRatios(shared.value, 100_000)
            for b in batches:
                x = features(b["text"].tolist(), ratios)
                yield pd.DataFrame({"doc_id": b["doc_id"], "whole": x[:, 0], "run": x[:, 1]})

        own = texts.filter(F.col("fold") == fold).select(F.col("doc_id").cast("long"), "text")
        parts.append(stage(own.mapInPandas(measure, "doc_id long, whole double, run double"), "unseen-features"))
        shared.unpersist()
    return reduce(DataFrame.unionByName, parts)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> dict:
    """Fit both language models and the logistic curve on all labelled documents.

    The curve sees each document as models see it that were fitted without its
    fold.

    Labels with a null doc_id or class are left out, and of several for one
    document the most toxic counts; null and empty texts count as labelled
    texts without words.  With labels of one class or none, all texts get the
    same score.
    """
    ship_package(docs.sparkSession)
    marks = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").cast("int").alias("toxic")))
    texts = likely_among(docs.filter("doc_id is not null").select("doc_id", "text", _fold().alias("fold")), marks)
    counts = gram_counts(texts.join(marks, F.col("doc_id") == F.col("id")))
    seen = stage(unseen_features(counts, texts).join(marks, F.col("doc_id") == F.col("id")).select("whole", "run", "toxic"), "curve-rows")
    n, toxic = seen.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    curve = fit_logistic(seen) if 0 < toxic < n else np.array([0.0, 0.0, math.log((toxic + 0.5) / (n - toxic + 0.5))])
    return language_models(counts) | {"curve": curve}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``toxicity``, 0 to 1, to the documents.

    A null or empty text, or one of unknown words only, scores as the curve
    does without evidence.  Repeated rows score alike; extra columns and
    empty tables pass through; a column called ``toxicity`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ratios, curve = WordRatios(shared.value), shared.value["curve"]
        for texts in series:
            x = features(texts.tolist(), ratios)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ curve[:2] + curve[2], -30, 30))))

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")("text"))


def without_toxic(docs: DataFrame, model: dict, toxic_from: float = 0.7) -> DataFrame:
    """The documents that score less than ``toxic_from``, with their own columns."""
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.filter(F.col("toxicity") < toxic_from).select("doc.*")
