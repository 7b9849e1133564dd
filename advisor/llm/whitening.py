"""Whitening embeddings: uncorrelated components of variance 1, by slicing the spectrum of the covariance.

The signs of the pivots in LDL^T of a shifted covariance tell how many of its
eigenvalues lie above the shift.  Such counts isolate each leading eigenvalue,
Rayleigh quotient iteration then finds it with its vector, and two more counts
certify that it has the number it was sought under.

Vectors are taken on a grid of whole numbers, so that sums over any number of
rows are exact and come out the same however the rows are distributed.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.llm.common import stage
from advisor.session import ship_package

EPS = np.finfo(float).eps
#: Larger grid values aren't exact as doubles.
LARGEST = 2.0 ** 53


def on_grid(docs: DataFrame, steps: int = 64) -> DataFrame:
    """Vectors (vec_id, vector) as whole numbers of steps of 1 / ``steps``, rounded down.

    Left out are null vectors and those with null, non-finite or too large
    components (``steps`` times the component must stay below 2 ** 53).
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda c: c * steps)
    fits = F.forall("scaled", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return (docs.select("vec_id", scaled.alias("scaled")).filter(F.col("scaled").isNotNull() & fits)
            .select("vec_id", F.transform("scaled", lambda c: F.floor(c)).alias("vector")))


def tridiagonal(a: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of symmetric ``a``."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += math.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            p = a[k + 1:, k + 1:] @ v * (2 / size)
            p -= v * (p @ v / size)
            a[k + 1:, k + 1:] -= np.outer(v, p) + np.outer(p, v)
            a[k + 1, k] -= v[0] * 2 * (v @ a[k + 1:, k]) / size
    return np.diag(a).tolist(), (np.diag(a, -1) ** 2).tolist()


def count_above(diagonal: list[float], squares: list[float], shift: float, tiny: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots in LDL^T of the shifted tridiagonal matrix."""
    above, pivot = 0, 1.0
    for d, square in zip(diagonal, [0.0, *squares]):
        pivot = d - shift - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def solve_shifted(a: np.ndarray, shift: float, vector: np.ndarray, step: float) -> np.ndarray:
    """Solve (a - shift) x = vector; a shift that makes the matrix exactly singular is moved by steps."""
    while True:
        try:
            return np.linalg.solve(a - shift * np.eye(len(a)), vector)
        except np.linalg.LinAlgError:
            shift, step = shift + step, 2 * step


def leading_components(a: np.ndarray, most: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from 0 are left out.  Equal ones get
    vectors at right angles to each other.
    """
    width = len(a)
    norm = np.abs(a).sum(axis=1).max(initial=0.0)
    if norm == 0:
        return np.zeros(0), np.zeros((width, 0))
    diagonal, squares = tridiagonal(a)
    blur = 4 * width * EPS * norm
    above = lambda shift: count_above(diagonal, squares, shift, EPS * EPS * norm)
    rng, values, vectors = np.random.default_rng(seed), [], np.zeros((width, 0))
    for number in range(1, min(most, width) + 1):
        low, high, apart = -blur, norm + blur, 1e-2
        while True:
            # Halve the slice until it holds this eigenvalue alone and is narrow, or can't be halved.
            while high - low > blur and (high - low > apart * high or above(low) - above(high) > 1):
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
            value, vector = (low + high) / 2, rng.standard_normal(width)
            for _ in range(12):
                vector = solve_shifted(a, value, vector, EPS * norm)
                vector -= vectors @ (vectors.T @ vector)
                vector /= np.linalg.norm(vector)
                value = vector @ a @ vector
                if np.linalg.norm(a @ vector - value * vector) <= blur / 4:
                    break
            if above(value - blur) >= number > above(value + blur) or high - low <= blur:
                break
            apart /= 16  # the iteration went to a neighbour: start closer
        if value <= blur:
            break
        values.append(value)
        vectors = np.c_[vectors, vector]
    return np.array(values), vectors


def total_of(rows: DataFrame, measure, width: int) -> np.ndarray:
    """The sum over all batches of vectors of the matrix that ``measure`` makes of a batch, with ``width`` columns.

    Each task sends one matrix, and the rows of these are added up separately.
    """
    def partial(batches):
        total = 0
        for b in batches:
            if len(b):
                total = total + measure(np.stack(b["vector"].to_numpy()))
        if np.size(total) and np.ndim(total):
            yield pd.DataFrame({"row": np.arange(len(total)), "cells": list(total)})

    def add(b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": b["row"].iloc[:1], "cells": [np.stack(b["cells"].to_numpy()).sum(axis=0)]})

    parts = rows.select("vector").mapInPandas(partial, "row int, cells array<double>")
    done = parts.groupBy("row").applyInPandas(add, "row int, cells array<double>").toPandas().sort_values("row")
    return np.stack(done["cells"].to_numpy()) if len(done) else np.zeros((width, width))


def sums(rows: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each component."""
    def partial(batches):
        n, total = 0, 0
        for b in batches:
            if len(b):
                x = np.stack(b["vector"].to_numpy())
                high, low = x >> 32, x & 0xFFFFFFFF  # halves, so that no sum overflows
                n, total = n + len(x), total + (high.sum(axis=0).astype(object) << 32) + low.sum(axis=0).astype(object)
        if n:
            yield pd.DataFrame({"place": np.arange(len(total)), "n": n, "total": [Decimal(int(t)) for t in total]})

    done = (rows.select("vector").mapInPandas(partial, "place int, n long, total decimal(38,0)")
            .groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect())
    return (done[0]["n"], [int(r["total"]) for r in done]) if done else (0, [])


def squared_deviation(x: np.ndarray, n: int, total: list[int]) -> list[int | None]:
    """Sum of (n * x - total) ** 2 over the components of each row, exact; None where it exceeds 64 bits."""
    reach = n * int(np.abs(x).max(initial=0)) + max(map(abs, total), default=0)
    if reach < 1 << 62:
        apart = n * x - np.array(total, np.int64)
        if len(total) * int(np.abs(apart).max(initial=0)) ** 2 < 1 << 63:
            return (apart ** 2).sum(axis=1).tolist()
    found = [sum((n * v - t) ** 2 for v, t in zip(row, total)) for row in x.tolist()]
    return [v if v < 1 << 63 else None for v in found]


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Project vectors (vec_id, vector as whole numbers) on the ``most`` leading components, scaled to variance 1.

    Covariance and components are fitted on every distinct vector once, so
    copies carry no weight.  Vectors of another length than most are left out.
    Repeated rows and null ids stay, other columns are ignored.  Components
    without variance are left out: if all vectors are equal, or there are
    none, the result is empty.

    Returns for each row and component: vec_id, component (from 1), n (distinct
    vectors), deviation (sum of (n * x - sum of x) ** 2; null if it exceeds 64
    bits), whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened distinct vectors is
    from the identity at most).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    width = vectors.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    rows = vectors.select("vec_id", "vector").filter(F.size("vector") == width)
    distinct = stage(rows.select("vector").distinct(), "distinct-vectors")
    n, total = sums(distinct)
    near = np.array([round(t / n) for t in total], np.int64)  # centred by whole numbers, products are exact
    rest = np.array([(t - n * int(m)) / n for t, m in zip(total, near)])

    def products(x: np.ndarray) -> np.ndarray:
        apart = (x - near).astype(float)
        return apart.T @ apart

    covariance = total_of(distinct, products, width) / max(n, 1) - np.outer(rest, rest)
    values, components = leading_components(covariance, most)
    onto = components / np.sqrt(values)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - near) - rest) @ onto

    spread = total_of(distinct, lambda x: project(x).T @ project(x), len(values)) / max(n, 1) if len(values) else np.zeros((0, 0))
    off = float(np.abs(spread - np.eye(len(values))).max(initial=0.0))
    explained = values / max(np.trace(covariance), np.finfo(float).tiny) if width else values

    @F.pandas_udf("deviation long, whitened array<double>")
    def measured(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, width), np.int64)
        return pd.DataFrame({"deviation": pd.array(squared_deviation(x, n, total), "Int64"), "whitened": pd.Series(list(project(x)), dtype=object)})

    found = rows.withColumn("found", measured("vector")).select("vec_id", "found.deviation", F.posexplode("found.whitened"))
    share = F.element_at(F.array(*map(F.lit, explained.tolist())).cast("array<double>"), F.col("pos") + 1)
    return found.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                        F.col("col").alias("whitened"), share.alias("explained"), F.lit(off).alias("identity_error"))
