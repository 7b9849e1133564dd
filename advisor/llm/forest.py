"""Nearest neighbours by largest inner product, with a forest of hash prefixes.

Each tree gives every vector a long string of hash bits and keeps the strings
in one sorted array.  A query descends in every tree to the vectors that
share its longest prefix, and then ascends in all trees at once, to shorter
and shorter prefixes, until enough candidates have gathered.  The candidates
are ranked by their exact inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advisor.session import ship_package

BITS = 32


class PrefixForest:
    """Sorted arrays of hash strings over one block of vectors (one per row)."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 7):
        norms = (vectors ** 2).sum(axis=1)
        # One more coordinate makes all norms equal, so that the largest inner product has the smallest angle.
        full = np.c_[vectors, np.sqrt(np.maximum(norms.max(initial=0.0) - norms, 0))].astype(np.float32)
        self.planes = np.random.default_rng(seed).standard_normal((trees, full.shape[1], BITS)).astype(np.float32)
        self.order, self.sorted = [], []
        for codes in self.strings(full):
            order = np.argsort(codes, kind="stable")
            self.order.append(order)
            self.sorted.append(codes[order])

    def strings(self, vectors: np.ndarray):
        """Each tree's hash strings, as integers."""
        places = (1 << np.arange(BITS - 1, -1, -1)).astype(np.uint64)
        for plane in self.planes:
            yield (vectors @ plane > 0) @ places

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query, a mask of the vectors in the trees' subtrees of the longest prefix with ``enough`` entries."""
        codes = list(self.strings(np.c_[queries, np.zeros(len(queries))].astype(np.float32)))

        def ranges(free: np.ndarray):
            low = [(np.searchsorted(s, c >> free << free), np.searchsorted(s, c | ((np.uint64(1) << free) - np.uint64(1)), "right"))
                   for s, c in zip(self.sorted, codes)]
            return np.array(low)  # tree, side, query

        low, high = np.zeros(len(queries), np.uint64), np.full(len(queries), BITS, np.uint64)
        while (low < high).any():  # the fewest free bits that suffice
            middle = (low + high) >> np.uint64(1)
            found = ranges(middle)
            fits = (found[:, 1] - found[:, 0]).sum(axis=0) >= enough
            low, high = np.where(fits, low, np.minimum(middle + np.uint64(1), high)), np.where(fits, middle, high)
        found = ranges(high)
        for q in range(len(queries)):
            mask = np.zeros(len(self.order[0]), bool)
            for tree, (a, b) in enumerate(found[:, :, q]):
                mask[self.order[tree][a:b]] = True
            yield mask


def nearest(docs: DataFrame, queries: DataFrame, k: int = 20, trees: int = 96, share: float = 0.5,
            least: int = 4096, block: int = 16_384, query_block: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query vector, other than its own row.

    Both tables have vec_id and embedding.  All vectors are indexed, in
    blocks of about ``block`` rows, and each block of queries meets each
    block of vectors in a task of its own.  A query gathers prefix matches in
    a block until they number ``share`` of its rows and ``least`` (a vector
    that matches in several trees counts as often).

    Vectors that are null, zero, of another length than most, or that hold
    null or non-finite components take no part.  Rows repeated with the same
    id and vector count once; ties go to the smaller id; an empty table gives
    an empty result; other columns are ignored.

    Returns query_id, rank (from 1), vec_id and score, in double precision.
    """
    spark = docs.sparkSession
    ship_package(spark)
    part = F.col("embedding").cast("array<double>")

    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), part.alias("vector"))
                .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
                .filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))
                .filter(F.exists("vector", lambda x: x != 0)))

    rows, asked = usable(docs), usable(queries)
    size, n = rows.agg(F.mode(F.size("vector")), F.count(F.lit(1))).first()
    blocks = max(1, math.ceil(n / block))
    query_blocks = max(1, math.ceil(asked.count() / query_block))
    rows, asked = (x.filter(F.size("vector") == F.lit(size)) for x in (rows, asked))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    met = (rows.select("vec_id", "vector", F.lit(False).alias("asks"), own(blocks).alias("b"), spread(query_blocks).alias("q"))
           .unionByName(asked.select("vec_id", "vector", F.lit(True).alias("asks"), own(query_blocks).alias("q"),
                                     spread(blocks).alias("b"))))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(key=[v.tobytes() for v in rows["vector"]]).drop_duplicates(["vec_id", "asks", "key"])
        asks = rows["asks"].to_numpy(bool)
        ids = rows["vec_id"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = np.stack(rows["vector"].to_numpy())
        wanted, wanted_ids, vectors, ids = vectors[asks], ids[asks], vectors[~asks], ids[~asks]
        enough = max(least, int(share * len(ids)))
        out = []
        masks = PrefixForest(vectors, trees).candidates(wanted, enough)
        for query_id, query, mask in zip(wanted_ids, wanted, masks):
            at = np.flatnonzero(mask & (ids != query_id))
            score = (vectors[at] * query).sum(axis=1)
            if len(at) > k:
                near = score >= np.partition(score, -k)[-k]
                at, score = at[near], score[near]
            best = np.lexsort((ids[at], -score))[:k]
            out.append((np.full(len(best), query_id), ids[at[best]], score[best]))
        q, v, s = map(np.concatenate, zip(*out))
        return pd.DataFrame({"query_id": q, "vec_id": v, "score": s})

    found = met.groupBy("b", "q").applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
