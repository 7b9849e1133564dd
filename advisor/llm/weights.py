"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.llm.common import stage
from advisor.session import ship_package

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Relative weights of the sources, in code point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def text_size(text: str = "text"):
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split ``share`` times all sizes by weight; none gets over ``most`` times its size, the rest shares the excess."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        per = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if per * weights[i] > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = per * weights[i]
            break
        for i in full:
            targets[i] = most * float(sizes[i])
            left -= targets[i]
            open_.remove(i)
    return targets


def balanced_rates(sized: DataFrame, targets: DataFrame, tolerance: float = 1e-9, steps: int = 50) -> dict:
    """Tilts ``t`` by source, so that documents repeated at rate exp(t) hold the target number of words.

    Of all rates that meet the targets these stay closest to one copy of each
    document, by relative entropy counted in words.  The dual problem is
    convex with one unknown per source; each Newton step sums its gradient
    and curvature over all documents in Spark and moves the unknowns on the
    driver.
    """
    goal = {r["source"]: r["target"] for r in targets.collect()}
    tilt = {s: 0.0 for s in goal}
    spark = sized.sparkSession
    for _ in range(steps):
        now = spark.createDataFrame([(s, t) for s, t in tilt.items()], "s string, tilt double")
        mass = (sized.join(F.broadcast(now), F.col("source").eqNullSafe(F.col("s")))
                .groupBy("source").agg(F.sum(F.col("size") * F.exp("tilt")).alias("words")).collect())
        worst = 0.0
        for r in mass:
            s, words = r["source"], r["words"]
            if words > 0 and goal[s] > 0:
                # The gradient is words - goal and the curvature is words; a step is held to one unit.
                tilt[s] -= max(-1.0, min(1.0, (words - goal[s]) / words))
                worst = max(worst, abs(words - goal[s]) / goal[s])
        if worst < tolerance:
            break
    return tilt


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.5, most: float = 2.0,
                group_rows: int = 2000) -> DataFrame:
    """Copies of each document, so that each source holds its target number of words.

    Sources in code point order (null last) have ``weights``, repeating, and
    share ``share`` times the words of all documents; no target exceeds
    ``most`` times its source's words.  Entropy balancing turns the targets
    into a rate for each document; the rates become whole copies by error
    diffusion from long to short documents, so a source misses its target by
    about the length of a short document.  Sources are rounded in groups of
    about ``group_rows`` documents, so a large source is split over tasks.

    Returns the documents' columns with size, source_size, target, rate,
    copies and taken (words in all copies).  A null text has size 0; texts
    without words get one copy; repeated rows are treated alike as single
    documents; an empty table gives an empty result.  The driver holds one
    row per source.  Reruns give the same copies.
    """
    clash = {"size", "source_size", "target", "rate", "copies", "taken"} & set(docs.columns)
    docs = docs.drop(*clash)
    ship_package(docs.sparkSession)
    sized = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", text_size().alias("size"),
                              F.xxhash64("text").alias("text_hash")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    goal = capped_targets([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))],
                          share, most)
    spark = docs.sparkSession
    targets = spark.createDataFrame(
        [(r["source"], r["size"], t, math.ceil(r["rows"] / group_rows)) for r, t in zip(totals, goal)],
        "source string, source_size long, target double, groups long")
    tilt = balanced_rates(sized, targets)
    rates = spark.createDataFrame([(s, min(math.exp(t), most)) for s, t in tilt.items()], "r string, rate double")
    known = targets.join(F.broadcast(rates), F.col("source").eqNullSafe(F.col("r"))).drop("r").withColumnRenamed("source", "s")
    rated = (sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("group", F.pmod(F.xxhash64("doc_id", "text_hash"), F.col("groups"))).drop("groups"))
    schema = "doc_id long, text_hash long, size long, source_size long, target double, rate double, copies int, taken long"

    def round_rates(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "text_hash"], ascending=[False, True, True])
        owed, copies = 0.0, np.ones(len(rows), dtype=np.int32)
        for i, (size, rate) in enumerate(zip(rows["size"], rows["rate"])):
            if size:
                low = math.floor(rate + 1e-9)
                n = min(max(round((owed + rate * size) / size), low), math.ceil(rate - 1e-9))
                owed += (rate - n) * size
                copies[i] = n
        return rows.assign(copies=copies, taken=copies * rows["size"])[[c.split()[0] for c in schema.split(", ")]]

    return rated.groupBy("source", "group").applyInPandas(round_rates, schema)


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as often as ``mix_sources`` gives it copies, with its own columns.

    Rows with the same doc_id and text share the copies that they get together.
    """
    taken = mix_sources(docs, **settings).groupBy("doc_id", "text_hash").agg(F.sum("copies").cast("int").alias("copies"),
                                                                             F.count(F.lit(1)).alias("rows"))
    taken = stage(taken.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "copies", "rows"), "document-copies")
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    keyed = keyed.join(taken, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")))
    repeated = F.col("rows") > 1
    if not taken.filter(repeated).isEmpty():  # one of several equal rows stands for all of them
        keyed = keyed.filter(~repeated).unionByName(keyed.filter(repeated).dropDuplicates(["doc_id", "text_hash"]))
    return keyed.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")
