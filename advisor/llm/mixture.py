"""Packing documents into fixed-length sequences that all hold the same mixture of sources.

Every source is a queue of tokens.  Each sequence is filled by deficit round
robin: a source's turn brings its share of the sequence, and the fraction of
a token that it is still owed is carried to the next sequence, and so on
over the whole corpus.  What a queue has been served after any number of
sequences is therefore a closed formula of the shares, so each document can
tell by itself which sequences its tokens fall into, once the number of
tokens before it in its queue is known.  No task has to see the whole queue.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advisor.llm.common import stage
from advisor.llm.tokens import encoder, vocabulary_path
from advisor.session import ship_package

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "source string")


@dataclass
class Phase:
    """Consecutive sequences with one mixture: ``served[i]`` tokens of queue ``i`` in all."""

    first: int
    served: list[int]
    length: int

    def __post_init__(self):
        self.before = [0, *accumulate(self.served)]
        self.total = self.before[-1]
        self.sequences = -(-self.total // self.length)

    def due(self, sequences: int, queue: int) -> int:
        """Tokens that the queues before ``queue`` have been served after so many sequences."""
        return min(sequences * self.length, self.total) * self.before[queue] // self.total

    def pieces(self, queue: int, start: int, stop: int):
        """(sequence, offset, start, stop) of the tokens ``start`` to ``stop`` of a queue's share of this phase."""
        at = start * self.total // (self.served[queue] * self.length)
        taken = lambda n: self.due(n, queue + 1) - self.due(n, queue)
        while at and taken(at) > start:
            at -= 1
        while taken(at + 1) <= start:
            at += 1
        low, high = taken(at), taken(at + 1)
        while start < stop:
            if high > start:
                end = min(high, stop)
                offset = self.due(at + 1, queue) - self.due(at, queue) + start - low
                yield self.first + at, offset, start, end
                start = end
            at, low, high = at + 1, high, taken(at + 2)


def mixing_phases(tokens: list[int], weights: list[float] | None, length: int) -> list[Phase]:
    """Phases that serve each queue completely.

    Without weights each source's target is its share of all tokens, so all
    queues end together in one phase.  With weights the targets hold until a
    queue runs dry; the others then share its part by weight.
    """
    if not sum(tokens):
        return []
    if weights is None:
        return [Phase(0, list(tokens), length)]
    left, phases, first = list(tokens), [], 0
    while sum(left):
        active = [i for i, n in enumerate(left) if n]
        total = sum(weights[i] for i in active)
        sequences = int(min(left[i] * total / (weights[i] * length) for i in active))
        size = min(max(sequences, 1) * length, sum(left))
        served, owed = [0] * len(left), 0.0
        for i in active:
            owed += size * weights[i] / total
            served[i] = min(left[i], max(0, round(owed)))
            owed -= served[i]
        for i in active:  # what a queue that runs dry here could not give
            more = min(left[i] - served[i], size - sum(served))
            served[i] += more
        phases.append(Phase(first, served, length))
        first += phases[-1].sequences
        left = [a - b for a, b in zip(left, served)]
    return phases


def pack_mixture(docs: DataFrame, length: int = 2048, weights: dict[str | None, float] | None = None,
                 end_id: int = 1, vocabulary: str | None = None) -> DataFrame:
    """Cut the documents' tokens into sequences of ``length`` tokens with the target share of each source.

    ``weights`` gives each source's target share of the tokens (a source not
    named has weight 1); without it every sequence mirrors the whole corpus.
    Returns one row per piece: the document, the piece's place in it, its
    sequence and its offset there.  Only the last sequence of a mixture
    phase can be short.

    A null text counts as empty and yields the end id alone; a null source
    is a queue of its own; repeated rows are packed as often as they occur;
    an empty table gives an empty result; other columns are ignored.  The
    driver holds one row per source.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = vocabulary_path(vocabulary)

    def tokenize(batches):
        enc, served = encoder(path), {}
        for b in batches:
            ids = [enc.ids(t or "", end_id) for t in b["text"]]
            n = [len(x) // enc.width for x in ids]
            before = []
            for s, k in zip(b["source"], n):
                before.append(served.get(s, 0))
                served[s] = before[-1] + k
            yield pd.DataFrame({"part": b["part"], "doc_id": b["doc_id"], "source": b["source"], "before": before,
                                "n": n, "ids": ids})

    tokens = stage(docs.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "source", "text")
                   .mapInPandas(tokenize, "part int, doc_id long, source string, before long, n long, ids binary"),
                   "packed-tokens")
    parts = tokens.groupBy("part", "source").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage(parts.select(F.col("part").alias("p"), F.col("source").alias("s"), F.col("n").alias("part_tokens"),
                                 F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("queued")), "packed-offsets")
    totals = {r["s"]: r["n"] for r in offsets.groupBy("s").agg(F.sum("part_tokens").alias("n")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    queue = {s: i for i, s in enumerate(sources)}
    phases = mixing_phases([totals[s] for s in sources],
                           weights and [weights.get(s, 1.0) for s in sources], length)
    starts = [[0, *accumulate(p.served[i] for p in phases)] for i in range(len(sources))]

    def place(batches):
        enc = encoder(path)
        for b in batches:
            rows = []
            for doc_id, source, first, n, ids in zip(b["doc_id"], b["source"], b["first"], b["n"], b["ids"]):
                q, wide = queue[source], enc.array(ids).astype("<u4").tobytes()
                at, stop = first, first + n
                k = bisect_right(starts[q], at) - 1
                while at < stop:
                    end = min(stop, starts[q][k + 1])
                    if end > at:
                        base = starts[q][k]
                        for sequence, offset, x, y in phases[k].pieces(q, at - base, end - base):
                            x, y = x + base - first, y + base - first
                            rows.append((doc_id, x, y - x, zlib.crc32(memoryview(wide)[4 * x:4 * y]), n, sequence,
                                         offset, source))
                    at, k = end, k + 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    placed = tokens.join(offsets, (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
    return (placed.select("doc_id", "source", (F.col("queued") + F.col("before")).alias("first"), "n", "ids")
            .mapInPandas(place, PIECES))
