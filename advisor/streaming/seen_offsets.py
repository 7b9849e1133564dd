"""Reading every record of a topic once, with state that grows with the gaps in the offsets and not with the records.

Of each topic partition the state keeps the offsets seen so far as ranges.  A
record whose offset lies in a range is a copy, however late it comes, and a
partition without gaps needs one range for ever.

A partition's offsets are dealt in runs of ``RUN`` to ``LANES`` groups, so
that one busy partition is worked on by several tasks.  Each group numbers its
own offsets without the runs between, which keeps its ranges whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advisor.session import ship_package

RUN, LANES = 4096, 16


def outside(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which offsets lie in none of the ranges (sorted, apart from each other, ends included)."""
    at = np.searchsorted(starts, offsets, "right") - 1
    return (at < 0) | (offsets > ends[at]) if len(starts) else np.ones(len(offsets), bool)


def merged(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with more offsets (distinct, none of them in a range); ranges that touch become one."""
    first, last = np.concatenate([starts, offsets]), np.concatenate([ends, offsets])
    order = np.argsort(first)
    first, last = first[order], last[order]
    new = np.r_[True, first[1:] > last[:-1] + 1][:len(first)]
    return first[new], last[np.r_[new[1:], True][:len(first)]]


def first_copies(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The state function for ``applyInPandasWithState``: records whose place was not seen before."""
    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for rows in chunks:
        rows = rows.drop_duplicates("_place")
        rows = rows[outside(rows["_place"].to_numpy(), starts, ends)]
        starts, ends = merged(rows["_place"].to_numpy(), starts, ends)
        yield rows.drop(columns=["_lane", "_place"])
    state.update((starts.tolist(), ends.tolist()))


def each_record_once(records: DataFrame) -> DataFrame:
    """The stream of topic records without copies: one per topic, partition and offset, with all its columns."""
    ship_package(records.sparkSession)
    # Times travel as microseconds, so that no time zone can shift them.
    times = [f.name for f in records.schema.fields if isinstance(f.dataType, T.TimestampType)]
    plain = records.select(*[F.unix_micros(c).alias(c) if c in times else F.col(c) for c in records.columns])
    run = F.floor(F.col("offset") / RUN)
    placed = (plain.withColumn("_lane", F.pmod(run, F.lit(LANES)).cast("int"))
              .withColumn("_place", F.floor(run / LANES) * RUN + F.pmod(F.col("offset"), F.lit(RUN))))
    once = placed.groupBy("topic", "partition", "_lane").applyInPandasWithState(
        first_copies, plain.schema, "starts array<long>, ends array<long>", "append", "NoTimeout")
    return once.select(*[F.timestamp_micros(c).alias(c) if c in times else F.col(c) for c in records.columns])
