"""Scores of a request table that is too large to rewrite for every few new scores.

Each write adds one segment that holds only its own scores, sorted by id; the
request rows stay as they are, and readers put the latest score of each id
into them.  A segment counts once its marker exists, so readers see each write
wholly or not at all::

    <log>/segments/<first>-<last>/...   scores of the versions first to last
    <log>/_commits/<first>-<last>/...   one-row marker, written after the data

When ``FAN`` segments of one size have gathered they are merged into one of
the next size, so a score is rewritten a few times in its life and a reader
opens few segments, however many writes there were.  The merged segments stay
on disk for readers that still use them; nothing is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisor.operators.predictions import apply_scores

FAN = 8
MARKER = "first long, last long, size int"
SCORES = "id long, risk_propensity double, version long"


def _segment(first: int, last: int) -> str:
    return f"{first}-{last}"


def live_segments(spark: SparkSession, log_dir: str) -> list[tuple[int, int, int]]:
    """The committed segments (first, last, size) that readers need, oldest first: merged ones replace their parts."""
    try:
        found = spark.read.schema(MARKER).json(f"{log_dir}/_commits/*").collect()
    except AnalysisException:  # nothing was written yet
        return []
    live, end = [], None
    for first, last, size in sorted(map(tuple, found), key=lambda s: (s[0], -s[1])):
        if end is None or first > end:
            live.append((first, last, size))
            end = last
    return live


def _commit(scores: DataFrame, log_dir: str, first: int, last: int, size: int) -> None:
    spark, name = scores.sparkSession, _segment(first, last)
    (scores.repartitionByRange("id").sortWithinPartitions("id").write.mode("overwrite")
     .parquet(f"{log_dir}/segments/{name}"))
    (spark.createDataFrame([(first, last, size)], MARKER).coalesce(1).write.mode("overwrite")
     .json(f"{log_dir}/_commits/{name}"))


def _read(spark: SparkSession, log_dir: str, segments: list[tuple[int, int, int]]) -> DataFrame:
    """The latest score of each id in some segments: id, risk_propensity, version."""
    if not segments:
        return spark.createDataFrame([], SCORES)
    rows = spark.read.schema(SCORES).parquet(*[f"{log_dir}/segments/{_segment(f, l)}" for f, l, _ in segments])
    if len(segments) == 1:
        return rows
    return rows.groupBy("id").agg(F.max_by("risk_propensity", "version").alias("risk_propensity"), F.max("version").alias("version"))


def log_scores(scores: DataFrame, log_dir: str, version: int) -> bool:
    """Add the scores (id, risk_propensity; one per id) of one write, and merge small segments.

    Later versions win over earlier ones.  Returns False, and writes nothing,
    if the version is in the log already, so a replayed write changes nothing.
    One writer at a time.
    """
    spark = scores.sparkSession
    segments = live_segments(spark, log_dir)
    if any(first <= version <= last for first, last, _ in segments):
        return False
    _commit(scores.select("id", "risk_propensity", F.lit(version).cast("long").alias("version")), log_dir, version, version, 0)
    merge_segments(spark, log_dir)
    return True


def merge_segments(spark: SparkSession, log_dir: str) -> None:
    """Merge the newest segments as long as ``FAN`` of one size follow each other."""
    segments = live_segments(spark, log_dir)
    while len(segments) >= FAN and len({size for _, _, size in segments[-FAN:]}) == 1:
        parts = segments[-FAN:]
        merged = (parts[0][0], parts[-1][1], parts[0][2] + 1)
        _commit(_read(spark, log_dir, parts), log_dir, *merged)
        segments[-FAN:] = [merged]


def read_scores(spark: SparkSession, log_dir: str) -> DataFrame:
    """The latest score of each id: id, risk_propensity, version."""
    return _read(spark, log_dir, live_segments(spark, log_dir))


def with_logged_scores(needs: DataFrame, log_dir: str) -> DataFrame:
    """The request table as it stands: its rows with the latest logged score and the status that goes with it."""
    return apply_scores(needs, read_scores(needs.sparkSession, log_dir).select("id", "risk_propensity"))
