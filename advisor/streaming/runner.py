"""Running a streaming query over everything available, then stopping."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start with ``trigger(availableNow=True)``: process all current input in micro-batches, then stop."""
    return run_all_available([writer])[0]


def run_all_available(writers: list[DataStreamWriter]) -> list[StreamingQuery]:
    """Run several queries over all current input side by side, and wait until every one has stopped."""
    queries = [w.trigger(availableNow=True).start() for w in writers]
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
    return queries
