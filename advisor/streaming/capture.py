"""Announcing new requests: insert events from the append-only request table, and topic records.

The request table's append-only folder is read as a file stream, so each
file is processed once; on top of that, rows at or below the stored
high-water id are never announced again (for example after files are
rewritten).  A backlog can take several micro-batches, whose files need not
be in id order; all of them start from the id stored before the first.  Once
a live stream has worked off its backlog, each micro-batch starts from the
largest id announced by those before it.  Scores are written to a folder of
their own, never to the append-only one, so a write-back can never look like
an insert.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisor.config import DEFAULT_TOPIC
from advisor.functions.payload import format_payload
from advisor.streaming.runner import run_available


def insert_events(rows: DataFrame, high_water: int | None = None) -> DataFrame:
    """Insert events (id, client_id, JSON value) for rows above the high-water id."""
    if high_water is not None:
        rows = rows.filter(F.col("id") > F.lit(high_water))
    return rows.select("id", "client_id", format_payload(F.col("id"), F.col("client_id")).alias("value"))


def topic_records(events: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Topic records keyed by client: key and value as UTF-8 bytes, and the topic name."""
    return events.select(F.col("client_id").cast("string").cast("binary").alias("key"),
                         F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"))


def read_high_water(spark: SparkSession, state_dir: str) -> int | None:
    """Largest id announced so far, or None before the first run."""
    try:
        row = spark.read.parquet(state_dir).agg(F.max("high_water")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


BACKLOG = "number long, start long, done boolean"


def start_capture(spark: SparkSession, needs_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                  state_dir: str, topic: str | None = None, available_now: bool = False):
    """Stream insert events (or, with ``topic``, topic records) to ``out_dir`` per micro-batch.

    After each micro-batch the new high-water id is stored in ``state_dir``.
    The id that a micro-batch starts from is stored before its events are
    written, so a micro-batch that is replayed after a failure announces the
    same rows again instead of none.  So is the id that a run starts from: if
    the run stops before its backlog is done, the next one first works off the
    rest from the same id.
    """
    stream = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:16]
    backlogs = f"{state_dir}/_backlogs/{stream}"
    try:
        last = spark.read.schema(BACKLOG).parquet(backlogs).orderBy(F.desc("number"), F.desc("done")).first()
    except AnalysisException:  # the first run
        last = None
    unfinished = last is not None and not last["done"]
    if not available_now:  # what has gathered so far is a backlog; the live stream follows it
        start_capture(spark, needs_stream, out_dir, checkpoint_dir, state_dir, topic, available_now=True)
        unfinished = False
    current = last["start"] if unfinished else read_high_water(spark, state_dir)
    number = 0 if last is None else last["number"] + (not unfinished)

    def note_backlog(done: bool) -> None:
        spark.createDataFrame([(number, current, done)], BACKLOG).coalesce(1).write.mode("append").parquet(backlogs)

    def start_of(batch_id: int) -> int | None:
        path = f"{state_dir}/_starts/{stream}/{batch_id}"
        try:
            return spark.read.schema("start long").parquet(path).first()[0]
        except (AnalysisException, TypeError):  # not written, or not completely
            spark.createDataFrame([(current,)], "start long").coalesce(1).write.mode("overwrite").parquet(path)
            return current

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal current
        events = insert_events(batch, start_of(batch_id)).persist()
        try:
            out = events.select("id", "client_id", "value") if topic is None else topic_records(events, topic)
            out.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
            (events.agg(F.max("id").alias("high_water")).filter(F.col("high_water").isNotNull())
             .coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}"))
            if not available_now:
                current = read_high_water(spark, state_dir)
        finally:
            events.unpersist()

    writer = needs_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if not available_now:
        return writer.start()
    if not unfinished:
        note_backlog(False)
    query = run_available(writer)
    note_backlog(True)
    return query


def start_publish(events: DataFrame, checkpoint_dir: str, fmt: str = "parquet", path: str | None = None,
                  options: dict | None = None, topic: str = DEFAULT_TOPIC, available_now: bool = False):
    """Write insert events to the topic (``fmt="kafka"``) or to a folder sink.

    The folder sink commits files per micro-batch in its own log, so no
    record is lost or written twice across a restart; the Kafka sink is
    at-least-once.
    """
    writer = (topic_records(events, topic).writeStream.format(fmt).options(**(options or {}))
              .option("checkpointLocation", checkpoint_dir))
    if path:
        writer = writer.option("path", path)
    return run_available(writer) if available_now else writer.start()
