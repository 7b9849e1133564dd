"""Streaming jobs in ready-to-run form: (spark, data_dir) -> final result.

Each call processes everything available in the data directory as a stream
(``availableNow``), with its checkpoint and outputs in a fresh folder under
the session's shared folder, and returns the final result read back from
the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisor.session import new_run_dir
from advisor.sources import tables as t
from advisor.sources.score_log import with_logged_scores
from advisor.streaming.advice import decode_stream, message_rejects, read_advice, start_advice_stream
from advisor.streaming.capture import insert_events, start_capture, start_publish
from advisor.streaming.seen_offsets import each_record_once
from advisor.streaming.monitor import read_hourly_traffic, start_hourly_traffic
from advisor.streaming.quota_audit import audit_quota_state, replay_by_day
from advisor.streaming.quota_state import admit_stream
from advisor.streaming.runner import run_all_available, run_available
from advisor.streaming.sources import append_only_stream, notification_stream


#: Files that one micro-batch takes at most, so that a backlog is worked off in steps of bounded size.
FILES_PER_BATCH = 256


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return notification_stream(spark, t.table_path(data_dir, "notifications") + "*", max_files_per_trigger=FILES_PER_BATCH)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return append_only_stream(spark, t.table_path(data_dir, "needs") + "*", max_files_per_trigger=FILES_PER_BATCH)


def read_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream, every record once, exactly as stored."""
    run = new_run_dir(spark, "read-notifications")
    records = each_record_once(_records(spark, data_dir))
    run_available(records.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint")
                  .option("path", f"{run}/records"))
    return spark.read.schema(records.schema).parquet(f"{run}/records")


def client_quota_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted messages of the streaming lifetime quota (rejects go to their own sink)."""
    run = new_run_dir(spark, "client-quota-stream")
    records = _records(spark, data_dir)
    admitted = admit_stream(decode_stream(records).filter(F.col("id").isNotNull()))
    run_all_available([
        message_rejects(records).writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint/rejects").option("path", f"{run}/rejects"),
        admitted.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint/quota")
        .option("path", f"{run}/admitted")])
    return spark.read.schema(admitted.schema).parquet(f"{run}/admitted")


def quota_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state that the streaming quota keeps after a replay of the archive by arrival days, beside the batch quota."""
    records = t.read_notifications(spark, data_dir)
    return audit_quota_state(records, replay_by_day(records, new_run_dir(spark, "quota-state-audit")))


def advice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming advice job; each micro-batch writes its scores back to the request table's score log."""
    run = new_run_dir(spark, "advice-stream")
    start_advice_stream(_records(spark, data_dir), f"{run}/out", f"{run}/checkpoint",
                        lambda: t.read_needs(spark, data_dir), lambda: t.read_products(spark, data_dir),
                        available_now=True, score_log=f"{run}/scores")
    return read_advice(spark, f"{run}/out")


def stream_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table as the streaming advice job keeps it: served requests hold their score and status."""
    run = new_run_dir(spark, "stream-write-back")
    start_advice_stream(_records(spark, data_dir), f"{run}/out", f"{run}/checkpoint",
                        lambda: t.read_needs(spark, data_dir), lambda: t.read_products(spark, data_dir),
                        available_now=True, score_log=f"{run}/scores")
    return with_logged_scores(t.read_needs(spark, data_dir), f"{run}/scores")


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic counted by a streaming query; late records included."""
    run = new_run_dir(spark, "hourly-traffic")
    start_hourly_traffic(_records(spark, data_dir), f"{run}/out", f"{run}/checkpoint",
                         available_now=True)
    return read_hourly_traffic(spark, f"{run}/out")


def capture_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert events for every request row not yet announced (none announced at first)."""
    run = new_run_dir(spark, "capture-inserts")
    stream = _requests(spark, data_dir)
    start_capture(spark, stream, f"{run}/events", f"{run}/checkpoint", f"{run}/high_water", available_now=True)
    return spark.read.parquet(f"{run}/events").select("id", "client_id", "value")


def relay_insert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert notices of the request table forwarded as topic records, as they appear."""
    run = new_run_dir(spark, "relay-insert-notices")
    stream = _requests(spark, data_dir)
    start_capture(spark, stream, f"{run}/records", f"{run}/checkpoint", f"{run}/high_water",
                  topic="notifications", available_now=True)
    return spark.read.parquet(f"{run}/records").select("key", "value", "topic")


def publish_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records for every request row, written through a folder sink."""
    run = new_run_dir(spark, "publish-notifications")
    events = insert_events(_requests(spark, data_dir))
    start_publish(events, f"{run}/checkpoint", path=f"{run}/records", available_now=True)
    return spark.read.parquet(f"{run}/records").select("key", "value", "topic")
