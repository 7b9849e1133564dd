"""Streaming monitor of topic traffic per hour of record time.

Running counts are kept per (hour, client) in the aggregation state, so a
client that sends a large share of the traffic is one counter, not a group
to gather.  Each micro-batch emits the (hour, client) counters it changed
(update mode) under its batch id; the hourly report sums the latest value of
every counter.  Without ``max_lateness`` nothing is ever dropped, so late
records are still counted; with it, state older than the watermark is
released and later arrivals are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisor.config import RECORD_KEY
from advisor.operators.messages import with_payload
from advisor.streaming.runner import run_available


def hour_client_counts(records: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Running (records, valid records) per (hour, client); values are decoded before copies are removed."""
    decoded = with_payload(records.select(*RECORD_KEY, "timestamp", "value")).select(
        *RECORD_KEY, "timestamp", "id", "client_id")
    if max_lateness:
        decoded = decoded.withWatermark("timestamp", max_lateness).dropDuplicatesWithinWatermark(RECORD_KEY)
    else:
        decoded = decoded.dropDuplicates(RECORD_KEY)
    return (decoded.groupBy(F.window("timestamp", "1 hour").alias("w"), F.col("client_id"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.count("id").alias("n_valid")))


def start_hourly_traffic(records: DataFrame, out_dir: str, checkpoint_dir: str, max_lateness: str | None = None,
                         available_now: bool = False):
    counts = hour_client_counts(records, max_lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("hour"), "client_id", "n_records", "n_valid")
         .write.mode("overwrite").parquet(f"{out_dir}/hour_client/batch_id={batch_id}"))

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return run_available(writer) if available_now else writer.start()


def read_hourly_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hourly report from the latest value of every (hour, client) counter."""
    rows = spark.read.parquet(f"{out_dir}/hour_client")
    latest = (rows.groupBy("hour", "client_id")
              .agg(F.max_by(F.struct("n_records", "n_valid"), F.col("batch_id")).alias("c")))
    return (latest.groupBy("hour")
            .agg(F.sum("c.n_records").cast("long").alias("n_records"), F.sum("c.n_valid").cast("long").alias("n_valid"),
                 F.count(F.when((F.col("c.n_valid") > 0) & F.col("client_id").isNotNull(), 1)).alias("n_clients"))
            .select("hour", "n_records", "n_valid", (F.col("n_records") - F.col("n_valid")).alias("n_rejected"),
                    "n_clients"))
