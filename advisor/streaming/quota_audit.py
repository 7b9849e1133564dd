"""Auditing the quota's streaming state: what it holds for each client beside what the batch quota admits.

The state is read from the stream's checkpoint with Spark's state reader, so
the audit sees what the stream goes on with after a restart, not what it once
wrote to its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.config import QUOTA, RECORD_KEY
from advisor.operators.messages import arrival_days, distinct_valid_messages
from advisor.operators.quota import client_quota
from advisor.streaming.quota_state import admit_stream, kept_quota
from advisor.streaming.runner import run_available

KEYS = "array<struct<topic:string,partition:int,offset:bigint>>"


def audit_quota_state(records: DataFrame, checkpoint_dir: str, n: int = QUOTA) -> DataFrame:
    """Per client bucket, the admitted messages that the state holds and that ``client_quota`` admits of ``records``.

    Returns client_id, state_count, batch_count, and the record keys that only
    one of the two has (state_only, batch_only; sorted, empty without any).  A
    client that one side lacks counts 0 there.
    """
    batch = client_quota(records, n).groupBy("client_id").agg(
        F.collect_list(F.struct(*RECORD_KEY)).cast(KEYS).alias("admitted"))  # n keys at most
    state = kept_quota(records.sparkSession, checkpoint_dir).withColumnRenamed("client_id", "c")
    both = batch.join(state, F.col("client_id").eqNullSafe(F.col("c")), "full_outer")
    none = F.array().cast(KEYS)
    seen, admitted = F.coalesce("seen", none), F.coalesce("admitted", none)
    return both.select(F.coalesce("client_id", "c").alias("client_id"), F.coalesce("used", F.lit(0)).alias("state_count"),
                       F.size(admitted).alias("batch_count"), F.sort_array(F.array_except(seen, admitted)).alias("state_only"),
                       F.sort_array(F.array_except(admitted, seen)).alias("batch_only"))


def replay_by_day(records: DataFrame, run_dir: str, n: int = QUOTA) -> str:
    """Run the streaming quota over an archive, one micro-batch per arrival day, and return its checkpoint folder.

    The valid messages are written day by day, one file each, and a file
    stream takes the files in the order in which they were written.  The state
    has no more partitions than the session has cores: every micro-batch opens
    and saves each of them, however few messages a day has.
    """
    spark = records.sparkSession
    by_day = distinct_valid_messages(records).join(arrival_days(records), RECORD_KEY)
    by_day.write.partitionBy("day").parquet(f"{run_dir}/by_day")
    staged = spark.read.parquet(f"{run_dir}/by_day")
    messages = staged.drop("day")
    for day in sorted(r["day"] for r in staged.select("day").distinct().collect()):
        staged.filter(F.col("day") == day).drop("day").coalesce(1).write.mode("append").parquet(f"{run_dir}/arrived")
    stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", "1").parquet(f"{run_dir}/arrived")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), spark.sparkContext.defaultParallelism)))
    try:
        run_available(admit_stream(stream, n).writeStream.format("parquet").option("checkpointLocation", f"{run_dir}/checkpoint")
                      .option("path", f"{run_dir}/admitted"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    return f"{run_dir}/checkpoint"
