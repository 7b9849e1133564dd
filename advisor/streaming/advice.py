"""The streaming advice job.

    topic -> decode -> rejects (their own sink)
                    -> per-client quota (checkpointed state)
                    -> per micro-batch: lookup -> validate -> score -> product counts
                                        -> advice rows, request rejects

Every micro-batch writes its rows under ``<out>/<table>/batch_id=<n>``,
overwriting only that folder, so replaying a batch after a failure changes
nothing.  The request table and the catalogue are read afresh in every
micro-batch, so new requests and catalogue changes are seen at once.  Scores
are written back to a score log beside the request table: a micro-batch
writes only its own scores, and ``with_logged_scores`` reads the request
table with the latest score of every id in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisor.config import QUOTA, RECORD_KEY
from advisor.functions.features import invalid_reason
from advisor.functions.network import Network
from advisor.functions.payload import is_plain, reject_reason
from advisor.operators.matching import with_product_counts
from advisor.operators.messages import with_payload
from advisor.operators.requests import lookup_requests
from advisor.plans.advice import ADVICE_COLUMNS, score_rows
from advisor.sources.score_log import log_scores
from advisor.streaming.quota_state import admit_stream
from advisor.streaming.runner import run_all_available

REJECT_COLUMNS = [*RECORD_KEY, "timestamp", "value", "reason"]


def decode_stream(records: DataFrame) -> DataFrame:
    """Records with decoded id and client_id (value kept for the rejects)."""
    return with_payload(records.select(*RECORD_KEY, "timestamp", "value"))


def message_rejects(records: DataFrame) -> DataFrame:
    """Records that name no request id, with the reason (a plain value always names one)."""
    return (decode_stream(records.filter(~is_plain(F.col("value")))).filter(F.col("id").isNull())
            .select(*RECORD_KEY, "timestamp", F.col("value").cast("string").alias("value"),
                    reject_reason(F.col("value"), F.col("id")).alias("reason")))


def batch_folder(out_dir: str, table: str, batch_id: int) -> str:
    return f"{out_dir}/{table}/batch_id={batch_id}"


def within_id_range(needs: DataFrame, admitted: DataFrame) -> DataFrame:
    """Restrict the request table to the id range of a micro-batch's admitted messages.

    Request ids grow in insert order, so the range filter is pushed into the
    Parquet scan (or the JDBC query) and skips all row groups outside it
    instead of scanning the whole table for every micro-batch.
    """
    lo, hi = admitted.agg(F.min("id"), F.max("id")).first()
    if lo is None:
        return needs.filter(F.lit(False))
    return needs.filter(F.col("id").between(F.lit(lo), F.lit(hi)))


def advice_batch_writer(out_dir: str, read_needs: Callable[[], DataFrame], read_products: Callable[[], DataFrame],
                        net: Network | None = None, score_log: str | None = None):
    """The ``foreachBatch`` function: admitted messages of one micro-batch -> advice and rejects.

    With ``score_log``, the scores are also written back to that log, in a
    version named by the batch id, so a replay writes nothing twice.
    """

    def process(admitted: DataFrame, batch_id: int) -> None:
        admitted = admitted.persist()
        try:
            rows = lookup_requests(admitted, within_id_range(read_needs(), admitted)).persist()
            try:
                (rows.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())
                 .select("id", "client_id", "reason")
                 .write.mode("overwrite").parquet(batch_folder(out_dir, "request_rejects", batch_id)))
                advice = with_product_counts(score_rows(rows, net), read_products()).select(*ADVICE_COLUMNS)
                advice.write.mode("overwrite").parquet(batch_folder(out_dir, "advice", batch_id))
            finally:
                rows.unpersist()
        finally:
            admitted.unpersist()
        if score_log:
            spark = admitted.sparkSession
            written = spark.read.schema("id long, risk_propensity double").parquet(batch_folder(out_dir, "advice", batch_id))
            log_scores(written, score_log, batch_id)

    return process


def start_advice_stream(records: DataFrame, out_dir: str, checkpoint_dir: str,
                        read_needs: Callable[[], DataFrame], read_products: Callable[[], DataFrame],
                        n: int = QUOTA, net: Network | None = None, available_now: bool = False,
                        processing_time: str | None = None, score_log: str | None = None):
    """Start the rejects query and the quota + advice query over a stream of topic records.

    Returns the two streaming queries (or runs them to completion when
    ``available_now``).  Restarting with the same ``checkpoint_dir`` resumes
    after the last committed offsets with the quota state intact.  With
    ``score_log`` each micro-batch writes its scores back to that folder.
    """
    rejects_writer = (message_rejects(records).writeStream.format("parquet")
                      .option("checkpointLocation", f"{checkpoint_dir}/rejects")
                      .option("path", f"{out_dir}/message_rejects"))
    admitted = admit_stream(decode_stream(records).filter(F.col("id").isNotNull()), n)
    process = advice_batch_writer(out_dir, read_needs, read_products, net, score_log)
    advice_writer = (admitted.writeStream.foreachBatch(process)
                     .option("checkpointLocation", f"{checkpoint_dir}/advice"))
    if available_now:
        return run_all_available([rejects_writer, advice_writer])
    if processing_time:
        rejects_writer = rejects_writer.trigger(processingTime=processing_time)
        advice_writer = advice_writer.trigger(processingTime=processing_time)
    return [rejects_writer.start(), advice_writer.start()]


def read_advice(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current advice: per id, the row of the latest micro-batch that scored it."""
    rows = spark.read.parquet(f"{out_dir}/advice")
    latest = F.max_by(F.struct(*[c for c in ADVICE_COLUMNS if c != "id"]), F.col("batch_id"))
    return (rows.groupBy("id").agg(latest.alias("a"))
            .select("id", *[F.col(f"a.{c}").alias(c) for c in ADVICE_COLUMNS if c != "id"]))

