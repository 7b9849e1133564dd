"""The service seen as a whole: which requests it leaves out, what other quotas would mean, and new forms end to end."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.config import DEFAULT_TOPIC, NEEDS_COLUMNS, NOTIFICATION_SCHEMA, QUOTA, RECORD_KEY
from advisor.functions.features import is_valid, valid_requests
from advisor.functions.network import Network
from advisor.functions.payload import format_payload
from advisor.operators.predictions import apply_scores
from advisor.operators.quota import RANKED_SQL_CTE, client_quota, first_per_client
from advisor.operators.messages import valid_messages
from advisor.operators.scoring import VALID_NEEDS_SQL_CTE
from advisor.plans.advice import advise
from advisor.plans.runs import run_append_requests, run_snapshot, write_table
from advisor.sources.snapshots import read_current


def unserved_requests(needs: DataFrame, records: DataFrame, n: int = QUOTA) -> DataFrame:
    """Requests without advice and why: not_announced, over_quota or not_valid."""
    named = valid_messages(records).select("id", F.lit(False).alias("admitted"))
    served = client_quota(records, n).select("id", F.lit(True).alias("admitted"))
    marks = named.unionByName(served).groupBy("id").agg(F.max("admitted").alias("admitted"))
    reason = (F.when(F.col("admitted").isNull(), "not_announced").when(~F.col("admitted"), "over_quota")
              .when(~F.coalesce(is_valid(), F.lit(False)), "not_valid"))
    return needs.join(marks, "id", "left").select("id", "client_id", reason.alias("reason")).filter("reason IS NOT NULL")


def quota_sizing(records: DataFrame, needs: DataFrame, largest: int = 20) -> DataFrame:
    """For each quota from 1 to ``largest``: messages admitted, clients limited and requests served.

    One ranking of each client's first ``largest + 1`` messages answers all
    quotas: a message in slot s is admitted by every quota from s on, and
    shows that the quota s - 1 limits its client.
    """
    first = first_per_client(valid_messages(records), largest + 1)
    slots = first.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    by_slot = slots.select("slot", "n", F.explode(F.sequence(F.greatest(F.col("slot") - 1, F.lit(1)), F.lit(largest))).alias("quota"))
    served = (first.groupBy("id").agg(F.min("slot").alias("slot")).filter(F.col("slot") <= largest)
              .join(valid_requests(needs).select("id"), "id", "left_semi")
              .groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
              .select("n", F.explode(F.sequence(F.col("slot"), F.lit(largest))).alias("quota")))
    none = F.lit(0).cast("long")
    admits, limits = F.col("quota") >= F.col("slot"), F.col("quota") == F.col("slot") - 1
    parts = (records.sparkSession.range(1, largest + 1, numPartitions=1)
             .select(F.col("id").cast("int").alias("quota"), none.alias("a"), none.alias("l"), none.alias("s"))
             .unionByName(by_slot.select("quota", F.when(admits, F.col("n")).otherwise(none).alias("a"),
                                         F.when(limits, F.col("n")).otherwise(none).alias("l"), none.alias("s")))
             .unionByName(served.select("quota", none.alias("a"), none.alias("l"), F.col("n").alias("s"))))
    return parts.groupBy("quota").agg(F.sum("a").alias("n_admitted"), F.sum("l").alias("n_limited"), F.sum("s").alias("n_served"))


def announce(rows: DataFrame, records: DataFrame, topic_dir: str) -> DataFrame:
    """Append one topic record per request row to a folder, in id order after all of ``records``.

    The records have a partition of their own (-1), in which the offset is the
    request's id, so they can't be taken for copies of records that the topic
    gets later.  Requests that the folder already announces are left out.  Returns the folder's records, with their ids.
    """
    spark = rows.sparkSession
    last = records.agg(F.max("timestamp").alias("time")).first()
    time = F.current_timestamp() if last["time"] is None else F.lit(last["time"]) + F.expr("INTERVAL 1 SECOND")
    columns = {"key": F.col("client_id").cast("string").cast("binary"),
               "value": format_payload(F.col("id"), F.col("client_id")).cast("binary"),
               "topic": F.lit(DEFAULT_TOPIC), "partition": F.lit(-1), "offset": F.col("id"),
               "timestamp": time, "timestampType": F.lit(0)}
    new = rows.select("id", *[columns[f.name].cast(f.dataType).alias(f.name) for f in NOTIFICATION_SCHEMA.fields])
    try:
        new = new.join(spark.read.schema("id long").parquet(topic_dir), "id", "left_anti")
    except AnalysisException:  # the first announcement creates the folder
        pass
    new.write.mode("append").parquet(topic_dir)
    return spark.read.schema(new.schema).parquet(topic_dir)


def serve_new_requests(forms: DataFrame, needs: DataFrame, records: DataFrame, products: DataFrame, out_dir: str,
                       n: int = QUOTA, net: Network | None = None) -> DataFrame:
    """Append submitted forms, announce them, admit them under the quota, score them and count fitting products.

    Writes under ``out_dir``: ``appended`` (request rows), ``quarantine``
    (forms without a client), ``announced`` (topic records), ``needs``
    (snapshots of the request table with the new scores) and ``served``, the
    result.  A second run with the same forms appends and announces nothing;
    one with other forms adds to the last snapshot, whichever request table it
    is given.
    """
    rows = run_append_requests(forms, needs, f"{out_dir}/appended", f"{out_dir}/quarantine")
    sent = announce(rows, records, f"{out_dir}/announced")
    admitted = (client_quota(records.unionByName(sent.drop("id")), n).select(*RECORD_KEY)
                .join(sent.select("id", *RECORD_KEY), RECORD_KEY).select("id"))
    admitted = write_table(admitted, f"{out_dir}/admitted")
    advice = write_table(advise(rows.join(admitted, "id", "left_semi").select(*NEEDS_COLUMNS), products, net), f"{out_dir}/advice")
    current = read_current(needs.sparkSession, f"{out_dir}/needs")
    table = needs.select(*NEEDS_COLUMNS) if current is None else current
    for more in (needs, rows):
        table = table.unionByName(more.select(*NEEDS_COLUMNS).join(table.select("id"), "id", "left_anti"))
    run_snapshot(apply_scores(table, advice.select("id", "risk_propensity")), f"{out_dir}/needs")
    served = (rows.select("request_ref", "id", "client_id")
              .join(admitted.withColumn("admitted", F.lit(True)), "id", "left")
              .join(advice.drop("client_id"), "id", "left"))
    return write_table(served.select("request_ref", "id", "client_id", F.coalesce("admitted", F.lit(False)).alias("admitted"),
                                     "risk_propensity", "financial_status", "n_products"), f"{out_dir}/served")


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------

UNSERVED_REQUESTS_SQL = f"""WITH {RANKED_SQL_CTE}, {VALID_NEEDS_SQL_CTE}
SELECT id, client_id, CASE WHEN id NOT IN (SELECT id FROM ranked) THEN 'not_announced'
                           WHEN id NOT IN (SELECT id FROM admitted) THEN 'over_quota' ELSE 'not_valid' END AS reason
FROM needs WHERE id NOT IN (SELECT id FROM admitted) OR id NOT IN (SELECT id FROM valid)"""

QUOTA_SIZING_SQL = f"""WITH {RANKED_SQL_CTE}, {VALID_NEEDS_SQL_CTE}
SELECT CAST(q.n AS INTEGER) AS quota,
       (SELECT count(*) FROM ranked WHERE slot <= q.n) AS n_admitted,
       (SELECT count(*) FROM ranked WHERE slot = q.n + 1) AS n_limited,
       (SELECT count(DISTINCT id) FROM ranked WHERE slot <= q.n AND id IN (SELECT id FROM valid)) AS n_served
FROM range(1, 21) q(n)"""
