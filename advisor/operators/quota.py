"""The per-client lifetime quota, batch form.

Only the first ``n`` valid request messages of each client are served, over
the whole message history.  The quota counts messages, not requests: a
repeated id or an id with no request row still uses a slot, so nothing is
deduplicated or joined before the quota.  All messages without a client id
share one bucket.

The batch form ranks each client's messages by (timestamp, topic, partition,
offset) and keeps ranks <= n.  Spark plans this ranking-with-limit as a
``WindowGroupLimit`` on both sides of the shuffle, so a client that sends a
large share of all messages contributes at most ``n`` rows per map task to
the shuffle.  ``dense_rank`` gives copies of one record (identical rows)
the same slot, so copies are removed only among the few admitted rows
instead of by a full shuffle of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advisor.config import MESSAGE_ORDER, QUOTA, RECORD_KEY
from advisor.operators.messages import MESSAGES_SQL_CTE, distinct_valid_messages, utc_day, valid_messages

ADMITTED_COLUMNS = [*RECORD_KEY, "timestamp", "id", "client_id", "slot"]


def first_per_client(messages: DataFrame, n: int = QUOTA) -> DataFrame:
    """The first ``n`` messages of every client bucket (copies of a record share a slot)."""
    w = Window.partitionBy("client_id").orderBy(*MESSAGE_ORDER)
    return (messages.withColumn("slot", F.dense_rank().over(w))
            .filter(F.col("slot") <= n)
            .dropDuplicates(RECORD_KEY)
            .withColumn("slot", F.col("slot").cast("int")))


def client_quota(records: DataFrame, n: int = QUOTA) -> DataFrame:
    """Admitted messages: the first ``n`` valid messages of every client bucket, with their 1-based slot."""
    return first_per_client(valid_messages(records), n).select(*ADMITTED_COLUMNS)


def quota_ledger_current(ledger: DataFrame, n: int = QUOTA) -> DataFrame:
    """Carried-over count per client: the latest snapshot, ties broken by the largest count."""
    w = Window.partitionBy("client_id").orderBy(F.col("as_of").desc(), F.col("used").desc())
    return (ledger.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("client_id", "used", "as_of",
                    F.greatest(F.lit(0), F.lit(n) - F.col("used")).cast("int").alias("remaining")))


def client_quota_resume(records: DataFrame, ledger: DataFrame, n: int = QUOTA) -> DataFrame:
    """Quota restarted from counts carried over from a previous system.

    A bucket that already used ``carried`` slots admits its first
    ``max(0, n - carried)`` messages; their slots continue after ``carried``.
    The top ``n`` per client are taken first (a constant limit, so the
    shuffle stays bounded), then joined to the per-client carried counts.
    """
    first = first_per_client(valid_messages(records), n)
    carried = quota_ledger_current(ledger, n).select(F.col("client_id").alias("_cid"),
                                                      F.col("used").alias("_carried"))
    joined = first.join(carried, first["client_id"].eqNullSafe(carried["_cid"]), "left")
    used = F.coalesce(F.col("_carried"), F.lit(0))
    return (joined.filter(F.col("slot") + used <= n)
            .withColumn("slot", (F.col("slot") + used).cast("int"))
            .select(*ADMITTED_COLUMNS))


def quota_usage(records: DataFrame, n: int = QUOTA) -> DataFrame:
    """Per client bucket: valid messages sent, admitted under the quota and dropped."""
    msgs = distinct_valid_messages(records)
    counts = msgs.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_valid"))
    admitted = F.least(F.col("n_valid"), F.lit(n).cast("bigint"))
    return counts.select("client_id", "n_valid", admitted.alias("n_admitted"),
                         (F.col("n_valid") - admitted).alias("n_dropped"))


def quota_exhausted_at(records: DataFrame, n: int = QUOTA) -> DataFrame:
    """Buckets that used up the quota: time of the n-th admitted message and messages dropped after it."""
    msgs = distinct_valid_messages(records)
    nth = (first_per_client(msgs, n).filter(F.col("slot") == n)
           .select(F.col("client_id").alias("_cid"), F.col("timestamp").alias("exhausted_at")))
    counts = msgs.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_valid"))
    return (counts.join(nth, counts["client_id"].eqNullSafe(nth["_cid"]), "inner")
            .select("client_id", "exhausted_at", (F.col("n_valid") - F.lit(n)).alias("n_dropped")))


def _client_counts(records: DataFrame, name: str) -> DataFrame:
    msgs = distinct_valid_messages(records).filter(F.col("client_id").isNotNull())
    return msgs.groupBy("client_id").agg(F.count(F.lit(1)).alias(name))


def heavy_clients_top(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients sending the most valid messages, with their share of all client messages.

    Ties rank the smaller client id first.  ``orderBy().limit()`` keeps the
    top ``k`` of every partition before the final merge.
    """
    counts = _client_counts(records, "n_valid")
    total = counts.agg(F.sum("n_valid")).first()[0] or 0
    top = counts.orderBy(F.col("n_valid").desc(), F.col("client_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_valid").desc(), F.col("client_id").asc())
    share = (F.col("n_valid") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client_id", "n_valid",
                      share.alias("share"))


def approx_distinct_clients_daily(records: DataFrame) -> DataFrame:
    """Distinct clients with valid messages per UTC day; 0 on a day whose messages all lack a client.

    The count must be exact below 100 clients, which a HyperLogLog sketch
    cannot promise (two clients can share a register), so the count is
    exact: (day, client) pairs are de-duplicated with map-side partial
    aggregation and then counted per day.  The shuffle carries only the
    distinct pairs, bounded by the daily active clients.
    """
    pairs = valid_messages(records).select(utc_day(F.col("timestamp")).alias("day"), "client_id").distinct()
    return pairs.groupBy("day").agg(F.count("client_id").alias("est_clients"))


def approx_heavy_clients(records: DataFrame, support: float = 0.01) -> DataFrame:
    """Clients sending at least ``support`` of valid client messages, with their counts.

    Counting per client is a partial aggregation: map tasks combine their
    rows per client before the shuffle, so a hot client costs one row per
    task.  The counts are therefore exact, which satisfies any error bound.
    """
    counts = _client_counts(records, "est_count")
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.filter(F.col("est_count") >= F.lit(support * total)).select("client_id", "est_count")


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------


RANKED_SQL_CTE = f"""{MESSAGES_SQL_CTE},
ranked AS (
  SELECT topic, "partition", "offset", "timestamp", id, client_id,
         row_number() OVER (PARTITION BY client_id ORDER BY "timestamp", topic, "partition", "offset") AS slot
  FROM msgs WHERE id IS NOT NULL
),
admitted AS (SELECT * FROM ranked WHERE slot <= 5)"""

CLIENT_QUOTA_SQL = f"""WITH {RANKED_SQL_CTE}
SELECT topic, "partition", "offset", "timestamp", id, client_id, CAST(slot AS INTEGER) AS slot FROM admitted"""

QUOTA_LEDGER_CURRENT_SQL = """
SELECT client_id, used, as_of, CAST(greatest(0, 5 - used) AS INTEGER) AS remaining
FROM quota_ledger
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY as_of DESC, used DESC) = 1"""

CLIENT_QUOTA_RESUME_SQL = f"""WITH {RANKED_SQL_CTE},
ledger AS (
  SELECT client_id, used FROM quota_ledger
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY as_of DESC, used DESC) = 1
)
SELECT r.topic, r."partition", r."offset", r."timestamp", r.id, r.client_id,
       CAST(r.slot + coalesce(l.used, 0) AS INTEGER) AS slot
FROM ranked r LEFT JOIN ledger l ON r.client_id IS NOT DISTINCT FROM l.client_id
WHERE r.slot <= greatest(0, 5 - coalesce(l.used, 0))"""

QUOTA_USAGE_SQL = f"""WITH {MESSAGES_SQL_CTE}
SELECT client_id, count(*) AS n_valid, least(count(*), 5) AS n_admitted, count(*) - least(count(*), 5) AS n_dropped
FROM msgs WHERE id IS NOT NULL GROUP BY client_id"""

QUOTA_EXHAUSTED_AT_SQL = f"""WITH {RANKED_SQL_CTE}
SELECT client_id, max(CASE WHEN slot = 5 THEN "timestamp" END) AS exhausted_at, count(*) - 5 AS n_dropped
FROM ranked GROUP BY client_id HAVING count(*) >= 5"""

HEAVY_CLIENTS_TOP10_SQL = f"""WITH {MESSAGES_SQL_CTE},
c AS (SELECT client_id, count(*) AS n_valid FROM msgs WHERE id IS NOT NULL AND client_id IS NOT NULL GROUP BY client_id)
SELECT CAST(row_number() OVER (ORDER BY n_valid DESC, client_id) AS INTEGER) AS rank, client_id, n_valid,
       n_valid / (SELECT sum(n_valid) FROM c) AS share
FROM c ORDER BY n_valid DESC, client_id LIMIT 10"""

APPROX_DISTINCT_CLIENTS_DAILY_SQL = f"""WITH {MESSAGES_SQL_CTE}
SELECT CAST(make_timestamp((epoch_us("timestamp") // 86400000000) * 86400000000) AS DATE) AS day,
       count(DISTINCT client_id) AS est_clients
FROM msgs WHERE id IS NOT NULL GROUP BY 1"""
