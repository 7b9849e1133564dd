"""Operators over the notification topic records.

A record is identified by (topic, partition, offset); the archive may hold a
record twice (identical rows), and such copies are one message.  Messages are
served in record-time order: timestamp, then topic, partition and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advisor.config import RECORD_KEY
from advisor.functions.payload import decode_payload, plain_payload, reject_reason


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset), keeping ``columns`` (default: all).

    Copies of a record are identical rows, so which copy survives does not
    matter.  Callers project to the columns they need first, so the shuffle
    that removes copies carries a few fixed-width columns, not the values.
    """
    if columns is not None:
        records = records.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return records.dropDuplicates(RECORD_KEY)


def with_payload(records: DataFrame) -> DataFrame:
    """Add the decoded request ``id`` and ``client_id`` of every record.

    The decoded struct is unpacked by a generator (``inline_outer``, one
    output row per record), which filters on ``id`` cannot be pushed below;
    a plain projection would let Catalyst copy the JSON parse into every
    pushed-down filter and parse each value twice.  Only values that are not
    plain go through the JSON parser.
    """
    decoded = F.coalesce(F.col("_plain"), decode_payload(F.col("value")))
    return (records.select(*records.columns, plain_payload(F.col("value")).alias("_plain"))
            .select(*records.columns, F.inline_outer(F.array(decoded))))


def parse_notifications(records: DataFrame) -> DataFrame:
    """One row per distinct record: its position, time and decoded ids (decoded before the shuffle)."""
    decoded = with_payload(records.select(*RECORD_KEY, "timestamp", "value"))
    return distinct_records(decoded, ["timestamp", "id", "client_id"])


def distinct_valid_messages(records: DataFrame) -> DataFrame:
    """Distinct records that name a request id, decoded and projected before copies are removed."""
    return distinct_records(valid_messages(records))


def valid_messages(records: DataFrame) -> DataFrame:
    """Decoded records that name a request id (copies are not removed here)."""
    return (with_payload(records.select(*RECORD_KEY, "timestamp", "value"))
            .filter(F.col("id").isNotNull())
            .select(*RECORD_KEY, "timestamp", "id", "client_id"))


def notification_rejects(records: DataFrame) -> DataFrame:
    """Distinct records that name no request id, with the reason, before any quota is charged."""
    parsed = with_payload(records.select(*RECORD_KEY, "timestamp", "value"))
    rejected = (parsed.filter(F.col("id").isNull())
                .select(*RECORD_KEY, "timestamp",
                        F.col("value").cast("string").alias("value"),
                        reject_reason(F.col("value"), F.col("id")).alias("reason")))
    return distinct_records(rejected)


def duplicate_notifications(records: DataFrame) -> DataFrame:
    """Requests announced more than once (producer retries): one row per (id, client_id)."""
    msgs = distinct_valid_messages(records)
    return (msgs.groupBy("id", "client_id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .filter(F.col("n_records") > 1))


def with_prior_max(records: DataFrame, block_size: int = 65536) -> DataFrame:
    """Distinct records (topic, partition, offset, timestamp) with ``prior_max``, the largest time at smaller offsets.

    A topic partition can hold a large share of all records, so the running
    maximum is computed as a distributed prefix: the offsets are cut into
    blocks, each block takes a running maximum of its own rows, and the
    maximum of all earlier blocks (a small table with one row per block) is
    carried in.  The first record of a topic partition has none.
    """
    recs = (distinct_records(records, ["timestamp"])
            .withColumn("_blk", F.floor(F.col("offset") / F.lit(block_size))))
    in_block = (Window.partitionBy("topic", "partition", "_blk").orderBy("offset")
                .rowsBetween(Window.unboundedPreceding, -1))
    earlier_blocks = (Window.partitionBy("topic", "partition").orderBy("_blk")
                      .rowsBetween(Window.unboundedPreceding, -1))
    carry = (recs.groupBy("topic", "partition", "_blk").agg(F.max("timestamp").alias("_blk_max"))
             .withColumn("_carry", F.max("_blk_max").over(earlier_blocks))
             .select("topic", "partition", "_blk", "_carry"))
    return (recs.withColumn("_in_block", F.max("timestamp").over(in_block))
            .join(carry, ["topic", "partition", "_blk"], "left")
            .select(*RECORD_KEY, "timestamp", F.greatest("_in_block", "_carry").alias("prior_max")))


def late_notifications(records: DataFrame, threshold_seconds: float = 60.0,
                       block_size: int = 65536) -> DataFrame:
    """Records whose time lies more than ``threshold_seconds`` before an earlier-offset record's time."""
    lag = (F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    return (with_prior_max(records, block_size).withColumn("lag_seconds", lag)
            .filter(F.col("lag_seconds") > threshold_seconds)
            .select(*RECORD_KEY, "timestamp", "lag_seconds"))


def arrival_days(records: DataFrame) -> DataFrame:
    """The UTC day on which each distinct record reached its topic partition: that of the latest time up to its offset."""
    arrived = F.greatest("timestamp", "prior_max")
    return with_prior_max(records).select(*RECORD_KEY, utc_day(arrived).alias("day"))


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: record count, offset range, offsets missing from it and time range."""
    recs = distinct_records(records, ["timestamp"])
    return (recs.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .withColumn("missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records"))
            .select("topic", "partition", "n_records", "min_offset", "max_offset", "missing_offsets",
                    "first_timestamp", "last_timestamp"))


def key_value_mismatch(records: DataFrame) -> DataFrame:
    """Keyed records whose key text is not exactly the decimal client id named in the value."""
    recs = with_payload(records.filter(F.col("key").isNotNull()).select(*RECORD_KEY, "key", "value"))
    key_text = F.col("key").cast("string")
    differs = F.col("client_id").isNull() | (key_text != F.col("client_id").cast("string"))
    return distinct_records(recs.filter(differs).select(*RECORD_KEY, key_text.alias("key_text"), "client_id"))


def utc_hour(ts) -> F.Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def hourly_traffic(records: DataFrame) -> DataFrame:
    """Per UTC hour of record time: records, valid ones, rejected ones and distinct sending clients."""
    parsed = with_payload(records.select(*RECORD_KEY, "timestamp", "value"))
    return hourly_counts(distinct_records(parsed, ["timestamp", "id", "client_id"]))


def hourly_counts(parsed: DataFrame) -> DataFrame:
    valid = F.col("id").isNotNull()
    return (parsed.groupBy(utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(valid, F.lit(1))).alias("n_valid"),
                 F.count_distinct(F.when(valid, F.col("client_id"))).alias("n_clients"))
            .withColumn("n_rejected", F.col("n_records") - F.col("n_valid"))
            .select("hour", "n_records", "n_valid", "n_rejected", "n_clients"))


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------
# The tables are views named after them.  MESSAGES_SQL_CTE defines ``msgs``:
# one row per distinct record with its decoded id and client_id.

MESSAGES_SQL_CTE = """
recs AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM notifications
),
dec AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt FROM recs
),
obj AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                 THEN txt::JSON END AS j
  FROM dec
),
msgs AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, txt, j IS NOT NULL AS is_obj,
         CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
         CASE WHEN json_type(j, '$.client_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.client_id') AS BIGINT) END AS client_id
  FROM obj
)"""

PARSE_NOTIFICATIONS_SQL = f"""WITH {MESSAGES_SQL_CTE}
SELECT topic, "partition", "offset", "timestamp", id, client_id FROM msgs"""

NOTIFICATION_REJECTS_SQL = f"""WITH {MESSAGES_SQL_CTE}
SELECT topic, "partition", "offset", "timestamp", txt AS value,
       CASE WHEN value IS NULL THEN 'no_value' WHEN NOT is_obj THEN 'not_json' ELSE 'no_id' END AS reason
FROM msgs WHERE id IS NULL"""

DUPLICATE_NOTIFICATIONS_SQL = f"""WITH {MESSAGES_SQL_CTE}
SELECT id, client_id, count(*) AS n_records, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM msgs WHERE id IS NOT NULL GROUP BY id, client_id HAVING count(*) > 1"""

LATE_NOTIFICATIONS_SQL = f"""WITH {MESSAGES_SQL_CTE},
p AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM msgs
)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM p WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 > 60"""

PARTITION_OFFSETS_SQL = f"""WITH {MESSAGES_SQL_CTE}
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM msgs GROUP BY topic, "partition\""""

KEY_VALUE_MISMATCH_SQL = f"""WITH {MESSAGES_SQL_CTE}
SELECT topic, "partition", "offset", decode(key) AS key_text, client_id
FROM msgs
WHERE key IS NOT NULL AND (client_id IS NULL OR decode(key) <> CAST(client_id AS VARCHAR))"""

HOURLY_TRAFFIC_SQL = f"""WITH {MESSAGES_SQL_CTE}
SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour,
       count(*) AS n_records, count(id) AS n_valid, count(*) - count(id) AS n_rejected,
       count(DISTINCT CASE WHEN id IS NOT NULL THEN client_id END) AS n_clients
FROM msgs GROUP BY 1"""
