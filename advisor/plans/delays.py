"""How long requests wait: from insert to announcement, and from announcement to the written score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advisor.operators.messages import MESSAGES_SQL_CTE, utc_hour, with_payload


def named_requests(records: DataFrame) -> DataFrame:
    """id and timestamp of every record that names a request, copies included."""
    return with_payload(records.select("timestamp", "value")).filter(F.col("id").isNotNull()).select("id", "timestamp")


def waits(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Per id of ``starts`` (id, start): the hour of its start and the microseconds to its first end not before it.

    ``ends`` holds (id, end); ids that never end have a NULL wait.
    """
    later = F.when(F.col("end") >= F.col("start"), F.col("end"))
    return (starts.join(ends, "id", "left").groupBy("id", "start").agg(F.min(later).alias("end"))
            .select(utc_hour(F.col("start")).alias("hour"),
                    (F.unix_micros("end") - F.unix_micros("start")).alias("wait")))


def _seconds(micros) -> F.Column:
    return micros / F.lit(1e6)


def announcement_lag(log: DataFrame, records: DataFrame) -> DataFrame:
    """Per UTC hour of insert: requests inserted, never announced, and mean and longest wait for the announcement."""
    inserts = log.filter(F.col("op") == "INSERT").groupBy("id").agg(F.min("changed_at").alias("start"))
    waited = waits(inserts, named_requests(records).withColumnRenamed("timestamp", "end"))
    return waited.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_inserted"), F.count(F.when(F.col("wait").isNull(), 1)).alias("n_missed"),
        _seconds(F.avg("wait")).alias("mean_lag"), _seconds(F.max("wait")).alias("max_lag"))


def score_write_back_lag(records: DataFrame, log: DataFrame) -> DataFrame:
    """Per UTC hour of announcement: requests announced and scored, and the waits until a micro-batch wrote the score.

    The 95th percentile is exact without sorting an hour's waits in one task:
    counts per whole second find the second that holds it, and only that
    second's waits are ranked.
    """
    announced = named_requests(records).groupBy("id").agg(F.min("timestamp").alias("start"))
    written = (log.filter((F.col("op") == "UPDATE") & F.col("batch_id").isNotNull())
               .select("id", F.col("changed_at").alias("end")))
    waited = waits(announced, written).groupBy("hour", "wait").agg(F.count(F.lit(1)).alias("n"))
    second = F.floor(F.col("wait") / F.lit(1_000_000))
    by_second = waited.groupBy("hour", second.alias("second")).agg(
        F.sum("n").alias("n"), F.sum(F.col("wait").cast("decimal(20,0)") * F.col("n")).alias("total"),
        F.max("wait").alias("longest"))
    hour = Window.partitionBy("hour")
    placed = (by_second.filter(F.col("second").isNotNull())
              .withColumn("upto", F.sum("n").over(hour.orderBy("second")))
              .withColumn("rank", F.ceil(F.sum("n").over(hour) * 95 / F.lit(100)))
              .filter((F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("n")))
              .select("hour", "second", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")))
    p95 = (waited.withColumn("second", second).join(placed, ["hour", "second"])
           .withColumn("upto", F.sum("n").over(hour.orderBy("wait"))).filter(F.col("upto") >= F.col("rank"))
           .groupBy("hour").agg(_seconds(F.min("wait")).alias("p95_lag")))
    written_n = F.sum(F.when(F.col("second").isNotNull(), F.col("n")))
    return (by_second.groupBy("hour").agg(
        F.sum("n").alias("n_announced"), F.coalesce(written_n, F.lit(0)).alias("n_written"),
        _seconds(F.sum("total").cast("double") / written_n).alias("mean_lag"), _seconds(F.max("longest")).alias("max_lag"))
        .join(p95, "hour", "left").select("hour", "n_announced", "n_written", "mean_lag", "p95_lag", "max_lag"))


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------

ANNOUNCEMENT_LAG_SQL = f"""WITH {MESSAGES_SQL_CTE},
ins AS (SELECT id, min(changed_at) AS t FROM needs_log WHERE op = 'INSERT' GROUP BY id),
w AS (SELECT ins.id, ins.t, min(m."timestamp") AS e FROM ins LEFT JOIN msgs m ON m.id = ins.id AND m."timestamp" >= ins.t
      GROUP BY ins.id, ins.t)
SELECT make_timestamp((epoch_us(t) // 3600000000) * 3600000000) AS hour, count(*) AS n_inserted,
       count(*) - count(e) AS n_missed, avg(epoch_us(e) - epoch_us(t)) / 1e6 AS mean_lag,
       max(epoch_us(e) - epoch_us(t)) / 1e6 AS max_lag
FROM w GROUP BY 1"""

SCORE_WRITE_BACK_LAG_SQL = f"""WITH {MESSAGES_SQL_CTE},
ann AS (SELECT id, min("timestamp") AS t FROM msgs WHERE id IS NOT NULL GROUP BY id),
w AS (SELECT ann.id, ann.t, min(l.changed_at) AS e
      FROM ann LEFT JOIN needs_log l ON l.id = ann.id AND l.changed_at >= ann.t AND l.op = 'UPDATE' AND l.batch_id IS NOT NULL
      GROUP BY ann.id, ann.t),
r AS (SELECT make_timestamp((epoch_us(t) // 3600000000) * 3600000000) AS hour, epoch_us(e) - epoch_us(t) AS lag FROM w),
k AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY lag NULLS LAST) AS place,
             count(lag) OVER (PARTITION BY hour) AS n FROM r)
SELECT hour, count(*) AS n_announced, count(lag) AS n_written, avg(lag) / 1e6 AS mean_lag,
       min(CASE WHEN 100 * place >= 95 * n THEN lag END) / 1e6 AS p95_lag, max(lag) / 1e6 AS max_lag
FROM k GROUP BY hour"""
