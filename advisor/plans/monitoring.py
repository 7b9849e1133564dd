"""Monitoring reports for the advice job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.config import QUOTA
from advisor.operators.matching import with_product_counts
from advisor.operators.messages import MESSAGES_SQL_CTE, distinct_records, notification_rejects, with_payload
from advisor.operators.quota import first_per_client
from advisor.operators.requests import VALIDATE_NEEDS_SQL, known_ids, validate_needs
from advisor.plans.advice import ADVICE_ROWS_SQL_CTE, score_rows

FUNNEL_COLUMNS = ["n_rows", "n_messages", "n_rejected", "n_valid", "n_admitted", "n_over_quota",
                  "n_unknown", "n_scored", "n_with_products"]


def _metric(name: str, col) -> F.Column:
    return F.struct(F.lit(name).alias("metric"), col.cast("long").alias("value"))


def _pick(name: str) -> F.Column:
    return F.max(F.when(F.col("metric") == name, F.col("value")))


def request_funnel(records: DataFrame, needs: DataFrame, products: DataFrame, n: int = QUOTA) -> DataFrame:
    """One row from raw records to requests with advice.

    Each stage is a global aggregate producing (metric, value) rows; one
    final aggregate turns them into the single funnel row.
    """
    raw = records.agg(F.count(F.lit(1)).alias("v")).select(F.explode(F.array(_metric("n_rows", F.col("v")))).alias("m"))
    # One decode and one de-duplicating shuffle feed both the message counts and the quota.
    decoded = with_payload(records.select("topic", "partition", "offset", "timestamp", "value"))
    parsed = distinct_records(decoded, ["timestamp", "id", "client_id"])
    msg = parsed.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("id").isNull(), 1)).alias("r")).select(
        F.explode(F.array(_metric("n_messages", F.col("n")), _metric("n_rejected", F.col("r")))).alias("m"))
    admitted = first_per_client(parsed.filter(F.col("id").isNotNull()), n)
    rows = needs.select("id", "age", "gender", "family_members", "financial_education", "risk_propensity",
                        "income", "wealth", "income_investment", "accumulation_investment",
                        "financial_status", "client_id")
    known = known_ids(admitted, rows).withColumn("_known", F.lit(True))
    looked = admitted.select("id", "client_id").join(known, "id", "left")
    adm = looked.agg(F.count(F.lit(1)).alias("a"), F.count(F.when(F.col("_known").isNull(), 1)).alias("u")).select(
        F.explode(F.array(_metric("n_admitted", F.col("a")), _metric("n_unknown", F.col("u")))).alias("m"))
    admitted_rows = rows.join(admitted.select("id").distinct(), "id", "left_semi")
    counted = with_product_counts(score_rows(admitted_rows), products)
    adv = counted.agg(F.count(F.lit(1)).alias("s"), F.count(F.when(F.col("n_products") > 0, 1)).alias("w")).select(
        F.explode(F.array(_metric("n_scored", F.col("s")), _metric("n_with_products", F.col("w")))).alias("m"))
    allm = raw.unionByName(msg).unionByName(adm).unionByName(adv).select("m.metric", "m.value")
    one = allm.agg(*[_pick(c).alias(c) for c in ["n_rows", "n_messages", "n_rejected", "n_admitted", "n_unknown",
                                                  "n_scored", "n_with_products"]])
    return one.select(
        "n_rows", "n_messages", "n_rejected", (F.col("n_messages") - F.col("n_rejected")).alias("n_valid"),
        "n_admitted", (F.col("n_messages") - F.col("n_rejected") - F.col("n_admitted")).alias("n_over_quota"),
        "n_unknown", "n_scored", "n_with_products")


def reject_summary(records: DataFrame, needs: DataFrame) -> DataFrame:
    """Rejected messages and requests counted by source and reason."""
    msgs = notification_rejects(records).select(F.lit("notifications").alias("source"), "reason")
    reqs = validate_needs(needs).select(F.lit("needs").alias("source"), "reason")
    return msgs.unionByName(reqs).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------

REQUEST_FUNNEL_SQL = f"""WITH {ADVICE_ROWS_SQL_CTE}
SELECT (SELECT count(*) FROM notifications) AS n_rows,
       (SELECT count(*) FROM msgs) AS n_messages,
       (SELECT count(*) FROM msgs WHERE id IS NULL) AS n_rejected,
       (SELECT count(*) FROM msgs WHERE id IS NOT NULL) AS n_valid,
       (SELECT count(*) FROM admitted) AS n_admitted,
       (SELECT count(*) FROM msgs WHERE id IS NOT NULL) - (SELECT count(*) FROM admitted) AS n_over_quota,
       (SELECT count(*) FROM admitted a WHERE NOT EXISTS (SELECT 1 FROM needs n WHERE n.id = a.id)) AS n_unknown,
       (SELECT count(*) FROM advice) AS n_scored,
       (SELECT count(*) FROM advice WHERE n_products > 0) AS n_with_products"""

REJECT_SUMMARY_SQL = f"""WITH {MESSAGES_SQL_CTE},
r AS (
  SELECT 'notifications' AS source,
         CASE WHEN value IS NULL THEN 'no_value' WHEN NOT is_obj THEN 'not_json' ELSE 'no_id' END AS reason
  FROM msgs WHERE id IS NULL
  UNION ALL
  SELECT 'needs', reason FROM ({VALIDATE_NEEDS_SQL})
)
SELECT source, reason, count(*) AS n_rows FROM r GROUP BY source, reason"""
