"""Externally computed scores and their write-back to the request table.

A prediction is usable when its risk_propensity is neither NULL nor NaN.
Replayed scoring runs repeat rows exactly, and ids may be rescored later by
a newer model, so every id keeps its latest usable prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.config import NEEDS_COLUMNS
from advisor.functions.features import financial_status


def usable(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("risk_propensity").isNotNull() & ~F.isnan("risk_propensity"))


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Per id, the usable prediction with the latest scored_at, then largest batch_id, score, model version.

    ``max`` over a struct ordered by those fields is a partially aggregated
    group-by: no id, however often rescored, is gathered in one place.
    """
    latest = F.max(F.struct("scored_at", "batch_id", "risk_propensity", "model_version"))
    return (usable(predictions).groupBy("id").agg(latest.alias("p"))
            .select("id", "p.risk_propensity", "p.batch_id", "p.scored_at", "p.model_version"))


def attach_predictions(needs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Full outer match of request rows and latest usable scores, one row per id."""
    rows = needs.select("id", "client_id", F.col("risk_propensity").alias("stored_risk"), F.lit(True).alias("_r"))
    preds = latest_predictions(predictions).select("id", F.col("risk_propensity").alias("predicted_risk"),
                                                   F.lit(True).alias("_p"))
    joined = rows.join(preds, "id", "full_outer")
    return joined.select("id", F.coalesce("_r", F.lit(False)).alias("has_request"),
                         F.coalesce("_p", F.lit(False)).alias("has_prediction"),
                         "client_id", "stored_risk", "predicted_risk")


def orphan_predictions(predictions: DataFrame, needs: DataFrame) -> DataFrame:
    """Predictions (usable or not, repeats included) for ids that no request row has."""
    per_id = (predictions.groupBy("id")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.min("scored_at").alias("first_scored_at"),
                   F.max("scored_at").alias("last_scored_at")))
    return per_id.join(needs.select("id"), "id", "left_anti")


def prediction_conflicts(predictions: DataFrame) -> DataFrame:
    """Ids that received two or more distinct usable scores."""
    return (usable(predictions).groupBy("id")
            .agg(F.count_distinct("risk_propensity").alias("n_scores"), F.min("risk_propensity").alias("min_risk"),
                 F.max("risk_propensity").alias("max_risk"), F.count_distinct("model_version").alias("n_versions"))
            .filter(F.col("n_scores") >= 2))


def version_summary(predictions: DataFrame) -> DataFrame:
    """Per model version: rows, distinct ids, unusable scores, mean usable score and time range."""
    bad = F.col("risk_propensity").isNull() | F.isnan("risk_propensity")
    return (predictions.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"),
                 F.count(F.when(bad, 1)).alias("n_unusable"),
                 F.avg(F.when(~bad, F.col("risk_propensity"))).alias("mean_risk"),
                 F.min("scored_at").alias("first_scored_at"), F.max("scored_at").alias("last_scored_at")))


def finite_or_null(x) -> F.Column:
    return F.when(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def apply_scores(needs: DataFrame, scores: DataFrame) -> DataFrame:
    """Write scores (id, risk_propensity) back to request rows by id.

    Only risk_propensity and financial_status change, and only for ids that
    have a score; financial_status is recomputed from the row and is NULL
    when it is not a finite number.  Ids without a request row are ignored,
    so nothing is ever inserted, and applying the same scores twice gives the
    same rows.
    """
    upd = scores.select("id", F.col("risk_propensity").alias("_new_risk"), F.lit(True).alias("_hit"))
    joined = needs.join(upd, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = []
    for c in NEEDS_COLUMNS:
        if c == "risk_propensity":
            out.append(F.when(hit, F.col("_new_risk")).otherwise(F.col(c)).alias(c))
        elif c == "financial_status":
            out.append(F.when(hit, finite_or_null(financial_status())).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def write_back_scores(needs: DataFrame, predictions: DataFrame) -> DataFrame:
    """New request snapshot with each id's latest usable external score applied."""
    latest = (usable(predictions).groupBy("id")
              .agg(F.max(F.struct("scored_at", "batch_id", "risk_propensity")).alias("p"))
              .select("id", F.col("p.risk_propensity").alias("risk_propensity")))
    return apply_scores(needs, latest)


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------

USABLE_SQL = "risk_propensity IS NOT NULL AND NOT isnan(risk_propensity)"

LATEST_PREDICTIONS_SQL = f"""
SELECT id, risk_propensity, batch_id, scored_at, model_version FROM predictions WHERE {USABLE_SQL}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, batch_id DESC, risk_propensity DESC,
                                                  model_version DESC NULLS LAST) = 1"""

ATTACH_PREDICTIONS_SQL = f"""WITH l AS ({LATEST_PREDICTIONS_SQL})
SELECT coalesce(n.id, l.id) AS id, n.id IS NOT NULL AS has_request, l.id IS NOT NULL AS has_prediction,
       n.client_id, n.risk_propensity AS stored_risk, l.risk_propensity AS predicted_risk
FROM needs n FULL OUTER JOIN l ON n.id = l.id"""

ORPHAN_PREDICTIONS_SQL = """
SELECT id, count(*) AS n_rows, min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
FROM predictions p WHERE NOT EXISTS (SELECT 1 FROM needs n WHERE n.id = p.id) GROUP BY id"""

PREDICTION_CONFLICTS_SQL = f"""
SELECT id, count(DISTINCT risk_propensity) AS n_scores, min(risk_propensity) AS min_risk,
       max(risk_propensity) AS max_risk, count(DISTINCT model_version) AS n_versions
FROM predictions WHERE {USABLE_SQL} GROUP BY id HAVING count(DISTINCT risk_propensity) >= 2"""

VERSION_SUMMARY_SQL = f"""
SELECT model_version, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE NOT ({USABLE_SQL})) AS n_unusable,
       avg(risk_propensity) FILTER (WHERE {USABLE_SQL}) AS mean_risk,
       min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
FROM predictions GROUP BY model_version"""

WRITE_BACK_SCORES_SQL = f"""
WITH l AS (
  SELECT id, risk_propensity FROM predictions WHERE {USABLE_SQL}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, batch_id DESC, risk_propensity DESC) = 1
)
SELECT n.id, n.age, n.gender, n.family_members, n.financial_education,
       CASE WHEN l.id IS NOT NULL THEN l.risk_propensity ELSE n.risk_propensity END AS risk_propensity,
       n.income, n.wealth, n.income_investment, n.accumulation_investment,
       CASE WHEN l.id IS NULL THEN n.financial_status
            WHEN n.wealth > 0 AND NOT isnan(n.wealth) AND NOT isinf(n.wealth)
                 AND n.financial_education IS NOT NULL AND NOT isnan(n.financial_education)
                 AND NOT isinf(n.financial_education)
            THEN n.financial_education * ln(n.wealth) END AS financial_status,
       n.client_id
FROM needs n LEFT JOIN l ON n.id = l.id"""
