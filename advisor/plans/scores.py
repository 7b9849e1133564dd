"""Reports over fresh scores of the valid requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.functions.network import Network
from advisor.operators.scoring import SCORED_SQL_CTE, score_requests

QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def _labelled(needs: DataFrame, net: Network | None) -> DataFrame:
    feats = needs.withColumnRenamed("risk_propensity", "stored_risk")
    scored = score_requests(feats, net, keep=["id", "stored_risk"], output="fresh_risk")
    return scored.filter(F.col("stored_risk").isNotNull() & ~F.isnan("stored_risk"))


def score_drift(needs: DataFrame, net: Network | None = None) -> DataFrame:
    """Fresh score against the stored risk propensity, per valid request that has one."""
    return _labelled(needs, net).select("id", "stored_risk", "fresh_risk",
                                        (F.col("fresh_risk") - F.col("stored_risk")).alias("delta"))


def evaluate_scorer(needs: DataFrame, net: Network | None = None) -> DataFrame:
    """How far the scorer is from the advisor-assessed labels: MAE, RMSE and means."""
    diff = F.col("fresh_risk") - F.col("stored_risk")
    return _labelled(needs, net).agg(
        F.count(F.lit(1)).alias("n_labelled"), F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"), F.avg("stored_risk").alias("mean_label"),
        F.avg("fresh_risk").alias("mean_score"))


def risk_bands(needs: DataFrame, net: Network | None = None, bands: int = 10) -> DataFrame:
    """Score distribution over equal-width bands; a score of exactly 1 joins the top band."""
    scored = score_requests(needs, net)
    band = F.least(F.floor(F.col("risk_propensity") * F.lit(float(bands))), F.lit(bands - 1)).cast("int")
    return (scored.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n_requests"), F.avg("risk_propensity").alias("mean_score"),
                 F.min("risk_propensity").alias("min_score"), F.max("risk_propensity").alias("max_score")))


def risk_by_segment(needs: DataFrame, net: Network | None = None) -> DataFrame:
    """Mean fresh score by age decade and gender."""
    scored = score_requests(needs, net, keep=["id", "age", "gender"])
    age_band = (F.floor(F.col("age") / F.lit(10)) * 10).cast("int")
    return (scored.groupBy(age_band.alias("age_band"), F.col("gender"))
            .agg(F.count(F.lit(1)).alias("n_requests"), F.avg("risk_propensity").alias("mean_score")))


def approx_score_quantiles(needs: DataFrame, net: Network | None = None, quantiles: list[float] = QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the fresh scores (rank error at most N / accuracy)."""
    scored = score_requests(needs, net)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = scored.agg(F.percentile_approx("risk_propensity", qs, accuracy).alias("est"))
    return (est.filter(F.col("est").isNotNull())
            .select(F.posexplode("est").alias("pos", "score"))
            .select(F.element_at(qs, F.col("pos") + 1).alias("q"), "score"))


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------


SCORE_DRIFT_SQL = f"""WITH {SCORED_SQL_CTE}
SELECT id, stored_risk, risk_propensity AS fresh_risk, risk_propensity - stored_risk AS delta
FROM scored WHERE stored_risk IS NOT NULL AND NOT isnan(stored_risk)"""

EVALUATE_SCORER_SQL = f"""WITH {SCORED_SQL_CTE},
l AS (SELECT * FROM scored WHERE stored_risk IS NOT NULL AND NOT isnan(stored_risk))
SELECT count(*) AS n_labelled, avg(abs(risk_propensity - stored_risk)) AS mae,
       sqrt(avg((risk_propensity - stored_risk) * (risk_propensity - stored_risk))) AS rmse,
       avg(stored_risk) AS mean_label, avg(risk_propensity) AS mean_score
FROM l"""

RISK_BANDS_SQL = f"""WITH {SCORED_SQL_CTE}
SELECT CAST(least(floor(10 * risk_propensity), 9) AS INTEGER) AS band, count(*) AS n_requests,
       avg(risk_propensity) AS mean_score, min(risk_propensity) AS min_score, max(risk_propensity) AS max_score
FROM scored GROUP BY 1"""

RISK_BY_SEGMENT_SQL = f"""WITH {SCORED_SQL_CTE}
SELECT CAST(10 * floor(age / 10) AS INTEGER) AS age_band, gender, count(*) AS n_requests,
       avg(risk_propensity) AS mean_score
FROM scored GROUP BY 1, 2"""
