"""The advice pipeline in batch form.

quota -> lookup -> validate -> features -> score -> product counts.  The
streaming job (``advisor.streaming.advice``) runs the same functions on every
micro-batch; only the quota differs (state instead of a window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.config import QUOTA
from advisor.functions.features import is_valid, with_features
from advisor.functions.network import Network, apply_network, stand_in_network
from advisor.operators.matching import FITS_SQL, match_products, with_product_counts
from advisor.operators.quota import RANKED_SQL_CTE, client_quota
from advisor.operators.requests import lookup_requests
from advisor.operators.scoring import FEATURES_SQL_CTE, SCORED_SQL_CTE, network_sql_cte, score_requests

ADVICE_COLUMNS = ["id", "client_id", "risk_propensity", "financial_status", "n_products"]
SCORED_KEEP = ["id", "client_id", "income_investment", "accumulation_investment", "financial_status"]


def score_rows(rows: DataFrame, net: Network | None = None) -> DataFrame:
    """Valid request rows with a fresh score and the columns matching needs."""
    return score_requests(rows, net, keep=SCORED_KEEP)


def advise(rows: DataFrame, products: DataFrame, net: Network | None = None,
           small_catalogue: bool | None = None) -> DataFrame:
    """Advice rows for request rows: score, fresh financial status and number of fitting products."""
    scored = score_rows(rows, net)
    return with_product_counts(scored, products, small=small_catalogue).select(*ADVICE_COLUMNS)


def admitted_rows(records: DataFrame, needs: DataFrame, n: int = QUOTA) -> DataFrame:
    """Request rows of the admitted messages, once per distinct id."""
    return lookup_requests(client_quota(records, n), needs)


def advice_backfill(records: DataFrame, needs: DataFrame, products: DataFrame, n: int = QUOTA,
                    net: Network | None = None) -> DataFrame:
    """Advice for every request admitted over the whole message archive."""
    return advise(admitted_rows(records, needs, n), products, net)


def advice_report(needs: DataFrame, products: DataFrame, net: Network | None = None) -> DataFrame:
    """Advice for every valid request, without the quota."""
    return advise(needs, products, net)


def advised_products(records: DataFrame, needs: DataFrame, products: DataFrame, n: int = QUOTA,
                     net: Network | None = None) -> DataFrame:
    """The fitting products behind each advice row: one row per (request, product)."""
    scored = score_rows(admitted_rows(records, needs, n), net)
    return match_products(scored, products, carry=["id", "client_id"])


def client_advice_summary(advice: DataFrame) -> DataFrame:
    """Per client: requests scored, mean risk, products offered, requests without products."""
    return (advice.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("n_scored"), F.avg("risk_propensity").alias("mean_risk"),
                 F.sum("n_products").cast("long").alias("total_products"),
                 F.count(F.when(F.col("n_products") == 0, 1)).alias("n_without_products")))


def goal_mix(needs: DataFrame, products: DataFrame, net: Network | None = None) -> DataFrame:
    """How product availability differs between combinations of goals."""
    scored = score_rows(needs, net)
    counted = with_product_counts(scored, products)
    return (counted.groupBy("income_investment", "accumulation_investment")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.avg("n_products").alias("mean_products"),
                 F.count(F.when(F.col("n_products") == 0, 1)).alias("n_without_products")))


def rescore_all_needs(needs: DataFrame, net: Network | None = None) -> DataFrame:
    """A new needs snapshot: valid rows get a fresh score and status, invalid rows stay as they were.

    Scoring is a projection of each row, so the snapshot is one map over the
    table with no join or shuffle.
    """
    net = net or stand_in_network()
    cols = needs.columns
    feats = with_features(needs.withColumn("_valid", is_valid())
                          .withColumnRenamed("financial_status", "_stored_status"))
    scored = apply_network(feats, net, output="_score", keep=feats.columns)
    out = []
    for c in cols:
        if c == "risk_propensity":
            out.append(F.when(F.col("_valid"), F.col("_score")).otherwise(F.col("risk_propensity")).alias(c))
        elif c == "financial_status":
            out.append(F.when(F.col("_valid"), F.col("financial_status")).otherwise(F.col("_stored_status")).alias(c))
        else:
            out.append(F.col(c))
    return scored.select(*out)


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------

ADVICE_ROWS_SQL_CTE = f"""{RANKED_SQL_CTE},
{FEATURES_SQL_CTE.replace("SELECT * FROM needs\n  WHERE ", "SELECT * FROM needs\n  WHERE id IN (SELECT id FROM admitted) AND ", 1)},
{network_sql_cte(stand_in_network(), "feats", "scored")},
advice AS (
  SELECT s.id, s.client_id, s.risk_propensity, s.financial_status, count(p.product_id) AS n_products
  FROM scored s LEFT JOIN products p ON {FITS_SQL}
  GROUP BY s.id, s.client_id, s.risk_propensity, s.financial_status
)"""

ADVICE_BACKFILL_SQL = f"WITH {ADVICE_ROWS_SQL_CTE}\nSELECT * FROM advice"

SERVED_NEEDS_SQL = f"""WITH {ADVICE_ROWS_SQL_CTE}
SELECT n.* REPLACE (CASE WHEN a.id IS NULL THEN n.risk_propensity ELSE a.risk_propensity END AS risk_propensity,
                    CASE WHEN a.id IS NULL THEN n.financial_status ELSE a.financial_status END AS financial_status)
FROM needs n LEFT JOIN advice a ON n.id = a.id"""

ADVICE_REPORT_SQL = f"""WITH {SCORED_SQL_CTE}
SELECT s.id, s.client_id, s.risk_propensity, s.financial_status, count(p.product_id) AS n_products
FROM scored s LEFT JOIN products p ON {FITS_SQL}
GROUP BY s.id, s.client_id, s.risk_propensity, s.financial_status"""

ADVISED_PRODUCTS_SQL = f"""WITH {ADVICE_ROWS_SQL_CTE}
SELECT s.id, s.client_id, p.product_id, p.risk AS product_risk FROM scored s JOIN products p ON {FITS_SQL}"""

CLIENT_ADVICE_SUMMARY_SQL = f"""WITH {ADVICE_ROWS_SQL_CTE}
SELECT client_id, count(*) AS n_scored, avg(risk_propensity) AS mean_risk,
       CAST(sum(n_products) AS BIGINT) AS total_products, count(*) FILTER (WHERE n_products = 0) AS n_without_products
FROM advice GROUP BY client_id"""

GOAL_MIX_SQL = f"""WITH {SCORED_SQL_CTE},
c AS (SELECT s.id, s.income_investment, s.accumulation_investment, count(p.product_id) AS n_products
      FROM scored s LEFT JOIN products p ON {FITS_SQL}
      GROUP BY s.id, s.income_investment, s.accumulation_investment)
SELECT income_investment, accumulation_investment, count(*) AS n_requests, avg(n_products) AS mean_products,
       count(*) FILTER (WHERE n_products = 0) AS n_without_products
FROM c GROUP BY income_investment, accumulation_investment"""

RESCORE_ALL_NEEDS_SQL = f"""WITH {SCORED_SQL_CTE}
SELECT n.id, n.age, n.gender, n.family_members, n.financial_education,
       CASE WHEN s.id IS NOT NULL THEN s.risk_propensity ELSE n.risk_propensity END AS risk_propensity,
       n.income, n.wealth, n.income_investment, n.accumulation_investment,
       CASE WHEN s.id IS NOT NULL THEN s.financial_status ELSE n.financial_status END AS financial_status,
       n.client_id
FROM needs n LEFT JOIN scored s ON n.id = s.id"""
