"""Submitted request forms (``new_requests``) on their way into the request table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.config import NEEDS_COLUMNS
from advisor.functions.features import any_missing
from advisor.operators.sequence import consecutive_ids


def duplicate_submissions(forms: DataFrame) -> DataFrame:
    """request_ref values submitted more than once (compared exactly)."""
    return (forms.groupBy("request_ref").agg(F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") > 1))


def distinct_forms(forms: DataFrame) -> DataFrame:
    """One row per request_ref (repeated submissions are identical rows)."""
    return forms.dropDuplicates(["request_ref"])


def validate_new_requests(forms: DataFrame) -> DataFrame:
    """Forms that break a rule, with the first: no_client, missing_input, wealth_not_positive, income_negative."""
    reason = (F.when(F.col("client_id").isNull(), F.lit("no_client"))
              .when(any_missing(), F.lit("missing_input"))
              .when(F.col("wealth") <= 0, F.lit("wealth_not_positive"))
              .when(F.col("income") < 0, F.lit("income_negative")))
    return (distinct_forms(forms).select("request_ref", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def appendable_forms(forms: DataFrame) -> DataFrame:
    """Forms that may enter the request table: one per request_ref, with a client id."""
    return distinct_forms(forms).filter(F.col("client_id").isNotNull())


def max_id(needs: DataFrame) -> int:
    """Largest request id, or 0 for an empty table (one aggregate, read from file statistics when possible)."""
    return needs.agg(F.max("id")).first()[0] or 0


def assign_ids(forms: DataFrame, needs: DataFrame) -> DataFrame:
    """Consecutive ids after the largest existing id, in (submitted_at, request_ref) order."""
    start = max_id(needs) + 1
    keyed = appendable_forms(forms)
    return consecutive_ids(keyed, ["submitted_at", "request_ref"], start, output="id")


def append_requests(forms: DataFrame, needs: DataFrame) -> DataFrame:
    """Rows to append to the request table: needs columns (no score) plus request_ref."""
    with_ids = assign_ids(forms, needs)
    cols = [F.lit(None).cast("double").alias(c) if c == "risk_propensity" else F.col(c) for c in NEEDS_COLUMNS]
    return with_ids.select(*cols, "request_ref")


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------

DUPLICATE_SUBMISSIONS_SQL = """
SELECT request_ref, count(*) AS n_copies FROM new_requests GROUP BY request_ref HAVING count(*) > 1"""

VALIDATE_NEW_REQUESTS_SQL = """
SELECT request_ref, reason FROM (
  SELECT request_ref,
         CASE WHEN client_id IS NULL THEN 'no_client'
              WHEN age IS NULL OR gender IS NULL OR family_members IS NULL
                   OR financial_education IS NULL OR isnan(financial_education)
                   OR income IS NULL OR isnan(income) OR wealth IS NULL OR isnan(wealth)
                   OR income_investment IS NULL OR accumulation_investment IS NULL THEN 'missing_input'
              WHEN wealth <= 0 THEN 'wealth_not_positive'
              WHEN income < 0 THEN 'income_negative' END AS reason
  FROM (SELECT DISTINCT * FROM new_requests)) WHERE reason IS NOT NULL"""

NUMBERED_FORMS_SQL_CTE = """f AS (SELECT DISTINCT * FROM new_requests WHERE client_id IS NOT NULL),
numbered AS (
  SELECT f.*, (SELECT coalesce(max(id), 0) FROM needs)
              + row_number() OVER (ORDER BY submitted_at, request_ref) AS id
  FROM f
)"""

ASSIGN_IDS_SQL = f"WITH {NUMBERED_FORMS_SQL_CTE}\nSELECT request_ref, id FROM numbered"

APPEND_REQUESTS_SQL = f"""WITH {NUMBERED_FORMS_SQL_CTE}
SELECT id, age, gender, family_members, financial_education, CAST(NULL AS DOUBLE) AS risk_propensity,
       income, wealth, income_investment, accumulation_investment, financial_status, client_id, request_ref
FROM numbered"""
