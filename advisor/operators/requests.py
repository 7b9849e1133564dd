"""Operators over the request table (``needs``) and admitted messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisor.config import ANSWER_RANGES, FLOAT_ANSWERS, NEEDS_COLUMNS, RECORD_KEY
from advisor.functions.features import invalid_reason
from advisor.operators.quota import RANKED_SQL_CTE
from advisor.operators.sequence import with_previous

PROFILE_COLUMNS = [
    "age", "gender", "family_members", "financial_education", "risk_propensity",
    "income", "wealth", "income_investment", "accumulation_investment", "financial_status",
]
DOUBLE_COLUMNS = {"financial_education", "risk_propensity", "income", "wealth", "financial_status"}
COMPARED_ANSWERS = [
    "age", "gender", "family_members", "financial_education",
    "income", "wealth", "income_investment", "accumulation_investment",
]


def lookup_requests(admitted: DataFrame, needs: DataFrame) -> DataFrame:
    """The stored request row of each admitted id, once per distinct id.

    A semi join: the needs scan is filtered by the admitted ids (AQE
    broadcasts the id list when it is small at run time) and ids without a
    row give nothing.
    """
    ids = admitted.select("id").distinct()
    return needs.join(ids, "id", "left_semi").select(*NEEDS_COLUMNS)


def known_ids(admitted: DataFrame, needs: DataFrame) -> DataFrame:
    """Admitted ids that have a request row.

    The request table only streams past the (small) set of admitted ids in a
    semi join, so its id column is never shuffled.
    """
    return needs.select("id").join(admitted.select("id").distinct(), "id", "left_semi")


def unknown_request_ids(admitted: DataFrame, needs: DataFrame) -> DataFrame:
    """Admitted messages whose id matches no request row."""
    return (admitted.join(known_ids(admitted, needs), "id", "left_anti")
            .select(*RECORD_KEY, "id", "client_id"))


def client_mismatch(admitted: DataFrame, needs: DataFrame) -> DataFrame:
    """Admitted messages whose client differs from the one stored on the request (NULL differs)."""
    rows = needs.select("id", F.col("client_id").alias("row_client_id"))
    joined = admitted.join(rows, "id", "inner")
    differs = F.col("client_id").isNull() | (F.col("client_id") != F.col("row_client_id"))
    return joined.filter(differs).select(*RECORD_KEY, "id", F.col("client_id").alias("message_client_id"),
                                         "row_client_id")


def validate_needs(needs: DataFrame) -> DataFrame:
    """Requests that cannot be scored, with the first rule they break."""
    return (needs.withColumn("reason", invalid_reason())
            .filter(F.col("reason").isNotNull())
            .select("id", "client_id", "reason"))


def feature_profile(needs: DataFrame) -> DataFrame:
    """One row per value column: NULLs, NaNs, and min/max/mean over finite values, in one pass."""
    aggs = []
    for c in PROFILE_COLUMNS:
        col = F.col(c)
        is_nan = F.isnan(col) if c in DOUBLE_COLUMNS else F.lit(False)
        finite = F.when(col.isNotNull() & ~is_nan, col.cast("double"))
        aggs += [F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"),
                 F.count(F.when(col.isNotNull() & is_nan, 1)).alias(f"{c}__nan"),
                 F.min(finite).alias(f"{c}__min"), F.max(finite).alias(f"{c}__max"),
                 F.avg(finite).alias(f"{c}__mean")]
    wide = needs.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                              F.col(f"{c}__nan").alias("n_nan"), F.col(f"{c}__min").alias("min_value"),
                              F.col(f"{c}__max").alias("max_value"), F.col(f"{c}__mean").alias("mean_value"))
                     for c in PROFILE_COLUMNS])
    return (wide.select("n_rows", F.explode(rows).alias("r"))
            .select("r.column_name", "n_rows", "r.n_null", "r.n_nan", "r.min_value", "r.max_value", "r.mean_value"))


def out_of_range_answers(needs: DataFrame, ranges: dict = ANSWER_RANGES) -> DataFrame:
    """One row per (request, answer) whose value is NaN or outside the form's closed range."""
    cells = []
    for c, (lo, hi) in ranges.items():
        v = F.col(c).cast("double")
        nan = F.isnan(v) if c in FLOAT_ANSWERS else F.lit(False)
        bad = v.isNotNull() & (nan | (v < F.lit(float(lo))) | (v > F.lit(float(hi))))
        cells.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), v.alias("value"))))
    return (needs.select("id", "client_id", F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("c"))
            .select("id", "client_id", "c.column_name", "c.value"))


def profile_changes(needs: DataFrame) -> DataFrame:
    """Requests whose answers differ from the same client's previous request (by id).

    NULL equals NULL and NaN equals NaN (null-safe equality); the changed
    answers are listed in alphabetical order.
    """
    prev = with_previous(needs.select("id", "client_id", *COMPARED_ANSWERS), ["client_id"], "id", COMPARED_ANSWERS)
    changed = F.array_sort(F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in sorted(COMPARED_ANSWERS)
    ]), lambda x: x.isNotNull()))
    return (prev.filter(F.col("prev_id").isNotNull())
            .select("id", F.col("prev_id").alias("previous_id"), "client_id", changed.alias("changed"))
            .filter(F.size("changed") > 0))


def latest_need_per_client(needs: DataFrame) -> DataFrame:
    """Per client: the latest request (largest id), its answers, and the number of requests."""
    latest = F.max_by(F.struct("age", "income", "wealth", "income_investment", "accumulation_investment"), F.col("id"))
    return (needs.groupBy("client_id")
            .agg(F.max("id").alias("latest_id"), F.count(F.lit(1)).alias("n_requests"), latest.alias("r"))
            .select("client_id", "latest_id", "n_requests", "r.age", "r.income", "r.wealth",
                    "r.income_investment", "r.accumulation_investment"))


def needs_id_gaps(needs: DataFrame) -> DataFrame:
    """Missing ranges between consecutive distinct request ids."""
    ids = needs.select("id").distinct()
    prev = with_previous(ids, [], "id", [])
    return (prev.filter(F.col("prev_id").isNotNull() & (F.col("id") > F.col("prev_id") + 1))
            .select((F.col("prev_id") + 1).alias("gap_start"), (F.col("id") - 1).alias("gap_end"),
                    (F.col("id") - F.col("prev_id") - 1).alias("n_missing")))


def float32_client_collisions(needs: DataFrame) -> DataFrame:
    """Client ids that become equal when narrowed to a 32-bit float (round to nearest, ties to even)."""
    ids = needs.select("client_id").distinct()
    narrowed = F.col("client_id").cast("float").try_cast("bigint")
    return (ids.groupBy(narrowed.alias("float_value"))
            .agg(F.array_sort(F.collect_list("client_id")).alias("client_ids"),
                 F.count(F.lit(1)).cast("int").alias("n_clients"))
            .filter(F.col("n_clients") >= 2))


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------

def _profile_sql(c: str) -> str:
    if c in DOUBLE_COLUMNS:
        fin = f"{c} IS NOT NULL AND NOT isnan({c})"
        return (f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
                f"count(*) FILTER (WHERE isnan({c})) AS n_nan, min({c}) FILTER (WHERE {fin}) AS min_value, "
                f"max({c}) FILTER (WHERE {fin}) AS max_value, avg({c}) FILTER (WHERE {fin}) AS mean_value FROM needs")
    return (f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"CAST(0 AS BIGINT) AS n_nan, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
            f"CAST(avg({c}) AS DOUBLE) AS mean_value FROM needs")


def _range_sql(c: str, lo: float, hi: float) -> str:
    nan = f"isnan({c}) OR " if c in FLOAT_ANSWERS else ""
    return (f"SELECT id, client_id, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM needs "
            f"WHERE {c} IS NOT NULL AND ({nan}{c} < CAST({float(lo)!r} AS DOUBLE) OR {c} > CAST({float(hi)!r} AS DOUBLE))")


FEATURE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(c) for c in PROFILE_COLUMNS)

OUT_OF_RANGE_ANSWERS_SQL = "\nUNION ALL\n".join(_range_sql(c, lo, hi) for c, (lo, hi) in ANSWER_RANGES.items())

CONFORM_NEEDS_SQL = """
SELECT CAST(id AS BIGINT) AS id, CAST(age AS INTEGER) AS age, CAST(gender AS INTEGER) AS gender,
       CAST(family_members AS INTEGER) AS family_members, CAST(financial_education AS DOUBLE) AS financial_education,
       CAST(risk_propensity AS DOUBLE) AS risk_propensity, CAST(income AS DOUBLE) AS income,
       CAST(wealth AS DOUBLE) AS wealth, CAST(income_investment AS INTEGER) AS income_investment,
       CAST(accumulation_investment AS INTEGER) AS accumulation_investment,
       CAST(financial_status AS DOUBLE) AS financial_status, CAST(client_id AS BIGINT) AS client_id
FROM needs"""

VALIDATE_NEEDS_SQL = """
SELECT id, client_id,
       CASE WHEN age IS NULL OR gender IS NULL OR family_members IS NULL
                 OR financial_education IS NULL OR isnan(financial_education)
                 OR income IS NULL OR isnan(income) OR wealth IS NULL OR isnan(wealth)
                 OR income_investment IS NULL OR accumulation_investment IS NULL THEN 'missing_input'
            WHEN wealth <= 0 THEN 'wealth_not_positive'
            WHEN income < 0 THEN 'income_negative' END AS reason
FROM needs
WHERE NOT (age IS NOT NULL AND gender IS NOT NULL AND family_members IS NOT NULL
           AND financial_education IS NOT NULL AND NOT isnan(financial_education)
           AND income IS NOT NULL AND NOT isnan(income) AND wealth IS NOT NULL AND NOT isnan(wealth)
           AND income_investment IS NOT NULL AND accumulation_investment IS NOT NULL
           AND wealth > 0 AND income >= 0)"""

PROFILE_CHANGES_SQL = "WITH p AS (SELECT id, client_id, " + ", ".join(
    f"{c}, lag({c}) OVER w AS p_{c}" for c in COMPARED_ANSWERS) + """, lag(id) OVER w AS previous_id
  FROM needs WINDOW w AS (PARTITION BY client_id ORDER BY id)),
c AS (SELECT id, previous_id, client_id, list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in sorted(COMPARED_ANSWERS)) + """], lambda x: x IS NOT NULL) AS changed
  FROM p WHERE previous_id IS NOT NULL)
SELECT id, previous_id, client_id, changed FROM c WHERE len(changed) > 0"""

LATEST_NEED_PER_CLIENT_SQL = """
SELECT client_id, id AS latest_id, n_requests, age, income, wealth, income_investment, accumulation_investment
FROM (SELECT *, count(*) OVER (PARTITION BY client_id) AS n_requests FROM needs)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY id DESC) = 1"""

NEEDS_ID_GAPS_SQL = """
WITH d AS (SELECT DISTINCT id FROM needs), p AS (SELECT id, lag(id) OVER (ORDER BY id) AS prev FROM d)
SELECT prev + 1 AS gap_start, id - 1 AS gap_end, id - prev - 1 AS n_missing FROM p WHERE id > prev + 1"""

FLOAT32_CLIENT_COLLISIONS_SQL = """
WITH d AS (SELECT DISTINCT client_id FROM needs)
SELECT CAST(CAST(client_id AS FLOAT) AS BIGINT) AS float_value, list(client_id ORDER BY client_id) AS client_ids,
       CAST(count(*) AS INTEGER) AS n_clients
FROM d GROUP BY 1 HAVING count(*) >= 2"""

LOOKUP_REQUESTS_SQL = f"""WITH {RANKED_SQL_CTE}
SELECT * FROM needs WHERE id IN (SELECT id FROM admitted)"""

UNKNOWN_REQUEST_IDS_SQL = f"""WITH {RANKED_SQL_CTE}
SELECT topic, "partition", "offset", id, client_id FROM admitted a
WHERE NOT EXISTS (SELECT 1 FROM needs n WHERE n.id = a.id)"""

CLIENT_MISMATCH_SQL = f"""WITH {RANKED_SQL_CTE}
SELECT a.topic, a."partition", a."offset", a.id, a.client_id AS message_client_id, n.client_id AS row_client_id
FROM admitted a JOIN needs n ON a.id = n.id
WHERE a.client_id IS NULL OR a.client_id <> n.client_id"""
