"""Ready-to-run jobs: each takes a SparkSession and the data directory holding the tables.

Every function reads the tables it needs with the package's readers and
returns a lazy DataFrame; nothing is collected.  Jobs that must also write
(snapshots, rejects, streams) have a writer form in ``advisor.plans.runs``
or ``advisor.streaming``; the functions here return the rows those jobs
write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisor.config import LAMBDA_INCOME, LAMBDA_WEALTH
from advisor.functions import features
from advisor.functions.network import stand_in_network
from advisor.functions.payload import format_payload
from advisor.operators import (fitting, forms, matching, messages, predictions, quota, requests, scoring,
                               training)
from advisor.plans import advice, appending, delays, monitoring, runs, scores, service
from advisor.session import new_run_dir
from advisor.sources import tables as t


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.score_rows(t.read_needs(spark, data_dir))


# --- features and scoring -------------------------------------------------

def financial_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial status = education x ln(raw wealth) for rows where it is defined."""
    needs = t.read_needs(spark, data_dir)
    ok = (F.col("financial_education").isNotNull() & ~F.isnan("financial_education")
          & F.col("wealth").isNotNull() & ~F.isnan("wealth") & (F.col("wealth") > 0))
    return needs.filter(ok).select("id", features.financial_status().alias("financial_status"))


def box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-Cox transformed income and wealth with the fitted lambdas."""
    needs = t.read_needs(spark, data_dir)
    ok = (F.col("income").isNotNull() & ~F.isnan("income") & F.col("wealth").isNotNull() & ~F.isnan("wealth")
          & (F.col("income") >= 0) & (F.col("wealth") > 0))
    return needs.filter(ok).select("id", features.box_cox("income", LAMBDA_INCOME).alias("income_bc"),
                                   features.box_cox("wealth", LAMBDA_WEALTH).alias("wealth_bc"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.assemble_features(t.read_needs(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scale_features(t.read_needs(spark, data_dir))


def score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh risk propensity of every valid request with the stand-in network."""
    return scoring.score_requests(t.read_needs(spark, data_dir))


def score_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same scores through the batched Python path with a model loaded once per worker."""
    fn = scoring.network_predict_fn(stand_in_network().to_json())
    return scoring.score_batched(t.read_needs(spark, data_dir), fn)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_drift(t.read_needs(spark, data_dir))


def evaluate_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.evaluate_scorer(t.read_needs(spark, data_dir))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.risk_bands(t.read_needs(spark, data_dir))


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.risk_by_segment(t.read_needs(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.approx_score_quantiles(t.read_needs(spark, data_dir))


# --- request table quality -----------------------------------------------

def conform_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    return t.read_needs(spark, data_dir)


def validate_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be scored, written to their own rejects table."""
    return runs.run_validate_needs(t.read_needs(spark, data_dir), new_run_dir(spark, "validate-needs"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.feature_profile(t.read_needs(spark, data_dir))


def out_of_range_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.out_of_range_answers(t.read_needs(spark, data_dir))


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.profile_changes(t.read_needs(spark, data_dir))


def latest_need_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.latest_need_per_client(t.read_needs(spark, data_dir))


def needs_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.needs_id_gaps(t.read_needs(spark, data_dir))


def float32_client_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.float32_client_collisions(t.read_needs(spark, data_dir))


# --- notifications ---------------------------------------------------------

def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_notifications(t.read_notifications(spark, data_dir))


def notification_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a request id, written to their own rejects table."""
    return runs.run_notification_rejects(t.read_notifications(spark, data_dir),
                                         new_run_dir(spark, "notification-rejects"))


def duplicate_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.duplicate_notifications(t.read_notifications(spark, data_dir))


def late_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.late_notifications(t.read_notifications(spark, data_dir))


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.partition_offsets(t.read_notifications(spark, data_dir))


def key_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.key_value_mismatch(t.read_notifications(spark, data_dir))


def renotify_missed_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows that no notification record names, with the value to send again."""
    named = messages.with_payload(t.read_notifications(spark, data_dir).select("value")) \
        .filter(F.col("id").isNotNull()).select("id")
    needs = t.read_needs(spark, data_dir).select("id", "client_id")
    return (needs.join(named, "id", "left_anti")
            .select("id", "client_id", format_payload(F.col("id"), F.col("client_id")).alias("value")))


# --- quota -------------------------------------------------------------------

def client_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.client_quota(t.read_notifications(spark, data_dir))


def client_quota_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.client_quota_resume(t.read_notifications(spark, data_dir), t.read_quota_ledger(spark, data_dir))


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.quota_usage(t.read_notifications(spark, data_dir))


def quota_exhausted_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.quota_exhausted_at(t.read_notifications(spark, data_dir))


def quota_ledger_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.quota_ledger_current(t.read_quota_ledger(spark, data_dir))


def heavy_clients_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.heavy_clients_top(t.read_notifications(spark, data_dir), 10)


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.approx_heavy_clients(t.read_notifications(spark, data_dir))


def approx_distinct_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.approx_distinct_clients_daily(t.read_notifications(spark, data_dir))


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    admitted = quota.client_quota(t.read_notifications(spark, data_dir))
    return requests.lookup_requests(admitted, t.read_needs(spark, data_dir))


def unknown_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    admitted = quota.client_quota(t.read_notifications(spark, data_dir))
    return requests.unknown_request_ids(admitted, t.read_needs(spark, data_dir))


def client_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    admitted = quota.client_quota(t.read_notifications(spark, data_dir))
    return requests.client_mismatch(admitted, t.read_needs(spark, data_dir))


# --- advice --------------------------------------------------------------------

def advice_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice rows for every admitted request over the whole message archive.

    Writes the rejects, the advice table and a scored snapshot of the
    request table to a fresh run folder and returns the advice table.
    """
    return runs.run_advice_backfill(t.read_notifications(spark, data_dir), t.read_needs(spark, data_dir),
                                    t.read_products(spark, data_dir), new_run_dir(spark, "advice-backfill"))


def advice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice for every valid request without the quota, written as a table."""
    return runs.run_advice_report(t.read_needs(spark, data_dir), t.read_products(spark, data_dir),
                                  new_run_dir(spark, "advice-report"))


def advised_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product list behind each advice row, written next to the advice table."""
    return runs.run_advised_products(t.read_notifications(spark, data_dir), t.read_needs(spark, data_dir),
                                     t.read_products(spark, data_dir), new_run_dir(spark, "advised-products"))


def client_advice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = advice.advice_backfill(t.read_notifications(spark, data_dir), t.read_needs(spark, data_dir),
                                  t.read_products(spark, data_dir))
    return advice.client_advice_summary(rows)


def goal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.goal_mix(t.read_needs(spark, data_dir), t.read_products(spark, data_dir))


def rescore_all_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every valid request; the new request snapshot is committed once complete."""
    return runs.run_rescore_all_needs(t.read_needs(spark, data_dir), new_run_dir(spark, "rescore-all-needs"))


# --- products --------------------------------------------------------------------

def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_products(_scored(spark, data_dir), t.read_products(spark, data_dir))


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.count_matches(_scored(spark, data_dir), t.read_products(spark, data_dir))


def product_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.product_eligibility(_scored(spark, data_dir), t.read_products(spark, data_dir))


def products_never_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.products_never_matched(_scored(spark, data_dir), t.read_products(spark, data_dir))


def top_products_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.top_fitting_products(_scored(spark, data_dir), t.read_products(spark, data_dir), 3)


def asset_class_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset class and currency: products, total request fits and products that fit nobody."""
    return matching.asset_class_reach(_scored(spark, data_dir), t.read_products(spark, data_dir))


def served_by_asset_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset class and currency: valid requests with at least one fitting product of the group."""
    return matching.served_by_asset_class(_scored(spark, data_dir), t.read_products(spark, data_dir))


def catalogue_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.catalogue_validation(t.read_products(spark, data_dir))


# --- external predictions ----------------------------------------------------------

def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.latest_predictions(t.read_predictions(spark, data_dir))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.attach_predictions(t.read_needs(spark, data_dir), t.read_predictions(spark, data_dir))


def orphan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.orphan_predictions(t.read_predictions(spark, data_dir), t.read_needs(spark, data_dir))


def prediction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.prediction_conflicts(t.read_predictions(spark, data_dir))


def version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.version_summary(t.read_predictions(spark, data_dir))


def append_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted forms appended to the request table by several writers at once."""
    run = new_run_dir(spark, "append-concurrently")
    return appending.append_concurrently(t.read_new_requests(spark, data_dir), t.read_needs(spark, data_dir),
                                         f"{run}/needs", f"{run}/quarantine")


def write_back_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest external scores; the new request snapshot is committed once complete."""
    return runs.run_write_back_scores(t.read_needs(spark, data_dir), t.read_predictions(spark, data_dir),
                                      new_run_dir(spark, "write-back-scores"))


# --- submitted forms -------------------------------------------------------------------

def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.duplicate_submissions(t.read_new_requests(spark, data_dir))


def validate_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms that break a rule, written to a quarantine table."""
    return runs.run_validate_new_requests(t.read_new_requests(spark, data_dir),
                                          new_run_dir(spark, "validate-new-requests"))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.assign_ids(t.read_new_requests(spark, data_dir), t.read_needs(spark, data_dir)) \
        .select("request_ref", "id")


def append_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the submitted forms with fresh ids.

    The given request table is read-only here, so the appended rows go to
    a request-table folder in a fresh run folder; ``runs.run_append_requests``
    appends to any folder it is given.
    """
    run = new_run_dir(spark, "append-requests")
    return runs.run_append_requests(t.read_new_requests(spark, data_dir), t.read_needs(spark, data_dir),
                                    f"{run}/needs", f"{run}/quarantine")


# --- monitoring -------------------------------------------------------------------------

def request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.request_funnel(t.read_notifications(spark, data_dir), t.read_needs(spark, data_dir),
                  t.read_products(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.reject_summary(t.read_notifications(spark, data_dir), t.read_needs(spark, data_dir))


def announcement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, how long inserted requests waited for their announcement and how many never had one."""
    return delays.announcement_lag(t.read_needs_log(spark, data_dir), t.read_notifications(spark, data_dir))


def score_write_back_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, how long announced requests waited until their score was written back."""
    return delays.score_write_back_lag(t.read_notifications(spark, data_dir), t.read_needs_log(spark, data_dir))


def unserved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored request that gets no advice, with the reason."""
    return service.unserved_requests(t.read_needs(spark, data_dir), t.read_notifications(spark, data_dir))


def quota_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """What client quotas from 1 to 20 would mean for load and service."""
    return service.quota_sizing(t.read_notifications(spark, data_dir), t.read_needs(spark, data_dir))


def serve_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted forms through the whole service, from append to product counts."""
    return service.serve_new_requests(t.read_new_requests(spark, data_dir), t.read_needs(spark, data_dir),
                                      t.read_notifications(spark, data_dir), t.read_products(spark, data_dir),
                                      new_run_dir(spark, "serve-new-requests"))


def hourly_traffic_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the hourly traffic monitor (the streaming form is ``advisor.streaming.jobs``)."""
    return messages.hourly_traffic(t.read_notifications(spark, data_dir))


# --- Reference SQL (DuckDB), used by the tests ---------------------------------------

FINANCIAL_STATUS_SQL = """
SELECT id, financial_education * ln(wealth) AS financial_status FROM needs
WHERE financial_education IS NOT NULL AND NOT isnan(financial_education)
  AND wealth IS NOT NULL AND NOT isnan(wealth) AND wealth > 0"""

BOX_COX_SQL = """
SELECT id, (pow(income, CAST(0.3026418664067109 AS DOUBLE)) - 1) / CAST(0.3026418664067109 AS DOUBLE) AS income_bc,
       (pow(wealth, CAST(0.1336735055366279 AS DOUBLE)) - 1) / CAST(0.1336735055366279 AS DOUBLE) AS wealth_bc
FROM needs
WHERE income IS NOT NULL AND NOT isnan(income) AND wealth IS NOT NULL AND NOT isnan(wealth)
  AND income >= 0 AND wealth > 0"""

RENOTIFY_MISSED_INSERTS_SQL = f"""WITH {messages.MESSAGES_SQL_CTE}
SELECT id, client_id, '{{"id":' || CAST(id AS VARCHAR) || ',"client_id":' || CAST(client_id AS VARCHAR) || '}}' AS value
FROM needs n WHERE NOT EXISTS (SELECT 1 FROM msgs m WHERE m.id = n.id)"""


# --- refitting ---------------------------------------------------------------------------

def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-slot mean and population std of the model inputs, saved for the scoring jobs."""
    return runs.write_table(fitting.fit_scaler(t.read_needs(spark, data_dir)), f"{new_run_dir(spark, 'fit-scaler')}/scaler")


def fit_box_cox_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Box-Cox lambdas for income and wealth, saved for the scoring jobs."""
    return runs.write_table(fitting.fit_box_cox_lambdas(t.read_needs(spark, data_dir)), f"{new_run_dir(spark, 'fit-box-cox')}/lambdas")


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the risk model on the advisor-assessed requests (one fold held out), save it, score all."""
    needs = t.read_needs(spark, data_dir)
    path = f"{new_run_dir(spark, 'train-risk-model')}/model"
    fitting.save_network(spark, fitting.train_risk_network(needs), path)
    return fitting.predict_with(needs, fitting.load_network(spark, path))


def score_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request with the trained network and its fitted scaler."""
    needs = t.read_needs(spark, data_dir)
    path = f"{new_run_dir(spark, 'trained-model')}/model"
    fitting.save_network(spark, fitting.train_risk_network(needs), path)
    return scoring.score_requests(needs, fitting.load_network(spark, path))


def train_risk_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network with a hidden layer, save it, score all requests with what was saved, and judge it on unseen clients."""
    needs, run = t.read_needs(spark, data_dir), new_run_dir(spark, "risk-network")
    final, judged = training.train_and_judge(needs)
    if final is not None:
        fitting.save_network(spark, final, f"{run}/model")
        scoring.score_requests(needs, fitting.load_network(spark, f"{run}/model")).write.parquet(f"{run}/scores")
    return judged


def score_with_saved_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler, save it with the lambdas and the network, then score with what was saved."""
    needs = t.read_needs(spark, data_dir)
    path = f"{new_run_dir(spark, 'parameters')}/model"
    fitting.save_network(spark, fitting.rescaled(stand_in_network(), needs), path)
    return scoring.score_requests(needs, fitting.load_network(spark, path))
