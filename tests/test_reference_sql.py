"""Every deterministic job against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale and on the small table copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from advisor import jobs
from advisor.operators import forms, matching, messages, predictions, quota, requests, scoring
from advisor.plans import advice, delays, monitoring, scores, service
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

CASES = {
    "financial_status": (jobs.financial_status, jobs.FINANCIAL_STATUS_SQL),
    "box_cox": (jobs.box_cox, jobs.BOX_COX_SQL),
    "assemble_features": (jobs.assemble_features, scoring.ASSEMBLE_FEATURES_SQL),
    "scale_features": (jobs.scale_features, scoring.SCALE_FEATURES_SQL),
    "score_model": (jobs.score_model, scoring.SCORE_MODEL_SQL),
    "score_batched": (jobs.score_batched, scoring.SCORE_MODEL_SQL),
    "feature_profile": (jobs.feature_profile, requests.FEATURE_PROFILE_SQL),
    "out_of_range_answers": (jobs.out_of_range_answers, requests.OUT_OF_RANGE_ANSWERS_SQL),
    "profile_changes": (jobs.profile_changes, requests.PROFILE_CHANGES_SQL),
    "latest_need_per_client": (jobs.latest_need_per_client, requests.LATEST_NEED_PER_CLIENT_SQL),
    "needs_id_gaps": (jobs.needs_id_gaps, requests.NEEDS_ID_GAPS_SQL),
    "float32_client_collisions": (jobs.float32_client_collisions, requests.FLOAT32_CLIENT_COLLISIONS_SQL),
    "conform_needs": (jobs.conform_needs, requests.CONFORM_NEEDS_SQL),
    "validate_needs": (jobs.validate_needs, requests.VALIDATE_NEEDS_SQL),
    "lookup_requests": (jobs.lookup_requests, requests.LOOKUP_REQUESTS_SQL),
    "unknown_request_ids": (jobs.unknown_request_ids, requests.UNKNOWN_REQUEST_IDS_SQL),
    "client_mismatch": (jobs.client_mismatch, requests.CLIENT_MISMATCH_SQL),
    "parse_notifications": (jobs.parse_notifications, messages.PARSE_NOTIFICATIONS_SQL),
    "notification_rejects": (jobs.notification_rejects, messages.NOTIFICATION_REJECTS_SQL),
    "duplicate_notifications": (jobs.duplicate_notifications, messages.DUPLICATE_NOTIFICATIONS_SQL),
    "late_notifications": (jobs.late_notifications, messages.LATE_NOTIFICATIONS_SQL),
    "partition_offsets": (jobs.partition_offsets, messages.PARTITION_OFFSETS_SQL),
    "key_value_mismatch": (jobs.key_value_mismatch, messages.KEY_VALUE_MISMATCH_SQL),
    "hourly_traffic": (jobs.hourly_traffic_batch, messages.HOURLY_TRAFFIC_SQL),
    "renotify_missed_inserts": (jobs.renotify_missed_inserts, jobs.RENOTIFY_MISSED_INSERTS_SQL),
    "client_quota": (jobs.client_quota, quota.CLIENT_QUOTA_SQL),
    "client_quota_resume": (jobs.client_quota_resume, quota.CLIENT_QUOTA_RESUME_SQL),
    "quota_usage": (jobs.quota_usage, quota.QUOTA_USAGE_SQL),
    "quota_exhausted_at": (jobs.quota_exhausted_at, quota.QUOTA_EXHAUSTED_AT_SQL),
    "quota_ledger_current": (jobs.quota_ledger_current, quota.QUOTA_LEDGER_CURRENT_SQL),
    "heavy_clients_top10": (jobs.heavy_clients_top10, quota.HEAVY_CLIENTS_TOP10_SQL),
    "approx_distinct_clients_daily": (jobs.approx_distinct_clients_daily, quota.APPROX_DISTINCT_CLIENTS_DAILY_SQL),
    "match_products": (jobs.match_products, matching.MATCH_PRODUCTS_SQL),
    "count_matches": (jobs.count_matches, matching.COUNT_MATCHES_SQL),
    "product_eligibility": (jobs.product_eligibility, matching.PRODUCT_ELIGIBILITY_SQL),
    "products_never_matched": (jobs.products_never_matched, matching.PRODUCTS_NEVER_MATCHED_SQL),
    "top_products_per_request": (jobs.top_products_per_request, matching.TOP_PRODUCTS_PER_REQUEST_SQL),
    "catalogue_validation": (jobs.catalogue_validation, matching.CATALOGUE_VALIDATION_SQL),
    "asset_class_reach": (jobs.asset_class_reach, matching.ASSET_CLASS_REACH_SQL),
    "served_by_asset_class": (jobs.served_by_asset_class, matching.SERVED_BY_ASSET_CLASS_SQL),
    "latest_predictions": (jobs.latest_predictions, predictions.LATEST_PREDICTIONS_SQL),
    "attach_predictions": (jobs.attach_predictions, predictions.ATTACH_PREDICTIONS_SQL),
    "orphan_predictions": (jobs.orphan_predictions, predictions.ORPHAN_PREDICTIONS_SQL),
    "prediction_conflicts": (jobs.prediction_conflicts, predictions.PREDICTION_CONFLICTS_SQL),
    "version_summary": (jobs.version_summary, predictions.VERSION_SUMMARY_SQL),
    "write_back_scores": (jobs.write_back_scores, predictions.WRITE_BACK_SCORES_SQL),
    "duplicate_submissions": (jobs.duplicate_submissions, forms.DUPLICATE_SUBMISSIONS_SQL),
    "validate_new_requests": (jobs.validate_new_requests, forms.VALIDATE_NEW_REQUESTS_SQL),
    "assign_ids": (jobs.assign_ids, forms.ASSIGN_IDS_SQL),
    "append_requests": (jobs.append_requests, forms.APPEND_REQUESTS_SQL),
    "advice_backfill": (jobs.advice_backfill, advice.ADVICE_BACKFILL_SQL),
    "advice_report": (jobs.advice_report, advice.ADVICE_REPORT_SQL),
    "advised_products": (jobs.advised_products, advice.ADVISED_PRODUCTS_SQL),
    "client_advice_summary": (jobs.client_advice_summary, advice.CLIENT_ADVICE_SUMMARY_SQL),
    "goal_mix": (jobs.goal_mix, advice.GOAL_MIX_SQL),
    "rescore_all_needs": (jobs.rescore_all_needs, advice.RESCORE_ALL_NEEDS_SQL),
    "request_funnel": (jobs.request_funnel, monitoring.REQUEST_FUNNEL_SQL),
    "announcement_lag": (jobs.announcement_lag, delays.ANNOUNCEMENT_LAG_SQL),
    "score_write_back_lag": (jobs.score_write_back_lag, delays.SCORE_WRITE_BACK_LAG_SQL),
    "unserved_requests": (jobs.unserved_requests, service.UNSERVED_REQUESTS_SQL),
    "quota_sizing": (jobs.quota_sizing, service.QUOTA_SIZING_SQL),
    "reject_summary": (jobs.reject_summary, monitoring.REJECT_SUMMARY_SQL),
    "score_drift": (jobs.score_drift, scores.SCORE_DRIFT_SQL),
    "evaluate_scorer": (jobs.evaluate_scorer, scores.EVALUATE_SCORER_SQL),
    "risk_bands": (jobs.risk_bands, scores.RISK_BANDS_SQL),
    "risk_by_segment": (jobs.risk_by_segment, scores.RISK_BY_SEGMENT_SQL),
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    job, sql = CASES[name]
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert_same_rows(got, want)
