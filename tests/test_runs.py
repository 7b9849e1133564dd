"""Writer forms of the jobs: what the advice backfill writes, and that re-running changes nothing."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from advisor.operators.quota import client_quota
from advisor.plans.advice import advice_report
from advisor.plans.service import serve_new_requests
from advisor.sources.snapshots import read_current
from advisor.sources.tables import read_needs, read_new_requests, read_notifications, read_products


def test_new_forms_pass_through_the_whole_service_once(spark, small_dir):
    out = tempfile.mkdtemp(prefix="serve-")
    forms, needs = read_new_requests(spark, small_dir), read_needs(spark, small_dir)
    records = read_notifications(spark, small_dir).filter(F.col("offset") % 10 == 0)  # most clients have quota left
    products = read_products(spark, small_dir)
    got = serve_new_requests(forms, needs, records, products, out).collect()
    used = Counter(r["client_id"] for r in client_quota(records).select("client_id").collect())
    rows = spark.read.parquet(f"{out}/appended")
    advice = {r["id"]: r for r in advice_report(rows.drop("request_ref"), products).collect()}
    assert len(got) == rows.count() > 0
    for r in sorted(got, key=lambda r: r["id"]):
        assert r["admitted"] == (used[r["client_id"]] < 5)
        used[r["client_id"]] += 1
        want = advice.get(r["id"]) if r["admitted"] else None
        assert r["n_products"] == (want and want["n_products"])
        assert r["risk_propensity"] == (want and want["risk_propensity"])
    assert {r["admitted"] for r in got} == {True, False}
    stored = read_current(spark, f"{out}/needs")
    assert stored.count() == needs.count() + len(got)
    scored = {r["id"]: r["risk_propensity"] for r in stored.join(rows.select("id"), "id").collect()}
    assert scored == {r["id"]: r["risk_propensity"] for r in got}
    again = serve_new_requests(forms, needs, records, products, out).collect()
    assert sorted(again) == sorted(got)
    assert spark.read.parquet(f"{out}/announced").count() == spark.read.parquet(f"{out}/appended").count() == len(got)
