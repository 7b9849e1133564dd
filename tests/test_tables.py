"""Writes: score write-back, id assignment, snapshots and appends."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from advisor.operators.forms import assign_ids
from advisor.operators.predictions import apply_scores, write_back_scores
from tests.helpers import needs_df


def forms_df(spark, rows):
    """rows: (request_ref, client_id, submitted second)."""
    t0 = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(ref, 40, 1, 2, 0.5, 10.0, 100.0, 1, 0, 0.0, cid, t0 + dt.timedelta(seconds=s)) for ref, cid, s in rows],
        "request_ref string, age int, gender int, family_members int, financial_education double, income double, "
        "wealth double, income_investment int, accumulation_investment int, financial_status double, "
        "client_id bigint, submitted_at timestamp")


def test_write_back_updates_two_columns_and_never_inserts(spark):
    needs = needs_df(spark, [dict(id=1, risk_propensity=0.1, financial_status=9.0),
                             dict(id=2, risk_propensity=None, financial_status=0.0, wealth=0.0)])
    scores = spark.createDataFrame([(2, 0.7), (9, 0.3)], "id bigint, risk_propensity double")
    out = {r.id: r for r in apply_scores(needs, scores).collect()}
    assert set(out) == {1, 2}
    assert out[1].risk_propensity == 0.1 and out[1].financial_status == 9.0
    assert out[2].risk_propensity == 0.7 and out[2].financial_status is None
    again = {r.id: r for r in apply_scores(apply_scores(needs, scores), scores).collect()}
    assert again == out


def test_write_back_takes_latest_usable_prediction(spark):
    needs = needs_df(spark, [dict(id=1), dict(id=2)])
    t = dt.datetime(2026, 3, 1)
    preds = spark.createDataFrame(
        [(1, 0.2, 1, t, "a"), (1, 0.4, 2, t, "b"), (1, float("nan"), 3, t + dt.timedelta(hours=1), "c"),
         (2, 0.9, 1, t, "a"), (2, 0.9, 1, t, "a")],
        "id bigint, risk_propensity double, batch_id bigint, scored_at timestamp, model_version string")
    got = {r.id: r.risk_propensity for r in write_back_scores(needs, preds).collect()}
    assert got == {1: 0.4, 2: 0.9}


def test_assign_ids_are_consecutive_after_the_maximum(spark):
    needs = needs_df(spark, [dict(id=1), dict(id=2), dict(id=7)])
    forms = forms_df(spark, [("c", 1, 3), ("a", 1, 1), ("b", 2, 1), ("b", 2, 1), ("z", None, 0)])
    got = {r.request_ref: r.id for r in assign_ids(forms, needs).collect()}
    assert got == {"a": 8, "b": 9, "c": 10}
    empty = needs.filter(F.lit(False))
    assert {r.request_ref: r.id for r in assign_ids(forms, empty).collect()} == {"a": 1, "b": 2, "c": 3}


def test_assign_ids_gap_free_with_many_buckets(spark):
    needs = needs_df(spark, [dict(id=100)])
    forms = forms_df(spark, [(f"r{i:05d}", 1, i % 37) for i in range(3000)])
    ids = sorted(r.id for r in assign_ids(forms, needs).collect())
    assert ids == list(range(101, 3101))


def test_large_client_ids_keep_every_digit(spark):
    needs = needs_df(spark, [dict(id=1, client_id=16777217), dict(id=2, client_id=2 ** 40 + 1)])
    assert sorted(r.client_id for r in needs.collect()) == [16777217, 2 ** 40 + 1]


def test_assign_ids_when_all_forms_share_one_time(spark):
    needs = needs_df(spark, [dict(id=41)])
    forms = forms_df(spark, [(f"ref-{i:05d}", 1, 0) for i in range(2000)])
    got = {r.request_ref: r.id for r in assign_ids(forms, needs).collect()}
    assert sorted(got.values()) == list(range(42, 2042))
    assert [got[f"ref-{i:05d}"] for i in (0, 1, 1999)] == [42, 43, 2041]
