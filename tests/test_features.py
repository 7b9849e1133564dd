"""Feature derivation, validation and the stand-in scorer."""

from __future__ import annotations

import math

import numpy as np
import pytest

from advisor.functions.network import stand_in_network
from advisor.operators.requests import validate_needs
from advisor.operators.scoring import featurize, score_batched, score_requests, network_predict_fn
from tests.helpers import needs_df


def test_features_hand_cases(spark):
    # (education, income, wealth) -> (financial_status, income_bc, wealth_bc)
    cases = [
        ((0.5, 1.0, 1.0), (0.0, 0.0, 0.0)),
        ((0.5, 100.0, 1000.0), (3.453878, 10.011180, 11.354500)),
        ((0.25, 2.0, 2.0), (0.173287, 0.771212, 0.726274)),
        ((0.5, 0.0, 10.0), (1.151293, -3.304236, 2.696283)),
    ]
    df = needs_df(spark, [dict(id=i, financial_education=e, income=inc, wealth=w)
                          for i, ((e, inc, w), _) in enumerate(cases)])
    got = {r.id: r for r in featurize(df).collect()}
    for i, (_, (fs, ib, wb)) in enumerate(cases):
        assert got[i].financial_status == pytest.approx(fs, abs=1e-6)
        assert got[i].income_bc == pytest.approx(ib, abs=1e-6)
        assert got[i].wealth_bc == pytest.approx(wb, abs=1e-6)


def test_invalid_rows_are_rejected_with_first_reason(spark):
    nan = float("nan")
    df = needs_df(spark, [
        dict(id=1, wealth=0.0), dict(id=2, wealth=-1.0), dict(id=3, income=-1.0), dict(id=4, income=nan),
        dict(id=5, age=None), dict(id=6, wealth=-1.0, income=None), dict(id=7, income=-1.0, wealth=0.0),
        dict(id=8), dict(id=9, age=999, gender=2),
    ])
    got = {r.id: r.reason for r in validate_needs(df).collect()}
    assert got == {1: "wealth_not_positive", 2: "wealth_not_positive", 3: "income_negative", 4: "missing_input",
                   5: "missing_input", 6: "missing_input", 7: "wealth_not_positive"}
    assert sorted(r.id for r in featurize(df).collect()) == [8, 9]


def test_score_matches_numpy_and_ignores_stored_values(spark):
    rng = np.random.default_rng(7)
    rows = [dict(id=i, age=int(rng.integers(18, 91)), gender=int(rng.integers(0, 2)),
                 family_members=int(rng.integers(0, 6)), financial_education=float(rng.uniform(0.04, 0.9)),
                 income=float(rng.uniform(0, 365)), wealth=float(rng.uniform(1.06, 2233)),
                 income_investment=int(rng.integers(0, 2)), accumulation_investment=int(rng.integers(0, 2)),
                 risk_propensity=float(rng.uniform()), financial_status=float(rng.uniform(-5, 5)))
            for i in range(200)]
    df = needs_df(spark, rows)
    net = stand_in_network()
    x = np.array([[r["age"], r["gender"], r["family_members"], r["financial_education"],
                   (r["income"] ** 0.3026418664067109 - 1) / 0.3026418664067109,
                   (r["wealth"] ** 0.1336735055366279 - 1) / 0.1336735055366279,
                   r["income_investment"], r["accumulation_investment"],
                   r["financial_education"] * math.log(r["wealth"])] for r in rows])
    want = net.predict_numpy(x)
    got = {r.id: r.risk_propensity for r in score_requests(df).collect()}
    for i, w in enumerate(want):
        assert got[i] == pytest.approx(w, rel=1e-9, abs=1e-12)
    batched = {r.id: r.risk_propensity for r in score_batched(df, network_predict_fn(net.to_json())).collect()}
    for i in got:
        assert batched[i] == pytest.approx(got[i], rel=1e-9, abs=1e-12)


def test_scoring_plan_has_no_python(spark, small_dir):
    from advisor.sources.tables import read_needs
    plan = score_requests(read_needs(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
