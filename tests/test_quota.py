"""The lifetime quota: hand cases, the min(n, 5) law, resumption from a ledger."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from advisor.operators.messages import notification_rejects, parse_notifications
from advisor.operators.quota import client_quota, client_quota_resume, quota_usage
from advisor.operators.requests import lookup_requests
from tests.helpers import needs_df, record, records_df

# Message values below are made up for the test.
HAND = [
    (1, {"id": 1, "client_id": 1}), (2, '{"id":2,"client_id":1,"x":1}'), (3, {"id": 2, "client_id": 1}),
    (4, {"id": 99, "client_id": 1}), (5, {"id": 3, "client_id": 2}), (6, "oops"),
    (7, {"id": 4, "client_id": 1}), (8, {"id": 5, "client_id": 1}), (9, {"row_id": 6, "client_id": 2}),
    (10, '{"id":"6","client_id":2}'), (11, {"id": 6}),
]


def test_hand_cases(spark):
    recs = records_df(spark, [record(s, v) for s, v in HAND] + [record(3, {"id": 2, "client_id": 1})])
    admitted = {r.offset: (r.id, r.client_id, r.slot) for r in client_quota(recs).collect()}
    assert admitted == {1: (1, 1, 1), 2: (2, 1, 2), 3: (2, 1, 3), 4: (99, 1, 4), 7: (4, 1, 5),
                        5: (3, 2, 1), 11: (6, None, 1)}
    rejects = {r.offset: r.reason for r in notification_rejects(recs).collect()}
    assert rejects == {6: "not_json", 9: "no_id", 10: "no_id"}
    needs = needs_df(spark, [dict(id=i, client_id=1) for i in range(1, 7)])
    assert sorted(r.id for r in lookup_requests(client_quota(recs), needs).collect()) == [1, 2, 3, 4, 6]


def test_parse_is_case_sensitive_and_strict_about_types(spark):
    vals = ['{"ID":5,"client_id":1}', '{"id":5.0,"client_id":1}', '  \n{"id" : 7, "client_id" : 3}\n ',
            '{"id":1', '[1, 2]', '', None, '{"id":99999999999999999999,"client_id":2}', '{"id":8,"client_id":"2"}']
    recs = records_df(spark, [record(i, v) for i, v in enumerate(vals)])
    got = {r.offset: (r.id, r.client_id) for r in parse_notifications(recs).collect()}
    assert got == {0: (None, 1), 1: (None, 1), 2: (7, 3), 3: (None, None), 4: (None, None), 5: (None, None),
                   6: (None, None), 7: (None, 2), 8: (8, None)}
    reasons = {r.offset: r.reason for r in notification_rejects(recs).collect()}
    assert reasons == {0: "no_id", 1: "no_id", 3: "not_json", 4: "not_json", 5: "not_json", 6: "no_value",
                       7: "no_id"}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.integers(0, 3)), min_size=1, max_size=60))
def test_admits_min_of_n_and_five(spark, msgs):
    recs = records_df(spark, [record(i, {"id": i + 1, "client_id": c}, partition=p) for i, (c, p) in enumerate(msgs)])
    per = {}
    for c, _ in msgs:
        per[c] = per.get(c, 0) + 1
    got = {}
    for r in client_quota(recs).collect():
        got[r.client_id] = got.get(r.client_id, 0) + 1
    assert got == {c: min(n, 5) for c, n in per.items()}
    usage = {r.client_id: (r.n_valid, r.n_admitted, r.n_dropped) for r in quota_usage(recs).collect()}
    assert usage == {c: (n, min(n, 5), n - min(n, 5)) for c, n in per.items()}


def test_resume_from_ledger(spark):
    import datetime as dt
    recs = records_df(spark, [record(i, {"id": i, "client_id": c}) for i, c in
                              enumerate([1, 1, 1, 2, 2, 3, None, None, 1, 2])])
    ledger = spark.createDataFrame(
        [(1, 3, dt.datetime(2026, 2, 1), "legacy-db"), (1, 1, dt.datetime(2026, 1, 1), "legacy-db"),
         (2, 7, dt.datetime(2026, 2, 1), "legacy-db"), (None, 4, dt.datetime(2026, 2, 1), "checkpoint-export")],
        "client_id bigint, used int, as_of timestamp, source string")
    got = sorted((r.client_id or 0, r.offset, r.slot) for r in client_quota_resume(recs, ledger).collect())
    assert got == [(0, 6, 5), (1, 0, 4), (1, 1, 5), (3, 5, 1)]


def test_quota_plan_limits_before_the_shuffle(spark, small_dir):
    from advisor.sources.tables import read_notifications
    df = client_quota(read_notifications(spark, small_dir))
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
