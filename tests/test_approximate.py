"""Approximate queries hold their stated error bounds on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from advisor import jobs
from advisor.operators.messages import distinct_records, utc_day, valid_messages
from advisor.operators.scoring import score_requests
from advisor.sources.tables import read_needs, read_notifications


def test_distinct_clients_daily_within_bounds(spark, odd_dir):
    msgs = valid_messages(read_notifications(spark, odd_dir))
    exact = {r.day: r.n for r in msgs.groupBy(utc_day(F.col("timestamp")).alias("day"))
             .agg(F.count_distinct("client_id").alias("n")).collect()}
    got = {r.day: r.est_clients for r in jobs.approx_distinct_clients_daily(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_heavy_clients_within_bounds(spark, odd_dir):
    msgs = valid_messages(distinct_records(read_notifications(spark, odd_dir))).filter("client_id IS NOT NULL")
    counts = {r.client_id: r["count"] for r in msgs.groupBy("client_id").count().collect()}
    total = sum(counts.values())
    got = {r.client_id: r.est_count for r in jobs.approx_heavy_clients(spark, odd_dir).collect()}
    for c, n in counts.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.005 * total:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.001 * total


def test_score_quantiles_within_rank_bound(spark, small_dir):
    scores = sorted(r.risk_propensity for r in score_requests(read_needs(spark, small_dir)).collect())
    n = len(scores)
    for r in jobs.approx_score_quantiles(spark, small_dir).collect():
        ranks = [i + 1 for i, s in enumerate(scores) if s == r.score]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1
