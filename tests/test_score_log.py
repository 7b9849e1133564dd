"""The score log: latest scores win, replays change nothing, segments stay few and unfinished writes unseen."""

from __future__ import annotations

import tempfile

from advisor.sources.score_log import FAN, live_segments, log_scores, read_scores, with_logged_scores
from advisor.sources.tables import read_needs
from advisor.operators.predictions import apply_scores
from tests.compare import assert_same_rows, spark_rows


def test_readers_see_the_latest_score_of_whole_versions(spark, odd_dir):
    log = tempfile.mkdtemp(prefix="score-log-") + "/log"
    needs = read_needs(spark, odd_dir)
    assert_same_rows(spark_rows(with_logged_scores(needs, log)), spark_rows(needs))
    ids = [r["id"] for r in needs.select("id").limit(40).collect()] + [-5]
    latest = {}
    for version in range(1, FAN * 2 + 2):
        scores = {i: version / 100 for i in ids[version % 7::3]}
        latest |= scores
        assert log_scores(spark.createDataFrame(list(scores.items()), "id long, risk_propensity double"), log, version)
    assert [s[:2] for s in live_segments(spark, log)] == [(1, FAN), (FAN + 1, 2 * FAN), (2 * FAN + 1, 2 * FAN + 1)]
    assert {r["id"]: r["risk_propensity"] for r in read_scores(spark, log).collect()} == latest
    stale = spark.createDataFrame([(i, 0.9) for i in ids], "id long, risk_propensity double")
    assert not log_scores(stale, log, 3)  # replayed, although merged since
    stale.selectExpr("*", "99L AS version").write.parquet(f"{log}/segments/99-99")  # a writer that failed before its marker
    want = apply_scores(needs, spark.createDataFrame(list(latest.items()), "id long, risk_propensity double"))
    assert_same_rows(spark_rows(with_logged_scores(needs, log)), spark_rows(want))
