"""Scores written into a live table, here an SQLite file: replays, unknown ids and a failure midway."""

from __future__ import annotations

import sqlite3
from functools import partial

import pytest

from advisor.sources.database_update import STAGED, run_statements, update_scores


def test_a_batch_is_applied_once_and_wholly(spark, tmp_path):
    connect = partial(sqlite3.connect, f"{tmp_path}/service.db", timeout=60)
    run_statements(connect, "CREATE TABLE needs (id INTEGER PRIMARY KEY, age INT, risk_propensity REAL, financial_status REAL "
                            "CHECK (financial_status < 100))", *[f"INSERT INTO needs VALUES ({i}, 40, NULL, 0)" for i in range(6)])
    table = lambda: run_statements(connect, "SELECT * FROM needs ORDER BY id")
    scores = lambda rows: spark.createDataFrame(rows, "id long, risk_propensity double, financial_status double").repartition(3)
    assert update_scores(scores([(1, 0.1, 1.5), (2, 0.2, None), (99, 0.9, 9.0)]), connect, 7)
    want = [(0, 40, None, 0), (1, 40, 0.1, 1.5), (2, 40, 0.2, None), *[(i, 40, None, 0) for i in (3, 4, 5)]]
    assert table() == want
    assert not update_scores(scores([(1, 0.7, 7.0)]), connect, 7) and table() == want
    with pytest.raises(sqlite3.IntegrityError):  # one row breaks a rule of the table
        update_scores(scores([(3, 0.3, 3.0), (4, 0.4, 400.0)]), connect, 8)
    assert table() == want
    assert update_scores(scores([(3, 0.3, 3.0)]), connect, 8) and table()[3:5] == [(3, 40, 0.3, 3.0), (4, 40, None, 0)]
    assert run_statements(connect, f"SELECT * FROM {STAGED}") == []
