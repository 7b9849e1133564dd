"""Insert notices from a live table, here an SQLite file, across restarts, updates and deletes."""

from __future__ import annotations

import json
import sqlite3
from functools import partial

from advisor.streaming.capture import insert_events, start_publish
from advisor.streaming.database import inserted_rows


def test_each_inserted_row_is_announced_once(spark, tmp_path):
    connect = partial(sqlite3.connect, f"{tmp_path}/service.db")

    def change(*statements):
        connection = connect()
        with connection:
            for statement in statements:
                connection.execute(statement)
        connection.close()

    def announced(held_back=0):
        rows = inserted_rows(spark, connect, "needs", ids_per_task=3, held_back=held_back)
        start_publish(insert_events(rows), f"{tmp_path}/checkpoint", path=f"{tmp_path}/topic", available_now=True)
        records = spark.read.schema("key binary, value binary, topic string").parquet(f"{tmp_path}/topic").collect()
        values = [json.loads(bytes(r["value"])) for r in records]
        assert all(bytes(r["key"]).decode() == str(v["client_id"]) for r, v in zip(records, values))
        return sorted((v["id"], v["client_id"]) for v in values)

    change("CREATE TABLE needs (id INTEGER PRIMARY KEY, client_id INTEGER, risk REAL)")
    assert announced() == []
    change(*[f"INSERT INTO needs VALUES ({i}, {i % 4}, NULL)" for i in (1, 2, 3, 5, 8, 9, 10)])
    assert announced() == [(i, i % 4) for i in (1, 2, 3, 5, 8, 9, 10)]
    change("UPDATE needs SET risk = 0.5", "DELETE FROM needs WHERE id = 10")
    assert len(announced()) == 7
    change("INSERT INTO needs VALUES (11, 7, NULL), (12, 7, NULL)")
    assert announced(held_back=1)[7:] == [(11, 7)]
    assert announced()[7:] == [(11, 7), (12, 7)]
