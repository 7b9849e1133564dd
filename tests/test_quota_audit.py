"""The audit of the quota's kept state against a replay in plain Python, over messages made up for the test."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from advisor.operators.messages import parse_notifications
from advisor.streaming.quota_audit import audit_quota_state, replay_by_day
from tests.helpers import record, records_df


def late_records():
    rng = random.Random(4)
    for offset in range(240):
        hours = 36 + offset / 4 - rng.choice([0, 0, 0, 24])  # a quarter comes a day late
        client = rng.choice(["null", *range(20)])
        for _ in range(rng.choice([1, 1, 2])):  # some are stored twice
            yield record(offset, f'{{"id":{offset},"client_id":{client}}}', seconds=int(hours * 3600))


def test_state_and_batch_admit_as_many_and_differ_where_records_came_late(spark):
    records = records_df(spark, list(late_records()))
    rows = parse_notifications(records).withColumn("us", F.unix_micros("timestamp")).collect()
    latest, days = {}, {}
    for r in sorted(rows, key=lambda r: (r["topic"], r["partition"], r["offset"])):
        place = r["topic"], r["partition"]
        latest[place] = max(latest.get(place, r["us"]), r["us"])
        days[(*place, r["offset"])] = latest[place] // 86_400_000_000
    clients = defaultdict(list)
    for r in rows:
        if r["id"] is not None:
            clients[r["client_id"]].append((r["us"], (r["topic"], r["partition"], r["offset"])))
    want = {}
    for client, messages in clients.items():
        batch = {key for _, key in sorted(messages)[:5]}
        state = {key for _, _, key in sorted((days[key], us, key) for us, key in messages)[:5]}
        want[client] = (len(state), len(batch), sorted(state - batch), sorted(batch - state))
    checkpoint = replay_by_day(records, tempfile.mkdtemp(prefix="audit-") + "/run")
    got = {r["client_id"]: (r["state_count"], r["batch_count"], [tuple(k) for k in r["state_only"]], [tuple(k) for k in r["batch_only"]])
           for r in audit_quota_state(records, checkpoint).collect()}
    assert got == want and None in got and any(v[2] for v in want.values())


def test_a_replay_keeps_no_more_state_partitions_than_cores(spark):
    records = records_df(spark, [record(i, f'{{"id":{i},"client_id":{i}}}', seconds=i * 50_000) for i in range(4)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        checkpoint = replay_by_day(records, tempfile.mkdtemp(prefix="audit-") + "/run")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = spark.read.format("state-metadata").load(checkpoint).first()
    assert kept["numPartitions"] == spark.sparkContext.defaultParallelism < 50
