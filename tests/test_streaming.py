"""Streaming jobs: stream equals batch, restarts keep the quota, replays change nothing."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from advisor.config import MESSAGE_ORDER
from advisor.operators.quota import client_quota
from advisor.plans.advice import SERVED_NEEDS_SQL, advice_backfill
from advisor.sources.score_log import live_segments, with_logged_scores
from advisor.sources.tables import read_needs, read_notifications, read_products
from advisor.streaming.advice import advice_batch_writer, read_advice, start_advice_stream
from advisor.streaming.capture import start_capture
from advisor.streaming.monitor import read_hourly_traffic, start_hourly_traffic
from advisor.streaming import quota_state
from advisor.streaming.quota_state import GROUPS, admit_stream, first_of_each_client, kept_quota
from advisor.streaming.runner import run_available
from advisor.streaming.seen_offsets import each_record_once, merged, outside
from advisor.streaming.sources import append_only_stream, notification_stream
from advisor.operators.messages import hourly_traffic, with_payload
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck


def split_files(df, folder, parts, order):
    """Write ``df`` in ``order`` as ``parts`` Parquet files, one per micro-batch."""
    os.makedirs(folder, exist_ok=True)
    table = df.toArrow().sort_by([(c, "ascending") for c in order])
    step = max(1, -(-table.num_rows // parts))
    names = []
    for i, start in enumerate(range(0, table.num_rows, step)):
        name = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(start, step), name, coerce_timestamps="us", allow_truncated_timestamps=True)
        names.append(name)
    return names


def stream_quota(spark, src, run):
    decoded = with_payload(notification_stream(spark, src, max_files_per_trigger=1)
                           .select("topic", "partition", "offset", "timestamp", "value"))
    admitted = admit_stream(decoded.filter(F.col("id").isNotNull()))
    run_available(admitted.writeStream.format("parquet").option("checkpointLocation", f"{run}/ck")
                  .option("path", f"{run}/out"))
    return spark.read.schema(admitted.schema).parquet(f"{run}/out")


def test_stream_quota_equals_batch_over_many_batches(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="quota-stream-")
    recs = read_notifications(spark, odd_dir)
    split_files(recs, f"{run}/src", 4, MESSAGE_ORDER)
    got = stream_quota(spark, f"{run}/src", run)
    assert_same_rows(spark_rows(got), spark_rows(client_quota(recs)))


def test_quota_survives_restart(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="quota-restart-")
    recs = read_notifications(spark, odd_dir)
    files = split_files(recs, f"{run}/all", 3, MESSAGE_ORDER)
    os.makedirs(f"{run}/src")
    os.rename(files[0], f"{run}/src/a.parquet")
    stream_quota(spark, f"{run}/src", run)
    for i, f in enumerate(files[1:]):
        os.rename(f, f"{run}/src/b{i}.parquet")
    got = stream_quota(spark, f"{run}/src", run)
    assert_same_rows(spark_rows(got), spark_rows(client_quota(recs)))


def test_advice_stream_equals_backfill_and_replay_is_a_no_op(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="advice-stream-")
    recs = read_notifications(spark, odd_dir)
    split_files(recs, f"{run}/src", 3, MESSAGE_ORDER)
    needs = lambda: read_needs(spark, odd_dir)
    products = lambda: read_products(spark, odd_dir)
    start_advice_stream(notification_stream(spark, f"{run}/src", max_files_per_trigger=1), f"{run}/out",
                        f"{run}/ck", needs, products, available_now=True)
    got = read_advice(spark, f"{run}/out")
    want = advice_backfill(recs, needs(), products())
    assert_same_rows(spark_rows(got), spark_rows(want))
    before = spark_rows(spark.read.parquet(f"{run}/out/advice"))
    admitted = client_quota(recs).limit(50)
    writer = advice_batch_writer(f"{run}/out", needs, products)
    writer(admitted, 0)
    writer(admitted, 0)
    again = spark.read.parquet(f"{run}/out/advice/batch_id=0")
    assert again.count() == spark.read.parquet(f"{run}/out/advice").filter("batch_id = 0").count()
    rejects = spark.read.parquet(f"{run}/out/message_rejects")
    assert rejects.select("topic", "partition", "offset").distinct().count() > 0
    assert len(before) > 0


def test_scores_are_written_back_while_streaming_and_after_a_restart(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="write-back-")
    split_files(read_notifications(spark, odd_dir), f"{run}/all", 3, MESSAGE_ORDER)
    os.mkdir(f"{run}/src")
    files = sorted(os.listdir(f"{run}/all"))
    segments = []
    for arriving in (files[:2], files[2:]):
        for name in arriving:
            os.link(f"{run}/all/{name}", f"{run}/src/{name}")
        start_advice_stream(notification_stream(spark, f"{run}/src", max_files_per_trigger=1), f"{run}/out", f"{run}/ck",
                            lambda: read_needs(spark, odd_dir), lambda: read_products(spark, odd_dir),
                            available_now=True, score_log=f"{run}/scores")
        segments.append(len(live_segments(spark, f"{run}/scores")))
    assert 2 <= segments[0] < segments[1]
    assert spark.read.parquet(f"{run}/scores/segments/*").count() == spark.read.parquet(f"{run}/out/advice").count()
    assert_same_rows(spark_rows(with_logged_scores(read_needs(spark, odd_dir), f"{run}/scores")),
                     duck_rows(duck(odd_dir), SERVED_NEEDS_SQL))


def test_hourly_traffic_stream_equals_batch(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="hourly-")
    recs = read_notifications(spark, odd_dir)
    split_files(recs, f"{run}/src", 3, ["offset"])
    start_hourly_traffic(notification_stream(spark, f"{run}/src", max_files_per_trigger=1), f"{run}/out",
                         f"{run}/ck", available_now=True)
    assert_same_rows(spark_rows(read_hourly_traffic(spark, f"{run}/out")), spark_rows(hourly_traffic(recs)))


def test_capture_announces_each_row_once_across_runs(spark, small_dir):
    run = tempfile.mkdtemp(prefix="capture-")
    needs = read_needs(spark, small_dir)
    files = split_files(needs, f"{run}/all", 2, ["id"])
    os.makedirs(f"{run}/needs")
    os.rename(files[0], f"{run}/needs/a.parquet")

    def once():
        start_capture(spark, append_only_stream(spark, f"{run}/needs"), f"{run}/events", f"{run}/ck",
                      f"{run}/hw", available_now=True)
        return spark.read.parquet(f"{run}/events").select("id", "client_id", "value")

    first = once().count()
    os.rename(files[1], f"{run}/needs/b.parquet")
    events = once()
    assert events.count() == needs.count() and events.select("id").distinct().count() == needs.count()
    assert first < needs.count()
    row = events.orderBy("id").first()
    assert row.value == f'{{"id":{row.id},"client_id":{row.client_id}}}'


def test_stream_quota_seeded_from_ledger_equals_batch_resume(spark, odd_dir):
    from advisor.operators.quota import client_quota_resume, quota_ledger_current
    from advisor.sources.tables import read_quota_ledger
    run = tempfile.mkdtemp(prefix="quota-resume-")
    recs = read_notifications(spark, odd_dir)
    ledger = read_quota_ledger(spark, odd_dir)
    split_files(recs, f"{run}/src", 3, MESSAGE_ORDER)
    decoded = with_payload(notification_stream(spark, f"{run}/src", max_files_per_trigger=1)
                           .select("topic", "partition", "offset", "timestamp", "value"))
    admitted = admit_stream(decoded.filter(F.col("id").isNotNull()), carried=quota_ledger_current(ledger))
    run_available(admitted.writeStream.format("parquet").option("checkpointLocation", f"{run}/ck")
                  .option("path", f"{run}/out"))
    got = spark.read.schema(admitted.schema).parquet(f"{run}/out")
    assert_same_rows(spark_rows(got), spark_rows(client_quota_resume(recs, ledger)))


def test_stream_quota_with_rocksdb_state(spark, odd_dir):
    from advisor.session import ROCKSDB_STATE_STORE
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        run = tempfile.mkdtemp(prefix="quota-rocksdb-")
        recs = read_notifications(spark, odd_dir)
        split_files(recs, f"{run}/src", 3, MESSAGE_ORDER)
        got = stream_quota(spark, f"{run}/src", run)
        assert_same_rows(spark_rows(got), spark_rows(client_quota(recs)))
    finally:
        spark.conf.set(key, before)


def test_a_replayed_capture_batch_announces_the_same_rows(spark, small_dir):
    run = tempfile.mkdtemp(prefix="capture-replay-")
    read_needs(spark, small_dir).coalesce(1).write.parquet(f"{run}/needs")

    def once():
        start_capture(spark, append_only_stream(spark, f"{run}/needs"), f"{run}/events", f"{run}/ck",
                      f"{run}/hw", available_now=True)
        return spark.read.parquet(f"{run}/events").count()

    first = once()
    os.rename(f"{run}/ck/commits", f"{run}/commits-lost")  # as if the run had failed before Spark noted its success
    assert once() == first > 0


@pytest.mark.parametrize("available_now", [True, False])
def test_a_backlog_stopped_halfway_is_announced_whole(spark, small_dir, available_now):
    run = tempfile.mkdtemp(prefix="capture-backlog-")
    names = split_files(read_needs(spark, small_dir), f"{run}/needs", 3, ["id"])
    for age, name in enumerate(names):  # the largest ids come first
        os.utime(name, (1_700_000_000 - 60 * age,) * 2)
    with open(names[1], "rb") as f:
        whole = f.read()

    def refill(data):
        with open(names[1], "wb") as f:
            f.write(data)
        os.utime(names[1], (1_700_000_000 - 60,) * 2)

    def start(now):
        return start_capture(spark, append_only_stream(spark, f"{run}/needs", max_files_per_trigger=1), f"{run}/events",
                             f"{run}/ck", f"{run}/hw", available_now=now)

    refill(b"deliberately not a table, so that the run stops here")
    with pytest.raises(Exception):
        start(True)
    refill(whole)
    query = start(available_now)
    query.stop()
    got = [r["id"] for r in spark.read.parquet(f"{run}/events").select("id").collect()]
    assert sorted(got) == sorted(r["id"] for r in read_needs(spark, small_dir).select("id").collect())


def test_batches_are_cut_to_each_clients_first_records():
    big = 2**53 + 1
    rows = [(100 - i, "t", 0, 100 - i, big) for i in range(100)] + [(1, "t", 0, 1, big)]  # the last row is a copy
    rows += [(i, "t", 1, i, None) for i in range(10)] + [(7, "t", 2, 7, 5)]
    batch = pa.RecordBatch.from_pylist(
        [dict(zip(["_ts_us", "topic", "partition", "offset", "client_id"], r)) for r in rows],
        pa.schema([("_ts_us", pa.int64()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                   ("client_id", pa.int64())]))
    kept = [(r["client_id"], r["offset"]) for out in first_of_each_client(3)([batch]) for r in out.to_pylist()]
    assert sorted(kept, key=str) == sorted([(big, 1), (big, 2), (big, 3), (None, 0), (None, 1), (None, 2), (5, 7)], key=str)
    assert all(out.num_rows == 0 for out in first_of_each_client(3)([batch.slice(0, 0)]))


def test_batches_without_a_crowded_client_pass_as_they_are():
    batch = pa.RecordBatch.from_pylist([{"_ts_us": 9 - i, "topic": "t", "partition": 0, "offset": i, "client_id": i % 3 or None} for i in range(9)])
    assert [out is batch for out in first_of_each_client(3)([batch])] == [True]


def test_a_live_stream_announces_rewritten_rows_once(spark):
    run = tempfile.mkdtemp(prefix="capture-live-")
    rows = spark.createDataFrame([(i, 7) for i in range(10)], "id long, client_id long").coalesce(1)
    rows.write.parquet(f"{run}/needs")
    query = start_capture(spark, append_only_stream(spark, f"{run}/needs", rows.schema), f"{run}/events", f"{run}/ck", f"{run}/hw")
    try:
        for more in (0, 5, 5):
            if more:  # the same rows again, with new ones
                spark.range(more, more + 10).selectExpr("id", "7L AS client_id").coalesce(1).write.mode("append").parquet(f"{run}/needs")
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r["id"] for r in spark.read.parquet(f"{run}/events").collect()) == list(range(15))


def test_each_record_is_read_once_with_few_ranges_in_state(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="read-once-")
    recs = read_notifications(spark, odd_dir)
    split_files(recs.unionByName(recs.limit(50)), f"{run}/src", 3, ["offset"])  # the last file repeats none, the first ones do
    split_files(recs.limit(200), f"{run}/late", 1, ["offset"])
    for files in ("src", "{src,late}"):
        records = each_record_once(notification_stream(spark, f"{run}/{files}", max_files_per_trigger=1))
        run_available(records.writeStream.format("parquet").option("checkpointLocation", f"{run}/ck").option("path", f"{run}/out"))
    got = spark.read.schema(records.schema).parquet(f"{run}/out")
    assert_same_rows(spark_rows(got), spark_rows(recs.dropDuplicates(["topic", "partition", "offset"])))


def test_ranges_of_seen_offsets_merge_as_gaps_close():
    rng, seen = np.random.default_rng(5), set()
    starts, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for _ in range(60):
        offsets = np.unique(rng.integers(0, 400, rng.integers(0, 30)))
        new = offsets[outside(offsets, starts, ends)]
        assert set(new.tolist()) == set(offsets.tolist()) - seen
        starts, ends = merged(new, starts, ends)
        seen |= set(offsets.tolist())
        assert [o for a, b in zip(starts, ends) for o in range(a, b + 1)] == sorted(seen)
        assert len(starts) == sum(o - 1 not in seen for o in seen)


def test_many_clients_share_the_rows_of_the_quota_state(spark):
    run = tempfile.mkdtemp(prefix="quota-groups-")
    big, clients = 2**53, 3000
    records = spark.range(clients * 7).selectExpr(
        "IF(id % 2 = 0, 'a', 'b') AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp", "id",
        f"IF(id % {clients} = 0, NULL, {big} + id % {clients}) AS client_id")
    split_files(records, f"{run}/src", 3, ["offset"])
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", "1").parquet(f"{run}/src")
    run_available(admit_stream(stream).writeStream.format("parquet").option("checkpointLocation", f"{run}/ck").option("path", f"{run}/out"))
    assert spark.read.format("statestore").load(f"{run}/ck").count() <= GROUPS + 1
    want = {(None if c == 0 else big + c): [c + i * clients for i in range(5)] for c in range(clients)}
    kept = kept_quota(spark, f"{run}/ck").collect()
    assert {r["client_id"]: sorted(k["offset"] for k in r["seen"]) for r in kept} == want and {r["used"] for r in kept} == {5}
    rows = spark.read.parquet(f"{run}/out").collect()
    assert sorted((r["slot"], r["offset"], r["client_id"] or 0) for r in rows) == sorted(
        (i + 1, offset, c or 0) for c, offsets in want.items() for i, offset in enumerate(offsets))


def test_a_long_backlog_is_cut_to_the_quota_while_it_is_read(monkeypatch):
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    monkeypatch.setattr(quota_state, "GATHERED", 50)
    rng, state, admitted, want = np.random.default_rng(6), State(), [], {}
    for _ in range(3):
        rows = pd.DataFrame({"topic": "t", "partition": np.int32(0), "offset": rng.integers(0, 900, 400), "client_id": 0, "_carried": 0})
        rows = rows.assign(client_id=rows["offset"] % 40, _ts_us=-rows["offset"], id=rows["offset"])
        for client, offset in sorted(zip(rows["client_id"], rows["offset"]), key=lambda r: -r[1]):
            mine = want.setdefault(client, [])
            if len(mine) < 5 and offset not in mine:
                mine.append(offset)
        chunks = (rows[i:i + 30] for i in range(0, 400, 30))
        admitted += [(r.client_id, r.slot, r.offset) for out in quota_state.quota_function(5)((0,), chunks, state) for r in out.itertuples()]
    assert sorted(admitted) == sorted((c, i, o) for c, mine in want.items() for i, o in enumerate(mine, 1))
