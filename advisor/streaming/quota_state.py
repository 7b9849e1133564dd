"""The per-client lifetime quota as streaming state.

Clients are dealt to ``GROUPS`` groups by a hash, and one call of the state
function handles all clients of a group that a micro-batch brings: a call for
each client would cost far more than the selection itself.  The number of
groups is part of a checkpoint and cannot change afterwards.

State per group: each client's number of used slots, and the record keys of
the admitted messages.  All messages without a client share one bucket.  The
count never expires (no timeout), so the quota is a lifetime cap that survives
restarts through the checkpoint.  Remembering the at most ``n`` admitted keys
makes a copy of an admitted record, arriving in a later micro-batch, a no-op;
a copy of any other record arrives after the bucket is full or is a duplicate
within the batch.

Within a micro-batch a group's rows arrive as several Arrow chunks; only the
smallest ``n - used`` rows of each client by (timestamp, topic, partition,
offset) are kept while the chunks stream by, so a client with a huge backlog
never needs more than ``n`` rows of memory.

Before the shuffle, every Arrow batch is cut to the first ``n`` records of
each client, so a client with much of the traffic sends a handful of rows per
batch to the task that holds its state.  That loses nothing: at most ``used``
of them are copies of admitted records, which leaves the ``n - used`` earliest
new ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisor.config import QUOTA, RECORD_KEY
from advisor.session import ship_package

#: Groups of clients whose state is kept together; rows that a group gathers before it drops what the quota cannot admit.
GROUPS, GATHERED = 256, 100_000
#: The group of the messages without a client.
NO_CLIENT = -1
ADMITTED_SCHEMA = "topic string, partition int, offset bigint, _ts_us bigint, id bigint, client_id bigint, slot int"
#: ``client`` and ``used`` have one entry per client, ``owner`` (its client), ``topic`` (a place in ``topics``),
#: ``partition`` and ``offset`` one per admitted record.
STATE_SCHEMA = ("client array<long>, used array<int>, topics array<string>, "
                "owner array<long>, topic array<int>, partition array<int>, offset array<long>")
_RECORD = ["client_id", *RECORD_KEY]


def first_of_each_client(n: int = QUOTA):
    """The ``mapInArrow`` function that cuts every batch to the first ``n`` distinct records of each client.

    Only clients with more than ``n`` records in a batch are looked at; the others lose nothing, not even copies.
    """

    def trim(batches):
        for batch in batches:
            # Codes instead of ids: a column of longs with nulls would turn into floats.
            client = batch.column("client_id").dictionary_encode(null_encoding="encode").indices.to_numpy()
            many = np.bincount(client)[client] > n
            if not many.any():
                yield batch
                continue
            crowded = batch.filter(pa.array(many))
            rows = pd.DataFrame({c: crowded.column(c).to_numpy(zero_copy_only=False) for c in ["_ts_us", *RECORD_KEY]})
            rows["client"] = client[many]
            first = (rows.sort_values(["_ts_us", *RECORD_KEY]).drop_duplicates(["client", *RECORD_KEY])
                     .groupby("client", sort=False).head(n))
            yield batch.filter(pa.array(~many))
            yield crowded.take(pa.array(first.index.to_numpy()))

    return trim


def _within_quota(rows: pd.DataFrame, seen: pd.DataFrame, used: pd.Series, n: int) -> pd.DataFrame:
    """In message order, the first distinct records of each client that are not admitted yet and still have a slot."""
    rows = rows.sort_values(["_ts_us", *RECORD_KEY])
    rows = rows[~pd.concat([seen, rows[_RECORD]]).duplicated().to_numpy()[len(seen):]]
    slot = used.reindex(rows["client_id"]).to_numpy() + rows.groupby("client_id").cumcount().to_numpy() + 1
    return rows.assign(slot=slot.astype("int32"))[slot <= n]


def quota_function(n: int = QUOTA):
    """The state function for ``applyInPandasWithState``, called once per group of clients.

    Rows carry ``_carried``, the slots a client used before its first
    message (counts carried over from a previous system, 0 otherwise); it
    seeds the state only when the client has none yet.  Rows are ordered by
    ``_ts_us`` (record time in epoch microseconds), which does not depend on
    the session time zone.
    """

    def admit(key, chunks, state):
        client, used, topics, owner, topic, partition, offset = state.get if state.exists else [[]] * 7
        used = pd.Series(used, index=np.array(client, np.int64), dtype=np.int64)
        seen = pd.DataFrame({"client_id": np.array(owner, np.int64), "topic": np.array([*topics, None], object)[np.array(topic, np.int64)],
                             "partition": np.array(partition, np.int32), "offset": np.array(offset, np.int64)})
        held = []
        for rows in chunks:
            if key[0] == NO_CLIENT:
                rows = rows.assign(client_id=0)
            new = rows[["client_id", "_carried"]].drop_duplicates("client_id").set_index("client_id")["_carried"].astype(np.int64)
            used = pd.concat([used, new[~new.index.isin(used.index)]])
            held.append(rows[used.reindex(rows["client_id"]).to_numpy() < n])
            if sum(map(len, held)) > GATHERED:
                held = [_within_quota(pd.concat(held), seen, used, n)]
        best = _within_quota(pd.concat(held), seen, used, n)
        used = used.add(best.groupby("client_id").size(), fill_value=0).astype(np.int64)
        seen = pd.concat([seen, best[_RECORD]])
        codes, topics = pd.factorize(seen["topic"], use_na_sentinel=False)
        state.update((used.index.tolist(), used.tolist(), list(topics), seen["client_id"].tolist(), codes.tolist(),
                      seen["partition"].tolist(), seen["offset"].tolist()))
        out = best[[*RECORD_KEY, "_ts_us", "id", "client_id", "slot"]]
        yield out.assign(client_id=None) if key[0] == NO_CLIENT else out

    return admit


def kept_quota(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The quota state in a checkpoint, per client bucket: client_id, used, and the keys of the admitted records (seen)."""
    state = spark.read.format("statestore").load(checkpoint_dir).select("key._group", "value.groupState.*")
    clients = state.select("_group", F.explode(F.arrays_zip("client", "used")).alias("c")).select("_group", "c.*")
    records = state.select("_group", "topics", F.explode(F.arrays_zip("owner", "topic", "partition", "offset")).alias("r"))
    record = F.struct(F.get("topics", F.col("r.topic")).alias("topic"), "r.partition", "r.offset")
    seen = records.groupBy("_group", F.col("r.owner").alias("client")).agg(F.collect_list(record).alias("seen"))
    return (clients.join(seen, ["_group", "client"], "left")
            .select(F.when(F.col("_group") != NO_CLIENT, F.col("client")).alias("client_id"), "used", "seen"))


def admit_stream(valid_messages: DataFrame, n: int = QUOTA, carried: DataFrame | None = None) -> DataFrame:
    """Admitted messages of a stream of valid messages, with their slot, for the whole life of the query.

    ``carried`` (client_id, used) seeds buckets with slots used before the
    stream started; it is joined to the messages (a stream-static join), so
    it never passes through the driver.
    """
    ship_package(valid_messages.sparkSession)
    cols = [*RECORD_KEY, "id", "client_id", "_ts_us", "_group"]
    group = F.when(F.col("client_id").isNull(), NO_CLIENT).otherwise(F.pmod(F.xxhash64("client_id"), F.lit(GROUPS)).cast("int"))
    msgs = valid_messages.select(*RECORD_KEY, "id", "client_id", F.unix_micros("timestamp").alias("_ts_us"))
    msgs = msgs.mapInArrow(first_of_each_client(n), msgs.schema).withColumn("_group", group)
    if carried is None:
        msgs = msgs.withColumn("_carried", F.lit(0))
    else:
        seed = carried.select(F.col("client_id").alias("_cid"), F.col("used").alias("_used"))
        msgs = (msgs.join(seed, msgs["client_id"].eqNullSafe(seed["_cid"]), "left")
                .select(*cols, F.coalesce(F.col("_used"), F.lit(0)).alias("_carried")))
    admitted = (msgs.groupBy("_group")
                .applyInPandasWithState(quota_function(n), ADMITTED_SCHEMA, STATE_SCHEMA, "append", "NoTimeout"))
    return admitted.select(*RECORD_KEY, F.timestamp_micros("_ts_us").alias("timestamp"), "id", "client_id", "slot")
