"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "advisor",
                  extra: dict | None = None, rocksdb_state: bool = False) -> SparkSession:
    """A session tuned for this package: AQE on, UTC, no web UI.

    ``rocksdb_state`` keeps streaming state (the per-client quota, record
    keys) in RocksDB on local disk with checkpointed changes, instead of
    executor memory; use it when there are millions of clients.  On a
    cluster the caller normally passes its own session; this helper is for
    local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder this session may write intermediate tables to.

    Uses the cluster's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``), or else the session's streaming
    checkpoint root.  Without either, a session on a single machine uses its
    warehouse folder; on a cluster that could be a local disk of each node,
    so there it is an error.
    """
    set_dir = spark.sparkContext.getCheckpointDir()
    if set_dir:
        return set_dir
    one_machine = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    for key in ("spark.checkpoint.dir", "spark.sql.streaming.checkpointLocation",
                *(["spark.sql.warehouse.dir"] if one_machine else [])):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + ("/advisor-work" if key == "spark.sql.warehouse.dir" else "")
    raise RuntimeError("no shared folder: set spark.checkpoint.dir")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per application).

    Operators that run Python on executors (the stateful quota, batched
    model scoring) call this; it zips the package on the driver and hands it
    to ``addPyFile``, the same mechanism as ``--py-files``.  Clusters that
    install the package on every node lose nothing by it.
    """
    import os
    import shutil
    import tempfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="advisor-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "advisor"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _shipped.add(app)
