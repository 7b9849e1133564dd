"""Streaming readers for the topic and for append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisor.config import NEEDS_SCHEMA, NOTIFICATION_SCHEMA


def notification_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                        options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of records (key, value, topic, partition, offset, timestamp, timestampType).

    ``fmt="kafka"`` subscribes to the topic (pass ``kafka.bootstrap.servers``
    and ``subscribe`` in ``options``; the connector jar must be on the
    classpath).  Any file format reads an archive folder or glob of records
    in the same schema; new files are picked up as they appear.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**options)
        return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in NOTIFICATION_SCHEMA.fields])
    reader = spark.readStream.schema(NOTIFICATION_SCHEMA).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def append_only_stream(spark: SparkSession, path: str, schema=NEEDS_SCHEMA, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of an append-only table, each processed once (the checkpoint remembers them)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
