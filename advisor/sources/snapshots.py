"""Versioned table snapshots on plain Parquet.

Parquet files cannot be updated in place, so a table that is rewritten (the
scored request table, for instance) is kept as numbered versions::

    <table>/v=<n>/...           data of version n
    <table>/_commits/v=<n>/...  one-row marker, written after the data

A version becomes current only when its marker exists, so readers never see
a half-written snapshot, and a version is never overwritten once committed,
so replaying the same write changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _commits(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema("version long").json(f"{table_dir}/_commits")
    except AnalysisException:
        return None


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    commits = _commits(spark, table_dir)
    if commits is None:
        return []
    return sorted(r.version for r in commits.select("version").distinct().collect())


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    """Largest committed version, or None for a table with no snapshot yet."""
    commits = _commits(spark, table_dir)
    if commits is None:
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return None if row is None else row.v


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/v={version}"


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current snapshot, or None when the table has none."""
    version = current_version(spark, table_dir)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(table_dir, version))


def write_snapshot(df: DataFrame, table_dir: str, version: int, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as version ``version`` and commit it.

    Returns False without writing when the version is already committed,
    which makes a replayed write a no-op.
    """
    spark = df.sparkSession
    if version in committed_versions(spark, table_dir):
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(table_dir, version))
    (spark.range(1).select(F.lit(version).cast("long").alias("version"))
     .coalesce(1).write.mode("overwrite").json(f"{table_dir}/_commits/v={version}"))
    return True
