"""Batch readers.

Tables are Parquet folders (or single files) named after the table inside a
data directory.  Every reader selects columns by name and casts them to the
fixed schema, so the physical column order of the files does not matter and
Catalyst can still prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisor.config import NEEDS_SCHEMA, NOTIFICATION_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data directory as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_needs(df: DataFrame) -> DataFrame:
    """Bind the request table by column name to its 12-column schema.

    Keys become 64-bit integers and features doubles; values are not changed
    (NULL stays NULL, NaN stays NaN).
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in NEEDS_SCHEMA.fields])


def read_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_needs(read_table(spark, data_dir, "needs"))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "products")
    return df.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("product_name"),
        F.col("income").cast("int").alias("income"),
        F.col("accumulation").cast("int").alias("accumulation"),
        F.col("risk").cast("double").alias("risk"),
        *[c for c in df.columns if c not in ("product_id", "product_name", "income", "accumulation", "risk")],
    )


def read_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived topic records, in the Kafka source's record schema."""
    df = read_table(spark, data_dir, "notifications")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in NOTIFICATION_SCHEMA.fields])


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "predictions")
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("risk_propensity").cast("double").alias("risk_propensity"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("scored_at").cast("timestamp").alias("scored_at"),
        F.col("model_version").cast("string").alias("model_version"),
    )


def read_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "new_requests")
    answers = [f for f in NEEDS_SCHEMA.fields if f.name not in ("id", "risk_propensity", "client_id")]
    return df.select(
        F.col("request_ref").cast("string").alias("request_ref"),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in answers],
        F.col("client_id").cast("bigint").alias("client_id"),
        F.col("submitted_at").cast("timestamp").alias("submitted_at"),
    )


def read_needs_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table's change log: one row per insert or update."""
    df = read_table(spark, data_dir, "needs_log")
    return df.select(
        F.col("log_id").cast("bigint").alias("log_id"),
        F.col("id").cast("bigint").alias("id"),
        F.col("op").cast("string").alias("op"),
        F.col("changed_at").cast("timestamp").alias("changed_at"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
    )


def read_quota_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "quota_ledger")
    return df.select(
        F.col("client_id").cast("bigint").alias("client_id"),
        F.col("used").cast("int").alias("used"),
        F.col("as_of").cast("timestamp").alias("as_of"),
        F.col("source").cast("string").alias("source"),
    )
