"""Reading and appending the request and catalogue tables over JDBC.

A table is read in ``num_partitions`` parallel range scans on a numeric
key: one small query finds the key's bounds, then Spark issues one
``WHERE key >= a AND key < b`` query per partition.  Filters and column
selection on the result are pushed into those queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from advisor.sources.tables import conform_needs


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int] | None:
    """(min, max) of ``column`` in ``table``, or None for an empty table (the name is quoted, ANSI style)."""
    quoted = f'"{column}"'
    row = spark.read.jdbc(url, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) bounds",
                          properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str = "id", num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """A relational table read in parallel range partitions on ``key``."""
    props = dict(properties or {})
    bounds = key_bounds(spark, url, table, key, props)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, min(num_partitions, hi - lo + 1)), properties=props)


def read_jdbc_needs(spark: SparkSession, url: str, table: str = "needs", num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """The request table over JDBC, bound by column name to its fixed schema."""
    df = read_jdbc_table(spark, url, table, "id", num_partitions, properties)
    return conform_needs(df.toDF(*[c.lower() for c in df.columns]))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10000) -> None:
    """Append rows in batched inserts from every partition in parallel."""
    (df.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=dict(properties or {})))
