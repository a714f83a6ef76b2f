"""Warehouse tables over JDBC (SQL Server in production).

Reads are partitioned when a numeric column and bounds are given, so a large
table is not pulled through one connection. Keyed reads are semi joins in
Spark after a partitioned read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int = 8) -> DataFrame:
    """A whole table; with ``partition_column`` and bounds, read by ``num_partitions`` parallel queries."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", num_partitions))
    return r.load()


def read_by_keys(table: DataFrame, keys: DataFrame, key: str, key_in_table: str | None = None) -> DataFrame:
    """Target rows whose key occurs in ``keys`` (each target row at most once)."""
    col = key_in_table or key
    k = keys.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull())
    return table.join(k, table[col] == k["_key"], "left_semi")


def read_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``sql`` in the database and read its result."""
    r = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()
