"""Warehouse tables as immutable Parquet snapshots, plus CSV and JSON exports.

A table is a folder of snapshots ``<table>/snapshot=<run id>``. A snapshot
becomes visible only when its write job commits, so readers that take the
newest snapshot always see a whole table: replacing a table is atomic, and a
failed write leaves the previous snapshot current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantstar.session import matching_paths


def write_snapshot(df: DataFrame, target: str, table: str, run_id: str, partition_by: str | None = None) -> int:
    """Write a new snapshot of ``table`` and return its row count (taken from the written files).

    With ``partition_by`` (a fact's date key) each value gets its own folder,
    so readers of a date range prune the rest. Rows are gathered by that value
    first, which keeps files few and large; adaptive execution splits a value
    with very many rows.
    """
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by) if partition_by else df.write
    folder = f"{target}/{table}/snapshot={run_id}"
    writer.mode("error").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).count()


def read_current(spark: SparkSession, target: str, table: str, schema: StructType | None = None) -> DataFrame:
    """The newest finished snapshot of ``table``; one whose write job did not end is passed over.

    ``schema`` gives the columns and their order where a table may be empty.
    """
    done = matching_paths(spark, f"{target}/{table}/snapshot=*/_SUCCESS")
    if not done:
        raise FileNotFoundError(f"{target}/{table} has no finished snapshot")
    folder = done[-1].rpartition("/")[0]
    return spark.read.schema(schema).parquet(folder).select(*schema.names) if schema else spark.read.parquet(folder)


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)


def export_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row; NULL fields are omitted."""
    df.write.mode("overwrite").option("ignoreNullFields", True).json(path)
