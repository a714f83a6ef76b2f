"""Small hand-built message tables. Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, kafka_time timestamp, msg_key binary, "
              "msg_value binary")


def log(spark: SparkSession, topic: str, values: list, partition: int = 0, start: int = 0,
        t0: dt.datetime = dt.datetime(2024, 1, 10, 12, 0, 0)) -> DataFrame:
    """Messages of one topic; dict values are sent as JSON, str as raw text, None as a tombstone."""
    rows = []
    for i, v in enumerate(values):
        raw = None if v is None else (v.encode("utf-8") if isinstance(v, str) else
                                      v if isinstance(v, bytes) else json.dumps(v).encode("utf-8"))
        rows.append((topic, partition, start + i, t0 + dt.timedelta(seconds=i), None, bytearray(raw) if raw else None))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def envelope(table: str, op: str, before: dict | None, after: dict | None, lsn: int, serial: int = 1,
             ts_ms: int = 1_704_888_000_000) -> dict:
    return {"before": before, "after": after, "op": op, "ts_ms": ts_ms, "transaction": None,
            "source": {"version": "x", "connector": "sqlserver", "name": "mes", "ts_ms": ts_ms, "snapshot": "false",
                       "db": "plantdb", "sequence": None, "schema": "dbo", "table": table, "change_lsn": None,
                       "commit_lsn": f"{lsn:08x}:00000000:0001", "event_serial_no": serial}}


def write_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> str:
    """One Parquet file per table, laid out like a dump of the logs."""
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name, df in tables.items():
        pq.write_table(df.toArrow(), os.path.join(folder, f"{name}.parquet"))
    return folder
