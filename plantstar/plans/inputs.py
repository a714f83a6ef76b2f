"""Named input tables of one warehouse run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Message logs and reference tables a run reads.
LOGS = ("plant_changes", "queue_changes", "stop_feed", "scrap_feed", "step_feed", "reading_feed",
        "consumption_feed")
REFERENCE = ("column_catalog", "employee_dim")


class Tables:
    """Parquet tables ``<folder>/<name>.parquet``; each read is lazy and pruned by the planner."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
