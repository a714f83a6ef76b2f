"""Tables with a fixed name that grow by whole batches.

A batch's rows are written to a folder of their own and count from the moment its commit record stands. Readers look
at recorded batches only, so a batch that fails leaves no rows, and one that runs again adds none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantstar.operators.merge import changed_rows
from plantstar.session import matching_paths, materialize

COMMIT_SCHEMA = "batch string, folder string, n_rows bigint, committed_at timestamp"


class AppendedTable:
    """The table ``name`` under ``target``; with ``partition_by`` each value of that column has its own folders."""

    def __init__(self, spark: SparkSession, target: str, name: str, schema: StructType, partition_by: str | None = None):
        self.spark, self.path, self.schema, self.partition_by = spark, f"{target}/{name}", schema, partition_by

    def commits(self) -> DataFrame:
        """One record for each batch that the table holds."""
        done = [p.rpartition("/")[0] for p in matching_paths(self.spark, f"{self.path}/commits/*/_SUCCESS")]
        return (self.spark.read.schema(COMMIT_SCHEMA).json(done) if done
                else self.spark.createDataFrame([], COMMIT_SCHEMA))

    def holds(self, batch: str) -> bool:
        return bool(matching_paths(self.spark, f"{self.path}/commits/{batch}/_SUCCESS"))

    def read(self) -> DataFrame:
        """All rows of the recorded batches."""
        folders = [r["folder"] for r in self.commits().where("n_rows > 0").select("folder").collect()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        read = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data")
        return read.parquet(*folders).select(*self.schema.names)

    def append(self, batch: str, rows: DataFrame) -> int:
        """Add ``rows`` as ``batch`` and return their number; a batch that the table already holds adds nothing."""
        if self.holds(batch):
            return 0
        folder, rows = f"{self.path}/data/load={batch}-{uuid.uuid4().hex}", rows.select(*self.schema.names)
        if self.partition_by:
            rows.hint("rebalance", self.partition_by).write.partitionBy(self.partition_by).parquet(folder)
        else:
            rows.write.parquet(folder)
        added = self.spark.read.schema(self.schema).parquet(folder).count()
        (self.spark.createDataFrame([(batch, folder, added)], "batch string, folder string, n_rows bigint").coalesce(1)
         .withColumn("committed_at", F.current_timestamp()).write.json(f"{self.path}/commits/{batch}"))
        return added

    def append_new(self, batch: str, rows: DataFrame) -> int:
        """Add those of ``rows`` (each once) that the table lacks, comparing only the partitions that they fall into."""
        if self.holds(batch):
            return 0
        known = self.read()
        if self.commits().isEmpty():
            return self.append(batch, rows)
        rows = materialize(rows, self.spark, "appended")
        if self.partition_by:
            touched = [r[0] for r in rows.select(self.partition_by).distinct().collect()]
            known = known.where(F.col(self.partition_by).isin(touched))
        return self.append(batch, changed_rows(rows, known, self.schema.names))
