"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are tuned for: adaptive execution re-plans joins and
#: partition counts at run time, splits skewed join partitions, and broadcasts
#: a join side only when its measured size is below the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.json.enablePartialResults": "true",
}


def build_session(app_name: str = "plantstar", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    jobs never fall back to a machine-local temporary folder.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/plantstar/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder in the shared folder and read it back.

    This cuts lineage (a lost executor recomputes from the written files, not
    from the raw logs) and gives the planner exact file sizes, so a small
    dimension is broadcast by the size threshold and a large one is joined by
    shuffle instead. With ``partition_by`` each value of that column has its own folder, so that one can be read alone.
    """
    path = run_dir(spark, name)
    if partition_by:
        df.write.mode("error").partitionBy(partition_by).parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths in the cluster's storage that match ``pattern``, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().toString() for f in found)


def is_folder(spark: SparkSession, pattern: str) -> bool:
    """Whether ``pattern`` names one folder."""
    return bool(matching_paths(spark, pattern)) and not any(c in pattern for c in "*?[{") and bool(
        matching_paths(spark, f"{pattern}/*"))
