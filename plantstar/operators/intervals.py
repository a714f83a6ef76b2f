"""Interval merging (gaps and islands) that splits hot keys across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantstar.session import run_dir


def merge_touching(df: DataFrame, key: str, start: str, end: str, tiebreak: list[str] | None = None) -> DataFrame:
    """Number the islands of overlapping or touching intervals per ``key``.

    Adds ``episode`` (1, 2, … per key, in start order): an interval opens a new
    episode when it starts after the latest end of every earlier interval of
    its key. This is a running maximum, computed as a distributed prefix scan:
    rows are range-partitioned by (key, start, …) and written once, each range
    scans its own rows, and each (key, range) receives the running maximum and
    episode count of the ranges before it from a small table with one row per
    (key, range). A key holding a third of all rows is thus spread over many
    tasks instead of one.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [start, end] + (tiebreak or [])
    path = run_dir(spark, "islands")
    (df.repartitionByRange(n, key, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path))
    ranged = spark.read.parquet(path)

    within = Window.partitionBy(key, "_range").orderBy(*order)
    local_prev = F.max(end).over(within.rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)

    # Pass 1: the latest end of each (key, range), carried into later ranges of the key.
    ends = ranged.groupBy(key, "_range").agg(F.max(end).alias("_range_end"))
    carry_end = ends.select(key, "_range", F.max("_range_end").over(earlier).alias("_carry_end"))
    scanned = (ranged.join(carry_end, [key, "_range"], "left")
               .withColumn("_prev_end", F.greatest(F.col("_carry_end"), local_prev)))
    opened = scanned.withColumn(
        "_open", F.when(F.col("_prev_end").isNull() | (F.col(start) > F.col("_prev_end")), 1).otherwise(0))

    # Pass 2: episode numbers = openings so far, carried the same way.
    local_count = F.sum("_open").over(within.rowsBetween(Window.unboundedPreceding, 0))
    opens = opened.groupBy(key, "_range").agg(F.sum("_open").alias("_range_opens"))
    carry_opens = opens.select(key, "_range",
                               F.coalesce(F.sum("_range_opens").over(earlier), F.lit(0)).alias("_carry_opens"))
    return (opened.join(carry_opens, [key, "_range"], "left")
            .withColumn("episode", (F.col("_carry_opens") + local_count).cast("bigint"))
            .drop("_range", "_carry_end", "_prev_end", "_open", "_carry_opens"))


def split_by_day(df: DataFrame, start: str, end: str) -> DataFrame:
    """The parts of half-open intervals on each calendar day: ``dia`` and seconds of the day ``from_s`` to ``to_s``.

    Times are cut to whole seconds; empty intervals give no row.
    """
    first, last = F.date_trunc("second", start).cast("timestamp_ntz"), F.date_trunc("second", end).cast("timestamp_ntz")
    days = df.withColumns({"_first": first, "_last": last}).where("_first < _last").withColumn(
        "dia", F.explode(F.sequence(F.to_date("_first"), F.to_date(F.col("_last") - F.expr("interval 1 second")))))
    midnight = F.col("dia").cast("timestamp_ntz")
    return (days.withColumn("from_s", F.greatest(F.timestamp_diff("SECOND", midnight, F.col("_first")), F.lit(0)))
            .withColumn("to_s", F.least(F.timestamp_diff("SECOND", midnight, F.col("_last")), F.lit(86400)))
            .drop("_first", "_last"))


def covered_seconds(parts: DataFrame, keys: list[str], kinds: list[str], measures: dict[str, Column]) -> DataFrame:
    """Seconds for which each of ``measures`` holds, per ``keys`` and day.

    ``parts`` has intervals as :func:`split_by_day` gives them, with their ``kind``. A measure is a condition on the number of
    intervals of each kind that cover a moment, so sets of overlapping intervals are united, subtracted and intersected in
    one sweep. Starts and ends in the same second are added up first: a sweep sees at most one row for each second of a day.
    """
    keys = [*keys, "dia"]
    edges = parts.select(*keys, "kind", F.explode(F.array(
        F.struct(F.col("from_s").alias("s"), F.lit(1).alias("step")), F.struct(F.col("to_s").alias("s"), F.lit(-1).alias("step")))))
    steps = edges.groupBy(*keys, "col.s").agg(*(F.sum(F.when(F.col("kind") == k, F.col("col.step")).otherwise(0)).alias(k) for k in kinds))
    day = Window.partitionBy(*keys).orderBy("s")
    sweep = steps.select(*keys, (F.lead("s").over(day) - F.col("s")).alias("seconds"), *(F.sum(k).over(day).alias(k) for k in kinds))
    return sweep.groupBy(*keys).agg(*(F.coalesce(F.sum(F.when(holds, F.col("seconds"))), F.lit(0)).alias(name)
                                      for name, holds in measures.items()))
