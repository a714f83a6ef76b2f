"""Global row numbering without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstar.session import run_dir

#: One sort key: column name, ascending?, nulls first?
SortKey = tuple[str, bool, bool]


def _sort(c: Column, ascending: bool, nulls_first: bool) -> Column:
    if ascending:
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def number_rows(df: DataFrame, order: Sequence[SortKey], col: str = "row_no", start: int = 0) -> DataFrame:
    """Number rows ``start, start + 1, …`` in ``order``, keeping all columns.

    Rows are range-partitioned by the order, sorted within each range and
    numbered there in the same pass that writes them once (the position in a
    partition is the low 33 bits of ``monotonically_increasing_id``). The
    written ranges are then shifted by the sizes of the ranges before them;
    only one count per range reaches the driver.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = run_dir(spark, "numbered")
    sort_exprs = [_sort(F.col(c), asc, nf) for c, asc, nf in order]
    position = (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    (df.repartitionByRange(n, *sort_exprs).sortWithinPartitions(*sort_exprs)
     .withColumn("_range", F.spark_partition_id()).withColumn("_local", position)
     .write.parquet(path))
    ranged = spark.read.parquet(path)
    # One count per range, bounded by the number of ranges, becomes a constant
    # array of offsets; numbering a row is then a projection.
    sizes = dict(ranged.groupBy("_range").agg(F.max("_local")).collect())
    offsets, total = [], 0
    for r in range(max(sizes) + 1 if sizes else 0):
        offsets.append(total)
        total += int(sizes.get(r, 0))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_range") + 1) if offsets else F.lit(0)
    return (ranged.withColumn(col, (F.lit(start) - 1 + offset + F.col("_local")).cast("bigint"))
            .drop("_range", "_local"))
