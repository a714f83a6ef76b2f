"""Rows of a vector table that a search can use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str = "vector") -> Column:
    """Whether an array of doubles holds numbers only and at least one; false for null."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def one_per_id(rows: DataFrame, key: str = "vec_id") -> DataFrame:
    """Rows with a key, each key once: of rows that share it the smallest by all other columns stays."""
    rest = [c for c in rows.columns if c != key]
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*rest)).alias("r"))
            .select(key, *(F.col(f"r.{c}").alias(c) for c in rest)))
