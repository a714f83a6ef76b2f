"""Type 1 dimension merges: diff, classify, keyed update and upsert.

All of them are joins on the business key; nothing is collected to the
driver and no row is updated one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantstar.operators.keys import max_key
from plantstar.operators.ordering import number_rows


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def changed_rows(source: DataFrame, target: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Source EXCEPT DISTINCT target over ``cols``; NULL equals NULL. Empty means in sync."""
    s = source.select(*cols).distinct().alias("s")
    t = target.select(*cols).distinct().alias("t")
    return s.join(t, _null_safe_on(s, t, cols), "left_anti")


def classify_upserts(changed: DataFrame, target: DataFrame, key: str, label: str = "upsert") -> DataFrame:
    """``INSERT`` when no target row has the key, else ``UPDATE``."""
    keys = target.select(F.col(key).alias("_k")).where("_k is not null").distinct()
    return (changed.join(keys, changed[key] == keys["_k"], "left")
            .withColumn(label, F.when(F.col("_k").isNull(), F.lit("INSERT")).otherwise(F.lit("UPDATE")))
            .drop("_k"))


def keyed_update(target: DataFrame, source: DataFrame, columns: Sequence[str], target_key: str,
                 source_key: str | None = None) -> DataFrame:
    """Set ``columns`` on every target row whose key matches a source row; never inserts.

    ``source`` must hold one row per key. A source NULL overwrites the target
    value; unmatched target rows and other columns are unchanged.
    """
    source_key = source_key or target_key
    src = source.select(F.col(source_key).alias("_src_key"), *[F.col(c).alias("_src_" + c) for c in columns])
    joined = target.join(src, target[target_key] == src["_src_key"], "left")
    matched = F.col("_src_key").isNotNull()
    out = [F.when(matched, F.col("_src_" + c)).otherwise(target[c]).alias(c) if c in columns else target[c]
           for c in target.columns]
    return joined.select(*out)


def pending_inserts(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source rows whose key no target row has; NULL keys are never returned."""
    return (source.where(F.col(key).isNotNull())
            .join(target.select(key).where(F.col(key).isNotNull()), key, "left_anti")
            .select(*source.columns))


def key_scan(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target rows whose key occurs in the source (a semi join; each target row once)."""
    return (target.join(source.select(key).where(F.col(key).isNotNull()), key, "left_semi")
            .select(*target.columns))


class SchemaMismatch(ValueError):
    """The source carries a column the target does not have."""


def check_columns(source: DataFrame, target: DataFrame) -> None:
    extra = [c for c in source.columns if c not in target.columns]
    if extra:
        raise SchemaMismatch(f"source columns missing from the target: {extra}")


def upsert_scd1(target: DataFrame, source: DataFrame, key: str, sk_col: str,
                columns: Sequence[str]) -> DataFrame:
    """Next snapshot of a type 1 dimension.

    Matching target rows take the source values of ``columns`` and keep their
    keys; target-only rows stay; new source keys get new surrogate keys above
    all existing ones. Nothing is deleted, and a second run changes nothing.
    """
    check_columns(source.select(key, *columns), target)
    updated = keyed_update(target, source, columns, key)
    new = pending_inserts(source, target, key)
    inserted = number_rows(new, [(key, True, True)], sk_col, start=max_key(target, sk_col) + 1)
    return updated.unionByName(inserted.select(*target.columns))
