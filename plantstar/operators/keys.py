"""Surrogate keys: assignment for new members and code → key lookups."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.functions.timefmt import CALENDAR_FIRST, CALENDAR_LAST
from plantstar.operators.ordering import number_rows


def max_key(target: DataFrame, sk_col: str) -> int:
    """Largest existing surrogate key (0 for an empty target); a single scalar."""
    v = target.agg(F.max(sk_col)).first()[0]
    return int(v) if v is not None else 0


def rank_codes(codes: DataFrame, code_col: str, rank_col: str, base: int = 0, unique: bool = False) -> DataFrame:
    """Number the distinct non-null codes ``base + 1, base + 2, …`` in ascending binary order.

    No single task sees all codes (see :func:`number_rows`).
    """
    distinct = codes.select(code_col).where(F.col(code_col).isNotNull())
    if not unique:
        distinct = distinct.distinct()
    return number_rows(distinct, [(code_col, True, True)], rank_col, start=base + 1)


def assign_surrogate_keys(target: DataFrame, source_codes: DataFrame, code_col: str, sk_col: str) -> DataFrame:
    """Keys for source codes the target lacks: current maximum + rank among new codes.

    Existing members keep their keys; new keys are unique and larger than every
    existing key. Returns ``(code, sk)`` for the new codes only.
    """
    new = (source_codes.select(code_col).where(F.col(code_col).isNotNull())
           .join(target.select(code_col).where(F.col(code_col).isNotNull()), code_col, "left_anti"))
    return rank_codes(new, code_col, sk_col, max_key(target, sk_col))


def key_members(members: DataFrame, code_col: str, sk_col: str) -> DataFrame:
    """Number members of a dimension built from scratch (one row per code): sk = rank of the code."""
    return number_rows(members.where(F.col(code_col).isNotNull()), [(code_col, True, True)], sk_col, start=1)


def keep_keys(members: DataFrame, before: DataFrame, code_col: str, sk_col: str) -> DataFrame:
    """``members`` with the keys that ``before`` has for their codes; new codes get keys above all of its keys.

    A code that has several keys before keeps the one its member comes with, if it is one of them, else the lowest.
    """
    same = before.select(F.col(code_col).alias("_code"), F.col(sk_col).alias("_same"))
    lowest = before.where(F.col(code_col).isNotNull()).groupBy(F.col(code_col).alias("_known")).agg(F.min(sk_col).alias("_lowest"))
    found = (members.join(same, members[code_col].eqNullSafe(same["_code"]) & (members[sk_col] == same["_same"]), "left")
             .join(lowest, members[code_col] == lowest["_known"], "left")
             .withColumn(sk_col, F.coalesce("_same", "_lowest")).select(*members.columns))
    new = number_rows(found.where(F.col(sk_col).isNull()).drop(sk_col), [(code_col, True, True)], sk_col, max_key(before, sk_col) + 1)
    return found.where(F.col(sk_col).isNotNull()).unionByName(new)


def code_lookup(dim: DataFrame, code_col: str, sk_col: str, *extra: str, as_code: str | None = None,
                as_sk: str | None = None, unique: bool = False) -> DataFrame:
    """One row per code with its lowest surrogate key (and that member's ``extra`` columns).

    ``unique`` says the dimension already holds one member per code, so no
    regrouping is needed.
    """
    if unique:
        return dim.where(F.col(code_col).isNotNull()).select(
            F.col(code_col).alias(as_code or code_col), F.col(sk_col).alias(as_sk or sk_col), *extra)
    best = F.min(F.struct(sk_col, *extra)).alias("_m")
    out = (dim.where(F.col(code_col).isNotNull()).groupBy(code_col).agg(best)
           .select(F.col(code_col).alias(as_code or code_col), F.col("_m." + sk_col).alias(as_sk or sk_col),
                   *[F.col("_m." + e).alias(e) for e in extra]))
    return out


def build_calendar(spark: SparkSession, first: _dt.date = CALENDAR_FIRST, last: _dt.date = CALENDAR_LAST) -> DataFrame:
    """Calendar dimension: one row per day, ``sk_calendario`` = ``yyyyMMdd``, ``DATA`` = the date."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("DATA"))
    key = (F.year("DATA") * 10000 + F.month("DATA") * 100 + F.dayofmonth("DATA")).cast("bigint")
    return days.select(key.alias("sk_calendario"), "DATA")
