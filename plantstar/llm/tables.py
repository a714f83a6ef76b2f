"""Written tables that joins may send to every executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables up to this many narrow rows are broadcast (tens of megabytes); longer ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def sent_if_small(table: DataFrame, size: Column | None = None) -> DataFrame:
    """``table`` marked for broadcast if its row count, taken from the written files, is below the bound.

    ``size`` gives how many values a row holds where rows carry lists.
    """
    rows = table.agg(F.coalesce(F.sum(F.lit(1) if size is None else size + 1), F.lit(0))).first()[0]
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table
