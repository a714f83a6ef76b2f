"""Connected components of an edge table that never passes through the driver."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.session import materialize

#: Once so few edges are left, one task finishes them (1.6 MB); before that, rounds over the whole cluster shrink them.
LAST_EDGES = 100_000


def _finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smallest reachable node of each node of a few edges."""
    up: dict[int, int] = {}

    def top(n: int) -> int:
        while up.setdefault(n, n) != n:
            up[n] = up[up[n]]
            n = up[n]
        return n

    for frame in frames:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist(), strict=True):
            a, b = top(a), top(b)
            up[max(a, b)] = min(a, b)
    yield pd.DataFrame({"node": list(up), "up": [top(n) for n in up]}, dtype="int64")


def connected_components(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``: long); component is its smallest node.

    Each round every node points at its smallest neighbour and the edges are
    redrawn between the nodes pointed at; edges within one node vanish. Odd
    rounds order the nodes by a hash, so a long chain of ascending ids
    shrinks by a constant factor instead of by one. Rounds are written to the
    shared folder, so a lost executor never restarts the loop.
    """
    left = materialize(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), spark, "edges")
    steps: list[DataFrame] = []
    while left.count() > LAST_EDGES:
        order = (lambda c: F.xxhash64(c, F.lit(len(steps)))) if len(steps) % 2 else (lambda c: F.col(c))
        ends = left.union(left.select("b", "a"))
        best = (ends.groupBy("a").agg(F.min(F.struct(order("b").alias("o"), F.col("b").alias("n"))).alias("m"))
                .select(F.col("a").alias("node"),
                        F.least(F.col("m"), F.struct(order("a").alias("o"), F.col("a").alias("n")))["n"].alias("up")))
        best = materialize(best, spark, "parents")
        steps.append(best)
        left = materialize(
            left.join(best.select(F.col("node").alias("a"), F.col("up").alias("x")), "a")
            .join(best.select(F.col("node").alias("b"), F.col("up").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            spark, "edges")
    found = last = materialize(left.coalesce(1).mapInPandas(_finish, "node long, up long"), spark, "parents")
    if steps:
        found = steps[0]
        for best in [*steps[1:], last]:
            found = (found.join(best.select(F.col("node").alias("up"), F.col("up").alias("next")), "up", "left")
                     .select("node", F.coalesce("next", "up").alias("up")))
        # Hashed rounds need not end at the smallest node.
        found = materialize(found, spark, "roots")
        found = found.join(found.groupBy("up").agg(F.min("node").alias("least")), "up").select("node", F.col("least").alias("up"))
        found = materialize(found, spark, "components")
    return found.withColumnRenamed("up", "component")
