"""Parent-pointer trees: chains of parents and roll-ups over them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantstar.session import materialize

#: Levels after which a deep tree's chains are written, so that plans stay short.
WRITE_EVERY = 8


def parent_chains(units: DataFrame, code_col: str = "codigo", node_col: str = "natural_key",
                  parent_col: str = "unidade_pai") -> DataFrame:
    """Follow each unit's parents up to its root, one join per level.

    Output per unit: ``codigo, root_codigo, depth, path`` (codes root → unit
    joined by ``/``), ``broken`` (the chain ends at a parent id no member has;
    that last unit counts as root) and ``cycle`` (the chain revisits a unit;
    it stops before the repeat and the root is NULL). Work per round is one
    join of the still-open chains with the members, so the number of rounds is
    the depth of the tree, not the number of units.
    """
    nodes = (units.where(F.col(node_col).isNotNull())
             .groupBy(node_col).agg(F.min(F.struct(code_col, parent_col)).alias("_n"))
             .select(F.col(node_col).alias("_pid"), F.col("_n." + code_col).alias("_pcode"),
                     F.col("_n." + parent_col).cast("bigint").alias("_pparent")))
    state = units.select(
        F.col(code_col).alias("codigo"),
        F.col(parent_col).cast("bigint").alias("_next"),
        F.array(F.col(code_col)).alias("_path"),
        F.array(F.col(node_col).cast("bigint")).alias("_seen"),
        F.lit(0).alias("depth"),
    )
    done_parts = []
    levels = 0
    while True:  # ends: an open chain grows by a unit it does not hold yet
        open_ = state.where(F.col("_next").isNotNull())
        closed = state.where(F.col("_next").isNull()).select(
            "codigo", "depth", "_path", F.lit(False).alias("broken"), F.lit(False).alias("cycle"))
        done_parts.append(closed)
        step = open_.join(nodes, open_["_next"] == nodes["_pid"], "left")
        missing = step.where(F.col("_pid").isNull()).select(
            "codigo", "depth", "_path", F.lit(True).alias("broken"), F.lit(False).alias("cycle"))
        looped = step.where(F.col("_pid").isNotNull() & F.array_contains("_seen", F.col("_pid"))).select(
            "codigo", "depth", "_path", F.lit(False).alias("broken"), F.lit(True).alias("cycle"))
        done_parts += [missing, looped]
        state = step.where(F.col("_pid").isNotNull() & ~F.array_contains("_seen", F.col("_pid"))).select(
            "codigo",
            F.col("_pparent").alias("_next"),
            F.concat(F.array("_pcode"), F.col("_path")).alias("_path"),
            F.concat(F.col("_seen"), F.array("_pid")).alias("_seen"),
            (F.col("depth") + 1).alias("depth"),
        )
        levels += 1
        if levels % WRITE_EVERY == 0:
            state = materialize(state, units.sparkSession, "open-chains")
            done_parts = [materialize(reduce(DataFrame.unionByName, done_parts), units.sparkSession, "chains")]
        if state.isEmpty():
            break
    result = reduce(DataFrame.unionByName, done_parts)
    return result.select(
        "codigo",
        F.when(~F.col("cycle"), F.col("_path")[0]).alias("root_codigo"),
        F.col("depth").cast("int").alias("depth"),
        F.array_join("_path", "/").alias("path"),
        "broken", "cycle",
        F.col("_path").alias("ancestors"),
    )
