"""Hard negatives for contrastive training, found with packed R-trees over whole-number vectors.

For an anchor and one of its closest rows of the same label (a positive), a hard negative is a row of another label whose
inner product with the anchor lies in a window below the positive's: close enough to teach something, not so close that its
label is in doubt.

Rows are dealt into slabs by label and first component, and each slab is packed into trees (sort-tile-recursive), one
for each label. A box of smallest and largest components bounds the inner products of all its rows. A search opens
boxes best bound first, skips those outside its window, and ends where the next box lies strictly below the last row
found. Every anchor searches every slab that can hold an answer, and the slabs' best rows are merged, so results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstar.llm.vectors import is_finite, one_per_id
from plantstar.session import materialize

POSITIVES = 5
NEGATIVES = 3
#: A negative's share of the positive's inner product, in percent.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Components are counted in steps of 1 / SCALE.
SCALE = 256
#: Larger components would overflow sums of their products.
LARGEST = 2 ** 18
LEAF_ROWS = 256
#: Rows of a slab, and anchors that one task searches for in it.
SLAB_ROWS = 10_000
BLOCK_ANCHORS = 10_000


class PackedTree:
    """R-tree of the rows of one label; ``ids`` ascend for equal rows within a leaf."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.children: list[list[int]] = []
        self.rows: list[np.ndarray | None] = []
        low, high = [], []

        def pack(rows: np.ndarray, axis: int) -> int:
            node = len(self.rows)
            box = points[rows]
            low.append(box.min(axis=0))
            high.append(box.max(axis=0))
            self.rows.append(None)
            self.children.append([])
            leaves = -(-len(rows) // LEAF_ROWS)
            if leaves == 1:
                self.rows[node] = np.sort(rows)
                return node
            # Equally many slices along each axis that is left, and at least two.
            slices = max(2, round(leaves ** (1 / max(points.shape[1] - axis, 1))))
            ordered = rows[np.argsort(box[:, axis % points.shape[1]], kind="stable")]
            edges = [leaves * i // slices * LEAF_ROWS for i in range(slices)] + [len(rows)]
            self.children[node] = [pack(ordered[a:b], axis + 1) for a, b in zip(edges, edges[1:], strict=False) if a < b]
            return node

        pack(np.argsort(ids, kind="stable"), 0)
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that a row in each box can have with each anchor."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def best(self, least: np.ndarray, most: np.ndarray, score: Callable[[int], np.ndarray], want: int,
             low: float, high: float, skip: int | None = None) -> list[tuple[int, int]]:
        """The ``want`` rows with the highest scores in ``[low, high]``, as ``(score, -id)``, in no order."""
        found: list[tuple[int, int]] = []
        queue = [(-min(most[0], high), 0)] if most[0] >= low and least[0] <= high else []
        while queue:
            bound, node = heapq.heappop(queue)
            full = len(found) == want
            if full and -bound < found[0][0]:
                break
            if self.rows[node] is None:
                for child in self.children[node]:
                    if most[child] >= low and least[child] <= high:
                        heapq.heappush(queue, (-min(most[child], high), child))
                continue
            scores = score(node)
            at = np.flatnonzero((scores >= (found[0][0] if full else low)) & (scores <= high))
            if len(at) > want:
                kth = np.partition(scores[at], len(at) - want - 1)[len(at) - want - 1:].min()
                at = at[scores[at] >= kth]
            for value, row in zip(scores[at].tolist(), self.ids[self.rows[node][at]].tolist(), strict=True):
                if row == skip:
                    continue
                if len(found) < want:
                    heapq.heappush(found, (int(value), -row))
                elif (value, -row) > found[0]:
                    heapq.heapreplace(found, (int(value), -row))
        return found


def _matrix(points: pd.Series) -> np.ndarray:
    """Rows as doubles, which hold sums of products of up to 2**53 exactly, or as slower whole numbers."""
    out = np.stack(points.to_list())
    most = int(np.abs(out).max(initial=0))
    return out.astype(np.float64) if most * most * out.shape[1] < 2 ** 53 else out


def _searches(rows: pd.DataFrame, anchors: pd.DataFrame) -> Iterator[tuple[int, pd.Series, PackedTree, tuple]]:
    """Every anchor with each tree of a slab: label, anchor, tree, and what :meth:`PackedTree.best` asks for first."""
    for (label, size), part in rows.groupby(["label", rows["point"].map(len)]):
        asked = anchors[anchors["point"].map(len) == size]
        if not len(asked):
            continue
        tree, points = PackedTree(part["vec_id"].to_numpy(), _matrix(part["point"])), _matrix(asked["point"])
        for at in range(0, len(asked), 1000):
            least, most = tree.bounds(points[at: at + 1000])
            for i, anchor in enumerate(asked.iloc[at: at + 1000].itertuples(index=False)):
                known: dict[int, np.ndarray] = {}

                def score(node: int, point: np.ndarray = points[at + i], known: dict = known, tree: PackedTree = tree) -> np.ndarray:
                    if node not in known:
                        known[node] = tree.points[tree.rows[node]] @ point
                    return known[node]

                yield label, anchor, tree, (least[i], most[i], score)


def _find_positives(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
    out = [(anchor.anchor_id, -other, score)
           for label, anchor, tree, search in _searches(rows, anchors) if label == anchor.anchor_label
           for score, other in tree.best(*search, POSITIVES, -np.inf, np.inf, skip=anchor.anchor_id)]
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"], dtype="int64")


def _find_negatives(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
    out = [(anchor.anchor_id, positive["positive_id"], positive["positive_score"], -other, score)
           for label, anchor, tree, search in _searches(rows, anchors) if label != anchor.anchor_label
           for positive in anchor.positives
           for score, other in tree.best(*search, NEGATIVES, positive["low"], positive["high"])]
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], dtype="int64")


def hard_negatives(vectors: DataFrame, is_anchor: Column, spark: SparkSession) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``vectors``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` chooses the anchors. Scores are inner products of the
    vectors' components in whole steps of 1 / SCALE, rounded down. An anchor's positives are its POSITIVES best other rows of the same label, and
    each has up to NEGATIVES rows of other labels with LEAST_PERCENT to MOST_PERCENT of the positive's score, best first; ties go to the smaller vec_id.
    Rows without a vec_id, a label or a vector take no part, nor do empty vectors and those that hold null, non-finite or
    very large numbers (LARGEST). Of rows that share a vec_id one counts, and vectors of different length never meet.
    An empty table, or one without anchors, gives no rows; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = one_per_id(rows.where(F.col("label").isNotNull() & is_finite()
                                 & ~F.exists("vector", lambda x: F.abs(x) > LARGEST)))
    points = rows.select("vec_id", "label", "is_anchor", F.transform("vector", lambda x: F.floor(x * SCALE)).alias("point"))
    points = materialize(points, spark, "points")
    size = points.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_anchor").alias("anchors")).first()
    slabs, blocks = -(-size["n"] // SLAB_ROWS) or 1, -(-size["anchors"] // BLOCK_ANCHORS) or 1
    dealt = materialize(points.drop("is_anchor").repartitionByRange(slabs, "label", F.get("point", F.lit(0)), "vec_id")
                        .withColumn("slab", F.spark_partition_id()), spark, "slabs")
    # Each slab meets the anchors block by block.
    tree_rows = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("slab", "block")
    anchors = points.where("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), "point",
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    held = materialize(dealt.select(F.col("label").alias("anchor_label"), "slab").distinct(), spark, "slab-labels")

    def best(found: DataFrame, keys: list[str], score: str, other: str, want: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= want)

    near = tree_rows.cogroup(anchors.join(held, "anchor_label").groupBy("slab", "block")).applyInPandas(
        _find_positives, "anchor_id long, positive_id long, positive_score long")
    near = best(near, ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    window = near.select("anchor_id", F.struct(
        "positive_id", "positive_score", F.ceil(F.col("positive_score") * LEAST_PERCENT / 100).alias("low"),
        F.floor(F.col("positive_score") * MOST_PERCENT / 100).alias("high")).alias("p")).where("p.low <= p.high")
    asked = materialize(anchors.join(window.groupBy("anchor_id").agg(F.collect_list("p").alias("positives")), "anchor_id"), spark, "anchors")
    every = asked.withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))))
    found = tree_rows.cogroup(every.groupBy("slab", "block")).applyInPandas(
        _find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
