"""Nearest vectors by cosine, with cross-polytope hashing and multi-probe tables.

A table turns all vectors by a fast pseudo-rotation (random signs and a Hadamard transform, three
times) and keeps each under the signed axis it lies closest to. A query looks under several axes of every
table, in the order of its own closeness to them. How many is measured: as many as bring a bounded sample of rows
together with their true neighbours. Tables hold vectors rounded to one byte a component; the rounding error is
bounded, so what may be among the nearest is known, and only that is compared by the original vectors.

Equal vectors count as one with several ids, so that a vector which many rows share
costs as much as any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstar.llm.grams import bind
from plantstar.llm.vectors import is_finite, one_per_id
from plantstar.session import materialize

NEAREST = 5
TABLES = 8
#: Share of a sampled row's true neighbours that its probes have to reach. Neighbours among all rows are closer, so more of them are found.
RECALL = 0.99
#: Rows (those with the smallest hash of their id) on which the number of probes is measured.
SAMPLE_ROWS = 5_000
#: Rows of one axis that a task compares with as many queries; longer lists are dealt into parts.
PART_ROWS = 100_000
#: Rows and queries that one task takes on average.
TASK_ROWS = 50_000


def unit_matrix(vectors: list, dims: int) -> np.ndarray:
    """Vectors of length 1, as rows of a power of two of components; what a vector lacks is 0."""
    out = np.zeros((len(vectors), 1 << max(dims - 1, 0).bit_length()))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def closeness(unit: np.ndarray, table: int) -> np.ndarray:
    """How close each vector, turned as ``table`` turns it, lies to every signed axis."""
    size = unit.shape[1]
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, size)):
        unit, half = unit * signs, 1
        while half < size:
            pairs = unit.reshape(len(unit), -1, 2, half)
            unit = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(unit), size)
            half *= 2
    return np.concatenate([unit, -unit], axis=1)


def probes_needed(sample: np.ndarray) -> int:
    """Axes to look at in each table so that sampled rows meet RECALL of their true neighbours."""
    every = 2 * sample.shape[1]
    queries = sample[:500]
    near = queries @ sample.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -2
    nearest = np.argsort(-near, axis=1)[:, : min(NEAREST, len(sample) - 1)]
    if not nearest.size:
        return every
    first = np.full(nearest.shape, every)
    for table in range(TABLES):
        close = closeness(sample, table)
        own = close[: len(queries)]
        under = np.take_along_axis(own, close.argmax(axis=1)[nearest], axis=1)
        first = np.minimum(first, (own[:, None, :] > under[:, :, None]).sum(axis=2) + 1)
    return int(np.quantile(first, RECALL, method="higher"))


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each component, and the step that they count."""
    step = np.abs(unit).max(axis=1) / 127
    return np.rint(unit / step[:, None]).astype(np.int8), step


def _matrix(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of rounded rows and the most that rounding may have moved each."""
    step = frame["step"].to_numpy()
    codes = np.frombuffer(b"".join(frame["code"]), np.int8).reshape(len(frame), -1)
    return codes.astype(np.float32) * step[:, None].astype(np.float32), step * codes.shape[1] ** 0.5 / 2 + 1e-5


def candidates(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a query and a row under the same axis that can be among the query's nearest."""
    unit, moved = _matrix(rows)
    heads, out = rows["head"].to_numpy(), []
    chunk = max(1, 4_000_000 // len(rows))
    for at in range(0, len(queries), chunk):
        part = queries.iloc[at: at + chunk]
        asked, asked_moved = _matrix(part)
        near = asked @ unit.T
        slack = 1.1 * (asked_moved[:, None] + moved[None, :])
        least = part["least"].to_numpy()
        if len(rows) > NEAREST + 1:
            sure = np.partition(near - slack, -NEAREST - 1, axis=1)[:, -NEAREST - 1]
            least = np.maximum(least, sure)
        q, r = np.nonzero(near + slack >= least[:, None])
        out.append(pd.DataFrame({"query": part["head"].to_numpy()[q], "head": heads[r]}))
    return pd.concat(out)


def _cosine(a: str, b: str) -> Column:
    """Cosine of two arrays, summed in the order of their components, so that equal vectors are equally near."""
    def dot(x: str, y: str) -> Column:
        return F.reduce(F.zip_with(x, y, lambda p, q: F.coalesce(p * q, F.lit(0.0))), F.lit(0.0), lambda s, v: s + v)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest_vectors(vectors: DataFrame, is_query: Column, spark: SparkSession) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row the NEAREST other rows by cosine, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the rows to search for, and all other rows are searched.
    Equally near rows come by ascending vec_id; with fewer other rows all are returned. Vectors that
    are null, empty or zero or hold null or non-finite numbers take no part, nor do rows without a vec_id. Of rows that share a
    vec_id one counts. Vectors of different length are compared as if the shorter one ended in zeros.
    An empty table, or one without queries, gives no rows; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = one_per_id(rows.where(is_finite() & F.exists("vector", lambda x: x != 0)))
    # Scaled first, so that no square is lost to rounding or overflow.
    scaled = bind(F.array_max(F.transform("vector", F.abs)), lambda largest: F.transform("vector", lambda x: x / largest))
    rows = materialize(rows.withColumn("vector", scaled)
                       .withColumns({"a": F.xxhash64("vector"), "b": F.hash("vector")}), spark, "search-rows")
    key = ["a", "b"]
    first = Window.partitionBy(*key).orderBy("vec_id")
    ids = (rows.select(*key, "vec_id").withColumn("n", F.row_number().over(first)).where(F.col("n") <= NEAREST + 1)
           .groupBy(*key).agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    asked = rows.where("asked").select(*key).distinct().withColumn("asked", F.lit(True))
    heads = materialize(rows.select(*key, "vector").dropDuplicates(key).join(ids, key).join(asked, key, "left")
                        .withColumn("head", F.get("ids", F.lit(0))), spark, "search-vectors")
    size = heads.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dims"), F.count("asked").alias("asked")).first()
    if not size["asked"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    picked = heads.orderBy(F.xxhash64("head"), "head").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    dims, sample = size["dims"], spark.sparkContext.broadcast(unit_matrix(list(picked), size["dims"]))
    probes = probes_needed(sample.value)
    axes = 2 * sample.value.shape[1]

    def place(frames):
        """Rounded vectors with their axis in each table; a query also has its other axes and the least cosine that counts."""
        for frame in frames:
            unit = unit_matrix(list(frame["vector"]), dims)
            code, step = rounded(unit)
            is_asked = frame["asked"].notna().to_numpy()
            near = unit[is_asked] @ sample.value.T
            least = (np.partition(near, -NEAREST - 1, axis=1)[:, -NEAREST - 1] - 1e-9 if near.shape[1] > NEAREST
                     else np.full(len(near), -2.0))
            base = pd.DataFrame({"head": frame["head"], "code": [c.tobytes() for c in code], "step": step})
            for table in range(TABLES):
                close = closeness(unit, table)
                yield base.assign(place=close.argmax(axis=1) + table * axes, least=np.nan)
                order = np.argsort(-close[is_asked], axis=1)[:, :probes] + table * axes
                yield base[is_asked].assign(least=least).loc[lambda f: f.index.repeat(order.shape[1])].assign(place=order.ravel())

    columns = "head long, code binary, step double, place int, least double"
    placed = materialize(heads.select("head", "vector", "asked").mapInPandas(place, columns), spark, "search-places")
    # One row for each axis of each table, whatever the number of vectors.
    parts = placed.groupBy("place").agg(
        *(F.greatest(F.ceil(F.count(F.when(side, 1)) / PART_ROWS), F.lit(1)).cast("int").alias(name)
          for name, side in (("row_parts", F.isnull("least")), ("query_parts", F.isnotnull("least")))))
    own = F.when(F.isnull("least"), F.col("row_parts")).otherwise(F.col("query_parts"))
    others = F.when(F.isnull("least"), F.col("query_parts")).otherwise(F.col("row_parts"))
    dealt = (placed.join(F.broadcast(parts), "place").withColumn("own", F.pmod(F.xxhash64("head"), own).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
             .withColumn("part", F.when(F.isnull("least"), F.struct("own", "other")).otherwise(
                 F.struct(F.col("other").alias("own"), F.col("own").alias("other"))))
             .select("head", "code", "step", "least", F.xxhash64("place", "part").alias("place")))
    tasks = max(8, size["n"] * TABLES // TASK_ROWS)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query": [], "head": []}, dtype="int64")]
        for _, met in frame.groupby("place", sort=False):
            is_row = met["least"].isna()
            if is_row.any() and not is_row.all():
                out.append(candidates(met[is_row], met[~is_row]))
        return pd.concat(out).drop_duplicates()

    pairs = (dealt.withColumn("task", F.pmod("place", F.lit(tasks))).groupBy("task")
             .applyInPandas(compare, "query long, head long").distinct())
    scored = (pairs.join(heads.select("head", "ids", "vector"), "head")
              .join(heads.where("asked").select(F.col("head").alias("query"), F.col("vector").alias("wanted")), "query")
              .select("query", F.explode("ids").alias("vec_id"), _cosine("wanted", "vector").alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = scored.withColumn("n", F.row_number().over(best)).where(F.col("n") <= NEAREST + 1)
    lists = found.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    members = rows.where("asked").select("vec_id", *key).join(heads.where("asked").select(*key, F.col("head").alias("query")), key)
    return (members.withColumnRenamed("vec_id", "query_id").join(lists, "query")
            .select("query_id", F.posexplode(F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, NEAREST)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"))
