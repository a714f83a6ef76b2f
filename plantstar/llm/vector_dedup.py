"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation learned on a sample turns each vector into a balanced binary code whose bits
agree the more, the smaller the angle. Several tables index different parts of the
code; vectors that meet in a bucket of any table are compared by their true cosine. A
pair counts in the first table where it meets, and buckets are compared in blocks, so
neither pairs nor large buckets are ever collected. Equal vectors count as one with
several copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.components import connected_components
from plantstar.llm.tables import sent_if_small
from plantstar.session import materialize

MIN_COSINE = 0.9
#: Share of the pairs at exactly MIN_COSINE that the tables should bring together; closer pairs meet more surely.
RECALL = 0.98
#: Vectors (those with the smallest hash of their id) on which the rotation is learned and the tables are measured.
SAMPLE_ROWS = 10_000
ROTATIONS = 50
#: Rows of a block; placing a vector in a table takes about as long as comparing it with this many others.
BLOCK_ROWS = 1000
#: Vectors (copied once for each block of a large bucket that they meet) that one task compares on average.
TASK_ROWS = 10_000


def learn_rotation(sample: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection (principal axes, then the rotation that loses least when only signs are kept)."""
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(sample - centre, full_matrices=False)
    axes = axes[: min(64, len(axes))].T
    flat = (sample - centre) @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(ROTATIONS):
        u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return centre, axes @ turn


def partners(unit: np.ndarray, seed: int = 9) -> np.ndarray:
    """Two vectors at MIN_COSINE of each of ``unit``: off in any direction, and off along the way between two others."""
    draw = np.random.default_rng(seed)
    between = unit[draw.permutation(len(unit))] - unit[draw.permutation(len(unit))]
    out = []
    for step in (draw.normal(size=unit.shape), between):
        across = step - (step * unit).sum(axis=1, keepdims=True) * unit
        size = np.linalg.norm(across, axis=1, keepdims=True)
        turned = MIN_COSINE * unit + math.sqrt(1 - MIN_COSINE ** 2) * across / np.maximum(size, 1e-9)
        out.append(np.where(size > 1e-9, turned, unit))
    return np.stack(out)


def encode(unit: np.ndarray, centre: np.ndarray, project: np.ndarray) -> np.ndarray:
    """The binary code of each vector."""
    bits = (unit - centre) @ project >= 0
    return (bits.astype(np.uint64) << np.arange(bits.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def table_masks(rows: int, bits: int, apart: np.ndarray, seed: int = 8) -> np.ndarray:
    """The bits that each table looks at, with as many tables as RECALL takes.

    ``apart`` holds, for each kind of pair at MIN_COSINE, the bits in which sampled pairs differ: a
    pair meets in a table that looks at none of them. Tables of few bits bring more pairs together
    but fill their buckets, so the width with the least work for ``rows`` vectors is taken. Without
    any bits all vectors share one bucket and every pair meets.
    """
    masks, least = [0], float(BLOCK_ROWS + rows)
    for width in range(1, bits + 1):
        draw, drawn, missed = np.random.default_rng(seed), [], np.ones(apart.shape, bool)
        work = BLOCK_ROWS + rows / 2 ** width
        while missed.mean(axis=1).max() > 1 - RECALL and (len(drawn) + 1) * work < least:
            drawn.append(sum(1 << int(b) for b in draw.choice(bits, width, replace=False)))
            missed &= (apart & np.uint64(drawn[-1])) != 0
        if missed.mean(axis=1).max() <= 1 - RECALL:
            masks, least = drawn, len(drawn) * work
    return np.array(masks, np.uint64)


def learn_tables(sample: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, projection and table masks for ``rows`` vectors like the unit vectors in ``sample``."""
    # A rotation keeps the signs of the vectors it was learned on better than those of others.
    half = len(sample) // 2
    centre, project = learn_rotation(sample[: len(sample) - half])
    code = encode(sample[half:], centre, project)
    apart = np.stack([code ^ encode(other, centre, project) for other in partners(sample[half:])])
    return centre, project, table_masks(rows, project.shape[1], apart)


def _unit(vectors: list, dims: int) -> np.ndarray:
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _linked(block: pd.DataFrame, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (weighted by copies) of each row of a block, and the smallest row number it is joined with."""
    unit = _unit([np.asarray(v, float) for v in block["vector"]], len(block["vector"].iloc[0]))
    near = unit @ unit.T >= MIN_COSINE
    np.fill_diagonal(near, False)
    first, second = block["part"].iloc[0], block["other"].iloc[0]
    if first != second:
        near &= block["own"].to_numpy()[:, None] != block["own"].to_numpy()[None, :]
    a, b = np.nonzero(near)
    code = block["code"].to_numpy(np.int64).view(np.uint64)
    apart = code[a] ^ code[b]
    for mask in masks[: block["tab"].iloc[0]]:
        keep = (apart & mask) != 0
        a, b, apart = a[keep], b[keep], apart[keep]
    links = np.bincount(b, block["copies"].to_numpy()[a], len(block)).astype(np.int64)
    label = np.arange(len(block))
    while len(a):
        new = label.copy()
        np.minimum.at(new, a, label[b])
        if (new == label).all():
            break
        label = new
    return links, label


def near_duplicate_vectors(vectors: DataFrame, spark: SparkSession) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    n_links counts the other rows with a cosine of MIN_COSINE or more, component_id is the smallest
    vec_id reachable over links, itself included. Vectors that are null, empty or zero, that hold null or non-finite
    numbers, or whose vec_id is null link with nothing, and vectors of different length never link.
    """
    row = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.col("embedding").cast("array<double>").alias("vector"))
    usable = (F.col("vec_id").isNotNull() & (F.size("vector") > 0)
              & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists("vector", lambda x: x != 0))
    keyed = row.where(F.coalesce(usable, F.lit(False))).withColumn("a", F.xxhash64("vector")).withColumn("b", F.hash("vector"))
    groups = keyed.groupBy("a", "b").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = materialize(keyed.select("vec_id", "a", "b").join(groups, ["a", "b"]).select("vec_id", "first", "copies"),
                          spark, "vector-members")
    heads = members.where("vec_id = first").select("vec_id", "copies").dropDuplicates(["vec_id"])
    distinct = materialize(keyed.select("vec_id", "vector").dropDuplicates(["vec_id"]).join(heads, "vec_id"), spark, "vectors")
    size = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dims")).first()
    if not size["n"]:
        return row.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))

    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()
    centre, project, masks = learn_tables(_unit(list(sample["vector"]), size["dims"]), size["n"])

    @F.pandas_udf("long")
    def coded_as(batch: pd.Series) -> pd.Series:
        return pd.Series(encode(_unit(list(batch), len(centre)), centre, project).view(np.int64))

    coded = materialize(distinct.withColumn("code", coded_as("vector")), spark, "vector-codes")
    tables = F.array(*(F.struct(F.lit(i).alias("tab"), F.lit(int(m.view(np.int64))).alias("mask")) for i, m in enumerate(masks)))
    placed = (coded.select("vec_id", "code", F.size("vector").alias("dims"), F.inline(tables))
              .withColumn("bucket", F.col("code").bitwiseAND(F.col("mask"))).drop("mask"))
    place = ["tab", "bucket", "dims"]
    sizes = materialize(placed.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        *place, "n", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("parts")), spark, "bucket-sizes")
    copied = sizes.agg(F.coalesce(F.sum(F.col("n") * F.col("parts")), F.lit(0)).alias("rows")).first()["rows"]
    # A bucket of several parts is compared part by part: each row goes once to every pair that holds its part.
    dealt = (placed.join(sent_if_small(sizes.drop("n")), place)
             .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("part", F.least("own", "with")).withColumn("other", F.greatest("own", "with")).drop("with", "parts"))
    tasks = max(8, copied // TASK_ROWS)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, block in frame.groupby([*place, "part", "other"], sort=False):
            if len(block) > 1:
                links, label = _linked(block, masks)
                ids = block["vec_id"].to_numpy()
                used = links > 0
                out.append(pd.DataFrame({"vec_id": ids[used], "links": links[used], "joined": ids[label[used]]}))
        return pd.concat(out) if out else pd.DataFrame({"vec_id": [], "links": [], "joined": []}, dtype="int64")

    found = materialize(
        dealt.join(coded.select("vec_id", "vector", "copies"), "vec_id")
        .withColumn("task", F.pmod(F.xxhash64(*place, "part", "other"), F.lit(tasks)))
        .groupBy("task").applyInPandas(compare, "vec_id long, links long, joined long"), spark, "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    part = connected_components(found.select(F.col("vec_id").alias("a"), F.col("joined").alias("b")), spark)
    told = (members.distinct().join(links, "first", "left").join(part.withColumnRenamed("node", "first"), "first", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "first").alias("component_id")))
    return (row.select("vec_id").join(told, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
