"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

A document is the set of its distinct five-word shingles; two documents are
linked when their sets have a Jaccard similarity of 0.75 or more.

1. Every text gets a signature of 64 coordinates. Documents with equal sets
   collapse into one, so exact copies cost nothing later.
2. Each distinct set is posted under its (coordinate, value) pairs. Linked
   sets agree in at least ``MIN_MATCHES`` coordinates, so it is enough to join
   them on their rarest pairs (prefix filtering): pairs that belong to one set
   alone are skipped, and a passage that thousands of documents share sits
   behind the prefix.
3. Sets that meet in a posting form loose groups. A group too large for one
   block is split again by the same join over its full shingle sets, so that
   documents made from one form, alike but not linked, never meet: work grows
   with their number, not with its square.
4. Within a group, blocks of bounded size count the collisions of each pair of
   signatures. Pairs with ``MIN_MATCHES`` or more are compared on full sets, and
   only links that join two clusters are written: a large group of copies
   yields one link per member, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.components import connected_components
from plantstar.llm.hashing import constants, shingle_sets
from plantstar.llm.tables import sent_if_small
from plantstar.session import materialize

SHINGLE_WORDS = 5
#: Linked when 100 * |A and B| >= THRESHOLD * |A or B|.
THRESHOLD = 75
COORDINATES = 64
#: A pair at the threshold agrees in 48 of 64 coordinates on average, with a
#: standard deviation of 3.5; fewer than 35 agree once in 10,000 such pairs.
MIN_MATCHES = 35
#: Documents and shingles compared in one block; larger groups are split.
BLOCK_DOCS = 200
BLOCK_SHINGLES = 1_000_000

_A, _B = constants(COORDINATES, 21), constants(COORDINATES, 22)
_SLOT = np.arange(COORDINATES, dtype=np.uint64)


def _signature(items: np.ndarray) -> np.ndarray:
    """Per coordinate the smallest re-hashed item; the coordinate's number fills the low six bits."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 2048):
        np.minimum(least, (items[at: at + 2048, None] * _A + _B).min(axis=0), out=least)
    return (least & ~np.uint64(63)) | _SLOT


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, others, signatures = [], [], [], []
        for items in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            sizes.append(len(items))
            # Two independent sums identify the set: equal sets, equal keys.
            keys.append((items * (items | np.uint64(1))).sum(dtype=np.uint64))
            others.append((items ^ (items >> np.uint64(29))).sum(dtype=np.uint64))
            signatures.append(_signature(items) if len(items) else np.zeros(0, np.uint64))
        ends = np.cumsum([0] + [len(s) for s in signatures])
        flat = np.concatenate(signatures).view(np.int64) if signatures else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)),
             pa.array(np.array(others, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), BLOCK_DOCS):
            part = batch.slice(first, BLOCK_DOCS)
            items = [i.view(np.int64) for i in shingle_sets(part.column("text"), SHINGLE_WORDS)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(items, pa.list_(pa.int64()))],
                                             names=["doc_id", "items"])


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [_signature(items).tobytes() + items.tobytes() for items in shingle_sets(batch.column("text"), SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("grp"), batch.column("chunk"),
                                          batch.column("chunks"), pa.array(packed, pa.binary())],
                                         names=["doc_id", "grp", "chunk", "chunks", "items"])


def _links(ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], cluster: np.ndarray,
           queries: np.ndarray) -> list[tuple[int, int]]:
    """Links between different clusters that involve a query row; clusters linked on the way count as one."""
    up = {c: c for c in cluster.tolist()}

    def top(c: int) -> int:
        while up[c] != c:
            up[c] = up[up[c]]
            c = up[c]
        return c

    if len(up) < 2:
        return []
    out = []
    for i in queries.tolist():
        collisions = (signatures == signatures[i]).sum(axis=1)
        for j in np.flatnonzero(collisions >= MIN_MATCHES).tolist():
            a, b = top(int(cluster[i])), top(int(cluster[j]))
            if a == b:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= THRESHOLD * (len(sets[i]) + len(sets[j]) - common):
                up[max(a, b)] = min(a, b)
                out.append((int(ids[i]), int(ids[j])))
    return out


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Links found in the blocks of one bucket; rows with ``query`` are compared with all rows of their block."""
    links: list[tuple[int, int]] = []
    for _, block in frame.groupby(["grp", "chunk", "other"], sort=False):
        block = block.drop_duplicates("doc_id")
        if len(block) > 1:
            packed = [np.frombuffer(x, np.uint64) for x in block["items"]]
            links += _links(block["doc_id"].to_numpy(), np.stack([p[:COORDINATES] for p in packed]),
                            [p[COORDINATES:] for p in packed], block["cluster"].to_numpy(),
                            np.flatnonzero(block["query"].to_numpy()))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _blocks(rows: DataFrame) -> DataFrame:
    """Compare blocks, many small ones to a task; needs grp, chunk, other, doc_id, cluster, query and items."""
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("grp", "chunk", "other"), F.col("buckets"))).drop("buckets")
    return dealt.groupBy("bucket").applyInPandas(_compare, "a long, b long")


def _buckets(rows: int) -> F.Column:
    return F.lit(max(8, rows // 500)).cast("long")


def near_duplicates(docs: DataFrame, spark: SparkSession) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id`` long, ``text``).

    component_id is the smallest doc_id reachable over links, itself included;
    kept marks the row that stays for its component. Texts without words
    (null, empty, blank) have no shingles and link with nothing. A row without
    doc_id cannot be named by a link: it stays on its own, with a null
    component_id and kept true. Rows that share a doc_id count as one document.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(source.mapInArrow(
        _sign, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"), spark, "signatures")
    named = signed.where("doc_id is not null and n_shingles > 0")
    # Written first, so that the join can spread the copies of one text over many tasks.
    heads = materialize(named.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first")), spark, "heads")
    members = materialize(named.select("doc_id", "set_a", "set_b", "n_shingles").join(
        heads, ["set_a", "set_b", "n_shingles"]).select("doc_id", "first", "n_shingles"), spark, "members")
    firsts = members.where("doc_id = first").select("doc_id").distinct()

    matches = F.lit(MIN_MATCHES)
    met = _loose_groups(named.join(firsts, "doc_id", "left_semi")
                        .select("doc_id", F.col("signature").alias("items"), matches.alias("least"), matches.alias("most")), spark)
    sizes = members.select("doc_id", "n_shingles").distinct()
    links = _confirmed_links(source, _split_groups(source, met.join(sizes, "doc_id"), sizes, spark), spark)
    copies = members.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(copies.union(links), spark)
    return (signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_duplicates(docs: DataFrame, found: DataFrame, spark: SparkSession) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps; of rows that share a kept doc_id, one stays."""
    found = materialize(found.where("doc_id is not null").groupBy("doc_id")
                        .agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1 or not kept"),
                        spark, "duplicates")
    out = docs.join(sent_if_small(found.select(F.col("doc_id").alias("__id"))),
                    docs["doc_id"].cast("long") == F.col("__id"), "left_anti")
    repeated = found.where("kept").select(F.col("doc_id").alias("__id"))
    if repeated.isEmpty():
        return out
    return out.union(docs.join(sent_if_small(repeated), docs["doc_id"].cast("long") == F.col("__id"), "left_semi")
                     .dropDuplicates(["doc_id"]))


def _loose_groups(sets: DataFrame, spark: SparkSession) -> DataFrame:
    """``doc_id, grp`` of the sets that share one of their rarest items with another set.

    ``least`` tells how many ``items`` a set has in common with any set linked to it, and ``most`` how
    many with one that is no smaller. Of two linked sets the smaller one therefore holds a common item
    before its last ``most - 1``, and the other one before its last ``least - 1``, from rare to frequent.
    """
    posted = sets.select("doc_id", "least", "most", F.explode("items").alias("token"))
    common = posted.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = posted.join(common, "token").groupBy("doc_id").agg(
        F.min("least").alias("least"), F.min("most").alias("most"), F.collect_list(F.struct("n", "token")).alias("tokens"))
    prefix = F.slice(F.array_sort("tokens"), F.lit(1), F.size("tokens") - F.col("least") + 1)
    posting = materialize(shared.where(F.size("tokens") >= F.col("least"))
                          .select("doc_id", (F.size("tokens") - F.col("most")).alias("last"),
                                  F.posexplode(F.transform(prefix, lambda t: t["token"])).alias("place", "token"))
                          .select("doc_id", "token", (F.col("place") <= F.col("last")).alias("early")),
                          spark, "postings")
    heads = posting.groupBy("token").agg(F.min("doc_id").alias("head"), F.max("early").alias("met")).where("met")
    met = posting.join(heads, "token").where("doc_id <> head").select(F.col("doc_id").alias("a"),
                                                                     F.col("head").alias("b"))
    return connected_components(met, spark).select(F.col("node").alias("doc_id"), F.col("component").alias("grp"))


def _with_chunks(grouped: DataFrame) -> DataFrame:
    """``grouped`` with the number of blocks that each group takes."""
    sizes = grouped.groupBy("grp").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS),
                                                  F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("chunks"))
    return grouped.join(sizes, "grp").select("doc_id", "grp", "n_shingles", "chunks")


def _split_groups(source: DataFrame, grouped: DataFrame, sizes: DataFrame, spark: SparkSession) -> DataFrame:
    """The groups with their number of blocks, after those of several blocks are split by their full shingle sets."""
    grouped = materialize(_with_chunks(grouped), spark, "loose-groups")
    large = grouped.where("chunks > 1")
    if large.isEmpty():
        return grouped
    sets = (source.join(sent_if_small(large.select("doc_id")), "doc_id").select("doc_id", "text")
            .mapInArrow(_list_sets, "doc_id long, items array<long>"))
    size = F.size("items")
    met = _loose_groups(sets.select("doc_id", "items", F.ceil(size * THRESHOLD / 100).cast("int").alias("least"),
                                    F.ceil(size * (2 * THRESHOLD) / (100 + THRESHOLD)).cast("int").alias("most")), spark)
    return grouped.where("chunks = 1").union(_with_chunks(met.join(sizes, "doc_id")))


def _confirmed_links(source: DataFrame, grouped: DataFrame, spark: SparkSession) -> DataFrame:
    """Links between sets of one loose group, confirmed on the full sets (``a``, ``b``).

    A group that fits one block is compared whole. A larger one is cut into
    chunks that are first clustered on their own; one member of each cluster
    then meets those of other chunks, and at last every document outside the
    group's largest cluster is compared with all documents of the group, so
    no link between two clusters is missed.
    """
    dealt = materialize(grouped.select(
        "doc_id", "grp", "chunks", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).alias("chunk")), spark, "groups")
    rows = dealt.count()
    if not rows:
        return spark.createDataFrame([], "a long, b long")
    sets = materialize(source.join(sent_if_small(dealt), "doc_id").select("doc_id", "grp", "chunk", "chunks", "text").mapInArrow(
        _pack_sets, "doc_id long, grp long, chunk long, chunks long, items binary"), spark, "sets")
    single = sets.select("doc_id", "grp", "chunk", F.lit(0).cast("long").alias("other"),
                         F.col("doc_id").alias("cluster"), F.lit(True).alias("query"), "items",
                         _buckets(rows).alias("buckets"))
    links = materialize(_blocks(single), spark, "links")
    large = sets.where("chunks > 1")
    if large.isEmpty():
        return links

    def clustered(found: DataFrame) -> DataFrame:
        part = connected_components(found, spark).withColumnRenamed("node", "doc_id")
        return large.join(part, "doc_id", "left").withColumn("cluster", F.coalesce("component", "doc_id"))

    heads = clustered(links).where("doc_id = cluster")
    many = heads.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).alias("parts"))
    links = links.union(materialize(_blocks(heads.join(many, "grp").select(
        "doc_id", "grp", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")).alias("chunk"),
        F.lit(0).cast("long").alias("other"), "cluster", F.lit(True).alias("query"), "items",
        _buckets(rows).alias("buckets"))), spark, "links"))

    now = materialize(clustered(links).select("doc_id", "grp", "chunk", "chunks", "cluster"), spark, "clusters")
    largest = (now.groupBy("grp", "cluster").count().groupBy("grp")
               .agg(F.max(F.struct("count", "cluster"))["cluster"].alias("main")))
    outside = now.join(largest, "grp").where("cluster <> main")
    parts = outside.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).alias("parts"))
    items = large.select("doc_id", "items")
    every = (now.join(parts, "grp").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("doc_id", "grp", "chunk", "other", "cluster", F.lit(False).alias("query")))
    asked = (outside.join(parts, "grp").withColumn("other", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("parts")))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
             .select("doc_id", "grp", "chunk", "other", "cluster", F.lit(True).alias("query")))
    # A document is copied for every block that it meets; the tasks have to share out the copies.
    copied = (now.join(parts, "grp").select("parts").union(outside.join(parts, "grp").select("chunks"))
              .agg(F.coalesce(F.sum("parts"), F.lit(0)).alias("rows")).first()["rows"])
    met = asked.union(every).groupBy("doc_id", "grp", "chunk", "other", "cluster").agg(F.max("query").alias("query"))
    return links.union(materialize(_blocks(met.join(items, "doc_id").withColumn("buckets", _buckets(copied))),
                                   spark, "links"))
