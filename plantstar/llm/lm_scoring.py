"""Cross-entropy difference between a target and a background language model.

Both models predict each word of a text from the one before it, with counts of all words and word pairs of the training
texts; pairs back off to words. They share one vocabulary, all words of both sides, and are matched: the background's
counts are scaled to the target's size, so both are smoothed alike. A document's score is the mean over its words of the
target's loss minus the background's: the lower, the more it reads like the target.

Words are white-space separated, A-Z lower-cased. Each word travels once, with the word before it, to the bucket of its
hash, where it meets all its other places: there it is counted, and its losses go back to its document. Buckets grow in number
with the corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.hashing import mix64, slices, word_hashes
from plantstar.llm.tables import sent_if_small
from plantstar.session import materialize

#: Weight of the shorter n-gram's prediction against the counts.
BACKOFF = 4.0
#: Words that meet in one bucket, about; a task holds one bucket at a time.
BUCKET_WORDS = 2_000_000
MIN_BUCKETS = 32
#: A word with more places than this is spread over all buckets by the word before it.
FREQUENT = BUCKET_WORDS // 4

_BACKGROUND, _TARGET, _UNCOUNTED = 0, 1, 2
_HIGH = np.uint64(32)


def train(docs: DataFrame, target_ids: DataFrame, spark: SparkSession) -> DataFrame:
    """Training texts of both models: ``docs`` in ``target_ids`` (``doc_id``) are the target's, the rest the background's."""
    chosen = sent_if_small(materialize(target_ids.select(F.col("doc_id").cast("long").alias("__id"))
                                       .where("__id is not null").distinct(), spark, "target"))
    return docs.join(chosen, docs["doc_id"].cast("long") == F.col("__id"), "left").select(
        docs["doc_id"].cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.when(F.col("__id").isNotNull(), _TARGET).otherwise(_BACKGROUND).alias("side"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of each word on either side."""
    for batch in batches:
        side = np.asarray(batch.column("side"))
        for first, end, data, offsets in slices(batch.column("text")):
            words, sizes = word_hashes(data, offsets)
            found, which = np.unique(words, return_inverse=True)
            own = np.repeat(side[first:end], sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), *(pa.array(np.bincount(which[own == s], minlength=len(found)))
                                                   for s in (_BACKGROUND, _TARGET))], names=["word", "background", "target"])


def _ngrams(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word the word before it, the pair of both, and whether its text begins or ends with it."""
    ends = np.cumsum(sizes)[sizes > 0]
    begins, closes = np.zeros(len(words), bool), np.zeros(len(words), bool)
    begins[ends - sizes[sizes > 0]], closes[ends - 1] = True, True
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[begins] = 0
    return before, (words >> _HIGH << _HIGH) | (before >> _HIGH), begins, closes


def _lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values) if isinstance(values, np.ndarray) else values)


def _flat(table: pa.Table, name: str) -> tuple[pa.Array, np.ndarray]:
    """All values of a list column, and where each row's begin and end."""
    column = table.column(name).combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)


def _score(texts: DataFrame) -> DataFrame:
    """Losses of the ``texts`` (``doc_id, text, side, scored``) under the models that those with a side make up."""
    places = F.col("target") + F.col("background")
    vocabulary = (texts.where(F.col("side") != _UNCOUNTED).select("text", "side")
                  .mapInArrow(_count_words, "word long, background long, target long")
                  .groupBy("word").agg(F.sum("background").alias("background"), F.sum("target").alias("target")))
    # One row for each frequent word and one for all others.
    rows = vocabulary.groupBy(F.when(places > FREQUENT, F.col("word")).alias("word")).agg(
        F.sum("background").alias("background"), F.sum("target").alias("target"), F.count(F.lit(1)).alias("n")).collect()
    frequent = sorted((r["word"] % 2**64, r["background"], r["target"]) for r in rows if r["word"] is not None)
    known = np.array([r[0] for r in frequent], np.uint64)
    known_places = np.array([r[1:] for r in frequent], np.float64).reshape(-1, 2)
    totals = [sum(r[side] for r in rows) for side in ("background", "target")]
    unseen = 1 / max(sum(r["n"] for r in rows), 1)
    scale = (totals[1] / totals[0] if all(totals) else 1.0, 1.0)
    n_buckets = max(MIN_BUCKETS, sum(totals) // BUCKET_WORDS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words of each slice of texts by bucket; one of the slice's rows also lists its documents."""
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            side, scored = np.asarray(batch.column("side")), np.asarray(batch.column("scored"))
            for first, end, data, offsets in slices(batch.column("text")):
                words, sizes = word_hashes(data, offsets)
                before, pairs, begins, closes = _ngrams(words, sizes)
                often = np.isin(words, known)
                bucket = (np.where(often, mix64(words ^ mix64(before)), words) % np.uint64(n_buckets)).astype(np.int32)
                tags = np.repeat(np.arange(end - first) * 16 + side[first:end], sizes) + begins * 8 + closes * 4
                order = np.argsort(bucket, kind="stable")
                bounds = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
                home = part % n_buckets
                docs = np.where(np.arange(n_buckets + 1) > home, end - first, 0)
                rows = pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n_buckets, dtype=np.int32)), pa.array(np.full(n_buckets, part)),
                     _lists(pairs[order].view(np.int64), bounds), _lists(tags[order].astype(np.int32), bounds),
                     _lists(batch.column("doc_id")[first:end], docs),
                     _lists(np.where(scored[first:end], sizes, -1).astype(np.int64), docs)],
                    names=["bucket", "slice", "pairs", "tags", "doc_ids", "sizes"])
                yield rows.filter(pa.array((np.diff(bounds) > 0) | (np.diff(docs) > 0)))
                part += 1

    def predict(table: pa.Table) -> pa.Table:
        """Count the words and pairs of one bucket, and sum each document's losses in it."""
        pairs, bounds = _flat(table, "pairs")
        pairs, tags = pairs.to_numpy().view(np.uint64), _flat(table, "tags")[0].to_numpy()
        side, begins, closes = tags & 3, tags & 8 > 0, tags & 4 > 0
        different, pair = np.unique(pairs, return_inverse=True)
        words, word_of_pair = np.unique(different >> _HIGH, return_inverse=True)
        word = word_of_pair[pair]
        # A frequent word's places lie in many buckets.
        at = np.searchsorted(words, known >> _HIGH)
        here = at < len(words)
        here[here] = words[at[here]] == (known >> _HIGH)[here]
        starts = np.flatnonzero(np.diff(tags >> 4, prepend=-1) | np.isin(np.arange(len(tags)), bounds))
        sums = []
        for s in (_TARGET, _BACKGROUND):
            seen = np.bincount(word[side == s], minlength=len(words)).astype(np.float64)
            seen[at[here]] = known_places[here, s]
            seen *= scale[s]
            both = np.bincount(pair[(side == s) & ~begins], minlength=len(different)) * scale[s]
            alone = (seen + BACKOFF * unseen) / (totals[s] * scale[s] + BACKOFF)
            loss = -np.log(np.where(begins, alone[word], both[pair] + BACKOFF * alone[word]))
            # What the next word's prediction is divided by depends on this word only.
            loss += np.where(closes, 0, np.log(seen + BACKOFF)[word])
            sums.append(np.add.reduceat(loss, starts).astype(np.float32) if len(starts) else np.zeros(0, np.float32))
        cuts = np.searchsorted(starts, bounds)
        return pa.Table.from_arrays(
            [table.column("slice"), _lists((tags[starts] >> 4).astype(np.int32), cuts), *(_lists(x, cuts) for x in sums),
             table.column("doc_ids"), table.column("sizes")],
            names=["slice", "docs", "target", "background", "doc_ids", "sizes"])

    def gather(table: pa.Table) -> pa.Table:
        """Mean losses of the documents of one slice."""
        ids, sizes = _flat(table, "doc_ids")[0], _flat(table, "sizes")[0].to_numpy()
        doc = _flat(table, "docs")[0].to_numpy()
        target, background = (np.bincount(doc, _flat(table, name)[0].to_numpy(), len(sizes)) / np.maximum(sizes, 1)
                              for name in ("target", "background"))
        return pa.Table.from_arrays([ids, *map(pa.array, (sizes, target, background, target - background))],
                                    names=["doc_id", "n_tokens", "target_loss", "background_loss", "score"]
                                    ).filter(pa.array(sizes >= 0))

    dealt = texts.select("doc_id", "text", "side", "scored").mapInArrow(
        deal, "bucket int, slice long, pairs array<long>, tags array<int>, doc_ids array<long>, sizes array<long>")
    losses = dealt.groupBy("bucket").applyInArrow(
        predict, "slice long, docs array<int>, target array<float>, background array<float>, doc_ids array<long>, sizes array<long>")
    return losses.groupBy("slice").applyInArrow(
        gather, "doc_id long, n_tokens long, target_loss double, background_loss double, score double")


def score(docs: DataFrame, trained: DataFrame, spark: SparkSession) -> DataFrame:
    """``doc_id, n_tokens, target_loss, background_loss, score`` of every row of ``docs``; tokens are words.

    ``trained`` comes from :func:`train`. Null and empty texts have no tokens and score 0, between target and background.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.lit(_UNCOUNTED).alias("side"), F.lit(True).alias("scored"))
    return _score(rows.unionByName(trained.withColumn("scored", F.lit(False))))


def score_trained(trained: DataFrame) -> DataFrame:
    """Like :func:`score`, for the training texts themselves: each is counted and scored on one way."""
    return _score(trained.withColumn("scored", F.lit(True)))
