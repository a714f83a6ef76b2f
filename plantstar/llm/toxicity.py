"""Toxicity scores from a character n-gram classifier with naive Bayes feature scaling.

Every labelled text is the set of its character n-grams, hashed into a fixed
number of features. A feature's weight starts from its naive Bayes log-count
ratio (how much more common it is in toxic than in clean texts); a logistic
regression learns on the features scaled by those ratios. The model has a
fixed size, so it travels with the scoring tasks whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from plantstar.llm.hashing import _LOWER, constants, mix64, slices
from plantstar.session import materialize

#: Lengths of the n-grams in UTF-8 bytes; A-Z count as a-z. The longer ones tell whole words apart, which rarer languages need.
NGRAMS = (5, 7, 9)
FEATURE_BITS = 22
#: At most this many labelled texts are used for learning (those with the smallest hash of their id).
SAMPLE_ROWS = 30_000
#: A feature counts if its log-count ratio is this far from even, and this many of its standard errors.
MIN_RATIO, MIN_ERRORS = 1.5, 3.0

_FACTOR = constants(max(NGRAMS), 31)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(data: np.ndarray, size: int) -> np.ndarray:
    """Feature number of the n-gram of ``size`` bytes that starts at each byte."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    code = _LOWER[data].astype(np.uint64)
    rolled = np.zeros(n, np.uint64)
    for j in range(size):
        rolled += code[j: j + n] * _FACTOR[j]
    return (mix64(rolled) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for _, _, data, offsets in slices(column):
        found = [(n, _features(data, n)) for n in NGRAMS]
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            yield np.unique(np.concatenate([f[a: max(a, b - n + 1)] for n, f in found]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of one task hold each feature, and how many toxic ones."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for batch in batches:
        for held, toxic in zip(_sets(batch.column("text")), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic, held] += 1
    used = np.flatnonzero(counts.any(axis=0))
    for at in range(0, len(used), 100_000):
        part = used[at: at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[:, part].sum(axis=0, dtype=np.int32)),
                                          pa.array(counts[1, part])], names=["feature", "n", "t"])


def _logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, y: np.ndarray, n_columns: int,
              penalty: float = 1e-4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by accelerated gradient steps."""
    n = len(y)
    w = look = np.zeros(n_columns + 1)
    squares = np.bincount(rows, values ** 2, n) + 1
    step = 4 / max(squares.max(), 1.0)
    for k in range(rounds):
        margin = np.bincount(rows, values * look[columns], n) + look[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y
        slope = np.append(np.bincount(columns, values * error[rows], n_columns), error.sum()) / n
        slope[:-1] += penalty * look[:-1]
        new = look - step * slope
        look = new + k / (k + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, spark: SparkSession) -> ToxicityModel:
    """Learn from the rows of ``labels`` (``doc_id, toxic``) and their texts in ``docs`` (``doc_id, text``).

    Rows without an id or a label teach nothing. Without labelled rows of both
    kinds the model has no features and scores every text by the share of
    toxic labels (0 without any label).
    """
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    # The sample has at most SAMPLE_ROWS rows of two numbers.
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
             .join(F.broadcast(materialize(known, spark, "toxicity-sample")), "doc_id").select("text", "toxic"))
    # Texts take less room than their features, which are worked out once to count and once to learn.
    texts = materialize(texts, spark, "toxicity-texts")
    totals = texts.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("t")).first()
    toxic, clean = totals["t"], totals["n"] - totals["t"]
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 30.0 if toxic else -30.0)
    in_toxic, in_clean = F.col("t") + 0.5, F.col("n") - F.col("t") + 0.5
    ratio, error = F.log(in_toxic / (toxic + 1) / (in_clean / (clean + 1))), F.sqrt(1 / in_toxic + 1 / in_clean)
    chosen = (texts.mapInArrow(_count, "feature int, n int, t int")
              .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
              .where(F.abs(ratio) >= F.greatest(F.lit(MIN_RATIO), MIN_ERRORS * error)).withColumn("ratio", ratio))
    # At most 2 ** FEATURE_BITS rows of two numbers.
    table = chosen.select("feature", "ratio").orderBy("feature").toPandas()
    features, ratios = table["feature"].to_numpy(np.int64), table["ratio"].to_numpy(float)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << FEATURE_BITS, -1, np.int32)
        place[features] = np.arange(len(features))
        for batch in batches:
            lists = [place[x][place[x] >= 0].tobytes() for x in _sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(lists, pa.binary())],
                                             names=["toxic", "columns"])

    sample = texts.mapInArrow(pick, "toxic int, columns binary").toPandas()
    lists = [np.frombuffer(x, np.int32) for x in sample["columns"]]
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    columns = np.concatenate(lists) if lists else np.zeros(0, np.int32)
    weights, intercept = _logistic(rows, columns, ratios[columns], sample["toxic"].to_numpy(float), len(ratios))
    return ToxicityModel(features, weights * ratios, intercept)


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` (``text`` and more) with a new ``column`` from 0 (clean) to 1 (toxic).

    Null and empty texts get the model's score of a text without features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[model.features] = model.weights
        for batch in batches:
            margins = []
            for _, _, data, offsets in slices(batch.column("text")):
                held = []
                for n in NGRAMS:
                    found = _features(data, n)
                    at = np.flatnonzero(table[found])
                    row = np.searchsorted(offsets, at, side="right") - 1
                    inside = at + n <= offsets[row + 1]
                    held.append((row[inside] << FEATURE_BITS) | found[at[inside]])
                # Each feature counts once per text.
                pairs = np.unique(np.concatenate(held))
                margins.append(np.bincount(pairs >> FEATURE_BITS, table[pairs & ((1 << FEATURE_BITS) - 1)],
                                           len(offsets) - 1))
            margin = np.concatenate(margins) if margins else np.zeros(0)
            scores = 1 / (1 + np.exp(-np.clip(margin + model.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def in_fold(column: str) -> F.Column:
    """True for the fifth of the ids that is held out from learning."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % 5 == 0
