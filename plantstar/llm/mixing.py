"""Mixing sources to target weights by iterative proportional fitting.

The corpus is summed into cells of (source, language, topic). Raking scales the cells'
token weights until the totals of every source, language and topic meet their
targets. A cell never gives more tokens than it has: the others of its source,
language and topic make up for it in the next round. A cell's weight over its
tokens is the probability with which its documents are sampled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.grams import text_key, text_of
from plantstar.session import materialize

MARGINS = ("source", "lang", "topic")
#: Target shares are the present shares to this power: below 1 small groups gain, 1 keeps the present mix.
POWERS = {"source": 0.8, "lang": 0.7, "topic": 0.8}
#: Share of all tokens that the sample should hold.
SAMPLE_SHARE = 0.5
TOLERANCE, MAX_ROUNDS = 0.01, 50
SEED = 20240601

#: Topics by what a text holds; the first pattern that matches counts, and the rest is prose.
TOPICS = (
    ("licensing", r"(?i)licen[cs]ed? |all rights reserved|copyright"),
    ("configuration", r"(?i)(?:password|secret|token|api_?key) ?[:=]|AKIA[A-Z0-9]{16}"),
    ("contact", r"[0-9]{3}-[0-9]{4}|[0-9]\.[0-9]{1,3}\.[0-9]|[a-z0-9]@[a-z0-9]|[0-9]{13}"),
    ("markup", r"[%*#&$|!<>{}]{2}"),
)


def describe(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """The columns that mixing needs: ``doc_id, source, lang, topic, n_tokens, draw``.

    With ``whole_rows`` the struct ``row`` holds all columns of ``docs`` as well.
    Nulls in source or language form a group of their own. Tokens are white-space separated words.
    ``draw`` is a pseudo-random number from 0 to 1 that depends on the id and the text only.
    """
    topic = F
    for name, pattern in TOPICS:
        topic = topic.when(text_of().rlike(pattern), name)
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), text_key(), F.lit(SEED)), F.lit(1 << 40)) / (1 << 40)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *group_columns(topic.otherwise("prose")),
                       F.regexp_count(text_of(), F.lit(r"\S+")).cast("long").alias("n_tokens"), draw.alias("draw"),
                       *([F.struct(*(docs[c] for c in docs.columns)).alias("row")] if whole_rows else []))


def group_columns(topic: Column) -> list[Column]:
    return [*(F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in ("source", "lang")), topic.alias("topic")]


def present_targets(cells: DataFrame, powers: dict[str, float] = POWERS) -> DataFrame:
    """``margin, value, weight``: the present tokens of each group to the power given for its margin."""
    parts = [cells.groupBy(F.lit(m).alias("margin"), F.col(m).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(powers[m])).alias("weight"))
             for m in MARGINS]
    return reduce(DataFrame.unionByName, parts)


def with_targets(cells: DataFrame, targets: DataFrame | None = None, share: float = SAMPLE_SHARE) -> DataFrame:
    """``cells`` with the tokens (``goal_<margin>``) that each group of each margin should give to the sample.

    ``targets`` has ``margin`` (source, lang or topic), ``value`` and ``weight``; weights count relative to the others of their margin that
    the corpus has. A margin that isn't mentioned keeps its present shares, and a group missing in a mentioned one gives nothing.
    """
    total = F.lit(cells.agg(F.coalesce(F.sum("tokens"), F.lit(0.0))).first()[0] * share)
    targets = present_targets(cells) if targets is None else targets
    for margin in MARGINS:
        given = targets.where(F.col("margin") == margin).groupBy(F.col("value").alias(margin)).agg(F.sum("weight").cast("double").alias("w"))
        sums = cells.groupBy(margin).agg(F.sum("tokens").alias("w"))
        found = sums if given.isEmpty() else sums.select(margin).join(given, margin, "left").withColumn("w", F.coalesce("w", F.lit(0.0)))
        scale = found.agg(F.sum("w")).first()[0] or 1.0
        cells = cells.join(found.select(margin, (F.col("w") / scale * total).alias(f"goal_{margin}")), margin)
    return cells


def rake(cells: DataFrame, spark: SparkSession) -> DataFrame:
    """Fit ``cells`` (the margins, ``tokens`` and goals) to the goals; adds ``weight`` (tokens to sample) and ``rate``.

    Ends when every group is within TOLERANCE of its goal, or when a round brings the farthest one hardly
    closer: then the cells' own sizes put some goals out of reach, and :func:`gaps` tells which.
    """
    fitted, last = cells.withColumn("weight", F.col("tokens").cast("double")), float("inf")
    for _ in range(MAX_ROUNDS):
        fitted = fitted.withColumn("off", F.lit(0.0))
        for margin in MARGINS:
            step = F.when(F.col("now") > 0, F.col(f"goal_{margin}") / F.col("now")).otherwise(1.0)
            fitted = (fitted.join(fitted.groupBy(margin).agg(F.sum("weight").alias("now")), margin)
                      .withColumns({"weight": F.least("tokens", F.col("weight") * step),
                                    "off": F.greatest("off", F.abs(step - 1))}).drop("now"))
        fitted = materialize(fitted, spark, "mixture")
        off = fitted.agg(F.max("off")).first()[0] or 0.0
        if off <= TOLERANCE or off > 0.9 * last:
            break
        last = off
    return fitted.select(*MARGINS, "tokens", "weight", *(f"goal_{m}" for m in MARGINS),
                         F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0).alias("rate"))


def gaps(fitted: DataFrame) -> DataFrame:
    """``margin, value, goal, weight, gap`` of every group: the tokens it should give, those it will give, and what is missing."""
    parts = [fitted.groupBy(F.lit(m).alias("margin"), F.col(m).alias("value"))
             .agg(F.first(f"goal_{m}").alias("goal"), F.sum("weight").alias("weight")) for m in MARGINS]
    return reduce(DataFrame.unionByName, parts).withColumn("gap", F.col("goal") - F.col("weight"))


def mixture(described: DataFrame, spark: SparkSession, targets: DataFrame | None = None) -> DataFrame:
    """Sampling rate of each (source, language, topic) of documents given by ``describe``.

    ``targets`` are those of :func:`with_targets`; without them small groups gain (see POWERS). Empty texts have no tokens: they
    weigh nothing and go with their group, or always stay if it has no tokens. Repeated rows count as often as they occur, and an empty table gives no rates.
    """
    cells = materialize(described.groupBy(*MARGINS).agg(F.sum("n_tokens").cast("double").alias("tokens")), spark, "cells")
    return rake(materialize(with_targets(cells, targets), spark, "goals"), spark)


def sample(described: DataFrame, rates: DataFrame) -> DataFrame:
    """``described`` with ``rate`` and ``sampled``: whether the document's draw falls below its group's rate."""
    return (described.join(rates.select(*MARGINS, "rate"), list(MARGINS))
            .withColumn("sampled", F.col("draw") < F.col("rate")))
