"""Jobs over the text tables: each takes a session and the folder of the tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm import lm_scoring, mixing, secrets, toxicity
from plantstar.llm.decontamination import find_leaks
from plantstar.llm.licenses import find_licenses
from plantstar.llm.minhash_dedup import near_duplicates
from plantstar.llm.nearest_vectors import nearest_vectors
from plantstar.llm.page_text import extract_text
from plantstar.llm.periodic_runs import collapse_runs
from plantstar.llm.token_counts import count_tokens
from plantstar.llm.vector_dedup import near_duplicate_vectors
from plantstar.session import materialize

#: Texts with more tokens do not fit the training context.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingle sets are at least 75 % alike and mark the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"), spark)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a classifier that never saw the held-out fifth of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~toxicity.in_fold("doc_id")), spark)
    scored = toxicity.score(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)
    return scored.select("doc_id", toxicity.in_fold("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the word-level tokenizer in TOKENIZER_DIR, and whether it fits the context."""
    counted = count_tokens(_table(spark, folder, "documents"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document and tell live-looking ones from examples that many sources copied."""
    found = secrets.find_secrets(_table(spark, folder, "documents"), spark)

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(kind) for kind, *_ in secrets.PATTERNS),
        F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"),
        secrets.spans_text(F.array_sort(F.concat("base", "owned"))).alias("spans"), "n_live", "n_copied")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find license phrases and copied license notices in every document."""
    found = find_licenses(_table(spark, folder, "documents"), spark)

    def labels(*lists: str) -> Column:
        every = F.concat(*(F.transform(c, lambda p: p["label"]) for c in lists))
        return F.array_join(F.array_sort(F.array_distinct(every)), ",")

    starts = F.transform("places", lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("places").alias("base_labels"),
        labels("places", "notices").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))).alias("score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that hold benchmark items, copied or re-parameterised."""
    found = find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), spark)
    return found.drop("text_key")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample half of the corpus so that sources, languages and topics come closer to even shares."""
    described = materialize(mixing.describe(_table(spark, folder, "documents")), spark, "described")
    return mixing.sample(described, mixing.mixture(described, spark)).drop("draw")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_text(_table(spark, folder, "pages"), spark)


def quality_by_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by how much more it reads like documents labelled good than like the rest."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    good = labels.where((F.col("quality") == 1) & ~toxicity.in_fold("doc_id"))
    return lm_scoring.score_trained(lm_scoring.train(docs, good, spark))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine of 0.9 or more and mark the one to keep."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), spark)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Runs of periodic words in every document: their number, the one with most periods, and digests of runs and rest.

    Of runs with equally many periods the first counts, then the shortest. Digests tell whether two
    versions of a document differ without keeping their texts.
    """
    found = collapse_runs(docs)
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.*", F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, as a spot check of what lies close together."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, spark)
