"""Secrets in texts, told apart by how widely a corpus shares them.

Fixed patterns find credentials by their form. Beyond those, every long token whose
letters and digits alternate as in random strings is a candidate, but for links. Candidates are hashed and
counted over the whole corpus by distinct documents and distinct owners: a value that many owners or many
documents hold is an example copied from a manual, one of few documents of a single owner looks live. Live
tokens that no pattern covers are reported as kind ``owned``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.grams import bind, text_key, text_of
from plantstar.session import materialize

#: Kind, pattern, capture group and least length of that group. The order ranks spans with the same start.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
_SIGN = "[A-Za-z0-9+/_-]"


def _switches(pair: str, times: int) -> str:
    """Looks ahead for so many places in a token where ``pair`` matches; reads each sign once."""
    return f"(?=(?:(?:(?!{pair}){_SIGN})*+(?:{pair})){{{times}}})"


#: Links, which are passed over, and (as group 1) tokens of 20 or more signs that switch between small letters,
#: capitals and digits. Words, also joined by hyphens or slashes, and dates hardly do.
TOKEN = (r"[A-Za-z][A-Za-z0-9+.-]*://\S+|(" + f"(?<!{_SIGN})" + _switches("[A-Za-z][0-9]|[0-9][A-Za-z]", 2)
         + _switches("[a-z][A-Z0-9]|[0-9][A-Za-z]|[A-Z][0-9]", 4) + _SIGN + "{20,})")
#: A value that more owners or more documents hold is a copied example.
MAX_OWNERS, MAX_DOCUMENTS = 2, 10
MASK = "[SECRET]"

_SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:bigint>>"


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of all non-overlapping matches whose ``group`` has ``least`` characters.

    The text between matches and the matches themselves add up to each
    match's position, counted in code points.
    """
    start = {"start": "int", "rank": "int", "kind": "string", "end": "int", "value": "bigint"}
    none = F.array().cast(_SPAN)

    def walk(gaps: Column) -> Column:
        hits = F.arrays_zip(F.transform(F.slice(gaps, 1, F.size(gaps) - 1), lambda g: F.length(g)).alias("gap"),
                            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

        def add(state: Column, h: Column) -> Column:
            begin = state["at"] + h["gap"]
            end = begin + F.length(h["hit"])
            values = (begin, F.lit(rank), F.lit(kind), end, F.xxhash64(h["part"]))
            span = F.struct(*(v.cast(t).alias(n) for v, (n, t) in zip(values, start.items(), strict=True)))
            return F.struct(end.cast("int").alias("at"),
                            F.when(F.length(h["part"]) >= least, F.concat(state["out"], F.array(span)))
                            .otherwise(state["out"]).alias("out"))

        return F.aggregate(hits, F.struct(F.lit(0).alias("at"), none.alias("out")), add, lambda s: s["out"])

    return F.when(text.rlike(pattern), bind(F.split(text, pattern, -1), walk)).otherwise(none)


def find_secrets(docs: DataFrame, spark: SparkSession, owner: str = "source") -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text`` and the column named by ``owner``).

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``base`` (the spans that
    the patterns find), ``owned`` (live tokens beyond those), ``n_live`` and
    ``n_copied`` (pattern spans whose value few or many owners and documents hold). Spans are
    sorted by start, then by the order of PATTERNS; ends are exclusive. Null and
    empty texts hold no secrets; a null owner counts as one owner of its own.
    """
    text = text_of()
    base = F.array_sort(F.concat(*(_spans(text, k, r, p, g, n) for r, (k, p, g, n) in enumerate(PATTERNS))))
    tokens = _spans(text, "owned", len(PATTERNS), TOKEN, 1, 20)
    found = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                         text_key().alias("text_key"), F.col(owner).cast("string").alias("owner"),
                         base.alias("base"), tokens.alias("tokens"))
             .withColumn("tokens", F.filter("tokens", lambda t: ~F.exists(
                 "base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))))
    found = materialize(found, spark, "secrets")
    spans = found.select("row", "doc_id", "text_key", "owner", F.explode(F.concat("base", "tokens")).alias("span"))
    held = (spans.select(F.col("span.value").alias("value"), "owner", "doc_id", "text_key").distinct()
            .groupBy("value", "owner").count().groupBy("value")
            .agg(F.count(F.lit(1)).alias("owners"), F.sum("count").alias("documents")))
    live, owned = (F.col("owners") <= MAX_OWNERS) & (F.col("documents") <= MAX_DOCUMENTS), F.col("span.kind") == "owned"
    judged = (spans.withColumn("value", F.col("span.value")).join(held, "value")
              .groupBy("row").agg(
                  F.count(F.when(~owned & live, 1)).alias("n_live"), F.count(F.when(~owned & ~live, 1)).alias("n_copied"),
                  F.array_sort(F.collect_list(F.when(owned & live, F.col("span")))).alias("owned")))
    return (found.select("row", "doc_id", "text_key", "base").join(judged, "row", "left")
            .select("doc_id", "text_key", "base", F.coalesce("owned", F.array().cast(_SPAN)).alias("owned"),
                    F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied")))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every span of ``found`` replaced by MASK in ``text``; all rows and columns stay."""
    held = (found.select("doc_id", "text_key", F.array_sort(F.concat("base", "owned")).alias("spans"))
            .where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
            .select(F.struct("doc_id", "text_key", "spans").alias("__secrets")))

    def cut(state: Column, s: Column) -> Column:
        gap = F.col("text").substr(state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(MASK)))
                        .otherwise(state["out"]).alias("out"))

    masked = F.aggregate(F.col("__secrets.spans"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda s: F.concat(s["out"], F.col("text").substr(s["at"] + 1, F.length("text"))))
    joined = docs.join(held, (docs["doc_id"].cast("long").eqNullSafe(F.col("__secrets.doc_id")))
                       & (text_key() == F.col("__secrets.text_key")), "left")
    text = F.when(F.col("__secrets").isNull(), F.col("text")).otherwise(masked)
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
