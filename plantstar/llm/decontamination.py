"""Benchmark items in documents, also with other names, numbers and units.

Texts are canonicalised into templates: a number, a unit after a number and a
capitalised word inside a sentence become typed placeholders. Windows of eight
template words of all documents are hash-joined with those of the benchmark. A
document that matches an item is then aligned with it word by word: the slots must
be filled consistently, so that each value of the item always stands for the same
value in the document, and different names or units for different ones (numbers may coincide by chance). A copied question passes, a re-parameterised one too, and
unrelated texts with the same frame don't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstar.llm.grams import bind, gram_hashes, text_key, text_of, words_of
from plantstar.llm.tables import sent_if_small
from plantstar.session import materialize

WINDOW = 8
#: Words of a window that are no placeholders; windows with fewer are left out of the index.
MIN_LITERAL = 4
#: Share of an item's windows that a document must hold.
MIN_SHARE = 0.3

#: Placeholder signs, from the code points that Unicode leaves to private use.
_NUMBER, _UNIT, _NAME, _END = map(chr, range(0xE001, 0xE005))
UNITS = ("mm|cm|m|km|miles?|inch(?:es)?|f(?:ee|oo)t|mg|g|kg|pounds?|ml|l|lit(?:er|re)s?|seconds?|minutes?|hours?|days?|"
         "weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?")


def tokens(text: Column) -> Column:
    """Lower-cased words; a slot is its placeholder sign followed by its value."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll}0-9,;] )\p{Lu}\p{Ll}+", _NAME + "$0")
    counted = F.regexp_replace(named, "[0-9]+", f" {_NUMBER}$0 ")
    measured = F.regexp_replace(counted, f"({_NUMBER}[0-9]+ ) ?({UNITS})(?![\\p{{L}}])", f"$1{_UNIT}$2 ")
    return words_of(F.lower(measured), f"[^\\p{{L}}\\p{{N}}{_NUMBER}{_UNIT}{_NAME}]+")


def _is_slot(word: Column) -> Column:
    return (word >= _NUMBER) & (word < _END)


def _template(words: Column) -> Column:
    return F.transform(words, lambda w: F.when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w))


def _plain(words: Column) -> Column:
    """The words with their values but without placeholder signs, alike wherever in a sentence they stand."""
    return F.transform(words, lambda w: F.translate(w, _NUMBER + _UNIT + _NAME, ""))


def _placed(hashes: Column) -> Column:
    return F.transform(hashes, lambda h, i: F.struct(i.alias("at"), h.alias("hash")))


def _lookups(words: Column, lengths: list[int]) -> Column:
    """``at, hash`` of all windows of a document, and of its plain words' windows of the given lengths.

    A window that begins with a name also counts with that word as it is: an item's first word is capitalised
    but no name, and looks like one when the item is quoted inside a sentence.
    """
    def led(template: Column, plain: Column) -> Column:
        whole = F.greatest(F.size(plain) - (WINDOW - 1), F.lit(0))
        begun = F.transform(F.slice(plain, F.lit(1), whole), lambda w, i: F.struct(i.alias("at"), F.when(
            F.get(template, i) == _NAME, F.get(F.get(gram_hashes(F.concat(F.array(w), F.slice(template, i + 2, WINDOW - 1)), WINDOW),
                                                     F.lit(0)), F.lit(0))).alias("hash")))
        return F.filter(begun, lambda w: w["hash"].isNotNull())

    def all_of(template: Column, plain: Column) -> Column:
        found = [_placed(gram_hashes(template, WINDOW)[0]), led(template, plain)]
        if lengths:
            exact = gram_hashes(plain, *lengths)
            # A single word is no quotation: it has to be the whole document.
            found += [_placed(exact[i] if k > 1 else F.when(F.size(plain) == 1, exact[i]).otherwise(F.slice(exact[i], 1, 0)))
                      for i, k in enumerate(lengths)]
        return F.concat(*found)

    return bind(_template(words), lambda t: bind(_plain(words), lambda p: all_of(t, p)))


def _index(items: DataFrame) -> DataFrame:
    """``hash, item_id, place, windows, exact``.

    An item without a usable window is found by its first words with their values (up to WINDOW; ``exact`` is
    their number, otherwise null).
    """
    literal = F.transform("words", lambda w, i: F.size(F.filter(F.slice("words", i + 1, WINDOW), lambda x: ~_is_slot(x))))
    listed = (items.where(F.size("words") > 0).withColumn("hashes", gram_hashes(_template(F.col("words")), WINDOW)[0])
              .withColumn("literal", literal)
              .withColumn("usable", F.filter(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))),
                                             lambda w: F.get("literal", w["place"]) >= MIN_LITERAL)))
    windows = listed.select("item_id", F.size("usable").alias("windows"), F.lit(None).cast("int").alias("exact"), F.inline("usable"))
    length = F.least(F.size("words"), F.lit(WINDOW))
    begun = gram_hashes(_plain(F.slice("words", 1, WINDOW)), *range(1, WINDOW + 1))
    short = listed.where(F.size("usable") == 0).select(
        "item_id", F.lit(1).alias("windows"), length.alias("exact"), F.get(F.get(begun, length - 1), F.lit(0)).alias("hash"),
        F.lit(0).alias("place"))
    return windows.unionByName(short).select("hash", "item_id", "place", "windows", "exact")


def find_leaks(docs: DataFrame, benchmark: DataFrame, spark: SparkSession) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. Returns ``doc_id``,
    ``text_key`` (a hash of the text), ``item_id``, ``share`` (of the item's windows), ``start``
    (word where the item would begin) and ``changed_slots`` (values that differ from the item's). An
    item of fewer than eight words, or of hardly any words but slots, is found where all its words stand
    with the same values, and an item of one word where it is the whole document. Null and empty texts hold nothing and are held by nothing; items that share an
    item_id count as one.
    """
    items = materialize(benchmark.select("item_id", tokens(text_of()).alias("words")).distinct(), spark, "items")
    index = materialize(_index(items).distinct(), spark, "item-windows")
    # At most WINDOW numbers.
    lengths = sorted(r["exact"] for r in index.where("exact is not null").select("exact").distinct().collect())
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"),
                        tokens(text_of()).alias("words"))
    hits = (keyed.select("doc_id", "text_key", F.inline(_lookups(F.col("words"), lengths)))
            .join(sent_if_small(index), "hash")
            .groupBy("doc_id", "text_key", "item_id", (F.col("at") - F.col("place")).alias("start"))
            .agg(F.countDistinct("place").alias("n"), F.max(F.col("exact").isNotNull()).alias("exact"),
                 F.max("windows").alias("windows"))
            .withColumn("share", F.least(F.col("n") / F.col("windows"), F.lit(1.0)))
            .where(F.col("share") >= MIN_SHARE).select("doc_id", "text_key", "item_id", "start", "share", "exact"))
    hits = materialize(hits, spark, "leak-candidates")
    asked = sent_if_small(materialize(hits.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k")).distinct(),
                                      spark, "leak-documents"))
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
             .join(asked, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
             .select("d", "k", tokens(text_of()).alias("held")).dropDuplicates(["d", "k"]))

    def slots(both: Column) -> Column:
        return F.filter(both, lambda p: _is_slot(p["item"]) & (F.substring(p["item"], 1, 1) == F.substring(p["doc"], 1, 1)))

    def one_to_one(pairs: Column | str, side: str) -> Column:
        return F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p[side])))

    aligned = F.transform("words", lambda w, i: F.struct(
        w.alias("item"), F.when(F.col("start") + i >= 0, F.get("held", F.col("start") + i)).alias("doc")))
    judged = (hits.join(texts, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
              .join(items, "item_id").withColumn("pairs", F.array_distinct(slots(aligned))))
    same = F.slice(_plain(F.col("held")), F.col("start") + 1, F.size("words")) == _plain(F.col("words"))
    return (judged.where(~F.col("exact") | F.when(F.col("start") >= 0, same).otherwise(False))
            .where(one_to_one("pairs", "item"))
            .where(one_to_one(F.filter("pairs", lambda p: F.substring(p["item"], 1, 1) != _NUMBER), "doc"))
            .groupBy("doc_id", "text_key", "item_id")
            .agg(F.max(F.struct("share", "start", F.size(F.filter("pairs", lambda p: p["item"] != p["doc"]))
                                .alias("changed_slots"))).alias("best"))
            .select("doc_id", "text_key", "item_id", "best.*"))


def drop_leaks(docs: DataFrame, found: DataFrame, spark: SparkSession) -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` found no benchmark item."""
    leaks = materialize(found.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct(), spark,
                        "leaks")
    return docs.join(sent_if_small(leaks), docs["doc_id"].cast("long").eqNullSafe(F.col("__id"))
                     & (text_key() == F.col("__key")), "left_anti")
