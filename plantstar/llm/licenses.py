"""License texts in documents, found by diagonal voting.

All rolling word k-grams of the documents are joined with the k-grams of the
license templates. A hit at document word ``d`` and template word ``t`` votes for the
diagonal ``d - t``: the words of one copy vote for the same diagonal, and a
word added or left out moves the rest to a neighbouring one. Neighbouring
diagonals are merged, and a span counts when enough of its template is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from plantstar.llm.grams import gram_hashes, text_key, text_of, words_of

#: Short phrases that name a license; every place counts, and all words must be there.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Passages of license notices; parts of them count too.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
           "of the Software",
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
              "the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc": "This work is licensed under a Creative Commons Attribution International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
}
PHRASE_GRAM, NOTICE_GRAM = 2, 4
#: Diagonals at most this far apart belong to one copy.
MAX_SHIFT = 3
#: Share of a notice's k-grams that makes a copy.
MIN_SHARE = 0.5

#: Signs between words: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _templates(spark: SparkSession) -> DataFrame:
    """``hash, template, label, gram, place, votes``: one row per k-gram of each template."""
    rows = [(f"phrase {p}", label, p, PHRASE_GRAM) for p, label in PHRASES.items()]
    rows += [(f"notice {label}", label, text, NOTICE_GRAM) for label, text in NOTICES.items()]
    table = spark.createDataFrame(rows, "template string, label string, text string, gram int")
    words = words_of(F.translate("text", _UPPER, _LOWER), SEPARATORS)
    grams = gram_hashes(words, PHRASE_GRAM, NOTICE_GRAM)
    return (table.withColumn("grams", F.when(F.col("gram") == PHRASE_GRAM, grams[0]).otherwise(grams[1]))
            .select("template", "label", "gram", F.size("grams").alias("votes"), F.posexplode("grams"))
            .withColumnsRenamed({"pos": "place", "col": "hash"}))


def find_licenses(docs: DataFrame, spark: SparkSession) -> DataFrame:
    """Licenses of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``places`` (phrase places as sorted structs of
    ``start, label``), ``notices`` (structs of ``start, end, label, share`` per copied notice). Words count
    from 0, ends are exclusive. Null, empty and wordless texts have no words and no
    licenses.
    """
    text = text_of()
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), text.alias("text"))
    grams = gram_hashes(words_of(F.translate("text", _UPPER, _LOWER), SEPARATORS), PHRASE_GRAM, NOTICE_GRAM)
    # The templates are fixed text: a few hundred rows.
    hits = (keyed.select("doc_id", "text_key", F.explode(grams).alias("list"))
            .select("doc_id", "text_key", F.posexplode("list").alias("at", "hash"))
            .join(F.broadcast(_templates(spark)), "hash"))
    # Repeated rows vote once.
    diagonals = (hits.groupBy("doc_id", "text_key", "template", "label", "gram", "votes",
                              (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.count_distinct("at").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")))
    # All words of a phrase lie on one diagonal, so phrases allow no shift; a notice's copy may span several diagonals.
    phrase = F.col("gram") == PHRASE_GRAM
    near = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(near) > F.when(phrase, 0).otherwise(MAX_SHIFT)
    copies = (diagonals.withColumn("new", apart.cast("int"))
              .withColumn("copy", F.coalesce(F.sum("new").over(near), F.lit(0)))
              .groupBy("doc_id", "text_key", "template", "label", "gram", "votes", "copy")
              .agg(F.sum("n").alias("n"), F.min("first").alias("start"), F.max("last").alias("last"))
              .withColumn("share", F.least(F.col("n") / F.col("votes"), F.lit(1.0)))
              .where(F.col("share") >= F.when(phrase, 1.0).otherwise(MIN_SHARE)))
    start = F.col("start").cast("long").alias("start")
    end = (F.col("last") + F.col("gram")).cast("long").alias("end")
    named = (copies.groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("k"))
             .agg(F.array_sort(F.collect_list(F.when(phrase, F.struct(start, "label")))).alias("places"),
                  F.array_sort(F.collect_list(F.when(~phrase, F.struct(start, end, "label", "share")))).alias("notices")))
    counted = keyed.select("doc_id", "text_key", F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
                           .cast("long").alias("n_words"))
    return (counted.join(named, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left")
            .select("doc_id", "n_words",
                    F.coalesce("places", F.array().cast("array<struct<start:bigint,label:string>>")).alias("places"),
                    F.coalesce("notices", F.array().cast(
                        "array<struct<start:bigint,end:bigint,label:string,share:double>>")).alias("notices")))
