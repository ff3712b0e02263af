"""Find licence notices in documents with an exact set-similarity join.

Notices may be wrapped or stand within a longer text, so blocks of text are windows of
words that run across line breaks. A window carries a notice when it holds at least
``THRESHOLD`` of the notice's distinct words and all words that name the licence. With
the notice's words ordered by their frequency, such a window must hold one of the first
(rarest) few: the prefix. Only windows around a prefix word are compared.
Plain licence names are found on the way, as phrases whose words all stand in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.phrases import END, phrase_places, repeat_rows, text_key, word_frequencies, words_of

THRESHOLD = 0.8

# Licence names and their labels.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Labels, the words that name the licence, and opening sentences of common notices. Some name none.
NOTICES = [
    ("apache", "Apache License", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "BSD", "Released under the BSD License"),
    ("bsd", "", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Creative Commons Attribution",
     "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY-NC", "Licensed under CC BY-NC 4.0"),
    ("gpl", "General Public License", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "General Public License", "This program is free software: you can redistribute it and/or modify it under "
                                      "the terms of the GNU General Public License"),
    ("mit", "MIT", "Released under the MIT License"),
    ("mit", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "Mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def _names(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    rows = [(name.split(), [label]) for name, label in names.items()]
    return spark.createDataFrame(rows, "phrase array<string>, items array<string>")


def notice_prefixes(spark: SparkSession, texts: DataFrame, notices: list[tuple[str, str, str]],
                    threshold: float = THRESHOLD) -> DataFrame:
    """``(prefix_word, need, length, label, name, notice)``: the prefix words of every notice.

    ``notice`` holds its distinct words and ``name`` those that name the licence; ``need``
    is how many a window of ``length`` words must share. Words are ranked from the rarest in
    all texts; those that no text has come first.
    """
    words = words_of(F.col("text"))
    table = (spark.createDataFrame([(i, *notice) for i, notice in enumerate(notices)],
                                   "id int, label string, name string, text string")
             .select("id", "label", words_of(F.col("name")).alias("name"), F.array_distinct(words).alias("notice"),
                     F.ceil(F.size(words) / F.lit(threshold)).cast("int").alias("length")))
    spelled = table.select("id", F.explode("notice").alias("word"))
    ranked = (spelled.join(F.broadcast(word_frequencies(texts, spelled)), "word", "left")
              .groupBy("id").agg(F.array_sort(F.collect_list(
                  F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "word"))).alias("ranked")))
    need = F.ceil(F.size("notice") * F.lit(threshold) - F.lit(1e-9)).cast("int")
    return (table.join(F.broadcast(ranked), "id").withColumn("need", need)
            .select("label", "name", "notice", "length", "need", F.posexplode("ranked").alias("rank", "entry"))
            .where(F.col("rank") <= F.size("notice") - F.col("need"))
            .select(F.col("entry.word").alias("prefix_word"), "need", "length", "label", "name", "notice"))


def find_notices(documents: DataFrame, notices: list[tuple[str, str, str]] | None = None,
                 threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, text_key, label, containment`` of every document and label of a notice in it."""
    texts = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words"))
    prefixes = notice_prefixes(documents.sparkSession, texts, NOTICES if notices is None else notices, threshold)
    words = texts.select("doc_id", "text_key", "words",
                         F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("pos", "word"))

    def common(block: Column) -> Column:
        """How many words of the notice a block has; 0 without the licence's name."""
        named = F.size(F.array_except("name", block)) == 0
        return F.when(named, F.size(F.array_intersect("notice", block))).otherwise(0)
    # All windows that hold the prefix word lie in the words around it. Most places end here.
    start = F.greatest(F.col("pos") - F.col("length") + 1, F.lit(0))
    around = F.slice("words", start + 1, F.col("pos") - start + F.col("length"))
    near = (words.join(F.broadcast(prefixes), (F.col("word") == F.col("prefix_word")) & (common(around) >= F.col("need")))
            .select("doc_id", "text_key", "label", "name", "notice", "need", "length", around.alias("around")))
    windows = F.sequence(F.lit(0), F.greatest(F.size("around") - F.col("length"), F.lit(0)))
    most = F.array_max(F.transform(windows, lambda i: common(F.slice("around", i + 1, F.col("length")))))
    return (near.select("doc_id", "text_key", "label", "notice", "need", most.alias("most"))
            .groupBy("doc_id", "text_key", "label")
            .agg(F.max(F.when(F.col("most") >= F.col("need"), F.col("most") / F.size("notice"))).alias("containment"))
            .where("containment IS NOT NULL"))


def scan_licenses(documents: DataFrame, names: dict[str, str] | None = None,
                  notices: list[tuple[str, str, str]] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Licence names and notices of each row of ``documents``.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``:
    ``n_base`` counts the places of licence names, ``first_word`` and ``last_word`` are
    their smallest and largest start (NULL without any), ``labels`` adds what notices say,
    and ``score`` is the largest share of a notice found in a window, or 1 for a name.
    NULL and empty texts have no words and no labels; repeated rows are each reported.
    """
    spark = documents.sparkSession
    named = phrase_places(documents, _names(spark, NAMES if names is None else names))
    ends = F.col("items").isNull()
    rows = (named.select("doc_id", "text_key", ends.alias("ends"), "start",
                         F.element_at("items", 1).alias("name"), F.lit(None).cast("string").alias("notice"),
                         F.when(~ends, 1.0).alias("share"))
            .unionByName(find_notices(documents, notices, threshold)
                         .select("doc_id", "text_key", F.lit(False).alias("ends"), F.lit(None).cast("int").alias("start"),
                                 F.lit(None).cast("string").alias("name"), F.col("label").alias("notice"),
                                 F.col("containment").alias("share"))))
    place = F.when(F.col("name").isNotNull(), F.col("start")).cast("long")
    found = rows.groupBy("doc_id", "text_key").agg(
        F.count_if("ends").alias("n_rows"),
        F.max(F.when(F.col("ends"), F.col("start"))).cast("long").alias("n_words"),
        F.count("name").alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        F.array_sort(F.collect_set("name")).alias("names"), F.collect_set("notice").alias("notices"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
    return repeat_rows(found, "n_rows").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("names", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("names", "notices")), ",").alias("labels"), "score")
