"""Find passages of benchmark items in training documents.

Every run of ``WINDOW`` consecutive words of an item is a window; an item with fewer
words is one window. A window is looked up by its rarest word over all documents (the
necessary prefix of a set join that asks for full containment, with words ordered by
rarity), position and length bound where it could stand, and the words there are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.phrases import covered_words, phrase_places, repeat_rows, text_key, words_of

WINDOW = 10


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(phrase, items)``: every distinct window with the ids of the items that have it.

    Items without words have none. Items without an id mark words but are not listed.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    return (benchmark.select("item_id", words_of(F.col("text")).alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, window))).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item_id").alias("items")))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text_key, n_words, n_hit, items`` for each row of ``documents``.

    ``n_hit`` counts the words inside any window's occurrence, ``items`` lists the items
    with an occurring window. NULL and empty texts have no words and no hits; rows that
    repeat are reported as often as they come; an empty benchmark hits nothing.
    """
    places = phrase_places(documents, item_windows(benchmark, window))
    ends = F.col("items").isNull()
    per_document = places.groupBy("doc_id", "text_key").agg(
        F.count_if(ends).alias("n_rows"),
        F.max(F.when(ends, F.col("start"))).cast("long").alias("n_words"),
        F.collect_set(F.when(~ends, F.struct("start", "stop"))).alias("spans"),
        F.flatten(F.collect_set("items")).alias("items"))
    return repeat_rows(per_document, "n_rows").select(
        "doc_id", "text_key", "n_words", covered_words(F.col("spans")).cast("long").alias("n_hit"),
        F.array_distinct("items").alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, all columns kept."""
    hit = (find_contamination(documents, benchmark, window).where(F.col("n_hit") > 0)
           .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    return documents.join(hit, documents["doc_id"].eqNullSafe(hit["_id"])
                          & (text_key(documents["text"]) == hit["_key"]), "left_anti")
