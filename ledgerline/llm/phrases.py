"""Exact phrase search in documents with built-in functions only.

A phrase can only stand where its rarest word stands. Every phrase is therefore
looked up by that one word: the documents' words are streamed once past a table of
rare words, and the few positions that hit are compared word by word. No word of
the documents is shuffled; only the words that hit are grouped by document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII letters and digits and every character beyond ASCII, after lower-casing A-Z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose lookup table is broadcast at once (about 100 bytes each).
PHRASES_PER_BLOCK = 50_000

# Stands behind the last word of a text; a word is never empty.
END = ""


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for NULL."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def text_key(text: Column) -> Column:
    """Tells documents that share an id apart by their text."""
    return F.xxhash64(text)


def explode_words(words: str) -> Column:
    """One row for each word and one more for ``END``.

    An array that may be empty makes Spark compute it twice, once to drop empty ones.
    """
    return F.explode(F.concat(words, F.array(F.lit(END))))


def word_frequencies(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(word, frequency)`` over all ``words`` arrays, for the words of a small vocabulary."""
    return (texts.select(explode_words("words").alias("word"))
            .join(F.broadcast(vocabulary.select("word").distinct()), "word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("frequency")))


def _lookup(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """``(word, offset, phrase, items)``: each phrase under its rarest word.

    Phrases with a word that no document has are left out.
    """
    spelled = phrases.select("phrase", "items", F.posexplode("phrase").alias("offset", "word"))
    known = spelled.join(F.broadcast(word_frequencies(texts, spelled)), "word")
    return (known.groupBy("phrase")
            .agg(F.min(F.struct("frequency", "word", "offset")).alias("rarest"),
                 F.first("items").alias("items"), F.count(F.lit(1)).alias("n_known"))
            .where(F.col("n_known") == F.size("phrase"))
            .select("rarest.word", "rarest.offset", "phrase", "items"))


def phrase_places(documents: DataFrame, phrases: DataFrame,
                  phrases_per_block: int = PHRASES_PER_BLOCK) -> DataFrame:
    """Every place of every phrase, and one row that ends each document.

    ``documents``: ``doc_id``, ``text`` (other columns are ignored); ``phrases``:
    ``phrase`` (array of words, distinct, not empty) and ``items`` (array of what it
    belongs to). Returns ``doc_id, text_key, start, stop, items``; ``start`` counts words
    from 0. The row that ends a document has NULL ``items`` and its word count as
    ``start``, so documents without places, empty and NULL texts and repeated rows stay
    visible. Larger phrase sets than one broadcast may hold are searched block by block.
    """
    texts = documents.select("doc_id", text_key(F.col("text")).alias("text_key"),
                             words_of(F.col("text")).alias("words"))
    blocks = max(1, -(-phrases.count() // phrases_per_block))
    found = None
    for block in range(blocks):
        part = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block) if blocks > 1 else phrases
        lookup = _lookup(part, texts)
        if block == 0:
            lookup = lookup.unionByName(_end_row(lookup))
        places = _places(texts, lookup)
        found = places if found is None else found.unionByName(places)
    return found


def _end_row(lookup: DataFrame) -> DataFrame:
    types = dict(lookup.dtypes)
    return lookup.sparkSession.range(1).select(
        F.lit(END).alias("word"), F.lit(0).alias("offset"),
        F.array().cast(types["phrase"]).alias("phrase"), F.lit(None).cast(types["items"]).alias("items"))


def _places(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Positions of rare words whose surroundings equal the phrase.

    The array of words is only looked at for positions that pass the broadcast join.
    """
    spread = texts.select("doc_id", "text_key", "words",
                          F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("pos", "word"))
    start, length = F.col("pos") - F.col("offset"), F.size("phrase")
    same = (start >= 0) & (start + length <= F.size("words")) & (
        F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("phrase"))
    return (spread.join(F.broadcast(lookup.withColumnRenamed("word", "rare")),
                        (F.col("word") == F.col("rare")) & ((F.col("word") == END) | same))
            .select("doc_id", "text_key", start.alias("start"), (start + length).alias("stop"), "items"))


def covered_words(spans: Column) -> Column:
    """Number of words inside at least one ``(start, stop)`` span."""
    none = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("covered"))
    return F.aggregate(
        F.array_sort(spans), none,
        lambda seen, span: F.struct(
            F.greatest(seen["reach"], span["stop"]).alias("reach"),
            (seen["covered"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], seen["reach"])))
            .alias("covered")),
        lambda seen: seen["covered"])


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its ``times`` column says; the column goes."""
    return (rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col(times).cast("int"))))
            .drop("_copy", times))
