"""Judge documents by simple rules and by how far they diverge from their language.

A document's characters are counted by class and its words by a list of common words of
its language. Both histograms are compared with those of all documents in that language
by the Jensen-Shannon distance (0: equal, 1: nothing in common). Texts too short for a
stable histogram are not judged by it. Texts whose language is not known are compared with
each other, apart by script: those mostly in ASCII letters, and all others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import put_back, set_aside

# Function words that fluent text of a language is full of.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it was with as on be at by this are from",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "fr": "de la le et les des en un du une que est dans qui par pour au il sur pas",
}

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Shortest texts that are compared with their language, and the largest distances of kept ones.
MIN_CHARS = 200
MIN_WORDS_COMPARED = 100
MAX_CHAR_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.33

OTHER, LOWER, UPPER, DIGIT, SPACE, SYMBOL, PUNCTUATION = range(7)


def _char_classes() -> np.ndarray:
    """The class of each ASCII code, and last that of all other characters."""
    def kind(c: str) -> int:
        if c in WHITE_SPACE:
            return SPACE
        if c in SYMBOLS:
            return SYMBOL
        return LOWER if c.islower() else UPPER if c.isupper() else DIGIT if c.isdigit() else PUNCTUATION
    return np.array([*map(kind, map(chr, range(128))), OTHER], np.int8)


CHAR_CLASSES = _char_classes()

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
HISTOGRAMS = "language string, other_script boolean, chars array<long>, common array<long>"


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows that the text has at least twice."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i:i + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def rule_counts(texts: pd.Series) -> pd.DataFrame:
    """What the simple rules count in each text; nothing in NULL."""
    rows = []
    for text in texts.fillna(""):
        words = text.encode().split()
        rows.append((len(words), sum(len(word.decode()) for word in words), sum(map(text.count, SYMBOLS)),
                     repeated_lines(text), repeated_words(words)))
    return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


def histograms(texts: pd.Series, languages: pd.Series) -> pd.DataFrame:
    """Characters by class, and common words of the text's language with all others last."""
    lists = {language: words.encode().split() for language, words in COMMON_WORDS.items()}
    rows = []
    for text, language in zip(texts.fillna(""), languages):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        chars = np.bincount(CHAR_CLASSES[np.minimum(codes, 128)], minlength=7)
        other_script = language is None and chars[OTHER] > chars[LOWER] + chars[UPPER]
        counts = Counter(text.lower().encode().split())
        common = [counts[word] for word in lists.get(language, ())]
        rows.append((language, other_script, chars, np.array([*common, counts.total() - sum(common)])))
    return pd.DataFrame(rows, columns=["language", "other_script", "chars", "common"])


def measures(texts: pd.Series, languages: pd.Series) -> pd.DataFrame:
    """Histograms and rule counts together, so that a task needs one Python worker only."""
    return pd.concat([histograms(texts, languages), rule_counts(texts)], axis=1)


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Distance of two histograms with as many entries, neither of them all zero; 0 to 1."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda a, x: a + x)
    share = lambda h: F.transform(h, lambda x: x / total(h))
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(share(counts), share(reference),
                       lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))


def language_references(documents: DataFrame) -> DataFrame:
    """Summed histograms of all documents in each language, and of those without one by script."""
    def summed(name: str, size: int) -> Column:
        return F.array(*(F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)) for i in range(size)))
    longest = max(len(words.split()) for words in COMMON_WORDS.values()) + 1
    return (documents.select(F.pandas_udf(histograms, HISTOGRAMS)("text", "lang").alias("h")).select("h.*").groupBy("language", "other_script")
            .agg(summed("chars", 7).alias("all_chars"), summed("common", longest).alias("all_common")))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` with a struct ``quality``: counts, distances and the verdict.

    ``documents`` needs ``text`` and ``lang``; other columns stay as they are, and one named
    ``quality`` is replaced. Its fields are ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, char_distance, word_distance, base_failed, kept``. NULL and empty texts
    have no words and are rejected. A distance is NULL where the text is too short for it,
    which rejects nothing; texts in a language without a word list are compared by
    characters only.
    """
    documents = documents.drop("quality")
    references = F.broadcast(language_references(documents))  # a row for each language
    # Not deterministic, as else a filter on the verdict makes Spark measure every text twice.
    measured = F.pandas_udf(measures, f"{HISTOGRAMS}, {COUNTS}").asNondeterministic()
    counted = set_aside(documents, "text", "lang").withColumn("m", measured("text", "lang"))
    judged = counted.join(references, F.col("m.language").eqNullSafe(references["language"])
                          & (F.col("m.other_script") == references["other_script"]), "left")
    n_chars = F.aggregate("m.chars", F.lit(0).cast("long"), lambda a, x: a + x)
    n_words, repeats = F.col("m.n_words"), F.col("m.n_repeat_words")
    char_distance = F.when(n_chars >= MIN_CHARS, jensen_shannon(F.col("m.chars"), F.col("all_chars")))
    word_distance = F.when(F.col("m.language").isin(*COMMON_WORDS) & (n_words >= MIN_WORDS_COMPARED), jensen_shannon(
        F.col("m.common"), F.slice("all_common", F.lit(1), F.size("m.common"))))
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    judged = judged.withColumns({"char_distance": char_distance, "word_distance": word_distance, "base_failed": failed})
    usual = ((F.coalesce("char_distance", F.lit(0.0)) <= MAX_CHAR_DISTANCE)
             & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE))
    counts = [F.col(f"m.{field.split()[0]}") for field in COUNTS.split(", ")]
    quality = F.struct(*counts, "char_distance", "word_distance", "base_failed", (~F.col("base_failed") & usual).alias("kept"))
    return put_back(judged.withColumn("quality", quality), documents, "text", "lang", added=("quality",))
